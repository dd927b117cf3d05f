"""DuckDB statements stating what some jobs return, keyed by job name.

Each statement lives beside its job's code; this module only gathers them.
"""

from tidewater.plans import education_copies as R
from tidewater.plans import education_jobs as E
from tidewater.plans import landing_jobs as L
from tidewater.plans import topic_jobs as T

REFERENCE_SQL = {
    "row_count": E.ROWS_PER_CAPTURE_SQL,
    "preview": E.FIRST_ROWS_OF_LATEST_CAPTURE_SQL,
    "table_scan": E.STORED_TABLE_SQL,
    "table_replace": E.LAST_WRITTEN_CAPTURE_SQL,
    "tombstones": E.DIFF_EVENTS_WITH_TOMBSTONES_SQL,
    "education_csv_export": R.CAPTURES_WITHOUT_NULL_TOKENS_SQL,
    "replica_range_sync": R.DIFFERING_RANGES_SQL,
    "topic_offsets_report": T.OFFSETS_PER_PARTITION_SQL,
    "split_wire_frame": T.WIRE_FRAME_PARTS_SQL,
    "redelivery_dedup": T.FIRST_POSITION_PER_MESSAGE_SQL,
    "key_change_counts": T.TOP_KEYS_PER_TOPIC_SQL,
    "schema_version_usage": T.SCHEMA_IDS_PER_DAY_SQL,
    "topic_batch_scan": T.USER_TOPIC_WITH_TEXT_KEYS_SQL,
    "route_by_topic": T.ROUTED_RECORDS_SQL,
    "table_name_from_path": L.TABLE_NAMES_FROM_PATHS_SQL,
}
