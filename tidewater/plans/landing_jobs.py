"""Jobs over a landing listing table (``<data_dir>/landing_files.parquet``).

Each job takes ``(spark, data_dir)`` and returns a DataFrame; loads write
their tables under a fresh folder in the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import typing as typ
from tidewater.plans import landing as P
from tidewater.session import work_dir
from tidewater.sources import landing as L


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/landing_files.parquet")


def csv_cells(files: DataFrame, malformed: str = "raise") -> DataFrame:
    """Cells of every '.csv' file: path, row_no, col_no, column_name, value."""
    records = L.parse_csv_records(L.csv_files(files), ["path"])
    return L.cells(L.data_records(records, malformed), ["path"])


def csv_scan(spark: SparkSession, data_dir: str, malformed: str = "raise") -> DataFrame:
    """Parse landed CSV files into cells with the null tokens mapped to null.

    A row with more fields than its header fails the job unless ``malformed``
    is ``'drop'``.
    """
    return csv_cells(landing(spark, data_dir), malformed)


def csv_scan_dropping_long_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`csv_scan` for landing folders whose files may have rows with too many fields."""
    return csv_scan(spark, data_dir, malformed="drop")


def csv_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows whose field count differs from the header's, before any load pads or drops them."""
    records = L.parse_csv_records(L.csv_files(landing(spark, data_dir)), ["path"])
    data = L.data_records(records, "keep")
    return data.where(F.col("n_fields") != F.col("n_header")).select(
        "path",
        "row_no",
        F.col("n_header").cast("int").alias("expected"),
        F.col("n_fields").cast("int").alias("fields"),
        F.when(F.col("n_fields") < F.col("n_header"), F.lit("short")).otherwise(F.lit("long")).alias("kind"),
        "line",
    )


def table_name_from_path(spark: SparkSession, data_dir: str, prefix: str = "kaggle_") -> DataFrame:
    """Table name of every landed file: prefix + lower-cased stem, ' ' and '-' as '_'."""
    return landing(spark, data_dir).select(
        "path", L.file_stem("path").alias("stem"), L.table_name("path", prefix).alias("table_name")
    )


def csv_dir_ingest(spark: SparkSession, data_dir: str, root: str = "file:/landing", prefix: str = "kaggle_") -> DataFrame:
    """List CSV files under ``root`` (any depth), name their tables and flag name collisions."""
    files = landing(spark, data_dir)
    under = files.where(F.col("path").startswith(root.rstrip("/") + "/") & L.file_name("path").endswith(".csv"))
    records = L.parse_csv_records(under, ["path"])
    counts = L.data_records(records, "drop").groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    listed = under.select("path", L.table_name("path", prefix).alias("table_name"))
    return (
        listed.join(counts, "path", "left")
        .withColumn("collides", F.count(F.lit(1)).over(Window.partitionBy("table_name")) > 1)
        .select("path", "table_name", "collides", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    )


def coerce_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which date-named columns parse, with which format, and how many values the first format fails on."""
    cells = csv_cells(landing(spark, data_dir), "drop")
    verdicts = typ.date_verdicts(typ.profile(cells, ["path"]))
    return verdicts.where(F.col("date_candidate")).select(
        "path", "column_name", "parsed", "fmt", F.col("bad_values").cast("bigint").alias("bad_values")
    )


def infer_types(spark: SparkSession, data_dir: str, nullable_ints: bool = False) -> DataFrame:
    """One Spark type per column of each landed CSV file, with its null count."""
    cells = csv_cells(landing(spark, data_dir), "drop")
    verdicts = typ.column_verdicts(cells, ["path"], nullable_ints)
    return verdicts.select(
        "path", "column_name", F.col("col_no").cast("int").alias("col_no"), "spark_type",
        F.col("null_count").cast("bigint").alias("null_count"),
    )


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense id from 1 in file order for every data row of files without an id column.

    Numbers come from the record splitter, which walks each file in order
    inside one task, so they are the same for any partitioning.
    """
    records = L.parse_csv_records(L.csv_files(landing(spark, data_dir)), ["path"])
    data = L.data_records(records, "drop")
    has_id = F.exists(F.col("header"), lambda h: F.lower(h) == "id")
    return data.where(~has_id).select("path", "row_no", F.col("row_no").alias("id"))


def landing_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed CSV file into its own typed, keyed table and report each outcome."""
    return P.load_csv_files(spark, landing(spark, data_dir), work_dir(spark, "landing-csv"))


def zip_csv_ingest(spark: SparkSession, data_dir: str, require_csv: bool = False) -> DataFrame:
    """Cells of the CSV members of every landed ZIP archive."""
    members = L.expand_zip(L.zip_files(landing(spark, data_dir)))
    if require_csv:
        per = members.groupBy("path").agg(F.max(F.coalesce(F.col("member").endswith(".csv"), F.lit(False))).alias("ok"))
        missing = per.where(~F.col("ok")).limit(1).collect()
        if missing:
            raise ValueError(f"archive without CSV members: {missing[0]['path']}")
    csv_members = members.where(F.col("member").endswith(".csv")).select(
        F.col("path").alias("archive"), "member", F.col("member_content").alias("content")
    )
    records = L.parse_csv_records(csv_members, ["archive", "member"])
    return L.cells(L.data_records(records, "drop"), ["archive", "member"])


def landing_zip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every CSV member of every landed ZIP archive into its own table and report each outcome."""
    return P.load_zip_files(spark, landing(spark, data_dir), work_dir(spark, "landing-zip"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

TABLE_NAMES_FROM_PATHS_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM landing_files),
     s AS (SELECT path, CASE WHEN regexp_matches(name, '^.+\\.[^.]*$')
                             THEN regexp_replace(name, '\\.[^.]*$', '') ELSE name END AS stem FROM f)
SELECT path, stem, 'kaggle_' || translate(lower(stem), ' -', '__') AS table_name FROM s
"""
