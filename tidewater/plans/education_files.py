"""Append uploaded education files to the captured education table, each upload once.

Files are checked against the table's column types; rows that don't fit go to a quarantine
with path, row number and reason.  A ledger of content hashes tells what has been
loaded, so the same bytes under another name add nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.numbering import number_within_groups
from tidewater.plans import education_jobs as E
from tidewater.session import hadoop_path, work_dir
from tidewater.sinks.tables import quote, table_replace
from tidewater.sources import landing as L

#: What a field must look like to fit a column; any text fits a text column.
FORMS = {"bigint": r"^[+-]?[0-9]+\z", "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"}


def _value(column: str) -> Column:
    """A column's text in a record whose header may order the columns in any way."""
    names = F.transform("header", lambda h: F.translate(F.lower(h), " ", "_"))
    text = L.null_token(F.try_element_at("fields", F.array_position(names, column).cast("int")))
    return text.alias(column)


def _fits(column: str, dtype: str) -> Column:
    text = F.col(column)
    return text.isNull() | (text.rlike(FORMS[dtype]) & text.try_cast(dtype).isNotNull()) if dtype in FORMS else F.lit(True)


def matching_files(files: DataFrame, columns: list[str]) -> DataFrame:
    """The first path of each content among the CSV files whose header names exactly ``columns``."""
    records = L.parse_csv_records(L.csv_files(files), ["path", "upload"])
    names = F.sort_array(F.transform("header", lambda h: F.translate(F.lower(h), " ", "_")))
    return records.where((F.col("row_no") == 0) & (names == F.array(*map(F.lit, sorted(columns))))).groupBy("upload").agg(F.min("path").alias("path"))


def append_files(spark: SparkSession, files: DataFrame, table: str, folder: str, key: str = "id") -> None:
    """Append the rows of ``files`` (path, content) to ``table`` and note them in the ledger in ``folder``.

    Ids go on from the table's highest, by path and then in file order.  The ledger names a load
    and its first id before the rows are written, and a load counts once the table has that
    id: one that stopped before is simply done again.
    """
    types = {f.name: f.dataType.simpleString() for f in spark.table(table).schema if f.name != key}
    last = spark.table(table).agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    given = files.withColumn("upload", F.sha2("content", 256))
    ledger, fs = hadoop_path(spark, f"{folder}/ledger")
    if fs.exists(ledger):
        done = spark.read.parquet(f"{folder}/ledger").where(F.col("first_id") <= last).select("upload").distinct()
        given = given.join(done, "upload", "left_anti")
    load = f"load={uuid.uuid4().hex[:12]}"
    chosen = matching_files(given, list(types))
    chosen.withColumn("first_id", F.lit(last + 1).cast("long")).write.parquet(f"{folder}/ledger/{load}")
    chosen = spark.read.parquet(f"{folder}/ledger/{load}").select("path")

    records = L.parse_csv_records(given.join(chosen, "path", "left_semi"), ["path"])
    data = L.data_records(records, "keep").select("path", "row_no", "line", "n_fields", "n_header", *map(_value, types))
    wrong = F.concat_ws(",", *[F.when(~_fits(c, t), F.lit(c)) for c, t in types.items()])
    reason = F.when(F.col("n_fields") != F.col("n_header"), F.lit("field_count")).when(wrong != "", F.concat(F.lit("bad_value:"), wrong))
    data.withColumn("reason", reason).write.parquet(f"{folder}/checked/{load}")
    checked = spark.read.parquet(f"{folder}/checked/{load}")
    checked.where(F.col("reason").isNotNull()).select("path", "row_no", "reason", "line").write.parquet(f"{folder}/quarantine/{load}")

    accepted = checked.where(F.col("reason").isNull()).select(F.lit(0).alias("all"), "path", "row_no", *types)
    numbered = number_within_groups(accepted, ["all"], ["path", "row_no"], "nr")
    columns = [(last + F.col("nr")).cast("long").alias(f.name) if f.name == key else F.col(quote(f.name)).cast(f.dataType) for f in spark.table(table).schema]
    numbered.select(*columns).write.mode("append").insertInto(table)


def education_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest capture as a table and append all landed education files to it."""
    folder = work_dir(spark, "education-files")
    target = E.latest_capture(E.snapshots(spark, data_dir)).select(*E.ROW)
    table = table_replace(target, "lake", "education_files", f"{folder}/lake.db/education_files")
    append_files(spark, spark.read.parquet(f"{data_dir}/landing_files.parquet"), table, folder)
    return spark.table(table)
