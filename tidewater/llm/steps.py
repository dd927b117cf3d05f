"""Store the result of a step in the shared folder, so that later steps don't depend on lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

_CLEAN = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return what was written.

    The shuffle files of the step are given up once it is written, as nothing
    reads them again; long jobs would otherwise hold the files of all steps.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN, "false")
    conf.set(_CLEAN, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEAN, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
