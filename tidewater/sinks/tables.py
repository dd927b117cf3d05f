"""Table sinks: replace a table, or append keyed rows continuing its id sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.numbering import dense_index


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{loc}")


def table_replace(df: DataFrame, namespace: str, table: str, path: str | None = None) -> str:
    """Create the namespace if missing, then drop and recreate the table with df's rows and types."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace, path.rsplit("/", 1)[0] if path else None)
    full = f"{quote(namespace)}.{quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    writer = df.write.mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(full)
    return full


def align_by_name(rows: DataFrame, target_columns: list[tuple[str, str]]) -> DataFrame:
    """Rows re-shaped to the target's columns, matched by name with case ignored.

    Target columns the rows lack become null; a row column the target lacks
    is an error.
    """
    lower = {c.lower(): c for c in rows.columns}
    target_lower = {name.lower() for name, _ in target_columns}
    extra = [c for c in rows.columns if c.lower() not in target_lower]
    if extra:
        raise ValueError(f"columns missing from the target table: {extra}")
    return rows.select(
        *[
            (F.col(quote(lower[name.lower()])) if name.lower() in lower else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in target_columns
        ]
    )


def append_with_ids(table: str, rows: DataFrame, key: str = "id") -> int:
    """Append rows to a keyed table by column name; rows without a key take max(key)+1, +2, ...

    Existing files are not rewritten (append mode).  Returns rows appended.
    """
    spark = rows.sparkSession
    target = spark.table(table)
    cols = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    attrs = [(n, t) for n, t in cols if n.lower() != key.lower()]
    aligned = align_by_name(rows.drop(*[c for c in rows.columns if c.lower() == key.lower()]), attrs)
    start = target.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).first()["m"] + 1
    keyed = dense_index(aligned, key, start=int(start))
    out = keyed.select(*[F.col(quote(n)).cast(t).alias(n) for n, t in cols])
    out.write.mode("append").insertInto(table)
    return out.count()
