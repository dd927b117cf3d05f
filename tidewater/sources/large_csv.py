"""Read one CSV file of any size with many tasks, quoted line breaks included.

Spark cuts the file into parts and hands out its lines.  Whether a line break ends a record
depends on the quotes before it, back to the start of the file.  So the file is read twice:

1. Every part reports how it ends if it starts outside quotes, and how if it starts within.
   Chained in file order, these reports tell how each part really starts.
2. Every part splits the records that begin and end in it.  Pieces of records that run over
   the end of a part are put together by the part in which the record began.

The records are those that :func:`tidewater.functions.csv_text.split_records` finds in the whole
text, but that a carriage return or line feed at the very end of the file always counts as a line end.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.csv_text import ends_in_quotes, split_records
from tidewater.session import ship_package, work_dir
from tidewater.sources.landing import null_token

_EFFECTS = "part long, from_outside boolean, from_within boolean, closes boolean"
_PIECES = "part long, no long, fields array<string>, owner long, piece string"
_RECORD = ["part", "no", "fields"]
_START = "part long, within boolean, owner long"


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file with the position of the part that they start in; a part's lines stay in order."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("part"), "value")


def _part_effects(batches: Iterator) -> Iterator:
    """How each part ends from either start, and whether a quoted field open at its start closes in it."""
    import pyarrow as pa

    def row(part, state):
        return pa.RecordBatch.from_pydict({"part": [part], "from_outside": [state[0]], "from_within": [state[1]], "closes": [state[2]]})

    now, state = None, None
    for batch in batches:
        for part, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if part != now:
                if now is not None:
                    yield row(now, state)
                now, state = part, (False, True, False)
            if '"' in line:
                outside, within = ends_in_quotes(line, state[0]), ends_in_quotes(line, state[1])
                state = outside, within, state[2] or not within
    if now is not None:
        yield row(now, state)


def _part_starts(effects: list) -> list[tuple[int, bool, int | None]]:
    """For each part in file order: whether it starts within quotes, and in which part that record began."""
    starts, within, owner = [], False, None
    for part, from_outside, from_within, closes in sorted(effects):
        starts.append((part, within, owner))
        before, within = within, from_within if within else from_outside
        if not within:
            owner = None
        elif not before or closes:
            owner = part
    return starts


def _part_records(batches: Iterator) -> Iterator:
    """Whole records of each part, and the pieces of records that it shares with others."""
    import pyarrow as pa

    schema = pa.schema([("part", pa.int64()), ("no", pa.int64()), ("fields", pa.list_(pa.string())), ("owner", pa.int64()), ("piece", pa.string())])

    def whole(part, no, lines):
        # the splitter drops one byte-order mark at the start of its text; this one spares any in the data
        found = [fields for fields, _ in split_records("\ufeff" + "\n".join(lines) + "\n")]
        n = len(found)
        return n, pa.RecordBatch.from_arrays(
            [pa.array([part] * n, pa.int64()), pa.array(range(no, no + n), pa.int64()), pa.array(found, schema.field(2).type), pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())],
            schema=schema,
        )

    def piece(part, owner, lines):
        return pa.RecordBatch.from_pydict({"part": [part], "no": [None], "fields": [None], "owner": [owner], "piece": ["\n".join(lines)]}, schema=schema)

    now, no, quoted, owner, held = None, 0, False, None, []
    for batch in batches:
        ready: list[str] = []
        for part, line, within, began in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            if part != now:
                if ready:
                    yield whole(now, no, ready)[1]
                if held:
                    yield piece(now, now if owner is None else owner, held)
                now, no, quoted, owner, held, ready = part, 0, within, began, [], []
            quoted = ends_in_quotes(line, quoted)
            held.append(line)
            if not quoted:
                if owner is None:
                    ready += held
                else:
                    yield piece(now, owner, held)
                held, owner = [], None
        if ready:
            n, rows = whole(now, no, ready)
            no += n
            yield rows
    if held:
        yield piece(now, now if owner is None else owner, held)


@contextmanager
def _fixed_parts(spark: SparkSession, part_bytes: int) -> Iterator[None]:
    """Cut files into the same parts each time, whatever executors come or go between two reads."""
    fixed = {"spark.sql.files.maxPartitionBytes": part_bytes, "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism}
    before = {name: spark.conf.get(name, None) for name in fixed}
    for name, value in fixed.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def csv_records(spark: SparkSession, path: str, part_bytes: int = 128 << 20) -> DataFrame:
    """Records of one CSV file, its header among them: ``part, no, fields``.

    ``part`` and ``no`` give their order in the file; a record that runs over the end of its part
    has the highest ``no``.  The records are stored in the session's shared folder.  One row for
    each part of the file, of ``part_bytes`` at most, reaches the driver.  A record must fit in a task's
    memory, a part needn't.
    """
    ship_package(spark)
    at = f"{work_dir(spark, 'large-csv')}/records"
    with _fixed_parts(spark, part_bytes):
        lines = file_lines(spark, path)
        starts = _part_starts([tuple(r) for r in lines.mapInArrow(_part_effects, _EFFECTS).collect()])
        begun = lines.join(F.broadcast(spark.createDataFrame(starts, _START)), "part").select("part", "value", "within", "owner")
        begun.mapInArrow(_part_records, _PIECES).write.parquet(at)
    found = spark.read.schema(_PIECES).parquet(at)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "piece"))), lambda p: p.piece), "\n")
    cut = found.where("owner IS NOT NULL").groupBy("owner").agg(text.alias("text"))
    return found.where("owner IS NULL").select(*_RECORD).unionByName(cut.mapInArrow(_joined_records, found.select(*_RECORD).schema))


def _joined_records(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        owners, texts = batch.column(0), batch.column(1).to_pylist()
        # a quoted field that is never closed runs to the end of the file and has no line end
        fields = [split_records("\ufeff" + text + ("" if ends_in_quotes(text, False) else "\n"))[0][0] for text in texts]
        last = pa.array([(1 << 63) - 1] * len(texts), pa.int64())
        yield pa.RecordBatch.from_arrays([owners, last, pa.array(fields, pa.list_(pa.string()))], names=["part", "no", "fields"])


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType, malformed: str = "raise", part_bytes: int = 128 << 20) -> DataFrame:
    """Rows of one CSV file with a header, in the columns and types of ``schema``.

    Columns are found by their names in the header; null tokens become null and short rows are
    filled with nulls.  A row with more fields than the header fails the job, or is left out if
    ``malformed`` is ``'drop'``.  A value that its column's type can't take fails the job.
    """
    records = csv_records(spark, path, part_bytes)
    place = F.struct("part", "no")
    first = records.groupBy().agg(F.min_by(F.struct("part", "no", "fields"), place).alias("first")).first()["first"]
    if first is None:
        raise ValueError(f"{path} has no header")
    missing = [f.name for f in schema if f.name not in first.fields]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    rows = records.where(~((F.col("part") == first.part) & (F.col("no") == first.no)))
    fits = F.size("fields") <= len(first.fields)
    rows = rows.where(fits if malformed == "drop" else fits | F.raise_error(F.lit(f"a row of {path} has more fields than its header")).cast("boolean"))
    return rows.select(*[null_token(F.get("fields", F.lit(first.fields.index(f.name)))).cast(f.dataType).alias(f.name) for f in schema])
