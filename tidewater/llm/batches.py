"""Add columns computed from whole texts, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.memory import task
from tidewater.llm.words import slices
from tidewater.session import ship_package

_TEXT = "__text"


def pieces(text: Column, chars: int, parts: int = 8) -> Column:
    """The whole text, or of one longer than ``chars`` as many characters, in pieces spread over all of it."""
    size = chars // parts
    step = (F.length(text) - size) / (parts - 1)
    spread = [F.substring(text, (F.lit(k) * step).cast("int") + 1, F.lit(size)) for k in range(parts)]
    return F.when(F.length(text) > chars, F.concat_ws("\n", *spread)).otherwise(text)


def with_text_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    added: str,
    text: str = "text",
    keep: list[str] | None = None,
    kind: str = "string",
) -> DataFrame:
    """Return ``df`` with the columns that ``compute`` makes of its texts.

    ``compute`` takes an Arrow string array, nulls included, and returns one
    array for each column of the DDL schema ``added``.  ``keep`` lists the
    columns to return besides these; without it all are.  An added column
    replaces one of the same name.  With ``kind`` "binary" the column ``text``
    holds bytes instead.
    """
    ship_package(df.sparkSession)
    new = T._parse_datatype_string(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    columns = [F.col(f"`{c}`") for c in kept]
    # a text that is kept anyway is sent to Python once
    same = [k for k, c in enumerate(kept) if c.lower() == text.lower() and df.schema[c].dataType.simpleString() == kind]
    source = df.select(*columns) if same else df.select(*columns, F.col(f"`{text}`").cast(kind).alias(_TEXT))
    at = same[0] if same else len(kept)
    schema = T.StructType([*source.schema.fields[: len(kept)], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task():
            for batch in batches:
                for part in slices(batch, batch.schema.names[at]):
                    columns = [*part.columns[: len(kept)], *compute(part.column(at))]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
