"""Show messages of any encoding as text, recognising the encoding of each."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewater.functions import avro
from tidewater.operators.registry import Registry
from tidewater.session import ship_package


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_json_object(text: str) -> bool:
    if text.lstrip(" \t\r\n")[:1] != "{":
        return False
    try:
        return isinstance(json.loads(text, parse_constant=_refuse), dict)
    except (ValueError, RecursionError):
        return False


def compile_reader(schemas: dict[int, str]) -> Callable[[bytes | None], tuple[str | None, str | None]]:
    """A function from a message's bytes to its kind and its text.

    ``avro``: a zero byte, the big-endian id of one of ``schemas`` and a body of exactly
    one value; its text is that value as compact JSON, with bytes as their Latin-1
    characters.  ``json``: text that is one JSON object.  ``text``: other UTF-8 that
    doesn't begin with a zero byte.  ``binary``: the rest, without text.
    """
    decoders = {k: avro.compile_decoder(avro.parse_schema(text), plain=True) for k, text in schemas.items()}

    def read(message: bytes | None) -> tuple[str | None, str | None]:
        if message is None:
            return None, None
        if message[:1] == b"\0":
            decoder = decoders.get(int.from_bytes(message[1:5], "big")) if len(message) >= 5 else None
            if decoder:
                try:
                    value = avro.decode_exact(decoder, memoryview(message)[5:])
                    return "avro", json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=lambda b: bytes(b).decode("latin-1"))
                except avro.AvroError:
                    pass
            return "binary", None
        try:
            text = message.decode("utf-8")
        except UnicodeDecodeError:
            return "binary", None
        return ("json" if _is_json_object(text) else "text"), text

    return read


def show_messages(records: DataFrame, registry: Registry, columns: tuple[str, ...] = ("key", "value")) -> DataFrame:
    """Replace each binary column ``x`` by ``x_kind`` and ``x_text``; see :func:`compile_reader`."""
    ship_package(records.sparkSession)
    schemas = dict(registry.by_id)
    kept = [c for c in records.columns if c not in columns]
    added = [f"{c}_{part}" for c in columns for part in ("kind", "text")]
    schema = T.StructType([*[records.schema[c] for c in kept], *[T.StructField(c, T.StringType()) for c in added]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = compile_reader(schemas)
        for batch in batches:
            shown = [[read(m) for m in batch.column(c).to_pylist()] for c in columns]
            texts = [pa.array([pair[k] for pair in pairs], pa.string()) for pairs in shown for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *texts], names=schema.names)

    return records.select(*kept, *columns).mapInArrow(run, schema)
