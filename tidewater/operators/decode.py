"""Decode framed Avro columns by the schema id in each header.

Header fields come from JVM built-ins (:mod:`tidewater.functions.wire`).
Bodies are decoded in one ``mapInArrow`` pass per batch of rows: every
registered schema is compiled at most once per task, each value is decoded
with its own header's schema and mapped by field name onto one target struct
(so versions that add nullable fields land in one column), and untouched
columns are passed through as Arrow arrays without copying.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import wire
from tidewater.operators.registry import Registry
from tidewater.session import ship_package


@dataclass(frozen=True)
class AvroColumn:
    """Decode ``source`` (framed bytes) into struct ``target``; reasons go to ``error``."""

    source: str
    target: str
    error: str
    dtype: T.DataType


def decode_framed(df: DataFrame, registry: Registry, columns: list[AvroColumn]) -> DataFrame:
    """Add a decoded struct and an error reason per framed column.

    error is null for a good value or a null value (tombstone); otherwise one
    of 'short', 'bad_magic', 'unknown_schema', 'bad_body'.  The decoded
    struct is null whenever error is set.
    """
    ship_package(df.sparkSession)
    work = df
    for c in columns:
        work = work.withColumn(f"__sid_{c.target}", wire.schema_id(c.source)).withColumn(
            f"__hdr_{c.target}", wire.frame_header_reason(c.source)
        )
    in_fields = list(work.schema.fields)
    out_schema = T.StructType(
        in_fields
        + [T.StructField(c.target, c.dtype, True) for c in columns]
        + [T.StructField(c.error, T.StringType(), True) for c in columns]
    )
    schemas = dict(registry.by_id)
    specs = [(c.source, c.target, c.dtype) for c in columns]

    def run(batches):
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_type

        from tidewater.functions import avro as codec

        compiled: dict[int, object] = {}

        def decoder_for(sid):
            dec = compiled.get(sid)
            if dec is None:
                dec = codec.compile_decoder(codec.parse_schema(schemas[sid]))
                compiled[sid] = dec
            return dec

        arrow_types = [to_arrow_type(dt) for _, _, dt in specs]
        for batch in batches:
            decoded_cols, error_cols = [], []
            for (src, target, _), atype in zip(specs, arrow_types):
                values = batch.column(src).to_pylist()
                sids = batch.column(f"__sid_{target}").to_pylist()
                hdrs = batch.column(f"__hdr_{target}").to_pylist()
                out, errs = [], []
                for v, sid, hdr in zip(values, sids, hdrs):
                    if v is None:
                        out.append(None)
                        errs.append(None)
                    elif hdr is not None:
                        out.append(None)
                        errs.append(hdr)
                    elif sid not in schemas:
                        out.append(None)
                        errs.append("unknown_schema")
                    else:
                        try:
                            out.append(codec.decode_exact(decoder_for(sid), memoryview(v)[5:]))
                            errs.append(None)
                        except codec.AvroError:
                            out.append(None)
                            errs.append("bad_body")
                decoded_cols.append(pa.array(out, type=atype))
                error_cols.append(pa.array(errs, type=pa.string()))
            arrays = [batch.column(i) for i in range(batch.num_columns)] + decoded_cols + error_cols
            yield pa.RecordBatch.from_arrays(arrays, schema=_arrow_schema(out_schema, batch.schema))

    def _arrow_schema(spark_schema, in_schema):
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_type

        fields = list(in_schema)
        for f in spark_schema.fields[len(fields):]:
            fields.append(pa.field(f.name, to_arrow_type(f.dataType), True))
        return pa.schema(fields)

    decoded = work.mapInArrow(run, out_schema)
    return decoded.drop(*[f"__sid_{c.target}" for c in columns], *[f"__hdr_{c.target}" for c in columns])


def decode_topic(
    records: DataFrame,
    registry: Registry,
    topic: str,
    with_key: bool = True,
    value_subject: str | None = None,
    key_subject: str | None = None,
) -> DataFrame:
    """Decode one topic's values (and keys) with the schema each header names.

    The value struct is typed as the union of all versions registered under
    ``<topic>-value``; the key struct likewise under ``<topic>-key``.
    Adds ``event``/``event_error`` and, with keys, ``key_struct``/``key_error``.
    """
    value_subject = value_subject or f"{topic}-value"
    cols = [AvroColumn("value", "event", "event_error", registry.subject_type(value_subject))]
    key_subject = key_subject or f"{topic}-key"
    if with_key and key_subject in registry.subjects:
        cols.append(AvroColumn("key", "key_struct", "key_error", registry.subject_type(key_subject)))
    return decode_framed(records, registry, cols)


def valid(df: DataFrame, error_col: str = "event_error") -> DataFrame:
    """Keep records whose value decoded or is a tombstone."""
    return df.where(F.col(error_col).isNull())


def decode_with_schema(df: DataFrame, schema: str, mode: str = "FAILFAST", source: str = "value") -> DataFrame:
    """Decode all framed values with one schema, whatever id their headers name.

    Adds ``event`` and ``ok``.  The first five bytes are skipped unchecked; the
    rest must be exactly one value of ``schema``.  With 'FAILFAST' a value that
    isn't stops the job; with 'PERMISSIVE' its ``ok`` is false and its ``event`` null.
    """
    if mode not in ("FAILFAST", "PERMISSIVE"):
        raise ValueError("mode must be 'FAILFAST' or 'PERMISSIVE'")
    one = Registry({0: schema}, {"given": [(1, 0)]})
    # a header of five zero bytes names the only schema of this registry
    body = F.concat(F.lit(b"\0" * 5), F.substring(F.col(source), 6, (1 << 31) - 1))
    framed = df.withColumn("__framed", body)
    decoded = decode_framed(framed, one, [AvroColumn("__framed", "event", "__error", one.subject_type("given"))])
    ok = F.col("__error").isNull()
    if mode == "FAILFAST":
        failed = F.raise_error(F.concat(F.lit("value does not decode with the given schema: "), F.col("__error")))
        decoded = decoded.where(F.when(ok, F.lit(True)).otherwise(failed.cast("boolean")))
    return decoded.withColumn("ok", ok).drop("__framed", "__error")
