"""Encode rows as framed Avro values (``mapInArrow``; schema compiled once per task)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import avro
from tidewater.functions import wire
from tidewater.session import ship_package


def encode_avro(df: DataFrame, struct_col: str, schema_text: str, out: str) -> DataFrame:
    """Add ``out`` = Avro body of ``struct_col`` under ``schema_text`` (null stays null)."""
    avro.compile_encoder(avro.parse_schema(schema_text))  # refuse unsupported schemas before running
    ship_package(df.sparkSession)
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.BinaryType(), True)])

    def run(batches):
        import pyarrow as pa

        from tidewater.functions import avro as codec

        enc = codec.compile_encoder(codec.parse_schema(schema_text))
        for batch in batches:
            bodies = []
            for v in batch.column(struct_col).to_pylist():
                if v is None:
                    bodies.append(None)
                    continue
                buf = bytearray()
                enc(v, buf)
                bodies.append(bytes(buf))
            arrays = [batch.column(i) for i in range(batch.num_columns)] + [pa.array(bodies, type=pa.binary())]
            names = list(batch.schema.names) + [out]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, out_schema)


def encode_framed(df: DataFrame, struct_col: str, schema_text: str, schema_id: int, out: str) -> DataFrame:
    """Add ``out`` = byte 0, the 4-byte big-endian schema id, then the Avro body."""
    body = f"__{out}_body"
    return encode_avro(df, struct_col, schema_text, body).withColumn(
        out, F.when(F.col(body).isNotNull(), wire.frame(schema_id, F.col(body)))
    ).drop(body)


def derived_schema(df: DataFrame, columns: list[str], name: str, required: tuple[str, ...] = ("id",)) -> str:
    """Avro schema text for ``columns``: names made legal, all but ``required`` nullable (null first)."""
    st = T.StructType([df.schema[c] for c in columns])
    return json.dumps(avro.schema_for_struct(st, name, required=required))
