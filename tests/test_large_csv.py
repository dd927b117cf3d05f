"""One CSV file cut into many parts gives the records of the splitter that sees it whole."""

import datetime as dt
import glob
import random

import pytest
from pyspark.sql import functions as F
from tidewater.sinks.csv_file import write_csv_file
from tidewater.sources.large_csv import csv_records, read_large_csv


def test_long_fields_run_through_many_parts(spark, tmp_path):
    rows = [["k", "v"], ["1", "x\n" * 60 + '"'], ["2", "y"], ["3", "\n" * 90], ["4", ""]]
    text = "\ufeff" + "".join(",".join('"' + f.replace('"', '""') + '"' for f in r) + "\r\n" for r in rows)
    (tmp_path / "f.csv").write_bytes(text.encode())
    found = csv_records(spark, str(tmp_path / "f.csv"), part_bytes=23)
    assert [r.fields for r in found.orderBy("part", "no").collect()] == rows
    assert found.select("part").distinct().count() > 2


SCHEMA = "at timestamp, `the id` long, name string, grade double"


def test_a_table_survives_its_export(spark, tmp_path):
    at = dt.datetime(2026, 9, 1, 2, 3, 4, 50)
    names = ["a,b", 'say "hi"', " two\nlines\r\n ", "Zoë", "Zoë", "\r", "\\", '\\"', "#", "tab\t", None, "", "NA", "null"]
    rows = [(at, i, n, 0.1 + 0.2 * i) for i, n in enumerate(names)] + [(None, -1, None, float("nan")), (at, None, "x", -float("inf"))]
    df = spark.createDataFrame(rows, SCHEMA)
    path = write_csv_file(df.repartition(4), f"{tmp_path}/out")
    assert len(glob.glob(f"{tmp_path}/out/*.csv")) == 1
    back = read_large_csv(spark, path, df.schema, part_bytes=100)
    want = {(a, i, None if n in ("", "NA", "null") else n, None if g != g else g) for a, i, n, g in rows}
    assert {tuple(r) for r in back.collect()} == want and back.count() == len(rows)
    assert read_large_csv(spark, write_csv_file(df.where(F.lit(False)), f"{tmp_path}/none"), df.schema).count() == 0


def test_rows_that_do_not_fit_the_header(spark, tmp_path):
    (tmp_path / "f.csv").write_text("b,a\n1\n2,x\n3,y,z\n")
    assert sorted(map(tuple, read_large_csv(spark, str(tmp_path / "f.csv"), spark.createDataFrame([], "a string, b int").schema, "drop").collect()), key=str) == [("x", 2), (None, 1)]
    with pytest.raises(Exception, match="more fields than its header"):
        read_large_csv(spark, str(tmp_path / "f.csv"), spark.createDataFrame([], "a string").schema).collect()
    with pytest.raises(ValueError, match="lacks"):
        read_large_csv(spark, str(tmp_path / "f.csv"), spark.createDataFrame([], "c string").schema)
