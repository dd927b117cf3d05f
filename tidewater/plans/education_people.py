"""People who stand in the education table more than once, under different ids."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.same_rows import group_almost_equal
from tidewater.plans import education_jobs as E
from tidewater.session import ship_package

# The characters that Unicode counts as white space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(name: str | None) -> str | None:
    """A name composed, in lower case and with single spaces; None if nothing is left."""
    if name is None:
        return None
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", name).lower()).strip(" ") or None


def education_same_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``person_id`` for rows of the latest capture with like names and at most one other difference."""
    return same_people(E.latest_capture(E.snapshots(spark, data_dir)))


def same_people(people: DataFrame) -> DataFrame:
    """``id, person_id, entries`` for rows of the education table."""

    @F.pandas_udf("string")
    def plain(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in names:
            yield part.map(plain_name, na_action="ignore")

    ship_package(people.sparkSession)
    named = people.withColumn("__name", plain("full_name"))
    found = group_almost_equal(named, "id", "__name", [a for a in E.ATTRS if a != "full_name"])
    return found.withColumnRenamed("group_id", "person_id")
