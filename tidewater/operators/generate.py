"""Repeatable synthetic rows, drawn from hashes of (seed, row, column).

``rand(seed)`` depends on partitioning; these draws do not: each value is
``conv(substr(md5('<seed>:<row>:<column>'), 1, 8), 16, 10)`` reduced to the
wanted range, so any partition count gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value lists of the education table generator.
FIRST_NAMES = ["Amara", "Bruno", "Chiara", "Dmitri", "Farah", "Hugo", "Ingrid", "Kenji", "Lucia", "Mateus", "Noor", "Saoirse"]
LAST_NAMES = ["Almeida", "Bergström", "Costa", "Dubois", "Eriksen", "Haddad", "Kowalski", "Moreau", "Okafor", "Tanaka", "Weber"]
EDUCATION_LEVELS = ["Primary", "Secondary", "Tertiary"]
MAJORS = ["Agronomy", "Architecture", "Chemistry", "Civil Law", "Geology", "Linguistics", "Mathematics", "Nursing", "Statistics"]
INSTITUTION_TYPES = ["Public", "Private"]


def draw(seed: int | str, row: Column, column: str) -> Column:
    """A uniform 32-bit draw for (seed, row, column), as a bigint in [0, 2^32)."""
    key = F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit(column))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def randint(seed, row: Column, column: str, lo: int, hi: int) -> Column:
    """Inclusive integer in [lo, hi]."""
    return (F.lit(lo) + F.pmod(draw(seed, row, column), F.lit(hi - lo + 1))).cast("bigint")


def choice(seed, row: Column, column: str, values: list[str]) -> Column:
    idx = F.pmod(draw(seed, row, column), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def uniform(seed, row: Column, column: str, lo: float, hi: float) -> Column:
    return F.lit(lo) + (draw(seed, row, column) / F.lit(float(1 << 32))) * F.lit(hi - lo)


def generate_education(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """n education rows: two-word name, age 18-60, level, major, start 1990-2020,
    end = start + 2..6, institution type and a grade 0.0-4.0 with one decimal."""
    r = F.col("id")
    start = randint(seed, r, "start", 1990, 2020)
    return spark.range(n).select(
        F.col("id").alias("row"),
        F.concat_ws(" ", choice(seed, r, "first", FIRST_NAMES), choice(seed, r, "last", LAST_NAMES)).alias("full_name"),
        randint(seed, r, "age", 18, 60).alias("age"),
        choice(seed, r, "level", EDUCATION_LEVELS).alias("education_level"),
        choice(seed, r, "major", MAJORS).alias("major"),
        start.alias("year_started_education"),
        (start + randint(seed, r, "duration", 2, 6)).alias("year_completed_education"),
        choice(seed, r, "institution", INSTITUTION_TYPES).alias("type_of_educational_institution"),
        F.round(uniform(seed, r, "grade", 0.0, 4.0), 1).alias("average_grade"),
    )


def seeded_uuid4(seed, row: Column) -> Column:
    """A version 4 UUID string from a hash of (seed, row)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit("uuid")))
    variant = F.substring(F.lower(F.hex((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)) + 8)), 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )


def generate_users(spark: SparkSession, n: int, seed: int = 0, start_ms: int = 1_796_083_200_000) -> DataFrame:
    """n user sign-ups: id (UUID v4), email user<i>@example.com, full_name 'User <i>',
    signup_ts = start plus i milliseconds."""
    r = F.col("id")
    return spark.range(n).select(
        F.col("id").alias("row"),
        seeded_uuid4(seed, r).alias("id"),
        F.concat(F.lit("user"), r.cast("string"), F.lit("@example.com")).alias("email"),
        F.concat(F.lit("User "), r.cast("string")).alias("full_name"),
        F.timestamp_millis(F.lit(start_ms) + r).alias("signup_ts"),
    )
