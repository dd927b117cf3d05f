"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
one before kept.  Its result is written before the next stage reads it, so a
lost executor costs one stage at most.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, decontamination, jaccard, language, secrets
from tidewater.llm.steps import stored
from tidewater.session import work_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language, and name the language of those that lack it.

    If no document has a label, there is nothing to tell languages by: all texts
    with a letter stay, and their language stays null.
    """
    samples = language.sample_languages(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language.identify_languages(docs, samples)
    known = told.where(F.col("lang_pred") != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    copies = jaccard.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials and random strings by a mark; every document stays."""
    ranks = secrets.load_ranks(spark, _tokenizer("byte_bpe_50k.tiktoken"))
    clean = secrets.redact_secrets(secrets.scan_secrets(docs, ranks))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text; ``token_ids`` holds little-endian 32-bit integers."""
    vocabulary = bpe.load_vocabulary(spark, _tokenizer("byte_bpe_50k.json"))
    encoded = bpe.encode_texts(docs, vocabulary, keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_copies),
    ("credentials", redact_credentials),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded texts."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{k}")
    return docs
