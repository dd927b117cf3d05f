"""One report for each corpus operator, over whole tables: ``(spark, data_dir) -> DataFrame``.

Each applies its operator with production settings and returns digests of the
operator's output by document, so that two runs or two clusters can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    bpe, decontamination, fingerprints, jaccard, language, personal_data, prefix_trie, secrets, sharding, substrings,
    toxicity, turn_repair, warc,
)
from tidewater.llm.steps import stored
from tidewater.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document among 16 shards whose row counts differ by one at most."""
    body = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32")
    )
    dealt = sharding.assign_shards(docs, "doc_id", shards=16, order=["text_crc32", "size"])
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home_shard",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document: counts by kind, and all spans."""
    ranks = secrets.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"), ranks, keep=["doc_id"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    formed = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(joined(formed), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    vocabulary = bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents"), vocabulary, keep=["doc_id"])
    decoded = bpe.decode_texts(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def _remainder(n: int):
    """The fold of a document: the CRC-32 of its id, as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    grammar = toxicity.train_grammar(docs, _table(spark, data_dir, "labels").where(_remainder(5) != 0))
    scored = toxicity.score_toxicity(docs, grammar, keep=["doc_id"])
    return scored.select(
        "doc_id",
        F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    samples = language.sample_languages(docs.where(_remainder(4) != 2))
    told = language.identify_languages(docs, samples, keep=["doc_id"])
    return told.select(
        "doc_id",
        F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, and report every record read back from them."""
    folder = work_dir(spark, "archives")
    listing = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(listing, folder, payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, with a digest of the rest."""
    cut = substrings.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults of every conversation, its cheapest repair and a digest of the repaired turns.

    ``conversations`` names them all; one without turns has nothing to repair.
    """
    spark = turns.sparkSession
    plan = stored(turn_repair.plan_repairs(turns), work_dir(spark, "turn-repairs") + "/plan")
    digests = turn_repair.digest_turns(turn_repair.repair_turns(turns, plan))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        conversations.select("conv_id").distinct().join(plan, "conv_id", "left").join(digests, "conv_id", "left")
        .select(
            "conv_id",
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
        )
    )


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix that conversations start with: who shares it, and what caching it saves."""
    return prefix_trie.prefix_trie(turns, conversations)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"), keep=["doc_id"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in personal_data.FORMED],
        F.sha2(joined(F.filter("personal", lambda s: s["kind"] != "context")), 256).alias("base_sha256"),
        joined(F.col("personal")).alias("spans"),
        count("context").alias("n_context"),
    )
