from pyspark.sql import functions as F

from tidewater.plans import topic_jobs as T


def test_poison_reasons_cover_each_kind(spark, sf01):
    reasons = {r.reason for r in T.poison_quarantine(spark, sf01).collect()}
    assert reasons <= {"short", "bad_magic", "unknown_schema", "bad_body", "bad_json"}
    assert "bad_json" in reasons and "unknown_schema" in reasons


def test_apply_changes_matches_brute_force(spark, sf01):
    # brute force: walk each key's records in offset order in plain Python
    dec = T.decoded_avro_topic(spark, sf01, T.AVRO_CHANGE_TOPICS[1]).where(F.col("event_error").isNull())
    by_key = {}
    for r in dec.select("key_struct.id", "partition", "offset", "event.op", "event.after.Full_Name").collect():
        by_key.setdefault(r.id, []).append((r.offset, r.partition, r.op, r.Full_Name))
    live = {}
    for k, recs in by_key.items():
        last = max(recs)
        if last[2] in ("r", "c", "u"):
            live[k] = last[3]
    got = {r.id: r.Full_Name for r in T.apply_changes(spark, sf01).collect()}
    assert got == live


def test_change_history_numbers_are_dense_per_key(spark, sf01):
    h = T.change_history(spark, sf01)
    bad = h.groupBy("id").agg(F.max("version").alias("m"), F.count(F.lit(1)).alias("n")).where("m != n")
    assert bad.count() == 0
    assert h.where("current").groupBy("id").count().where("count > 1").count() == 0


def test_user_signups_decode(spark, sf01):
    rows = T.user_signups_consume(spark, sf01).where("ok").limit(5).collect()
    assert rows and all(r.key_text == r.id and r.email.startswith("user") for r in rows)


def test_decimal_text_round_trips(spark, sf01):
    df = T.decimal_as_string(spark, sf01)
    assert df.where(F.col("sleep_hours").cast("string") != F.col("sleep_hours_text")).count() == 0
