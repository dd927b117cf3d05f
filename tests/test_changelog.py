from pyspark.sql import functions as F

from tidewater.operators import changelog as C


def _cap(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, score double")


def test_snapshot_plus_diff_reproduces_new_capture(spark):
    # made-up captures: an update that only changes white space, a null-to-value change,
    # a delete, an insert and an unchanged row
    a = _cap(spark, [(1, "Ann", 1.0), (2, "Bob", None), (3, "Cy", 3.0), (4, "Di", 4.0)])
    b = _cap(spark, [(1, "Ann ", 1.0), (2, "Bob", 2.0), (4, "Di", 4.0), (5, "Ed", None)])
    cols = ["id", "name", "score"]
    src = F.struct(F.lit("public").alias("schema"))
    snap = C.snapshot_events(a, "id", cols, src, F.lit(0)).withColumn("offset", F.lit(0))
    diff = C.change_events(a, b, "id", cols, src, F.lit(1)).withColumn("offset", F.lit(1))
    ops = {r.key_id: r.op for r in diff.collect()}
    assert ops == {1: "u", 2: "u", 3: "d", 5: "c"}
    log = snap.unionByName(diff).withColumn("partition", F.lit(0))
    applied = C.apply_changes(log).select("after.*")
    assert sorted(applied.collect()) == sorted(b.collect())


def test_tombstone_follows_each_delete(spark):
    ev = spark.createDataFrame([(1, "d"), (2, "u")], "key_id bigint, op string")
    out = C.with_tombstones(ev).orderBy("key_id", "seq").collect()
    assert [(r.key_id, r.seq, r.op, r.tombstone) for r in out] == [(1, 0, "d", False), (1, 1, None, True), (2, 0, "u", False)]
    off = C.with_tombstones(ev, on=False).collect()
    assert len(off) == 2


def test_replayed_older_update_cannot_revive_deleted_key(spark):
    log = spark.createDataFrame(
        [(7, "c", 0, 0), (7, "d", 0, 5), (7, "u", 0, 3)], "key_id bigint, op string, partition int, offset bigint"
    ).withColumn("after", F.struct(F.col("key_id").alias("id")))
    assert C.apply_changes(log).count() == 0
