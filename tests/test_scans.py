"""Distributed running sums against plain cumulative sums."""

from itertools import accumulate

from pyspark.sql import functions as F

from ledgerlake.operators.scans import global_running_sum, keyed_running_sums


def test_global_running_sum_with_ties_and_many_buckets(spark):
    # A third of the rows share one value, so the buckets must split a run of ties.
    rows = [(i, 0.0 if i % 3 == 0 else float(i % 17)) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id bigint, v double")
    got = global_running_sum(df, [("v", False), ("id", True)], {"cum": F.col("v"), "pos": F.lit(1)}, partitions=37)
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    want_cum = dict(zip([r[0] for r in ordered], accumulate(r[1] for r in ordered)))
    want_pos = {r[0]: i + 1 for i, r in enumerate(ordered)}
    for r in got.collect():
        assert r["cum"] == want_cum[r["id"]]
        assert r["pos"] == want_pos[r["id"]]


def test_keyed_running_sums_over_chunks(spark):
    # One hot key with many chunks next to small keys.
    rows = [(1 if i % 2 else 2 + i % 5, i, i // 10, i % 7) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, chunk bigint, v bigint")
    got = keyed_running_sums(df, ["k"], "chunk", [F.col("t")], {"run": F.col("v")}, key_totals=True)
    want = {}
    for k in {r[0] for r in rows}:
        ks = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        for r, c in zip(ks, accumulate(x[3] for x in ks)):
            want[(k, r[1])] = (c, sum(x[3] for x in ks))
    for r in got.collect():
        assert (r["run"], r["_total_run"]) == want[(r["k"], r["t"])]


def test_one_outlier_does_not_fill_a_partition(spark):
    df = spark.range(20_000).select(F.col("id"), F.when(F.col("id") == 7, 10**15).otherwise(F.col("id")).alias("t"))
    got = global_running_sum(df, [("t", True), ("id", True)], {"pos": F.lit(1)}, partitions=10)
    assert got.where("pos <> case when id = 7 then 20000 when id > 7 then id else id + 1 end").count() == 0
    ranged = df.repartitionByRange(10, "t", "id").groupBy(F.spark_partition_id()).count()
    assert ranged.agg(F.max("count")).first()[0] < 4000
