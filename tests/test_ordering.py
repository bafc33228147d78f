"""Distributed running totals equal a plain running sum, whatever the bucket count."""

import random

from pyspark.sql import functions as F

from trendforest.operators.ordering import global_rank, running_totals


def test_running_totals_match_python(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 2), i * 0.001 + rng.random() / 10000, rng.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, score double, v long")
    for buckets in (1, 7, 32):
        out = running_totals(df, ["g"], [F.col("score").desc()], ["v"], buckets=buckets).collect()
        got = {(r.g, r.score): r.v_cum for r in out}
        for g in range(3):
            total = 0
            for _, score, v in sorted((r for r in rows if r[0] == g), key=lambda r: -r[1]):
                total += v
                assert got[(g, score)] == total


def test_global_rank_is_a_permutation(spark):
    df = spark.range(5000).withColumn("u", F.xxhash64("id"))
    ranked = global_rank(df, [F.col("u").asc(), F.col("id").asc()], name="rank").collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    by_u = sorted(ranked, key=lambda r: (r.u, r.id))
    assert [r["rank"] for r in by_u] == list(range(1, 5001))
