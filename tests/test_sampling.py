"""Keyed splits and draws: reproducible under any partitioning, with the right sizes."""

import math

from pyspark.sql import functions as F

from trendforest.operators import sampling


def table(spark, n=6000, copies=3):
    rows = [(f"k{i}", i % 4 == 0) for i in range(n)] + [("dup", True)] * copies
    return spark.createDataFrame(rows, "key_id string, flag boolean").withColumn("label", F.col("flag").cast("double"))


def test_split_is_complete_disjoint_and_stable(spark):
    df = table(spark)
    a = {(r.key_id, r.side) for r in sampling.split_sides(df, seed=5043).collect()}
    b = {(r.key_id, r.side) for r in sampling.split_sides(df.repartition(13), seed=5043).collect()}
    assert a == b
    sides = sampling.split_sides(df, seed=5043)
    assert sides.count() == df.count()
    share = sides.where(F.col("side") == "train").count() / df.count()
    assert abs(share - 0.8) <= 0.02


def test_sample_with_replacement_count_and_stability(spark):
    df = table(spark)
    n, f = df.count(), 0.5
    drawn = sampling.sample_with_replacement(df, f, 11)
    m = drawn.count()
    assert abs(m - f * n) <= 4 * math.sqrt(f * n) + 1
    again = sampling.sample_with_replacement(df.repartition(7), f, 11)
    assert sorted(r.key_id for r in drawn.collect()) == sorted(r.key_id for r in again.collect())
    keys = {r.key_id for r in df.collect()}
    assert {r.key_id for r in drawn.collect()} <= keys


def test_rebalance_keeps_every_positive(spark):
    df = table(spark)
    p = df.where("label = 1.0").count()
    n = df.where("label = 0.0").count()
    out = sampling.rebalance(df, 5043)
    assert out.where("label = 1.0").count() == p
    neg = out.where("label = 0.0").count()
    mean = n * p / (p + n)
    assert abs(neg - mean) <= 4 * math.sqrt(mean) + 1
