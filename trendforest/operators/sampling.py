"""Reproducible splits and draws keyed on row content.

Draws hash a salt, the seed and the row's content (plus, for identical rows, an occurrence
number), so results do not depend on partitioning, row order or executor loss.  Identical
rows are counted once with a partial aggregation and expanded again, which gives each copy
its own occurrence number without a window and without gathering a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendforest.functions import draws
from trendforest.operators.common import bounded_broadcast
from trendforest.sources.schemas import SEED

DRAW_ID = "_draw"
COPY = "_copy"


def split_sides(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = SEED, identity: Sequence[str] | None = None
) -> DataFrame:
    """Add ``side`` = 'train' or 'test' drawn from the row's content.

    Every row lands on exactly one side; identical rows land together, so an exact copy of
    a test row is never trained on.  The split is unstratified: a county may appear on both
    sides in different years.
    """
    cols = list(identity or df.columns)
    u = draws.uniform("split", seed, *cols)
    cut = float(weights[0]) / float(sum(weights))
    return df.withColumn("side", F.when(u < F.lit(cut), F.lit("train")).otherwise(F.lit("test")))


def split_train_test(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = SEED, identity: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sides of :func:`split_sides`."""
    sided = split_sides(df, weights, seed, identity)
    train = sided.where(F.col("side") == "train").drop("side")
    test = sided.where(F.col("side") == "test").drop("side")
    return train, test


def with_occurrences(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """Each row with ``_occ`` (1, 2, ...) numbering identical rows, and a ``_draw`` id.

    Identical rows are counted with one aggregation (partial aggregation first) and
    expanded again, so the multiset of rows is unchanged.
    """
    cols = list(identity or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    expanded = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_m").cast("int"))).alias("_occ"))
    return expanded.withColumn(DRAW_ID, F.xxhash64(F.lit("draw"), *[F.col(c) for c in cols], F.col("_occ")))


def _repeat(df: DataFrame, times: Column) -> DataFrame:
    """Each row ``times`` times, numbered by ``_copy``; zero drops the row."""
    return df.withColumn("_k", times).where(F.col("_k") > 0).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias(COPY)
    ).drop("_k")


def sample_with_replacement(
    df: DataFrame, fraction: float | Column = 0.5, seed: int = SEED, identity: Sequence[str] | None = None
) -> DataFrame:
    """Each input row appears k times, k drawn independently from Poisson(``fraction``).

    ``fraction`` may be a column, giving each row its own rate.  Output rows carry
    ``_draw`` (shared by the copies of one drawn row) and ``_copy``.
    """
    cols = list(identity or df.columns)
    occ = with_occurrences(df, cols)
    u = draws.uniform("replace", seed, *cols, "_occ")
    return _repeat(occ, draws.poisson(fraction, u)).drop("_occ")


def rebalance(
    train: DataFrame,
    seed: int = SEED,
    label: str = "label",
    by: Sequence[str] = (),
    ratio: str = "total",
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Keep every label-1 row once; draw label-0 rows with replacement at the rare share.

    The rate is P/(P+N) with ``ratio='total'`` (the study's formula) or P/N with
    ``ratio='equal'``, where P and N count label 1 and label 0 rows of each ``by`` group.
    The counts come from one small aggregate joined back by group.
    """
    cols = list(identity or train.columns)
    if not by:
        grouped = train.withColumn("_all", F.lit(0))
        return rebalance(grouped, seed, label, ("_all",), ratio, cols).drop("_all")
    lab = F.col(label)
    counts = train.groupBy(*by).agg(
        F.count_if(lab == 1.0).cast("double").alias("_P"), F.count_if(lab == 0.0).cast("double").alias("_N")
    )
    if ratio == "total":
        rate = F.try_divide(F.col("_P"), F.col("_P") + F.col("_N"))
    elif ratio == "equal":
        rate = F.try_divide(F.col("_P"), F.col("_N"))
    else:
        raise ValueError(f"unknown ratio {ratio!r}")
    rates = counts.select(*by, F.coalesce(rate, F.lit(0.0)).alias("_rate"))
    with_rate = train.join(bounded_broadcast(rates), list(by))
    occ = with_occurrences(with_rate, [*cols, "_rate"])
    u = draws.uniform("rebalance", seed, *cols, "_occ")
    k = F.when(lab == 1.0, F.lit(1)).when(lab == 0.0, draws.poisson(F.col("_rate"), u)).otherwise(F.lit(0))
    return _repeat(occ, k).drop("_occ", "_rate")

