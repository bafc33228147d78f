"""Rank correlation of many features with one outcome, group by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.operators.common import bounded_broadcast
from trendforest.operators.ordering import running_totals


def _centred_ranks(values: DataFrame, groups: list[str], value: str, totals: DataFrame) -> DataFrame:
    """Counted distinct values (``n`` rows each) with their mean rank, less the mean of all ranks, as ``rank``."""
    summed = running_totals(values, groups, [F.col(value)], ["n"])
    place = F.col("n_cum") - (F.col("n") - 1) / 2
    return summed.join(bounded_broadcast(totals), groups[0]).withColumn("rank", place - (F.col("rows") + 1) / 2)


def rank_correlation(df: DataFrame, by: str, outcome: str, features: Sequence[str]) -> DataFrame:
    """Per group and feature: ``rows`` and the rank ``correlation`` with ``outcome``.

    Equal values share the mean of their ranks.  The correlation is NULL where the feature or
    the outcome has a single value.  No value may be missing.  Rows are counted by value before
    they are ordered, so a value that most rows share is no harder than any other.
    """
    rows = written(df.select(by, F.col(outcome).alias("_outcome"), *features), "correlated")
    totals = written(rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows")), "group-sizes")
    outcomes = _centred_ranks(rows.groupBy(by, "_outcome").agg(F.count(F.lit(1)).alias("n")), [by], "_outcome", totals)
    ranked = rows.join(outcomes.select(by, "_outcome", F.col("rank").alias("_y")), [by, "_outcome"])
    each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    long = ranked.select(by, "_y", F.explode(each).alias("e")).select(by, "_y", "e.*")
    values = long.groupBy(by, "feature", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("y"), F.sum(F.col("_y") ** 2).alias("yy"))
    sums = _centred_ranks(values, [by, "feature"], "value", totals).groupBy(by, "feature").agg(
        F.first("rows").alias("rows"), F.sum(F.col("rank") * F.col("y")).alias("xy"),
        F.sum(F.col("n") * F.col("rank") ** 2).alias("xx"), F.sum("yy").alias("yy"),
    )
    found = F.col("xy") / F.sqrt(F.nullif(F.col("xx") * F.col("yy"), F.lit(0.0)))
    return sums.select(by, "feature", "rows", F.when(found.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found))).alias("correlation"))
