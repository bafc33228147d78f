"""Stacking tables and taking ordered prefixes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames matching columns by name; absent columns become NULL; repeats stay.

    Columns follow the first frame's order.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two tables of the same shape by column position, keeping repeated rows."""
    return a.union(b)


def take_prefix(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``position``.

    Planned as a distributed top-n (each partition keeps its best ``n`` rows); the
    numbering runs over at most ``n`` rows.  For prefixes too large for one task use
    ``trendforest.operators.ordering.global_rank`` and a filter instead.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
