"""Shards for file pruning: documents ordered along a Hilbert curve and cut into even runs.

Several metadata columns are quantised, each document gets its index on the Hilbert curve
through their grid, and the curve order is cut into shards of equal row counts.  Neighbours
on the curve are close in every dimension, so each shard covers a small box of metadata and
a filter on any dimension skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforest.config import written

BITS = 10


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with ``bits`` bits in each dimension.

    ``axes`` holds one row per dimension.  Works on all points at once: the coordinates are
    rotated and reflected from the top bit down, turned into a Gray code, and their bits
    interleaved.
    """
    x = axes.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(flip, x[0] ^ below, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | (x[i] >> level & 1)
    return index


def _number(column: str, kind: T.DataType, shared_prefix: int) -> Column:
    """A number in the order of the column; of a string, the six bytes after the shared prefix."""
    if isinstance(kind, T.StringType):
        tail = F.substring(F.encode(F.col(column), "UTF-8"), shared_prefix + 1, 6)
        return F.conv(F.rpad(F.hex(tail), 12, "0"), 16, 10).cast("double")
    return F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0)))


def quantised(docs: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> list[Column]:
    """An integer column in ``[0, 2**bits)`` for each dimension, in the dimension's order.

    Numbers are scaled by their logarithm and strings by their bytes after the prefix that
    all values share, between the smallest and the largest value of the table.  Null comes
    first.
    """
    kinds = {c: docs.schema[c].dataType for c in dimensions}
    ends = docs.agg(*[f(c).alias(f"{c}_{n}") for c in dimensions for n, f in (("lo", F.min), ("hi", F.max))]).first()
    prefix = {}
    for c in dimensions:
        lo, hi = (str(ends[f"{c}_{n}"] or "").encode() for n in ("lo", "hi"))
        prefix[c] = next((i for i, (a, b) in enumerate(zip(lo, hi, strict=False)) if a != b), min(len(lo), len(hi)))
    number = {c: _number(c, kinds[c], prefix[c]) for c in dimensions}
    bounds = docs.agg(*[f(number[c]).alias(f"{c}_{n}") for c in dimensions for n, f in (("lo", F.min), ("hi", F.max))]).first()
    out = []
    for c in dimensions:
        lo, hi = bounds[f"{c}_lo"] or 0.0, bounds[f"{c}_hi"] or 0.0
        step = ((1 << bits) - 2) / (hi - lo) if hi > lo else 0.0
        out.append(F.coalesce(F.floor((number[c] - F.lit(lo)) * F.lit(step)).cast("int") + 1, F.lit(0)))
    return out


def _curve(axes: Sequence[Column], bits: int) -> Column:
    @F.pandas_udf("long")
    def index(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([c.to_numpy() for c in columns]), bits))

    return index(*axes)


def shard_by_curve(
    docs: DataFrame, shards: int, dimensions: Sequence[str] = ("lang", "source", "size"), ties: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 within it).

    Shard sizes differ by one row at most.  Rows at the same point of the curve are ordered
    by ``ties``; rows equal in those too follow in any order, each with its own slot.  Nulls
    come first, and an empty table gives an empty result.

    Rows are range partitioned on the curve index and the ties, so a cell that holds a large
    share of them still spreads over many tasks; only the row count of each partition is
    combined across tasks.
    """
    bits = min(BITS, 62 // len(dimensions))
    spread = F.monotonically_increasing_id()
    keyed = docs.withColumn("_curve", _curve(quantised(docs, dimensions, bits), bits)).withColumn("_row", spread)
    order = ["_curve", *ties, "_row"]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = written(
        keyed.repartitionByRange(tasks, *order).withColumn("_task", F.spark_partition_id()), "curve-order"
    )
    counts = dealt.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))  # one row per task
    offsets = counts.select(
        "_task",
        (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_all"),
    )
    within = F.row_number().over(Window.partitionBy("_task").orderBy(*order)) - 1
    ranked = dealt.withColumn("_within", within).join(F.broadcast(offsets), "_task")
    rank = F.col("_before") + F.col("_within")
    # Shard k holds the ranks from ceil(k * total / shards) up to the next such bound.
    shard = F.expr(f"((_before + _within) * {shards}) div _all")
    first = F.expr(f"(((_before + _within) * {shards}) div _all * _all + {shards - 1}) div {shards}")
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    return ranked.select(*own, shard.cast("int").alias("shard"), (rank - first).cast("long").alias("slot"))
