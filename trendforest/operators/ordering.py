"""Running totals over a global order, without gathering a group into one task.

A window ordered over a whole group (for instance every distinct score of a run) puts the
group in one task.  Here rows are instead range partitioned on (group, order), so a large
group spreads over many buckets.  Each bucket computes its local running sums, the small
table of bucket totals yields each bucket's offset, and the offsets are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.operators.common import bounded_broadcast


def running_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    buckets: int | None = None,
    suffix: str = "_cum",
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows of the same partition up to
    and including this row in ``order``.

    The order must be unique within a partition (aggregate ties first).  ``buckets``
    defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both branches below must see one bucket assignment, so the bucketed rows are written.
    ranged = written(
        df.repartitionByRange(n, *[F.col(c) for c in partition_cols], *order).withColumn("_bucket", F.spark_partition_id()),
        "buckets",
    )
    totals = ranged.groupBy(*partition_cols, "_bucket").agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *partition_cols,
        "_bucket",
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    upto = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select("*", *[F.sum(v).over(upto).alias(f"_loc_{v}") for v in values])
    joined = local.join(bounded_broadcast(offsets), [*partition_cols, "_bucket"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"{v}{suffix}") for v in values],
    )


def global_rank(df: DataFrame, order: Sequence[Column], partition_cols: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (unique) within each partition, distributed."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(ones, partition_cols, order, ["_one"])
    return ranked.withColumnRenamed("_one_cum", name).drop("_one")
