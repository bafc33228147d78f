"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.config import written

# Largest derived side, in rows, that is shipped to every executor instead of shuffled.
BROADCAST_ROW_LIMIT = 1_000_000
# Rows that one task sorts or groups, about.
TASK_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a derived table for broadcast only after proving it has at most ``max_rows`` rows.

    The table is written to shared storage for this call and its rows are counted.  Beyond
    the limit it is returned unmarked, so the join falls back to a shuffle join, where
    adaptive execution splits skewed partitions.  Nothing is cached: a later call reads its
    inputs anew.
    """
    kept = written(df, "small-side")
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept


def nan_to_null(c) -> F.Column:
    """NaN becomes NULL, so that comparisons treat it as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def enough_partitions(table: DataFrame) -> int:
    """Partitions for a shuffle of all rows of a stored table, so that tasks stay as small when it grows.

    Counts the rows, which for Parquet files reads their footers only.
    """
    return max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-table.count() // TASK_ROWS))
