"""Row filters and the trend label."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendforest.operators.common import nan_to_null
from trendforest.sources.schemas import DEFAULT_CAUSE, DEFAULT_SEX, FIRST_YEAR, LAST_YEAR


def filter_cause(df: DataFrame, causes: Iterable[str] = (DEFAULT_CAUSE,), column: str = "cause_name") -> DataFrame:
    """Keep rows whose cause equals one of ``causes`` exactly (case and spaces matter)."""
    return df.where(F.col(column).isin(list(causes)))


def filter_stratum(df: DataFrame, value: str = DEFAULT_SEX, column: str = "sex") -> DataFrame:
    """Keep rows of one stratum, by default both sexes combined; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def slice_periods(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR, column: str = "year_id") -> DataFrame:
    """Keep rows with ``first <= year <= last``; ``first == last`` selects one year."""
    return df.where(F.col(column).between(first, last))


def drop_repeated_headers(df: DataFrame, column: str = "year", header: str = "Year") -> DataFrame:
    """Remove header lines repeated inside a concatenated file; a NULL value is kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(header)))


def filter_label(df: DataFrame, value: float = 1.0, column: str = "label") -> DataFrame:
    """Keep rows of one indexed class."""
    return df.where(F.col(column) == F.lit(float(value)))


def trend_class(current="mx", following="n_mx") -> Column:
    """1 if the rate strictly rises next period; ties, falls, NULL and NaN give 0."""
    cur = nan_to_null(current)
    nxt = nan_to_null(following)
    return F.when(cur < nxt, F.lit(1)).otherwise(F.lit(0))


def label_trend(df: DataFrame, current: str = "mx", following: str = "n_mx", name: str = "class") -> DataFrame:
    """Add the trend class column."""
    return df.withColumn(name, trend_class(current, following))
