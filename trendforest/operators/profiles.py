"""Aggregates over labelled and training rows.

All are single-pass aggregations with partial (map-side) aggregation, so a class or year
holding most rows costs no more than any other.  Results are tiny and typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.operators.labelled import training_rows
from trendforest.sources.schemas import CLASS_COLUMN, FEATURE_COLUMNS


def class_counts(df: DataFrame, label: str = "class") -> DataFrame:
    """One row: negatives (class 0), positives (class 1) and all rows, in one pass."""
    return df.agg(
        F.count_if(F.col(label) == 0).cast("long").alias("negatives"),
        F.count_if(F.col(label) == 1).cast("long").alias("positives"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def positive_rate(df: DataFrame, label: str = "class") -> DataFrame:
    """One row: share of rows in class 1, NULL when there are no rows."""
    return df.agg(
        F.try_divide(
            F.count_if(F.col(label) == 1).cast("double"), F.count(F.lit(1)).cast("double")
        ).alias("rate")
    )


def class_profile(training: DataFrame) -> DataFrame:
    """Per class: mean good days, unhealthy days and maximum AQI of the training rows."""
    return training.groupBy(CLASS_COLUMN).agg(
        F.avg("gooddays").alias("avggood"),
        F.avg("unhealthydays").alias("avgunhealthy"),
        F.avg("maxAQI").alias("avgmaxaqi"),
    )


def class_profile_sql(spark, training: DataFrame, view: str = "air") -> DataFrame:
    """The same profile written as SQL over a temporary view, as an analyst would explore it."""
    training.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT {CLASS_COLUMN}, avg(gooddays) AS avggood, avg(unhealthydays) AS avgunhealthy, "
        f"avg(maxAQI) AS avgmaxaqi FROM {view} GROUP BY {CLASS_COLUMN}"
    )


def _long_form(df: DataFrame, columns: Sequence[str], value_name: str) -> list:
    return [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias(value_name)) for c in columns]


def class_means(df: DataFrame, by: str = "class", columns: Sequence[str] = tuple(FEATURE_COLUMNS)) -> DataFrame:
    """Long form: one row per class and column, the mean of its non-NULL values."""
    wide = df.groupBy(by).agg(*[F.avg(c).alias(c) for c in columns])
    pairs = F.explode(F.array(*_long_form(wide, columns, "mean"))).alias("_m")
    return wide.select(by, pairs).select(by, "_m.feature", "_m.mean")


def describe_columns(df: DataFrame, columns: Sequence[str] = tuple(FEATURE_COLUMNS)) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, as typed numbers."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(f"{c}__n").cast("long").alias("n"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__sd").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in columns
            ]
        )
    ).alias("_d")
    return wide.select(rows).select("_d.*")


def rise_share_by_year(labelled: DataFrame) -> DataFrame:
    """Per year: labelled rows, rows whose rate rose, and their share."""
    return labelled.groupBy("year_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("class") == 1).cast("long").alias("rising"),
        (F.count_if(F.col("class") == 1) / F.count(F.lit(1))).alias("share"),
    )


def class_balance(labelled: DataFrame, causes: DataFrame) -> DataFrame:
    """Per cause: labelled rows, positives and share; causes without rows appear with 0.

    ``causes`` holds one row per cause name (a small table, joined after aggregating).
    """
    per_cause = labelled.groupBy("cause_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("class") == 1).cast("long").alias("positives"),
    )
    out = causes.join(per_cause, "cause_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0).cast("long"))
    positives = F.coalesce(F.col("positives"), F.lit(0).cast("long"))
    return out.select(
        "cause_name",
        rows.alias("rows"),
        positives.alias("positives"),
        F.try_divide(positives.cast("double"), rows.cast("double")).alias("share"),
    )


def cause_rise_share_by_state(labelled: DataFrame) -> DataFrame:
    """Per cause, state and year: complete labelled rows, how many rise, and the share."""
    rows, _ = training_rows(labelled, keep=("cause_name", "region", "year_id"))
    found = rows.groupBy("cause_name", F.lower("region").alias("state"), "year_id").agg(
        F.count(F.lit(1)).alias("labelled_rows"), F.count_if(F.col(CLASS_COLUMN) == 1.0).alias("rising")
    )
    return found.withColumn("share", F.col("rising") / F.col("labelled_rows"))
