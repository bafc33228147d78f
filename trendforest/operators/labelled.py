"""Joining exposures to the outcome panel, and the training table drawn from the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.operators.filters import trend_class
from trendforest.sources.schemas import (
    CLASS_COLUMN,
    EXPOSURE_COLUMNS,
    FEATURE_NAMES,
    OUTCOME_COLUMNS,
    TRAINING_FEATURES,
)

PANEL_COLUMNS = OUTCOME_COLUMNS + ["n_mx", "p_mx"]


def join_exposure_outcome(exposures: DataFrame, panel: DataFrame, on: str = "key_id") -> DataFrame:
    """Inner equi-join on the county-year key; NULL never matches, repeated keys multiply.

    Both sides are large and keyed by county-year, so this is a shuffle join on a
    fine-grained key; adaptive execution turns it into a broadcast when one side is small.
    """
    return exposures.join(panel, on, "inner")


def labelled_table(exposures: DataFrame, panel: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """19 exposure columns, ``key_id``, the 18 other panel columns and ``class``."""
    joined = join_exposure_outcome(exposures, panel)
    return joined.select(
        *EXPOSURE_COLUMNS,
        "key_id",
        *PANEL_COLUMNS,
        trend_class("mx", "n_mx").alias("class"),
        *extra,
    )


def training_columns(labelled: DataFrame) -> DataFrame:
    """The class and the 15 features under their training names, values and types unchanged."""
    return labelled.select(
        F.col("class").alias(CLASS_COLUMN),
        *[F.col(raw).alias(name) for raw, name in FEATURE_NAMES],
    )


def training_rows(labelled: DataFrame, keep: tuple[str, ...] = ("key_id",)) -> tuple[DataFrame, DataFrame]:
    """Return ``(accepted, rejected)``: the class and 15 features as doubles, chosen by name.

    A row with any of the 16 values missing is rejected (with its key) rather than guessed.
    ``accepted`` keeps the ``keep`` columns after the 16 training columns.
    """
    cols = [F.col("class").cast("double").alias(CLASS_COLUMN)] + [
        F.col(raw).cast("double").alias(name) for raw, name in FEATURE_NAMES
    ]
    typed = labelled.select(*cols, *keep)
    complete = F.lit(True)
    for name in [CLASS_COLUMN, *TRAINING_FEATURES]:
        complete = complete & F.col(name).isNotNull() & ~F.isnan(F.col(name))
    typed = typed.withColumn("_complete", complete)
    accepted = typed.where(F.col("_complete")).drop("_complete")
    rejected = typed.where(~F.col("_complete")).select(*keep)
    return accepted, rejected
