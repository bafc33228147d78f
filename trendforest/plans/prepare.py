"""From raw mortality and air-quality tables to the labelled county-year table.

Each builder returns one lazy plan; Catalyst pushes the cause, sex and year filters into the
Parquet scan and prunes the columns nobody reads.  ``materialize`` writes a result to a
shared folder and reads it back, which also cuts the lineage of everything downstream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.operators.common import enough_partitions
from trendforest.operators.exposures import clean_exposures
from trendforest.operators.labelled import labelled_table, training_rows
from trendforest.operators.panel import county_lines, outcome_panel
from trendforest.sources.versions import write_table
from trendforest.sources.schemas import DEFAULT_CAUSE, DEFAULT_SEX, FIRST_YEAR, LAST_YEAR, OUTCOME_COLUMNS


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of the table at ``path`` and read it back.

    ``sources.versions.read_table`` finds it again.
    """
    return write_table(df, path)


def prepare_outcome_panel(
    mortality: DataFrame,
    cause: str = DEFAULT_CAUSE,
    sex: str = DEFAULT_SEX,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """County-year panel of one cause and sex with previous- and next-year rates."""
    lines = county_lines(mortality, causes=[cause], sex=sex, first=first, last=last)
    return outcome_panel(lines, first, last)


def prepare_cause_panels(
    mortality: DataFrame,
    causes: Iterable[str] | None = None,
    sex: str = DEFAULT_SEX,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    by: tuple[str, ...] = ("cause_name",),
) -> DataFrame:
    """Panels of several causes at once (every cause when ``causes`` is None), keyed by cause.

    ``by`` may add columns that are constant within a cause and file, such as ``region``.
    """
    partitions = enough_partitions(mortality) if causes is None else None
    lines = county_lines(mortality, causes=causes, sex=sex, first=first, last=last, partitions=partitions)
    return outcome_panel(lines, first, last, by=by)


def prepare_labelled_dataset(
    mortality: DataFrame,
    raw_exposures: DataFrame,
    cause: str = DEFAULT_CAUSE,
    sex: str = DEFAULT_SEX,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> tuple[DataFrame, DataFrame]:
    """Return ``(labelled, quarantined_exposures)`` as lazy plans."""
    exposures, quarantined = clean_exposures(raw_exposures)
    panel = prepare_outcome_panel(mortality, cause, sex, first, last)
    return labelled_table(exposures, panel), quarantined


def prepare_cause_labelled(
    mortality: DataFrame,
    raw_exposures: DataFrame,
    causes: Iterable[str] | None = None,
    sex: str = DEFAULT_SEX,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    by: tuple[str, ...] = ("cause_name",),
) -> DataFrame:
    """Labelled rows of several causes in one plan: one panel shuffle, one join."""
    exposures, _ = clean_exposures(raw_exposures)
    panel = prepare_cause_panels(mortality, causes, sex, first, last, by)
    return labelled_table(exposures, panel, tuple(c for c in by if c not in OUTCOME_COLUMNS))


def prepare_training_table(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(training, rejected)``: class and 15 features as doubles, with ``key_id``."""
    return training_rows(labelled, keep=("key_id",))


def distinct_causes(mortality: DataFrame) -> DataFrame:
    """One row per cause name found in the mortality lines."""
    return mortality.select("cause_name").where(F.col("cause_name").isNotNull()).distinct()
