"""Jobs over the raw mortality lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforest.config import table_path
from trendforest.functions.keys import location_key, period_key
from trendforest.operators import filters, panel, quality, regions, summaries
from trendforest.operators.common import enough_partitions
from trendforest.plans.prepare import materialize, prepare_outcome_panel
from trendforest.sources import tables
from trendforest.sources.schemas import MORTALITY_SCHEMA


def read_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state file's lines under the declared schema, each (file, line) once."""
    lines = tables.read_mortality(spark, data_dir)
    return regions.distinct_lines(lines, enough_partitions(lines))


def filter_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality lines of chronic obstructive pulmonary disease."""
    return filters.filter_cause(tables.read_mortality(spark, data_dir))


def filter_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality lines of both sexes combined."""
    return filters.filter_stratum(tables.read_mortality(spark, data_dir))


def slice_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality lines of 1980-2014."""
    return filters.slice_periods(tables.read_mortality(spark, data_dir))


def stack_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """1980 lines without their bounds stacked by name on the lines of all other years."""
    from trendforest.operators.sets import stack_by_name as stack

    mortality = tables.read_mortality(spark, data_dir)
    first = mortality.where(F.col("year_id") == 1980).drop("upper", "lower")
    rest = mortality.where(~(F.col("year_id") == 1980) | F.col("year_id").isNull())
    return stack([rest, first]).select(*MORTALITY_SCHEMA.names)


def attach_file_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with the state named by its file's first line."""
    return regions.attach_file_region(tables.read_mortality(spark, data_dir))


def drop_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """County lines only: statewide lines removed."""
    with_region = regions.attach_file_region(tables.read_mortality(spark, data_dir))
    return regions.drop_region_totals(with_region).select(
        "source_file", "line_no", "location_name", "region"
    )


def location_key_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised state-and-location key of each line."""
    with_region = regions.attach_file_region(tables.read_mortality(spark, data_dir))
    return with_region.select(
        "source_file", "line_no", location_key("region", "location_name").alias("location_key")
    )


def period_key_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county-year key of each line."""
    mortality = tables.read_mortality(spark, data_dir)
    lines = regions.distinct_lines(
        mortality.select("source_file", "line_no", "location_name", "year_id")
    )
    keyed = regions.with_region(lines, regions.file_regions(mortality))
    return keyed.select(
        "source_file",
        "line_no",
        period_key("year_id", location_key("region", "location_name")).alias("key_id"),
    )


def _default_lines(spark: SparkSession, data_dir: str):
    return panel.county_lines(tables.read_mortality(spark, data_dir))


def attach_next_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """County lines with their next-year rate."""
    return panel.attach_next_period(_default_lines(spark, data_dir))


def attach_previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """County lines with their previous-year rate."""
    return panel.attach_previous_period(_default_lines(spark, data_dir))


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-years of 1980-2013 aligned with their neighbours."""
    return panel.build_panel(_default_lines(spark, data_dir))


def prepare_outcome_panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome panel, written as a table (a rerun replaces it) and read back."""
    mortality = tables.read_mortality(spark, data_dir)
    path = table_path(spark, "outcome_panel", data_dir)
    return materialize(prepare_outcome_panel(mortality), path)


def label_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows labelled 1 when the rate rises the next year."""
    rows = prepare_outcome_panel(tables.read_mortality(spark, data_dir))
    return filters.label_trend(rows).select("key_id", "mx", "n_mx", "class")


def duplicate_location_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-years held by several lines of one cause and sex within a file."""
    return quality.duplicate_location_years(tables.read_mortality(spark, data_dir))


def panel_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-years that exist but yield no panel row, and why."""
    return quality.panel_gap_report(_default_lines(spark, data_dir))


def profile_outcome_files(spark: SparkSession, data_dir: str, new_files: Sequence[str] | None = None) -> DataFrame:
    """The spread of mortality rates over all state files, from one saved summary per file.

    With ``new_files`` only those files are read and summarised; all others keep the summaries
    of earlier runs.
    """
    mortality, path = tables.read_mortality(spark, data_dir), table_path(spark, "outcome_summaries", data_dir)
    if new_files is None:
        return summaries.profile_summaries(summaries.save_summaries(mortality, path, only_these=True))
    summaries.save_summaries(mortality.filter(F.col("source_file").isin(list(new_files))), path)
    return summaries.saved_profile(spark, path)
