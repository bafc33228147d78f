"""Data-quality reports on the raw tables and on the join between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendforest.functions.keys import period_key
from trendforest.operators.common import enough_partitions
from trendforest.operators.panel import county_lines, panel_rows
from trendforest.sources.schemas import FIRST_YEAR, LAST_YEAR


def duplicate_location_years(mortality: DataFrame) -> DataFrame:
    """County-years held by two or more distinct lines of one cause and sex within a file.

    Such repeats (usually an ``All Ages`` line beside the age-standardised one) multiply
    panel rows.  The grouping keys start with the panel's partitioning keys, so the
    aggregate reuses that shuffle.
    """
    lines = county_lines(mortality, causes=None, sex=None, partitions=enough_partitions(mortality))
    return (
        lines.groupBy("source_file", "location_key", "cause_name", "sex", "year_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.array_sort(F.collect_set("age_name")).alias("age_names"),
        )
        .where(F.col("lines") >= 2)
    )


def panel_gap_report(lines: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """County-years in ``first..last-1`` that yield no panel row: ``no_next`` or ``no_previous``."""
    year = F.col("year_id")
    w = Window.partitionBy("source_file", "location_key").orderBy("year_id")
    counted = lines.where(year.between(first, last)).select(
        "source_file",
        "location_key",
        "year_id",
        F.count(F.lit(1)).over(w.rangeBetween(1, 1)).alias("_next"),
        F.count(F.lit(1)).over(w.rangeBetween(-1, -1)).alias("_prev"),
    )
    reason = F.when(F.col("_next") == 0, F.lit("no_next")).when(
        (year > F.lit(first)) & (F.col("_prev") == 0), F.lit("no_previous")
    )
    return (
        counted.where(year.between(first, last - 1))
        .select("source_file", "location_key", "year_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["source_file", "location_key", "year_id"])
    )


def unmatched_keys(outcome_keys: DataFrame, exposure_keys: DataFrame) -> DataFrame:
    """Keys found on one side only: ``outcome_only`` or ``exposure_only``.

    One aggregation over the union of both key sets (no join): each side marks its keys,
    and partial aggregation collapses repeated keys before the shuffle.
    """
    marked = outcome_keys.select("key_id", F.lit(1).alias("_o"), F.lit(0).alias("_e")).unionByName(
        exposure_keys.select("key_id", F.lit(0).alias("_o"), F.lit(1).alias("_e"))
    )
    sides = (
        marked.where(F.col("key_id").isNotNull())
        .groupBy("key_id")
        .agg(F.max("_o").alias("_o"), F.max("_e").alias("_e"))
    )
    side = F.when(F.col("_e") == 0, F.lit("outcome_only")).when(F.col("_o") == 0, F.lit("exposure_only"))
    return sides.select("key_id", side.alias("side")).where(F.col("side").isNotNull())


def exposure_panel_coverage(mortality: DataFrame, exposures: DataFrame) -> DataFrame:
    """Per state and year: outcome county-years, how many find an exposure row, and the share.

    Repeated panel and exposure rows count once.  States are compared without regard to case.
    """
    rows = panel_rows(county_lines(mortality, first=FIRST_YEAR, last=LAST_YEAR))
    keys = rows.select(F.lower("region").alias("state"), "year_id", period_key("year_id", "location_key").alias("key_id")).distinct()
    known = exposures.select("key_id").filter(F.col("key_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    found = keys.join(known, "key_id", "left").groupBy("state", "year_id").agg(
        F.count(F.lit(1)).alias("county_years"), F.count("_known").alias("covered")
    )
    return found.withColumn("share", F.col("covered") / F.col("county_years"))
