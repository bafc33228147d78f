"""Profiles of mortality rates from one saved summary per state file.

A file's summary holds, for each cause, sex and year, exact counts and two sketches: one of the
distinct locations, one of the spread of the rates.  Sketches of different files can be merged in
any order, so the profile over all files never reads an old file again.  Summaries are kept in a
versioned table with one part per file; summarising a file again replaces its part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforest.operators.common import nan_to_null
from trendforest.operators.regions import distinct_lines
from trendforest.sources.versions import read_table, write_table

GROUP = ["cause_name", "sex", "year_id"]
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
#: Sizes of the sketches: ranks are off by about 0.2% and distinct counts by about 0.8%.
RATE_SKETCH, LOCATION_SKETCH = 1600, 14


def summarise_files(lines: DataFrame) -> DataFrame:
    """One row per ``source_file``, cause, sex and year: counts and sketches of its lines."""
    rate = nan_to_null("mx")
    needed = distinct_lines(lines.select("source_file", "line_no", *GROUP, "location_id", "mx"))
    return needed.groupBy("source_file", *GROUP).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(rate.isNull()).alias("missing"),
        F.hll_sketch_agg("location_id", LOCATION_SKETCH).alias("location_sketch"),
        F.kll_sketch_agg_double(rate, RATE_SKETCH).alias("rate_sketch"),
    )


def save_summaries(lines: DataFrame, path: str, only_these: bool = False) -> DataFrame:
    """Summarise the files of ``lines`` into the table at ``path`` and read all summaries back.

    Summaries of other files stay, unless ``only_these`` is set.
    """
    given = None if only_these else [r[0] for r in lines.select("source_file").distinct().collect()]  # names of files
    return write_table(summarise_files(lines), path, part="source_file", replaced=given)


def profile_summaries(summaries: DataFrame) -> DataFrame:
    """Per cause, sex and year over all summarised files: lines, missing rates, locations, quantiles."""
    merged = summaries.groupBy(*GROUP).agg(
        F.sum("lines").alias("lines"),
        F.sum("missing").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("location_sketch")).alias("locations"),
        F.kll_merge_agg_double("rate_sketch", RATE_SKETCH).alias("_rates"),
    )
    known = F.col("lines") > F.col("missing")
    quantiles = [F.when(known, F.kll_sketch_get_quantile_double("_rates", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select(*GROUP, "lines", "missing", "locations", *quantiles)


def saved_profile(spark: SparkSession, path: str) -> DataFrame:
    """The profile of all files summarised in the table at ``path`` so far."""
    return profile_summaries(read_table(spark, path))
