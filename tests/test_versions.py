"""Versioned tables, and the exposure tables kept in them."""

import shutil

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, normalized
from trendforest.jobs import labelled
from trendforest.operators import exposures
from trendforest.sources import tables


def test_later_deliveries_update_the_written_table(spark, tmp_path):
    releases = spark.read.parquet(tables.table_location(data_dir("sf0.001"), "air_quality_releases"))
    whole, _ = exposures.current_exposures(releases)
    folder = tmp_path / "air_quality_releases.parquet"
    for part in (0, 1, 2, 1):  # only the rows that are new lie in the folder, some come twice
        releases.filter(F.col("entry_id") % 3 == part).write.parquet(str(folder))
        current = labelled.current_exposures(spark, str(tmp_path))
        shutil.rmtree(folder)
    assert normalized(current.collect()) == normalized(whole.collect())


def test_history_tells_the_table_of_any_time(spark):
    releases = spark.read.parquet(tables.table_location(data_dir("odd"), "air_quality_releases"))
    history = exposures.exposure_history(releases)[0].cache()
    times = [r[0] for r in releases.select("released_at").distinct().orderBy("released_at").collect()]
    for time in (times[0], times[len(times) // 2], times[-1]):
        known, _ = exposures.current_exposures(releases.filter(F.col("released_at") <= F.lit(time)))
        numbers = ["key_id", *exposures.NUMERIC_EXPOSURES]
        assert normalized(exposures.exposures_as_of(history, time).select(numbers).collect()) == normalized(known.select(numbers).collect())
