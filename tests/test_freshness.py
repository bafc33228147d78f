"""Results follow the files: a changed input is read anew within one session."""

import os
import shutil

from helpers import data_dir
from trendforest.jobs import evaluation, labelled, outcomes
from trendforest.sources import tables


def split_table(spark, tmp_path, name, condition):
    """The table with only the rows that meet ``condition``, and a file holding the others."""
    table = spark.read.parquet(tables.table_location(data_dir("sf0.001"), name))
    folder = tmp_path / f"{name}.parquet"
    table.filter(condition).coalesce(1).write.parquet(str(folder))
    table.filter(f"not ({condition})").coalesce(1).write.parquet(str(tmp_path / "late"))
    late = next((tmp_path / "late").glob("part-*.parquet"))
    return table, lambda: shutil.copy(late, folder / "late.parquet")


def test_new_state_file_reaches_the_panel(spark, tmp_path):
    first = spark.read.parquet(tables.table_location(data_dir("sf0.001"), "mortality_rates")).agg({"source_file": "min"}).first()[0]
    table, arrive = split_table(spark, tmp_path, "mortality_rates", f"source_file = '{first}'")
    held = set(spark.sparkContext._jsc.sc().getPersistentRDDs().keys().mkString(",").split(","))  # by earlier tests
    before = outcomes.prepare_outcome_panel_table(spark, str(tmp_path)).count()
    arrive()  # copied by the operating system, not by Spark
    after = outcomes.prepare_outcome_panel_table(spark, str(tmp_path)).count()
    assert after == outcomes.prepare_outcome_panel_table(spark, data_dir("sf0.001")).count() > before
    left = spark.sparkContext._jsc.sc().getPersistentRDDs().keys().mkString(",")
    assert set(left.split(",")) - {""} <= held  # the job itself leaves nothing in the cache


def test_new_predictions_reach_the_metrics(spark, tmp_path):
    _, arrive = split_table(spark, tmp_path, "holdout_predictions", "key_id < '1995'")
    before = sorted(map(tuple, evaluation.auroc(spark, str(tmp_path)).collect()))
    arrive()
    after = sorted(map(tuple, evaluation.auroc(spark, str(tmp_path)).collect()))
    assert after == sorted(map(tuple, evaluation.auroc(spark, data_dir("sf0.001")).collect())) != before


def test_stream_reads_a_folder_table(spark, tmp_path):
    table = tables.read_air_quality(spark, data_dir("sf0.001"))
    table.repartition(3).write.parquet(str(tmp_path / "air_quality_annual.parquet"))
    streamed = labelled.exposure_stream_ingest(spark, str(tmp_path))
    assert streamed.count() == labelled.clean_exposures_table(spark, str(tmp_path)).count() > 0
    assert labelled.exposure_stream_ingest(spark, str(tmp_path)).count() == streamed.count()
    assert os.listdir(tmp_path) == ["air_quality_annual.parquet"]


def test_written_tables_outlive_a_session(spark):
    from trendforest.config import table_path

    assert table_path(spark, "exposures", "x") == table_path(spark.newSession(), "exposures", "x")
    assert spark.sparkContext.getCheckpointDir() not in table_path(spark, "exposures", "x")
