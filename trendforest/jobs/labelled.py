"""Jobs over the air-quality rows and the labelled county-year table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforest.config import table_path, written
from trendforest.functions.keys import exposure_key
from trendforest.operators import exposures as expo
from trendforest.operators import correlation, filters, labelled, matching, profiles, quality
from trendforest.plans import prepare
from trendforest.sources import files, tables, versions
from trendforest.sources.schemas import CLASS_COLUMN, TRAINING_FEATURES


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_rows, _ = prepare.prepare_labelled_dataset(
        tables.read_mortality(spark, data_dir), tables.read_air_quality(spark, data_dir)
    )
    return labelled_rows


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    training, _ = prepare.prepare_training_table(_labelled(spark, data_dir))
    return training


# --- air-quality rows ---------------------------------------------------------------


def read_exposure_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The concatenated air-quality rows as text, exactly as delivered."""
    return tables.read_air_quality(spark, data_dir)


def drop_repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality rows without the header lines repeated inside the file."""
    return filters.drop_repeated_headers(tables.read_air_quality(spark, data_dir))


def exposure_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county-year key of every air-quality row."""
    return expo.exposure_key_rows(tables.read_air_quality(spark, data_dir))


def clean_exposures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned air-quality rows, written with their quarantine (a rerun replaces both)."""
    clean, quarantined = expo.clean_exposures(tables.read_air_quality(spark, data_dir))
    prepare.materialize(quarantined, table_path(spark, "exposure_quarantine", data_dir))
    return prepare.materialize(clean, table_path(spark, "clean_exposures", data_dir))


def exposure_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality rows that cannot become training rows, with the reason."""
    return expo.exposure_quarantine(tables.read_air_quality(spark, data_dir))


def conflicting_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-years whose air-quality rows disagree."""
    clean, _ = expo.clean_exposures(tables.read_air_quality(spark, data_dir))
    return expo.conflicting_exposures(clean)


# --- the labelled table --------------------------------------------------------------


def prepare_labelled_dataset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled county-year table, written (a rerun replaces it) and read back."""
    labelled_rows, quarantined = prepare.prepare_labelled_dataset(
        tables.read_mortality(spark, data_dir), tables.read_air_quality(spark, data_dir)
    )
    prepare.materialize(quarantined, table_path(spark, "exposure_quarantine", data_dir))
    return prepare.materialize(labelled_rows, table_path(spark, "labelled", data_dir))


def labelled_dataset_from_csv(spark: SparkSession, state_dir: str, exposure_dir: str, multi_line: bool = True) -> DataFrame:
    """The labelled table from delivered CSV files, written (a rerun replaces it) and read back.

    ``state_dir`` holds one mortality file per state, ``exposure_dir`` the yearly air-quality
    files, both under their original headers.
    """
    labelled_rows, quarantined = prepare.prepare_labelled_dataset(
        files.read_state_csv(spark, state_dir, multi_line=multi_line),
        files.read_exposure_csv(spark, exposure_dir, multi_line=multi_line),
    )
    prepare.materialize(quarantined, table_path(spark, "exposure_quarantine", exposure_dir))
    return prepare.materialize(labelled_rows, table_path(spark, "labelled", state_dir, exposure_dir))


def join_exposure_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure rows matched with panel rows of the same county-year."""
    clean, _ = expo.clean_exposures(tables.read_air_quality(spark, data_dir))
    panel = prepare.prepare_outcome_panel(tables.read_mortality(spark, data_dir))
    joined = labelled.join_exposure_outcome(clean, panel)
    return joined.select("key_id", "state", "county", "location_name", "year_id", "mx", "n_mx", "p_mx")


def unmatched_outcome_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-year keys present on only one side of the exposure-outcome join."""
    clean, _ = expo.clean_exposures(tables.read_air_quality(spark, data_dir))
    panel = prepare.prepare_outcome_panel(tables.read_mortality(spark, data_dir))
    return quality.unmatched_keys(panel.select("key_id"), clean.select("key_id"))


def recover_unmatched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties that the study loses because the two sides name them differently.

    Writes the matched names and the labelled rows that the matches add.
    """
    clean, _ = expo.clean_exposures(tables.read_air_quality(spark, data_dir))
    panel = written(prepare.prepare_outcome_panel(tables.read_mortality(spark, data_dir)), "panel")
    matched = prepare.materialize(matching.recover_unmatched_counties(panel, clean), table_path(spark, "matched_counties", data_dir))
    added = labelled.labelled_table(matching.renamed_exposures(clean, matched), panel)
    prepare.materialize(added, table_path(spark, "recovered_rows", data_dir))
    return matched


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each class and in total in the labelled table."""
    return profiles.class_counts(_labelled(spark, data_dir))


def positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled rows in class 1."""
    return profiles.positive_rate(_labelled(spark, data_dir))


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each exposure feature per class."""
    return profiles.class_means(_labelled(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of each exposure feature."""
    return profiles.describe_columns(_labelled(spark, data_dir))


def rise_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, labelled county-years whose rate rose, and their share."""
    return profiles.rise_share_by_year(_labelled(spark, data_dir))


def class_balance_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cause, its labelled rows and share of rising county-years."""
    mortality = tables.read_mortality(spark, data_dir)
    by_cause = prepare.prepare_cause_labelled(mortality, tables.read_air_quality(spark, data_dir))
    return profiles.class_balance(by_cause, prepare.distinct_causes(mortality))


def training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class and 15 features under their training names, types unchanged."""
    return labelled.training_columns(_labelled(spark, data_dir))


def read_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows as doubles; rows with a missing value are written aside as rejected."""
    training, rejected = prepare.prepare_training_table(_labelled(spark, data_dir))
    prepare.materialize(rejected, table_path(spark, "rejected_training_rows", data_dir))
    return training.drop("key_id")


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, mean good days, unhealthy days and maximum AQI of the training rows."""
    return profiles.class_profile(_training(spark, data_dir))


def class_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class profile, asked in SQL over a view and saved as text lines."""
    profile = profiles.class_profile_sql(spark, _training(spark, data_dir).drop("key_id"))
    out = table_path(spark, "class_profile_text", data_dir) + "/" + uuid.uuid4().hex
    files.write_text(profile, out, order_by=[CLASS_COLUMN], single_file=True)
    return profile


def write_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class profile saved as ordered text lines, read back with positions."""
    profile = profiles.class_profile(_training(spark, data_dir))
    out = table_path(spark, "result_text", data_dir) + "/" + uuid.uuid4().hex
    files.write_text(profile, out, order_by=[CLASS_COLUMN], single_file=True)
    return files.read_lines(spark, out)


def write_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table saved as headed CSV and read back."""
    return files.csv_round_trip(
        _labelled(spark, data_dir), table_path(spark, "labelled_csv", data_dir)
    )


def exposure_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The air-quality table ingested as a stream into the cleaned exposure table.

    The table may be one file or a folder of part files that keeps growing.
    """
    from trendforest.streaming.exposure_ingest import IngestPaths, ingest_available

    paths = IngestPaths.under(table_path(spark, "exposure_stream", data_dir))
    # As a pattern the path matches a single file as well as a folder.
    return ingest_available(spark, tables.table_location(data_dir, "air_quality_annua[l]"), paths)


def exposure_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year, the share of outcome county-years that find an exposure row."""
    clean, _ = expo.clean_exposures(tables.read_air_quality(spark, data_dir))
    return quality.exposure_panel_coverage(tables.read_mortality(spark, data_dir), clean)


def cause_rise_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cause, state and year, the labelled county-years and the share with rising mortality."""
    rows = prepare.prepare_cause_labelled(
        tables.read_mortality(spark, data_dir), tables.read_air_quality(spark, data_dir), by=("cause_name", "region")
    )
    return profiles.cause_rise_share_by_state(rows)


def exposure_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cause, whether mortality rises or falls with each air-quality feature."""
    by_cause = prepare.prepare_cause_labelled(tables.read_mortality(spark, data_dir), tables.read_air_quality(spark, data_dir))
    rows, _ = labelled.training_rows(by_cause, keep=("cause_name", "mx", "n_mx"))
    changes = rows.withColumn("change", F.col("n_mx") - F.col("mx")).where("change is not null")
    return correlation.rank_correlation(changes, "cause_name", "change", TRAINING_FEATURES)


def current_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure table at the latest release of each county-year, written.

    The table written before is brought up to date, so it is enough if the folder holds the
    releases that have arrived since.
    """
    path = table_path(spark, "current_exposures", data_dir)
    before = versions.find_version(spark, path)
    current, quarantined = expo.current_exposures(_releases(spark, data_dir), before and versions.read_version(spark, before))
    prepare.materialize(quarantined, table_path(spark, "release_quarantine", data_dir))
    return prepare.materialize(current, path)


def current_labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table, brought up to date with all mortality lines and releases that have arrived."""
    from trendforest.streaming import labelled_ingest

    root = table_path(spark, "current_labelled", data_dir)
    # As patterns the paths match single files as well as folders.
    places = tables.table_location(data_dir, "mortality_rate[s]"), tables.table_location(data_dir, "air_quality_release[s]")
    labelled_ingest.start_ingest(spark, *places, root).awaitTermination()
    return labelled_ingest.read_labelled(spark, root)


def exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every released version of each county-year's air quality, written."""
    history, quarantined = expo.exposure_history(_releases(spark, data_dir))
    prepare.materialize(quarantined, table_path(spark, "release_quarantine", data_dir))
    return prepare.materialize(history, table_path(spark, "exposure_history", data_dir))


def _releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(tables.table_location(data_dir, "air_quality_releases"))
