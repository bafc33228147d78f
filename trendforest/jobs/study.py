"""Jobs of the forest study: features, sampling, fits, inspection and whole studies."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforest.config import table_path, work_dir, written
from trendforest.operators import features, forest, sampling
from trendforest.operators.exposures import clean_exposures
from trendforest.plans import forecast, prepare, study
from trendforest.sources import files, tables
from trendforest.sources.schemas import CLASS_COLUMN, SEED


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_rows, _ = prepare.prepare_labelled_dataset(
        tables.read_mortality(spark, data_dir), tables.read_air_quality(spark, data_dir)
    )
    return labelled_rows


def _inputs(spark: SparkSession, data_dir: str) -> study.StudyInputs:
    return study.study_inputs(_labelled(spark, data_dir))


def _model_path(spark: SparkSession, data_dir: str) -> str:
    """A new folder for this run's saved forest."""
    return f"{table_path(spark, 'forest_model', data_dir)}/{uuid.uuid4().hex}"


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    """All training rows: class, features and key."""
    return prepare.prepare_training_table(_labelled(spark, data_dir))[0]


def _rebalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebalanced rows of all training rows, with their label."""
    training = written(_training(spark, data_dir), "training")
    return sampling.rebalance(features.index_label(training, features.label_mapping(training)), SEED)


def _fitting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.fit_layout(features.assemble_features(_rebalanced(spark, data_dir)))


def _cross_validated(spark: SparkSession, data_dir: str):
    """The forest that cross-validation picks and refits, and the table of grid points."""
    rows = _fitting_rows(spark, data_dir)
    model, candidates, _ = forest.cross_validate(rows)
    rows.unpersist()
    return model, candidates


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 features of each training row packed into one vector (as an array)."""
    training = _training(spark, data_dir)
    return features.features_as_array(features.assemble_features(training)).select(CLASS_COLUMN, "features")


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-to-label mapping by falling frequency, fitted on all training rows."""
    return features.label_mapping(_training(spark, data_dir)).select(CLASS_COLUMN, "label", "rows")


def index_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with at most two distinct values, and their category codes."""
    training = _training(spark, data_dir)
    return features.categorical_features(features.assemble_features(training), max_categories=2)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of each training feature per class."""
    return features.feature_quantiles(_training(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's side of the seeded 80/20 split."""
    sides = _inputs(spark, data_dir).sides
    return sides.select("key_id", F.col(CLASS_COLUMN).cast("int").alias("class"), "side")


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows drawn with replacement, each a Poisson(0.5) number of times."""
    training = _training(spark, data_dir)
    drawn = sampling.sample_with_replacement(training, 0.5, SEED)
    return drawn.select("key_id", F.col(CLASS_COLUMN).cast("int").alias("class"))


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-1 rows once and label-0 rows drawn at the rare share, from all training rows."""
    return _rebalanced(spark, data_dir).select("key_id", F.col(CLASS_COLUMN).cast("int").alias("class"), "label")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count and depth of each tree of the direct 100-tree, depth-10 forest."""
    rows = _fitting_rows(spark, data_dir)
    model, _ = forest.train_forest(rows, forest.DIRECT_PRESET, SEED)
    rows.unpersist()
    return forest.tree_summary(model)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of AUROC over 10 folds for the study's grid point."""
    return _cross_validated(spark, data_dir)[1]


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of 10-fold AUROC for every candidate of the grid table."""
    grid = tables.read_forest_grid(spark, data_dir)
    points = forest.grid_points(grid)
    settings = [dict(s) for s in dict.fromkeys(tuple(p.items()) for _, p in points)]  # each fitted once
    rows = _fitting_rows(spark, data_dir)
    laid = forest.fit_layout(rows, forest.few_partitions(spark, rows.count()))
    _, results, _ = forest.cross_validate(laid, settings, 10, SEED, parallelism=12)
    laid.unpersist()
    ids = spark.createDataFrame([(settings.index(p) + 1, cid) for cid, p in points], "candidate int, candidate_id bigint")
    scored = results.join(ids, "candidate")
    return grid.join(scored, "candidate_id").select(
        "candidate_id", "max_bins", "max_depth", "num_trees", "min_instances_per_node",
        "feature_subset_strategy", "impurity",
        F.col("avg_auroc").alias("mean_auroc"), "std_auroc",
    )


def best_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of the forest chosen by cross-validation."""
    return forest.model_params(_cross_validated(spark, data_dir)[0])


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in the cross-validated forest."""
    return forest.feature_importances(_cross_validated(spark, data_dir)[0])


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the cross-validated forest ranked by importance."""
    return forest.rank_features(forest.feature_importances(_cross_validated(spark, data_dir)[0]))


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by a forest that is cross-validated and fitted on the training side alone."""
    inputs = _inputs(spark, data_dir)
    rows = study.fitting_rows(inputs)
    model, _, _ = forest.cross_validate(rows)
    rows.unpersist()
    scored = forest.score_rows(model, study.test_rows(inputs))
    return scored.select("key_id", "label", "score", "prediction")


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated forest as one row per node."""
    model = _cross_validated(spark, data_dir)[0]
    nodes = forest.forest_nodes(model, _model_path(spark, data_dir))
    return nodes.drop("_continuous")


def forest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous splits of the cross-validated forest in tree walk order."""
    model = _cross_validated(spark, data_dir)[0]
    return forest.forest_splits(forest.forest_nodes(model, _model_path(spark, data_dir)))


def learning_curve(spark: SparkSession, data_dir: str, sizes: Sequence[int] | None = None) -> DataFrame:
    """Training and held-out AUROC of direct forests fitted on growing prefixes.

    The prefixes are drawn from the training side alone.  ``sizes`` defaults to 10, 110, 210 and so on, below the number of rows.
    """
    inputs = _inputs(spark, data_dir)
    return study.learning_curve(study.fitting_rows(inputs), study.test_rows(inputs), sizes, forest.DIRECT_PRESET)


def cross_validated_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study: 10-fold validation, refit, hold-out report; ranking, ROC and report written."""
    result = study.cross_validated_study(_labelled(spark, data_dir), out_dir=f"{work_dir(spark)}/studies")
    return result.report


def study_from_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cross-validated study of a labelled table saved as headed CSV; its report rows."""
    return study.cross_validated_study(files.read_training_csv(spark, path), out_dir=f"{work_dir(spark)}/studies").report


def direct_forest_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The direct-fit variant with a learning curve; its report rows."""
    result = study.direct_forest_study(_labelled(spark, data_dir), out_dir=f"{work_dir(spark)}/studies")
    return result.report


def compare_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cause's most important air-quality feature and its lead over the runner-up."""
    labelled = prepare.prepare_cause_labelled(
        tables.read_mortality(spark, data_dir), tables.read_air_quality(spark, data_dir)
    )
    return study.compare_causes(labelled)


def forecast_open_county_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether mortality will rise in county-years with air quality but no known outcome yet.

    Writes the forecasts and the exposure rows set aside for a missing feature; a rerun
    replaces both.
    """
    fitted, complete, _ = _forecast_inputs(spark, data_dir)
    return prepare.materialize(forecast.forecast(fitted, complete), table_path(spark, "forecasts", data_dir))


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each forecast, how much each air-quality feature raised or lowered it; written."""
    fitted, complete, path = _forecast_inputs(spark, data_dir)
    return prepare.materialize(forecast.explained(fitted, complete, path), table_path(spark, "explanations", data_dir))


def _forecast_inputs(spark: SparkSession, data_dir: str) -> tuple[forecast.RiseForest | None, DataFrame, str]:
    """The forest fitted on all labelled rows and saved, the rows to forecast, and the forest's folder."""
    mortality, air_quality = tables.read_mortality(spark, data_dir), tables.read_air_quality(spark, data_dir)
    panel, (clean, _) = prepare.prepare_outcome_panel(mortality), clean_exposures(air_quality)
    forest_path = _model_path(spark, data_dir)
    fitted = forecast.fit_rise_forest(written(_training(spark, data_dir), "training"))
    if fitted is not None:
        fitted = forecast.saved(fitted, forest_path)
    complete, incomplete = forecast.open_exposures(clean, panel)
    prepare.materialize(incomplete, table_path(spark, "forecast_set_aside", data_dir))
    return fitted, complete, forest_path


def permutation_importance_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cause, what shuffling one air-quality feature costs on held-out rows."""
    labelled = prepare.prepare_cause_labelled(tables.read_mortality(spark, data_dir), tables.read_air_quality(spark, data_dir))
    return study.permutation_importance_by_cause(labelled)


def lagged_exposure_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well readings from zero to five years before the outcome predict it."""
    clean, _ = clean_exposures(tables.read_air_quality(spark, data_dir))
    return study.lagged_exposure_study(clean, prepare.prepare_outcome_panel(tables.read_mortality(spark, data_dir)))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the AUROC of a forest fitted on earlier years only."""
    return forecast.yearly_backtest(_labelled(spark, data_dir))
