"""Jobs over the scored hold-out rows of earlier runs, one result per run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforest.config import table_path, written
from trendforest.operators import calibration, filters, intervals, metrics, sets
from trendforest.sources import files, tables

RUN = ("run_id",)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.scored_holdout(tables.read_holdout_predictions(spark, data_dir))


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of each run's scores."""
    return metrics.auroc(_scored(spark, data_dir), RUN)


def hard_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC of each run's 0/1 predictions."""
    return metrics.hard_auroc(_scored(spark, data_dir), RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by actual and predicted label per run, zero cells included."""
    return metrics.confusion_matrix(_scored(spark, data_dir), RUN)


def precision_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of each label per run."""
    return metrics.precision_by_label(_scored(spark, data_dir), RUN)


def recall_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of each label per run."""
    return metrics.recall_by_label(_scored(spark, data_dir), RUN)


def fpr_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """False positive rate of each label per run."""
    return metrics.fpr_by_label(_scored(spark, data_dir), RUN)


def f1_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 score of each label per run."""
    return metrics.f1_by_label(_scored(spark, data_dir), RUN)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per run."""
    return metrics.accuracy(_scored(spark, data_dir), RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC points per run."""
    return metrics.roc_curve(_scored(spark, data_dir), RUN)


def binned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of at most 1002 points per run."""
    return metrics.binned_roc_curve(_scored(spark, data_dir), RUN)


def approx_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC per run from a bounded score histogram."""
    return metrics.approx_auroc(_scored(spark, data_dir), RUN)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's metrics report per run, as rows, and written as text lines in their order."""
    report = written(metrics.evaluation_report(_scored(spark, data_dir), RUN), "report")
    out = table_path(spark, "evaluation_report", data_dir) + "/" + uuid.uuid4().hex
    files.write_text(report, out, order_by=["run_id", "position"])
    return report


def metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per run, to compare runs and causes."""
    return metrics.metrics_by_run(_scored(spark, data_dir), RUN)


def run_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's metrics with a 95% interval, to tell differences between runs from chance."""
    return intervals.metric_intervals(_scored(spark, data_dir))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's scores as probabilities that agree with the outcomes of its other years."""
    return calibration.calibrated_scores(_scored(spark, data_dir))


def filter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows of indexed label 1.0."""
    return filters.filter_label(tables.read_holdout_predictions(spark, data_dir), 1.0)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-1 rows followed by label-0 rows, stacked by position."""
    holdout = tables.read_holdout_predictions(spark, data_dir)
    return sets.union_all(
        filters.filter_label(holdout, 1.0), filters.filter_label(holdout, 0.0)
    )


def take_prefix(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first n distinct hold-out rows by run and key."""
    rows = tables.read_holdout_predictions(spark, data_dir).dropDuplicates(["run_id", "key_id"])
    top = sets.take_prefix(rows, n, [F.col("run_id").asc(), F.col("key_id").asc()])
    return top.select("position", "run_id", "key_id", "label", "prediction")
