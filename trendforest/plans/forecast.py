"""Forecasts of rising mortality: where the outcome is still open, and tested year by year."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.operators import explain, features, forest, sampling
from trendforest.operators.labelled import training_rows
from trendforest.sources.schemas import CLASS_COLUMN, FEATURE_NAMES, SEED, TRAINING_FEATURES


@dataclass(frozen=True)
class RiseForest:
    model: RandomForestClassificationModel
    rising_label: int  # the indexed label of class 1


def fit_rise_forest(training: DataFrame, seed: int = SEED) -> RiseForest | None:
    """The study's preset forest fitted on rebalanced training rows; None without both classes."""
    mapping = written(features.label_mapping(training), "labels")
    labels = {r[CLASS_COLUMN]: int(r["label"]) for r in mapping.collect()}  # one row per class
    if len(labels) < 2:
        return None
    rebalanced = sampling.rebalance(features.index_label(training, mapping), seed)
    rows = forest.fit_layout(features.assemble_features(rebalanced))
    model, _ = forest.train_forest(rows, forest.STUDY_GRID[0], seed)
    rows.unpersist()
    return RiseForest(model, labels[1.0])


def saved(fitted: RiseForest, path: str) -> RiseForest:
    """Save the forest to a new folder and go on with the saved one."""
    fitted.model.write().save(path)
    return replace(fitted, model=RandomForestClassificationModel.load(path))


def score_rise(fitted: RiseForest, rows: DataFrame) -> DataFrame:
    """Add ``rise_score``, the probability of class 1, to rows with the training features."""
    scored = fitted.model.transform(features.assemble_features(rows))
    score = vector_to_array(F.col("probability"))[fitted.rising_label]
    return scored.select(*rows.columns, score.alias("rise_score"))


def open_exposures(clean: DataFrame, panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean exposure rows whose county-year is not in the panel: complete ones, and the rest.

    The complete rows carry the features under their training names.
    """
    rows = clean.join(panel.select("key_id"), "key_id", "left_anti").select(
        "key_id", "state", "county", "year", *[F.col(raw).cast("double").alias(name) for raw, name in FEATURE_NAMES]
    )
    complete = ~F.greatest(*[F.col(name).isNull() | F.isnan(name) for name in TRAINING_FEATURES])
    return rows.where(complete), rows.where(~complete)


def forecast(fitted: RiseForest | None, rows: DataFrame) -> DataFrame:
    """``rise_score`` and ``predicted_class`` of each row; both NULL without a forest."""
    if fitted is None:
        scored = rows.withColumn("rise_score", F.lit(None).cast("double"))
    else:
        scored = score_rise(fitted, rows)
    return scored.select("key_id", "state", "county", "year", "rise_score", (F.col("rise_score") > 0.5).cast("int").alias("predicted_class"))


def explained(fitted: RiseForest | None, rows: DataFrame, path: str) -> DataFrame:
    """One row per forecast and feature: its value and what it added to ``rise_score``.

    ``path`` is where the forest was saved.  Without a forest nothing was added.
    """
    columns = ["key_id", "feature", "value", "contribution", "baseline", "rise_score"]
    if fitted is None:
        each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in TRAINING_FEATURES])
        bare = rows.select("key_id", F.explode(each).alias("_e")).select("key_id", "_e.*")
        return bare.withColumns({c: F.lit(None).cast("double") for c in columns[3:]})
    nodes = written(explain.node_shares(rows.sparkSession, path, fitted.rising_label), "node-shares")
    return explain.score_contributions(score_rise(fitted, rows), nodes).select(columns)


def yearly_backtest(labelled: DataFrame, seed: int = SEED, parallelism: int = 8) -> DataFrame:
    """Per year: rows before it, its rows and rising rows, and the AUROC of a forest fitted on the former.

    Rows with a missing feature are left out.  ``auroc`` is NULL where the earlier rows or
    those of the year hold one class only.  There is one fit per year, up to ``parallelism``
    at once.
    """
    training = written(training_rows(labelled, keep=("key_id", "year_id"))[0], "training")
    per_year = training.groupBy("year_id").agg(F.count(F.lit(1)).alias("n"), F.sum(CLASS_COLUMN).cast("long").alias("rising"))
    years = per_year.orderBy("year_id").collect()
    exact = BinaryClassificationEvaluator(labelCol=CLASS_COLUMN, rawPredictionCol="rise_score", numBins=0)

    def test(year: int) -> float | None:
        fitted = fit_rise_forest(training.where(F.col("year_id") < year).drop("year_id"), seed)
        return fitted and exact.evaluate(score_rise(fitted, training.where(F.col("year_id") == year)))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        tested = {r["year_id"]: pool.submit(test, r["year_id"]) for r in years if 0 < r["rising"] < r["n"]}
        out, before = [], 0
        for r in years:
            auroc = tested[r["year_id"]].result() if r["year_id"] in tested else None
            out.append((r["year_id"], before, r["n"], r["rising"], auroc))
            before += r["n"]
    return labelled.sparkSession.createDataFrame(out, "year_id int, train_rows bigint, test_rows bigint, rising bigint, auroc double")
