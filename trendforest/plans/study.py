"""The forest study: from the labelled table to a ranking, a ROC curve and a report.

Steps: training rows (class and 15 features as doubles; incomplete rows set aside), label
indexing fitted on all rows, a keyed 80/20 split, rebalancing of the training side, then
either 10-fold cross-validation of a grid followed by a refit (the study) or one direct
fit (its variant).  The test side is scored and measured with the metric operators, and the
results are written as text lines.  Only class counts, the model and scalar metrics reach
the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforest.operators import explain, features, forest, metrics, sampling
from trendforest.config import scratch_path, written
from trendforest.operators.filters import trend_class
from trendforest.operators.labelled import training_rows
from trendforest.operators.ordering import global_rank
from trendforest.sources import files
from trendforest.sources.schemas import CLASS_COLUMN, SEED, TRAINING_FEATURES


@dataclass
class StudyInputs:
    training: DataFrame  # class, 15 features, key_id
    rejected: DataFrame  # key_id of rows with a missing value
    mapping: DataFrame  # class -> label, rows
    sides: DataFrame  # training rows with label and side
    train: DataFrame
    test: DataFrame
    rebalanced: DataFrame  # train rows drawn for fitting, with _draw and _copy


def study_inputs(labelled: DataFrame, seed: int = SEED, by: Sequence[str] = (), ratio: str = "total") -> StudyInputs:
    """Training rows, label mapping, split and rebalanced training side.

    The split table is written eagerly to shared storage; the rest stays lazy.
    """
    training, rejected = training_rows(labelled, keep=("key_id", *by))
    training = written(training, "training")
    mapping = features.label_mapping(training, by=by)
    identity = [CLASS_COLUMN, *TRAINING_FEATURES, "key_id", *by]
    labelled_rows = features.index_label(training, mapping, by=by)
    # The folds, the rebalancing and the scoring all read the written split table, and its
    # short lineage keeps later plans small.
    sides = written(sampling.split_sides(labelled_rows, seed=seed, identity=identity), "sides")
    train = sides.where(F.col("side") == "train").drop("side")
    test = sides.where(F.col("side") == "test").drop("side")
    rebalanced = sampling.rebalance(train, seed, by=by, ratio=ratio, identity=[*identity, "label"])
    return StudyInputs(training, rejected, mapping, sides, train, test, rebalanced)


def fitting_rows(inputs: StudyInputs, partitions: int | None = None) -> DataFrame:
    """The rebalanced rows with their feature vector, laid out and persisted for fitting."""
    return forest.fit_layout(features.assemble_features(inputs.rebalanced), partitions)


def test_rows(inputs: StudyInputs) -> DataFrame:
    return features.assemble_features(inputs.test)


REPORT_LINES = 15
_REPORT = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("predicted", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def study_report(scored: DataFrame, seconds: float) -> DataFrame:
    """Training time, then AUROC, per-label rates, hard AUROC and confusion cells."""
    per_run = scored.withColumn("_run", F.lit(0))
    body = metrics.evaluation_report(per_run, ["_run"]).drop("_run")
    body = body.withColumn("position", (F.col("position") + 1).cast("int"))
    timing = scored.sparkSession.createDataFrame([(1, "training_seconds", None, None, float(seconds))], _REPORT)
    return timing.unionByName(body)


def hold_out_scores(model, test: DataFrame) -> DataFrame:
    """The scored test rows, computed once and written for every output that reads them."""
    scored = forest.score_rows(model, test)
    return written(scored.select(CLASS_COLUMN, "key_id", "label", "score", "prediction"), "scored")


def write_study_outputs(
    out_dir: str, ranking: DataFrame, scored: DataFrame, report: DataFrame, parameters: DataFrame,
    rejected: DataFrame, extra: dict[str, DataFrame] | None = None,
) -> str:
    """Write ranking ``(feature,importance)`` lines, ROC ``(fpr,tpr)`` in one file and the report.

    The report ends with the model's ``parameters``, which also get a folder of their own.  The
    keys of ``rejected`` rows grow with the input, so every task writes a file of its own.  Each
    small table of ``extra`` becomes one more text folder under its name.

    Each run writes into its own new folder under ``out_dir`` and returns it.
    """
    run_dir = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}"
    files.write_text(ranking, f"{run_dir}/ranking", ["rank"], brackets="()", columns=["feature", "importance"])
    curve = metrics.roc_curve(scored.withColumn("_run", F.lit(0)), ["_run"])
    files.write_text(curve, f"{run_dir}/roc", ["point"], single_file=True, brackets="()", columns=["fpr", "tpr"])
    lines = report.withColumn("value", F.col("value").cast("string")).unionByName(
        parameters.select(F.lit(REPORT_LINES + 1).alias("position"), F.col("param").alias("metric"), "value"), allowMissingColumns=True
    )
    files.write_text(lines, f"{run_dir}/report", ["position", "metric"], single_file=True)
    files.write_text(rejected, f"{run_dir}/rejected")
    for name, df in {"parameters": parameters, **(extra or {})}.items():
        files.write_text(df, f"{run_dir}/{name}", single_file=True)
    return run_dir


@dataclass
class StudyResult:
    model: object
    candidates: DataFrame
    importances: DataFrame
    ranking: DataFrame
    scored: DataFrame
    report: DataFrame
    seconds: float
    inputs: StudyInputs
    run_dir: str | None = None


def cross_validated_study(
    labelled: DataFrame,
    out_dir: str | None = None,
    grid: Sequence[dict] = tuple(forest.STUDY_GRID),
    folds: int = 10,
    seed: int = SEED,
    parallelism: int = 8,
) -> StudyResult:
    """Cross-validate the grid on the rebalanced training side, refit, score and report."""
    inputs = study_inputs(labelled, seed)
    rows = fitting_rows(inputs)
    model, candidates, seconds = forest.cross_validate(rows, grid, folds, seed, parallelism)
    scored = hold_out_scores(model, test_rows(inputs))
    importances = forest.feature_importances(model)
    ranking = forest.rank_features(importances)
    report = study_report(scored, seconds)
    result = StudyResult(model, candidates, importances, ranking, scored, report, seconds, inputs)
    if out_dir is not None:
        result.run_dir = write_study_outputs(out_dir, ranking, scored, report, forest.model_params(model), inputs.rejected)
    return result


def curve_sizes(n: int, start: int = 10, step: int = 100) -> list[int]:
    """Training sizes start, start + step, ... below ``n``."""
    return list(range(start, n, step))


def learning_curve(
    rows: DataFrame,
    test: DataFrame,
    sizes: Sequence[int] | None = None,
    params: dict | None = None,
    seed: int = SEED,
    parallelism: int = 12,
) -> DataFrame:
    """Refit on growing prefixes of ``rows`` in a seeded random order; AUROC on each side.

    The order is a keyed draw per row; prefixes are exact (a distributed rank and a
    filter), so no prefix is gathered in one task.  Up to ``parallelism`` fits run at once,
    the largest first.  Their scores are written, and all points are measured together.
    """
    spark = rows.sparkSession
    order = F.col("_u").asc(), F.col(sampling.DRAW_ID).asc(), F.col(sampling.COPY).asc()
    keyed = rows.withColumn("_u", sampling.draws.uniform("curve", seed, sampling.DRAW_ID, sampling.COPY))
    # Laid out once: a filter leaves each row in its partition and place, as every fit needs it.
    n = rows.count()
    ranked = forest.fit_layout(global_rank(keyed, list(order), name="_rank"), forest.few_partitions(spark, n))
    chosen = curve_sizes(n) if sizes is None else [int(size) for size in sizes]
    scores = scratch_path(spark, "curve-scores")

    def score(size: int) -> None:
        prefix = ranked.where(F.col("_rank") <= size)
        model, _ = forest.train_forest(prefix, params, seed)
        sides = [part.select(F.lit(side).alias("side"), "label", "features") for side, part in (("train", prefix), ("test", test))]
        scored = forest.score_rows(model, sides[0].unionByName(sides[1]))
        scored.select(F.lit(size).cast("long").alias("size"), "side", "label", "score").write.parquet(f"{scores}/{size}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(score, sorted(set(chosen), reverse=True)))
    ranked.unpersist()
    points = spark.createDataFrame([(size,) for size in chosen], "size long")
    if not chosen:
        return points.select("size", *[F.lit(None).cast("double").alias(c) for c in ("train_auroc", "test_auroc")])
    scored = spark.read.schema("size long, side string, label double, score double").parquet(f"{scores}/*")
    by_size = metrics.auroc(scored, ["size", "side"]).groupBy("size").agg(
        *[F.max(F.when(F.col("side") == side, F.col("auroc"))).alias(f"{side}_auroc") for side in ("train", "test")]
    )
    return written(points.join(by_size, "size", "left"), "curve")


def direct_forest_study(
    labelled: DataFrame,
    out_dir: str | None = None,
    params: dict | None = None,
    seed: int = SEED,
    curve: bool = True,
    sizes: Sequence[int] | None = None,
) -> StudyResult:
    """One seeded 100-tree, depth-10 forest on the rebalanced split; score, rank, measure."""
    inputs = study_inputs(labelled, seed)
    rows = fitting_rows(inputs)
    model, seconds = forest.train_forest(rows, params, seed)
    test = test_rows(inputs)
    scored = hold_out_scores(model, test)
    importances = forest.feature_importances(model)
    ranking = forest.rank_features(importances)
    report = study_report(scored, seconds)
    extra = {"learning_curve": learning_curve(rows, test, sizes, params, seed)} if curve else None
    result = StudyResult(model, None, importances, ranking, scored, report, seconds, inputs)
    if out_dir is not None:
        result.run_dir = write_study_outputs(
            out_dir, ranking, scored, report, forest.model_params(model), inputs.rejected, extra
        )
    return result


def compare_causes(
    labelled_by_cause: DataFrame,
    params: dict | None = None,
    seed: int = SEED,
    parallelism: int = 8,
) -> DataFrame:
    """Per cause: labelled rows, the top feature, its importance and lead over the runner-up.

    All causes share one preparation plan (keyed by cause); the forests are fitted one per
    cause, a few at a time.
    """
    by = ("cause_name",)
    inputs = study_inputs(labelled_by_cause, seed, by=by)
    counts = inputs.training.groupBy("cause_name").agg(F.count(F.lit(1)).cast("long").alias("labelled_rows"))
    causes = [r["cause_name"] for r in counts.collect()]
    rows = fitting_rows(inputs)
    preset = dict(forest.STUDY_GRID[0] if params is None else params)

    def top_two(cause):
        part = rows.where(F.col("cause_name") == cause)
        if part.isEmpty():  # without a rising year nothing is drawn: no feature tells anything
            values = [0.0] * len(TRAINING_FEATURES)
        else:
            values = forest.train_forest(part, preset, seed)[0].featureImportances.toArray()
        ranked = sorted(range(len(values)), key=lambda i: (-values[i], i))
        first, second = ranked[0], ranked[1]
        return (cause, TRAINING_FEATURES[first], float(values[first]), TRAINING_FEATURES[second],
                float(values[first] - values[second]))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        tops = list(pool.map(top_two, causes))
    rows.unpersist()
    schema = T.StructType(
        [
            T.StructField("cause_name", T.StringType()),
            T.StructField("top_feature", T.StringType()),
            T.StructField("top_importance", T.DoubleType()),
            T.StructField("runner_up_feature", T.StringType()),
            T.StructField("lead", T.DoubleType()),
        ]
    )
    top = labelled_by_cause.sparkSession.createDataFrame(tops, schema)
    return counts.join(top, "cause_name").select(
        "cause_name", "labelled_rows", "top_feature", "top_importance", "runner_up_feature", "lead"
    )


def permutation_importance_by_cause(labelled_by_cause: DataFrame, seed: int = SEED, parallelism: int = 8) -> DataFrame:
    """Per cause and feature, the AUROC lost on held-out rows when the feature is shuffled.

    One forest per cause, fitted as in :func:`compare_causes`.  Where the training or the test
    rows hold one class only there is no AUROC, and the ranks follow the order of the features.
    """
    inputs = study_inputs(labelled_by_cause, seed, by=("cause_name",))
    counts = written(inputs.training.groupBy("cause_name").agg(F.count(F.lit(1)).alias("labelled_rows")), "cause-counts")
    rows = fitting_rows(inputs)
    two_sided = rows.groupBy("cause_name").agg(F.countDistinct("label").alias("n")).where("n = 2").select("cause_name")
    causes = [r["cause_name"] for r in two_sided.collect()]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fits = pool.map(lambda c: forest.train_forest(rows.where(F.col("cause_name") == c), dict(forest.STUDY_GRID[0]), seed)[0], causes)
        models = dict(zip(causes, fits))
    rows.unpersist()
    every = counts.select("*", F.posexplode(F.array(*[F.lit(f) for f in TRAINING_FEATURES])).alias("position", "feature"))
    if models:
        drops = explain.permutation_importance(inputs.test, models, "cause_name", seed=seed).drop("position")
        every = every.join(drops, ["cause_name", "feature"], "left")
    else:
        every = every.withColumns({"auroc": F.lit(None).cast("double"), "auroc_drop": F.lit(None).cast("double")})
    return explain.rank_drops(every, "cause_name").select("cause_name", "feature", "labelled_rows", "auroc", "auroc_drop", "rank")


def lagged_exposure_study(exposures: DataFrame, panel: DataFrame, lags: Sequence[int] = range(6), seed: int = SEED, parallelism: int = 6) -> DataFrame:
    """The study with readings from some years before the outcome: one row per lag.

    ``exposures`` are clean readings.  Each lag has its own labelled rows, split and forest, as
    causes have in :func:`compare_causes`.  ``auroc`` is measured on held-out rows; it is NULL
    where the training or the test rows hold one class only.
    """
    held, outcomes, spark = written(exposures, "readings"), written(panel, "panel"), exposures.sparkSession
    place = F.expr("substr(key_id, instr(key_id, ','))")
    shifted = held.withColumn("lag", F.explode(F.array(*[F.lit(int(lag)) for lag in lags])))
    shifted = shifted.withColumn("key_id", F.concat((F.col("year") + F.col("lag")).cast("string"), place))
    inputs = study_inputs(shifted.join(outcomes, "key_id").withColumn("class", trend_class("mx", "n_mx")), seed, by=("lag",))
    counts = inputs.training.groupBy("lag").agg(F.count(F.lit(1)).alias("labelled_rows"), F.count_if(F.col(CLASS_COLUMN) == 1).alias("rising"))
    rows, test = fitting_rows(inputs), test_rows(inputs)
    two_sided = rows.groupBy("lag").agg(F.countDistinct("label").alias("n")).where("n = 2").collect()  # one row per lag

    def scored(lag: int) -> DataFrame:
        model, _ = forest.train_forest(rows.where(F.col("lag") == lag), dict(forest.STUDY_GRID[0]), seed)
        return forest.score_rows(model, test.where(F.col("lag") == lag)).select("lag", "label", "score")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(scored, [r["lag"] for r in two_sided]))
    rows.unpersist()
    none = spark.createDataFrame([], "lag int, label double, score double")
    aurocs = metrics.auroc(reduce(DataFrame.unionByName, parts, none), ["lag"])
    every = spark.createDataFrame([(int(lag),) for lag in lags], "lag int").join(counts, "lag", "left").join(aurocs, "lag", "left")
    return every.select("lag", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("labelled_rows", "rising")], "auroc")
