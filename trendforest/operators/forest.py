"""Random forests with MLlib: fitting, cross-validation and model inspection as tables.

Fits are distributed MLlib jobs.  A forest's bootstrap depends on how its rows are laid
out, so every fit first hash-partitions the rows on their draw id into a fixed number of
partitions and sorts them within partitions: the same rows, seed and partition count give
the same forest on every run.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforest.functions import draws
from trendforest.operators.common import bounded_broadcast
from trendforest.operators.ordering import global_rank
from trendforest.operators.sampling import COPY, DRAW_ID
from trendforest.sources.schemas import SEED, TRAINING_FEATURES

# The cross-validated study's one grid point, and the direct fit's preset.
STUDY_GRID = [
    {
        "maxBins": 2,
        "maxDepth": 5,
        "numTrees": 8,
        "minInstancesPerNode": 1,
        "featureSubsetStrategy": "auto",
        "impurity": "entropy",
    }
]
DIRECT_PRESET = {
    "maxDepth": 10,
    "numTrees": 100,
    "minInstancesPerNode": 1,
    "featureSubsetStrategy": "auto",
    "impurity": "entropy",
}
GRID_COLUMNS = {
    "max_bins": "maxBins",
    "max_depth": "maxDepth",
    "num_trees": "numTrees",
    "min_instances_per_node": "minInstancesPerNode",
    "feature_subset_strategy": "featureSubsetStrategy",
    "impurity": "impurity",
}

#: Rows that one task of a fit takes where many fits run side by side.
FIT_ROWS = 50_000


def fit_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows in a fixed layout for fitting, persisted (lost blocks are recomputed)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [DRAW_ID, COPY] if COPY in df.columns else [DRAW_ID]
    laid = df.repartition(n, F.col(DRAW_ID)).sortWithinPartitions(*order)
    return laid.persist(StorageLevel.MEMORY_AND_DISK)


def few_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions for many small fits side by side: one for each ``FIT_ROWS`` rows, within the session's number.

    Every level of a forest is a job of its own, so a fit on few rows mostly waits for its tasks.
    """
    return max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // FIT_ROWS)))


def classifier(params: dict, seed: int = SEED) -> RandomForestClassifier:
    """The forest to fit.  Rows remember their node in each tree, so that no task is sent the trees grown so far."""
    kept = {"cacheNodeIds": True, "checkpointInterval": -1}
    return RandomForestClassifier(labelCol="label", featuresCol="features", seed=seed, **{**kept, **params})


def fit(df: DataFrame, params: dict, seed: int = SEED) -> RandomForestClassificationModel:
    """Fit one forest that knows both labels, also when the rows hold only one of them."""
    both = {"ml_attr": {"type": "nominal", "name": "label", "vals": ["0.0", "1.0"]}}
    return classifier(params, seed).fit(df.withMetadata("label", both))


def train_forest(df: DataFrame, params: dict | None = None, seed: int = SEED) -> tuple[RandomForestClassificationModel, float]:
    """Fit one forest; returns the model and the fit time in seconds."""
    start = time.perf_counter()
    model = fit(df, dict(DIRECT_PRESET if params is None else params), seed)
    return model, time.perf_counter() - start


def evaluator() -> BinaryClassificationEvaluator:
    """Exact AUROC of the raw forest votes (no score binning)."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", numBins=0)


def stratified_folds(df: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add ``_fold`` (0 to ``folds - 1``): each label's drawn rows are dealt out in turn.

    Rows are numbered in a seeded random order, so per label the folds differ by one drawn
    row at most, and all copies of a drawn row share its fold.
    """
    drawn = df.select(DRAW_ID, "label").distinct().withColumn("_u", draws.uniform("fold", seed, DRAW_ID))
    ranked = global_rank(drawn, [F.col("_u").asc(), F.col(DRAW_ID).asc()], ["label"], "_rank")
    dealt = ranked.select(DRAW_ID, "label", F.pmod(F.col("_rank") - 1, F.lit(folds)).cast("int").alias("_fold"))
    return df.join(bounded_broadcast(dealt), [DRAW_ID, "label"])


def cross_validate(
    df: DataFrame,
    grid: Sequence[dict] = tuple(STUDY_GRID),
    folds: int = 10,
    seed: int = SEED,
    parallelism: int = 8,
):
    """Cross-validate every grid point over the same folds and refit the best on all rows.

    Folds are stratified by label, and the copies of one drawn row stay in one fold.  Each
    (fold, grid point) pair is one MLlib fit on the other folds, scored by exact AUROC on
    its fold; up to ``parallelism`` fits run at once.  A fold counts only if it holds both
    labels and the other folds do too; without such a fold there is no AUROC, and the first
    grid point is refitted.  Returns ``(model, results, seconds)``: the refitted best forest, one row per grid point (``candidate``,
    ``avg_auroc``, ``std_auroc`` over folds, ``best``, the first on ties) and the time.
    """
    import statistics
    from concurrent.futures import ThreadPoolExecutor

    spark = df.sparkSession
    with_folds = stratified_folds(df, folds, seed).persist(StorageLevel.MEMORY_AND_DISK)
    held = with_folds.groupBy("_fold").agg(F.collect_set("label").alias("labels")).collect()  # one row per fold
    holding = Counter(label for r in held for label in r["labels"])
    usable = sorted(r["_fold"] for r in held if len(r["labels"]) == 2 and min(holding.values()) > 1)
    ev = evaluator()

    def score(task):
        fold, point = task
        train = with_folds.where(F.col("_fold") != fold)
        valid = with_folds.where(F.col("_fold") == fold)
        model = fit(train, dict(grid[point]), seed)
        return fold, point, ev.evaluate(model.transform(valid))

    start = time.perf_counter()
    tasks = [(fold, point) for fold in usable for point in range(len(grid))]
    # The largest forests first, so that none is left to run alone at the end.
    tasks.sort(key=lambda task: -grid[task[1]].get("numTrees", 20) * grid[task[1]].get("maxDepth", 5))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(score, tasks))
    per_point = {p: [m for _, q, m in results if q == p] for p in range(len(grid))}
    avg = [statistics.fmean(per_point[p]) if per_point[p] else None for p in range(len(grid))]
    std = [statistics.pstdev(per_point[p]) if per_point[p] else None for p in range(len(grid))]
    ranked = [i for i in range(len(grid)) if avg[i] is not None]
    best = max(ranked, key=lambda i: (avg[i], -i)) if ranked else 0
    model = fit(df, dict(grid[best]), seed)
    seconds = time.perf_counter() - start
    with_folds.unpersist()
    rows = [(i + 1, avg[i], std[i], i == best) for i in range(len(grid))]
    schema = T.StructType(
        [
            T.StructField("candidate", T.IntegerType()),
            T.StructField("avg_auroc", T.DoubleType()),
            T.StructField("std_auroc", T.DoubleType()),
            T.StructField("best", T.BooleanType()),
        ]
    )
    return model, spark.createDataFrame(rows, schema), seconds


def grid_points(grid: DataFrame) -> list[tuple[int, dict]]:
    """Candidate settings from a grid table (small and fixed in size), in candidate order."""
    points = []
    for row in grid.orderBy("candidate_id").collect():
        points.append((row["candidate_id"], {param: row[col] for col, param in GRID_COLUMNS.items()}))
    return points


def model_params(model: RandomForestClassificationModel, names: Sequence[str] = tuple(GRID_COLUMNS.values())) -> DataFrame:
    """The model's settings as (param, value) text rows."""
    rows = [(name, str(model.getOrDefault(model.getParam(name)))) for name in names]
    schema = T.StructType([T.StructField("param", T.StringType()), T.StructField("value", T.StringType())])
    return _frame(rows, schema)


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def _frame(rows, schema):
    """A DataFrame of a few driver-side values (model summaries bounded by the model size)."""
    return _session().createDataFrame(rows, schema)


def feature_importances(model: RandomForestClassificationModel, features: Sequence[str] = tuple(TRAINING_FEATURES)) -> DataFrame:
    """Impurity-gain importance of each feature, normalised to sum to 1 (15 rows)."""
    values = model.featureImportances.toArray()
    rows = [(i, name, float(values[i])) for i, name in enumerate(features)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("importance", T.DoubleType()),
        ]
    )
    return _frame(rows, schema)


def rank_features(importances: DataFrame, k: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Rank 1 is the largest importance; ties go to the earlier vector position."""
    w = Window.partitionBy(*by).orderBy(F.col("importance").desc(), F.col("position").asc())
    ranked = importances.select(*by, F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def score_rows(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``prediction`` (1.0 when score > 0.5)."""
    scored = model.transform(df)
    score = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("score", score).withColumn(
        "prediction", F.when(F.col("score") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def forest_nodes(model: RandomForestClassificationModel, path: str) -> DataFrame:
    """One row per node, read from the model saved at ``path`` (a new folder).

    Node ids are pre-order within each tree; a split sends rows with value <= threshold
    left.  Categorical splits (``numCategories >= 0``) carry no threshold.
    """
    model.write().save(path)
    data = _session().read.parquet(path + "/data")
    node = F.col("nodeData")
    leaf = node["leftChild"] < 0
    continuous = node["split"]["numCategories"] < 0
    return data.select(
        F.col("treeID").cast("int").alias("tree_id"),
        node["id"].cast("int").alias("node_id"),
        node["prediction"].alias("prediction"),
        node["impurity"].alias("impurity"),
        F.when(~leaf, node["gain"]).alias("gain"),
        node["leftChild"].cast("int").alias("left_child"),
        node["rightChild"].cast("int").alias("right_child"),
        F.when(~leaf, node["split"]["featureIndex"]).cast("int").alias("feature"),
        F.when(~leaf & continuous, F.element_at(node["split"]["leftCategoriesOrThreshold"], 1)).alias("threshold"),
        F.when(~leaf, continuous).alias("_continuous"),
    )


def forest_splits(nodes: DataFrame) -> DataFrame:
    """(feature, threshold, gain) of each continuous split, trees in order, nodes in pre-order.

    ``seq`` is a distributed rank over (tree_id, node_id).
    """
    splits = nodes.where(F.col("_continuous"))
    ranked = global_rank(splits, [F.col("tree_id").asc(), F.col("node_id").asc()], name="seq")
    return ranked.select(
        F.col("seq").cast("int").alias("seq"),
        "tree_id",
        F.col("feature").alias("feature_index"),
        "threshold",
        "gain",
    )


def tree_summary(model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree: node count and depth."""
    rows = [(i, int(t.numNodes), int(t.depth)) for i, t in enumerate(model.trees)]
    schema = T.StructType(
        [
            T.StructField("tree_id", T.IntegerType()),
            T.StructField("nodes", T.LongType()),
            T.StructField("depth", T.IntegerType()),
        ]
    )
    return _frame(rows, schema)
