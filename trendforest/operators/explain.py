"""What a fitted forest's scores rest on: row by row, and over all held-out rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.functions.draws import uniform
from trendforest.operators import forest, metrics
from trendforest.operators.common import bounded_broadcast
from trendforest.operators.ordering import global_rank
from trendforest.sources.schemas import SEED, TRAINING_FEATURES


def node_shares(spark, path: str, label: int) -> DataFrame:
    """The forest saved at ``path``: each node's ``share`` of ``label`` among the training rows that reached it.

    ``left`` and ``right`` are NULL in leaves; a row goes left if its ``feature`` is at most
    ``threshold``.
    """
    node = F.col("nodeData")
    inner = node["leftChild"] >= 0
    counts = node["impurityStats"]
    return spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node["id"].alias("node"),
        (counts[label] / F.aggregate(counts, F.lit(0.0), lambda a, c: a + c)).alias("share"),
        F.when(inner, node["leftChild"]).alias("left"), F.when(inner, node["rightChild"]).alias("right"),
        F.when(inner, node["split"]["featureIndex"]).alias("feature"),
        F.when(inner, node["split"]["leftCategoriesOrThreshold"][0]).alias("threshold"),
    )


def score_contributions(rows: DataFrame, nodes: DataFrame, features: Sequence[str] = tuple(TRAINING_FEATURES)) -> DataFrame:
    """``rows`` once for each feature, with its ``value``, ``contribution`` and the forest's ``baseline``.

    All rows walk down all trees together, one level of the node table at a time.  At each split
    the share of the label changes from the node to the child taken; the change goes to the
    split's feature, averaged over the trees.  The baseline is the mean share of the roots, so it
    and a row's contributions add up to the row's score.
    """
    start = nodes.groupBy().agg(F.avg(F.when(F.col("node") == 0, F.col("share"))), F.count_distinct("tree")).first()  # one row
    baseline, trees = start[0], start[1]
    held = written(rows.withColumn("_row", F.monotonically_increasing_id()), "explained")
    table = bounded_broadcast(nodes)
    at = held.select("_row", F.array(*features).alias("x"), F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    at = at.withColumn("node", F.lit(0)).withColumn("steps", F.array().cast("array<struct<feature: int, share: double>>")).join(table, ["tree", "node"])
    for _ in range(_depth(nodes)):
        below = table.select("tree", *[F.col(c).alias(f"_{c}") for c in nodes.columns if c != "tree"])
        child = F.when(F.get("x", F.col("feature")) <= F.col("threshold"), F.col("left")).otherwise(F.col("right"))
        moved = at.withColumn("_node", child).join(below, ["tree", "_node"], "left")
        step = F.struct("feature", (F.col("_share") - F.col("share")).alias("share"))
        taken = F.col("_share").isNotNull()
        at = moved.select(
            "_row", "x", "tree", F.when(taken, F.array_append("steps", step)).otherwise(F.col("steps")).alias("steps"),
            *[F.when(taken, F.col(f"_{c}")).otherwise(F.lit(None) if c in ("left", "right") else F.col(c)).alias(c)
              for c in nodes.columns if c != "tree"],
        )
    changes = at.select("_row", F.explode("steps").alias("s")).groupBy("_row").pivot("s.feature", list(range(len(features)))).agg(F.sum("s.share"))
    each = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"), (F.coalesce(F.col(f"`{i}`"), F.lit(0.0)) / trees).alias("contribution"))
        for i, name in enumerate(features)
    ])
    told = held.join(changes, "_row", "left").select(*rows.columns, F.explode(each).alias("_e"))
    return told.select(*[c for c in rows.columns if c not in features], "_e.*", F.lit(baseline).alias("baseline"))


def _depth(nodes: DataFrame) -> int:
    """The number of splits on the longest way down; node ids are in pre-order, so few nodes are deep."""
    level, depth = written(nodes.where("node = 0"), "level"), 0
    while True:
        children = level.select("tree", F.explode(F.array("left", "right")).alias("node")).where("node is not null")
        level = written(children.join(nodes, ["tree", "node"]), "level")
        if level.isEmpty():
            return depth
        depth += 1


def permutation_importance(
    test: DataFrame, models: Mapping[str, RandomForestClassificationModel], by: str, orders: int = 5, seed: int = SEED,
    features: Sequence[str] = tuple(TRAINING_FEATURES),
) -> DataFrame:
    """Per group and feature, how much AUROC its model loses when the feature's values change places.

    ``test`` holds rows outside the training; ``models`` the forest of each value of ``by``.
    All rows of a group are put in ``orders`` random orders, and each row is scored with one
    feature at a time taken from the row that stands in its place.  Returns ``auroc`` of the
    untouched rows and ``auroc_drop``, the mean loss; NULL if the group's rows have one label.
    """
    x = F.array(*[F.col(c).cast("double") for c in features])
    rows = test.where(F.col(by).isin(list(models))).select(by, "label", x.alias("x"))
    rows = written(global_rank(rows, [F.xxhash64("label", "x"), F.col("label"), F.col("x")], [by], "_place"), "numbered")
    drawn = rows.select(by, "_place", F.explode(F.sequence(F.lit(1), F.lit(orders))).alias("order"))
    mixed = global_rank(drawn, [uniform("permutation", seed, by, "order", "_place"), F.col("_place")], [by, "order"], "_from")
    donors = rows.select(by, F.col("_place").alias("_from"), F.col("x").alias("y"))
    pairs = rows.join(mixed, [by, "_place"]).join(donors, [by, "_from"])
    changed = pairs.select(by, "label", "x", "y", "order", F.explode(F.sequence(F.lit(0), F.lit(len(features) - 1))).alias("position"))
    changed = changed.withColumn("x", F.transform("x", lambda v, i: F.when(i == F.col("position"), F.get("y", i)).otherwise(v))).drop("y")
    asked = rows.select(by, "label", "x", F.lit(0).alias("order"), F.lit(-1).alias("position")).unionByName(changed)
    asked = asked.withColumn("features", array_to_vector("x")).drop("x")
    scored = reduce(DataFrame.unionByName, [
        forest.score_rows(model, asked.where(F.col(by) == group)).select(by, "order", "position", "label", "score") for group, model in models.items()
    ])
    found = written(metrics.auroc(scored, [by, "order", "position"]), "aurocs")
    whole = found.where("position = -1").select(by, F.col("auroc").alias("_whole"))
    lost = found.where("position >= 0").join(whole, by).groupBy(by, "position").agg(
        F.first("_whole").alias("auroc"), F.avg(F.col("_whole") - F.col("auroc")).alias("auroc_drop")
    )
    return lost.select(by, F.get(F.array(*[F.lit(f) for f in features]), F.col("position")).alias("feature"), "position", "auroc", "auroc_drop")


def rank_drops(drops: DataFrame, by: str) -> DataFrame:
    """Add ``rank``: 1 for the greatest drop of each group, ties in the order of the features."""
    order = Window.partitionBy(by).orderBy(F.col("auroc_drop").desc_nulls_last(), "position")
    return drops.withColumn("rank", F.row_number().over(order).cast("int"))
