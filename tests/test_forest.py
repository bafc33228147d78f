"""Forest invariants on a small table with a planted signal."""

import random

import pytest
from pyspark.sql import functions as F

from trendforest.operators import features, forest, sampling
from trendforest.sources.schemas import CLASS_COLUMN, TRAINING_FEATURES


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    # Made-up training rows: random day counts, with the class planted in pm25days.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        cls = float(rng.random() < 0.4)
        values = [float(rng.randint(0, 50)) for _ in TRAINING_FEATURES]
        values[13] = float(rng.randint(0, 20) + (40 if cls else 0))  # pm25days carries the class
        rows.append((f"k{i}", cls, *values))
    df = spark.createDataFrame(rows, ["key_id", CLASS_COLUMN, *TRAINING_FEATURES])
    mapping = features.label_mapping(df)
    labelled = features.index_label(df, mapping)
    drawn = sampling.with_occurrences(labelled).withColumn(sampling.COPY, F.lit(1))
    rows_for_fit = forest.fit_layout(features.assemble_features(drawn), 4)
    model, _ = forest.train_forest(rows_for_fit, dict(forest.STUDY_GRID[0]), 5043)
    return spark, model, rows_for_fit, tmp_path_factory.mktemp("model")


def test_importances_and_ranking(fitted):
    spark, model, _, _ = fitted
    imp = forest.feature_importances(model).collect()
    assert len(imp) == 15
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in imp)
    top = forest.rank_features(forest.feature_importances(model), k=1).collect()
    assert [r.feature for r in top] == ["pm25days"]


def test_node_table(fitted):
    spark, model, _, path = fitted
    nodes = forest.forest_nodes(model, str(path / "forest"))
    rows = nodes.collect()
    assert len(rows) == model.totalNumNodes
    by_tree = {}
    for r in rows:
        by_tree.setdefault(r.tree_id, {})[r.node_id] = r
    for tree in by_tree.values():
        assert 0 in tree
        for r in tree.values():
            if r.left_child >= 0:
                assert r.left_child > r.node_id and r.right_child > r.node_id
                assert r.threshold is not None and r.gain is not None
            else:
                assert r.feature is None and r.gain is None
    splits = forest.forest_splits(nodes).orderBy("seq").collect()
    assert [r.seq for r in splits] == list(range(1, len(splits) + 1))
    internal = sorted((r.tree_id, r.node_id) for r in rows if r.left_child >= 0)
    assert len(splits) == len(internal)


def test_same_rows_give_same_forest(fitted):
    spark, model, rows, _ = fitted
    again, _ = forest.train_forest(rows, dict(forest.STUDY_GRID[0]), 5043)
    assert again.featureImportances == model.featureImportances


def test_scores(fitted):
    spark, model, rows, _ = fitted
    scored = forest.score_rows(model, rows)
    bad = scored.where((F.col("score") < 0) | (F.col("score") > 1) | ((F.col("score") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0
