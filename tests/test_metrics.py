"""Metrics on a hand-worked table of ten scores, and laws on random scores."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors

from trendforest.operators import metrics

SCORES = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.2, 0.1, 0.1]
LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, float(lab), s, 1.0 if s > 0.5 else 0.0) for s, lab in zip(SCORES, LABELS)]
    return spark.createDataFrame(rows, "run_id long, label double, score double, prediction double")


def by_label(df, name):
    return {r.label: r[name] for r in df.collect()}


def test_confusion_and_rates(scored):
    cells = {(r.actual, r.predicted): r["count"] for r in metrics.confusion_matrix(scored, ["run_id"]).collect()}
    assert cells == {(0.0, 0.0): 4, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 3}
    assert by_label(metrics.precision_by_label(scored, ["run_id"]), "precision") == pytest.approx({0.0: 0.8, 1.0: 0.6})
    assert by_label(metrics.recall_by_label(scored, ["run_id"]), "recall") == pytest.approx({0.0: 4 / 6, 1.0: 0.75})
    assert by_label(metrics.fpr_by_label(scored, ["run_id"]), "fpr") == pytest.approx({0.0: 0.25, 1.0: 1 / 3})
    assert by_label(metrics.f1_by_label(scored, ["run_id"]), "f1") == pytest.approx({0.0: 0.727273, 1.0: 0.666667}, abs=1e-6)
    assert metrics.accuracy(scored, ["run_id"]).first()["accuracy"] == pytest.approx(0.7)
    assert metrics.hard_auroc(scored, ["run_id"]).first()["hard_auroc"] == pytest.approx(0.708333, abs=1e-6)


def test_auroc_and_roc(scored):
    assert metrics.auroc(scored, ["run_id"]).first()["auroc"] == pytest.approx(0.854167, abs=1e-6)
    curve = [v for r in metrics.roc_curve(scored, ["run_id"]).orderBy("point").collect() for v in (r.fpr, r.tpr)]
    expected = [(0, 0), (0, 0.25), (0, 0.5), (1 / 6, 0.5), (1 / 3, 0.75), (1 / 3, 1), (1 / 2, 1), (2 / 3, 1), (1, 1), (1, 1)]
    assert curve == pytest.approx([v for point in expected for v in point])


def test_agrees_with_mllib_on_many_scores(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        label = float(rng.random() < 0.3)
        score = round(min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * label, 0.2))), 3)
        rows.append((i % 3, label, score, 1.0 if score > 0.5 else 0.0))
    df = spark.createDataFrame(rows, "run_id long, label double, score double, prediction double")
    ours = {r.run_id: r.auroc for r in metrics.auroc(df, ["run_id"]).collect()}
    approx = {r.run_id: r.auroc for r in metrics.approx_auroc(df, ["run_id"]).collect()}
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw", numBins=0)
    for run in range(3):
        part = spark.createDataFrame(
            [(Vectors.dense([1 - s, s]), lab) for r, lab, s, _ in rows if r == run], ["raw", "label"]
        )
        assert ours[run] == pytest.approx(ev.evaluate(part), abs=1e-9)
        assert approx[run] == pytest.approx(ours[run], abs=0.005)
    curve = metrics.roc_curve(df, ["run_id"]).collect()
    binned = metrics.binned_roc_curve(df, ["run_id"], max_points=50).collect()
    exact_points = {(r.run_id, r.threshold, r.fpr, r.tpr) for r in curve}
    for run in range(3):
        pts = sorted((r.point, r.threshold, r.fpr, r.tpr) for r in binned if r.run_id == run)
        assert len(pts) <= 52
        assert pts[0][2:] == (0.0, 0.0) and pts[-1][2:] == (1.0, 1.0)
        assert all((run, t, f, p) in exact_points for _, t, f, p in pts[1:-1])
        area = sum((b[2] - a[2]) * (a[3] + b[3]) / 2 for a, b in zip(pts, pts[1:]))
        assert area == pytest.approx(ours[run], abs=0.01)


def test_one_class_run_gives_null(spark):
    df = spark.createDataFrame([(1, 1.0, 0.3, 0.0), (1, 1.0, 0.7, 1.0)], "run_id long, label double, score double, prediction double")
    assert metrics.auroc(df, ["run_id"]).first()["auroc"] is None
    assert metrics.roc_curve(df, ["run_id"]).count() == 0
    assert by_label(metrics.precision_by_label(df, ["run_id"]), "precision")[0.0] == 0.0
    assert by_label(metrics.recall_by_label(df, ["run_id"]), "recall")[0.0] is None
