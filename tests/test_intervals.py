"""Metric intervals against plain redraws of rows."""

import random

import numpy as np
import pytest

from helpers import data_dir
from trendforest.jobs import evaluation
from trendforest.operators import intervals


def made_up_run(number, n, seed):
    rng = random.Random(seed)
    labels = [float(rng.random() < 0.4) for _ in range(n)]
    scores = [round(min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * y, 0.2))), 2) for y in labels]
    return [(number, y, s, float(s > 0.5)) for y, s in zip(labels, scores)]


def plain_redraws(rows, times):
    """Quantiles of accuracy and AUROC over redraws of whole rows."""
    rng, data = np.random.default_rng(1), np.array([r[1:] for r in rows])
    accuracy, auroc = [], []
    for _ in range(times):
        y, s, p = data[rng.integers(0, len(data), len(data))].T
        accuracy.append((y == p).mean())
        differences = np.sign(s[y == 1][:, None] - s[y == 0][None, :])
        auroc.append((differences.mean() + 1) / 2)
    return {name: np.quantile(v, [0.005, 0.05, 0.95, 0.995]) for name, v in (("accuracy", accuracy), ("auroc", auroc))}


def test_ends_lie_where_plain_redraws_put_them(spark, monkeypatch):
    monkeypatch.setattr(intervals, "SCORES", 7)  # many ranges
    runs = {1: made_up_run(1, 40, 2), 2: made_up_run(2, 400, 3), 3: [(3, 1.0, 0.7, 1.0)] * 5}
    scored = spark.createDataFrame([r for rows in runs.values() for r in rows], "run_id long, label double, score double, prediction double")
    scored = scored.selectExpr("*", "'made up' as cause_name")
    found = {(r.run_id, r.metric): r for r in intervals.metric_intervals(scored).collect()}
    assert len(found) == 18
    for run in (1, 2):
        for metric, (low, lowest, highest, high) in plain_redraws(runs[run], 4000).items():
            r = found[run, metric]
            assert low <= r.lower <= lowest and highest <= r.upper <= high and r.lower <= r.value <= r.upper
    assert found[3, "auroc"].value is None and found[3, "auroc"].lower is None and found[3, "accuracy"].lower == 1
    again = intervals.metric_intervals(scored.where("run_id = 2").repartition(5)).collect()
    assert {(r.run_id, r.metric): r for r in again} == {k: r for k, r in found.items() if k[0] == 2}


def test_intervals_of_earlier_runs(spark):
    rows = evaluation.run_metric_intervals(spark, data_dir("odd")).collect()
    assert rows and all(0 <= r.lower <= r.upper <= 1 for r in rows if r.value is not None)
    values = {r.run_id: r.auroc for r in evaluation.metrics_by_run(spark, data_dir("odd")).collect()}
    assert {r.run_id: r.value for r in rows if r.metric == "auroc"} == pytest.approx(values)
