"""Calibrated scores against a plain fit of every year."""

import random

import numpy as np
import pytest

from helpers import data_dir
from trendforest.jobs import evaluation
from trendforest.operators import calibration


def plain_fit(scores, labels, at):
    """The rising least-squares fit by its max-min formula, in straight lines between scores."""
    known = np.unique(scores)
    rows = np.array([(scores == s).sum() for s in known])
    ones = np.array([labels[scores == s].sum() for s in known])
    mean = [[ones[j : k + 1].sum() / rows[j : k + 1].sum() if j <= k else None for k in range(len(known))] for j in range(len(known))]
    fit = [max(min(mean[j][i:]) for j in range(i + 1)) for i in range(len(known))]
    return np.interp(at, known, fit)


def expected(rows):
    out = {}
    for run, key, _, score in rows:
        rest = np.array([(s, y) for r, k, y, s in rows if r == run and k.split(",")[0] != key.split(",")[0]])
        out[run, key] = plain_fit(rest[:, 0], rest[:, 1], score) if len(rest) else None
    return out


def made_up_rows(digits):
    rng = random.Random(digits)
    rows = [(1, f"{1990 + i % 4}, place {i}", float(rng.random() < 0.3), round(rng.random(), digits)) for i in range(80)]
    return rows + [(2, f"2000, place {i}", float(i % 2), 0.5) for i in range(4)] + [(3, "2001, a", 1.0, 0.2), (3, "2002, a", 0.0, 0.9)]


@pytest.mark.parametrize(("digits", "size"), [(1, 10_000), (3, 3)])
def test_equals_a_plain_fit(spark, monkeypatch, digits, size):
    monkeypatch.setattr(calibration, "SCORES", size)
    monkeypatch.setattr(calibration, "RANGES", 4)
    rows = made_up_rows(digits)
    scored = spark.createDataFrame(rows, "run_id long, key_id string, label double, score double")
    found = calibration.calibrated_scores(scored).collect()
    assert len(found) == len(rows)
    want = expected(rows)
    assert {(r.run_id, r.key_id): r.calibrated for r in found} == {k: v if v is None else pytest.approx(v) for k, v in want.items()}


def test_no_rows_and_missing_scores(spark):
    schema = "run_id long, key_id string, label double, score double"
    assert calibration.calibrated_scores(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "2000, a", 1.0, 0.4), (1, "2001, a", 0.0, None), (1, "2001, b", 0.0, float("nan"))]
    found = {r.key_id: r.calibrated for r in calibration.calibrated_scores(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"2000, a": None, "2001, a": None, "2001, b": None}


def test_earlier_runs_keep_the_order_of_scores(spark):
    rows = evaluation.calibrated_scores(spark, data_dir("odd")).collect()
    assert len(rows) == len({(r.run_id, r.key_id) for r in rows})
    groups = {}
    for r in rows:
        assert r.calibrated is None or 0 <= r.calibrated <= 1
        groups.setdefault((r.run_id, r.key_id.split(",")[0]), []).append((r.score, r.calibrated))
    for pairs in groups.values():
        values = [v for _, v in sorted(pairs)]
        assert values == sorted(values)
