"""Contributions add up to scores; shuffling costs what a feature tells."""

import random

import pytest

from helpers import data_dir
from trendforest.jobs import study as jobs
from trendforest.plans import study
from trendforest.sources.schemas import FEATURE_NAMES, TRAINING_FEATURES


def test_contributions_add_up_to_the_score(spark):
    rows = jobs.explain_forecasts(spark, data_dir("sf0.001")).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.key_id, r.rise_score), []).append(r)
    assert len(rows) > 0 and len({r.baseline for r in rows}) == 1
    for (_, score), parts in groups.items():
        times = len(parts) // 15  # repeated rows are explained each time
        assert {p.feature for p in parts} == set(TRAINING_FEATURES)
        assert parts[0].baseline + sum(p.contribution for p in parts) / times == pytest.approx(score, abs=1e-6)
    assert any(r.contribution for r in rows)


def test_shuffling_a_planted_feature_costs_most(spark):
    rng, rows = random.Random(9), []
    for cause, share in {"a": 0.4, "b": 0.3, "never": 0.0}.items():
        for i in range(400):  # made-up rows: the class is planted in one feature, another is constant
            rising = int(rng.random() < share)
            value = lambda name: 3 if name == "days_co" else rng.randint(0, 40) + (50 * rising if name == "days_pm25" else 0)
            rows.append((cause, f"{i}, {cause}", rising, *[value(raw) for raw, _ in FEATURE_NAMES]))
    labelled = spark.createDataFrame(rows, ["cause_name", "key_id", "class", *[raw for raw, _ in FEATURE_NAMES]])
    found = study.permutation_importance_by_cause(labelled).collect()
    names = dict(FEATURE_NAMES)
    assert len(found) == 45
    for cause in "ab":
        by = {r.feature: r for r in found if r.cause_name == cause}
        top = by[names["days_pm25"]]
        assert top.rank == 1 and top.auroc > 0.8 and top.auroc_drop > 0.2 and top.labelled_rows == 400
        assert by[names["days_co"]].auroc_drop == 0
    never = [r for r in found if r.cause_name == "never"]
    assert [r.feature for r in sorted(never, key=lambda r: r.rank)] == TRAINING_FEATURES and all(r.auroc is None for r in never)
