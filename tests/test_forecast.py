"""Forecasts and the yearly backtest on small made-up rows."""

import random

import pytest

from trendforest.plans import forecast
from trendforest.sources.schemas import CLASS_COLUMN, FEATURE_NAMES, TRAINING_FEATURES

RAW = [raw for raw, _ in FEATURE_NAMES]


def labelled_rows(spark, years, classes=(0, 1), seed=3):
    """Made-up rows of which those with much fine dust rise; the rising ones are the majority."""
    rng = random.Random(seed)
    rows = []
    for year in years:
        for i in range(40):
            rising = classes[min(i % 3, len(classes) - 1)]
            rows.append((f"{year}, somewhere, {i} county", year, rising, *[rng.randint(0, 20) + 40 * rising * (r == "days_pm25") for r in RAW]))
    return spark.createDataFrame(rows, ", ".join(["key_id string", "year_id int", "class int", *[f"{r} int" for r in RAW]]))


def training(rows):
    return forecast.training_rows(rows)[0]


def test_score_is_the_chance_of_rising_and_survives_saving(spark, tmp_path):
    rows = training(labelled_rows(spark, [2000]))
    fitted = forecast.fit_rise_forest(rows)
    assert fitted.rising_label == 0  # rising is the more frequent class here
    scored = forecast.score_rise(fitted, rows).orderBy("key_id").collect()
    mean = {c: sum(r.rise_score for r in scored if r[CLASS_COLUMN] == c) for c in (0.0, 1.0)}
    assert mean[1.0] / 26 > 0.5 > mean[0.0] / 14
    again = forecast.score_rise(forecast.saved(fitted, str(tmp_path / "forest")), rows).orderBy("key_id").collect()
    assert [r.rise_score for r in again] == [r.rise_score for r in scored]


def test_open_rows_and_forecast_without_a_forest(spark):
    assert forecast.fit_rise_forest(training(labelled_rows(spark, [2000], classes=(1,)))) is None
    values = [1] * len(RAW)
    rows = [("known", "s", "c", 2000, *values), ("open", "s", "c", 2001, *values), ("open", "s", "c", 2001, *values),
            ("gap", "s", "c", 2001, None, *values[1:])]
    clean = spark.createDataFrame(rows, ", ".join(["key_id string, state string, county string, year int", *[f"{r} int" for r in RAW]]))
    complete, rest = forecast.open_exposures(clean, clean.where("key_id = 'known'"))
    assert [r.key_id for r in complete.collect()] == ["open", "open"] and [r.key_id for r in rest.collect()] == ["gap"]
    assert set(TRAINING_FEATURES) <= set(complete.columns)
    assert [(r.rise_score, r.predicted_class) for r in forecast.forecast(None, complete).collect()] == [(None, None)] * 2


def test_backtest_learns_from_earlier_years_only(spark):
    rows = labelled_rows(spark, [2000, 2001, 2003])
    found = forecast.yearly_backtest(rows).orderBy("year_id").collect()
    assert [(r.year_id, r.train_rows, r.test_rows, r.rising) for r in found] == [(2000, 0, 40, 26), (2001, 40, 40, 26), (2003, 80, 40, 26)]
    assert found[0].auroc is None and found[1].auroc > 0.9
    later = rows.where("year_id < 2003").unionByName(labelled_rows(spark, [2003], seed=9))
    changed = forecast.yearly_backtest(later).orderBy("year_id").collect()
    assert changed[1].auroc == pytest.approx(found[1].auroc)
