"""The year-neighbour panel on a hand-worked state file, with odd rows."""

import math

import pytest
from pyspark.sql import Row

from helpers import data_dir
from trendforest.jobs import outcomes as outcome_jobs
from trendforest.operators import common
from trendforest.operators.panel import build_panel, county_lines, outcome_panel
from trendforest.operators.filters import label_trend
from trendforest.sources import tables
from trendforest.sources.schemas import MORTALITY_SCHEMA

COPD = "Chronic obstructive pulmonary disease"


def line(no, name, year, mx, cause=COPD, sex="Both", age="Age-standardized", file="mort_ohio.CSV"):
    return Row(
        source_file=file, line_no=no, measure_id=1, measure_name="Deaths", location_id=no, location_name=name,
        fips=None, cause_id=508, cause_name=cause, sex_id=3, sex=sex, age_id=27, age_name=age, year_id=year,
        metric="Rate, per 100,000", mx=mx, upper=None if mx is None else mx + 1, lower=None if mx is None else mx - 1,
    )


def state_file(spark):
    # Made-up rates of one invented state file; the first line names the state.
    cells = {
        "Ohio": [20, 21, 22, 23, 24],
        "Lake County": [10, 11, 11, 9, 9.5],
        "Gap County": [5, 6, None, 7, 8],
        "Late County": [None, None, 3, 4, 2],
        "Acadia Parish": [1, 2, None, None, None],
    }
    rows, no = [], 2
    for name, values in cells.items():
        for year, mx in zip(range(1980, 1985), values):
            if mx is not None:
                rows.append(line(no, name, year, float(mx)))
                no += 1
    # Odd rows: another cause and sex, a repeated line, a note after a tab and a
    # non-breaking space, and a NaN rate.
    rows.append(line(900, "Lake County", 1980, 50.0, cause="Asthma"))
    rows.append(line(901, "Lake County", 1980, 50.0, sex="Male"))
    rows.append(rows[6])
    rows.append(line(902, "Tab County\t(split 1987)", 1980, 1.0))
    rows.append(line(903, "Tab County", 1981, float("nan")))
    rows.append(line(904, "Nbsp County\xa0(note)", 1982, 2.0))
    rows.append(line(905, "nbsp county", 1983, 3.0))
    rows.append(line(906, "NBSP COUNTY", 1981, 1.5))
    return spark.createDataFrame(rows, MORTALITY_SCHEMA)


def test_hand_worked_panel(spark):
    lines = county_lines(state_file(spark))
    panel = label_trend(outcome_panel(lines, 1980, 1984))
    got = sorted(((r.key_id, r.p_mx, r.mx, r.n_mx, r["class"]) for r in panel.collect()), key=repr)
    assert got == sorted([
        ("1980, ohio, lake county", None, 10.0, 11.0, 1),
        ("1981, ohio, lake county", 10.0, 11.0, 11.0, 0),
        ("1982, ohio, lake county", 11.0, 11.0, 9.0, 0),
        ("1983, ohio, lake county", 11.0, 9.0, 9.5, 1),
        ("1980, ohio, gap county", None, 5.0, 6.0, 1),
        ("1983, ohio, late county", 3.0, 4.0, 2.0, 0),
        ("1980, ohio, acadia parish", None, 1.0, 2.0, 1),
        ("1980, ohio, tab county", None, 1.0, None, 0),
        ("1982, ohio, nbsp county", 1.5, 2.0, 3.0, 1),
    ], key=repr)


def test_duplicate_county_year_multiplies(spark):
    rows = [
        line(2, "Ohio", 1980, 1.0),
        line(3, "Lake County", 1980, 1.0),
        line(4, "Lake County", 1981, 2.0),
        line(5, "Lake County", 1981, 2.5, age="All Ages"),
        line(6, "Lake County", 1982, 3.0),
        line(7, "Lake County", 1982, 3.5, age="All Ages"),
    ]
    lines = county_lines(spark.createDataFrame(rows, MORTALITY_SCHEMA))
    panel = build_panel(lines, 1980, 1983).collect()
    assert sum(1 for r in panel if r.year_id == 1980) == 2
    assert sum(1 for r in panel if r.year_id == 1981) == 4
    assert all(not (isinstance(r.mx, float) and math.isnan(r.mx)) for r in panel)


def test_panel_is_one_shuffle(spark):
    lines = county_lines(state_file(spark))
    plan = build_panel(lines, 1980, 1984)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [outcome_jobs.read_state_files, outcome_jobs.duplicate_location_years])
def test_more_lines_take_more_tasks(spark, monkeypatch, job):
    lines = tables.read_mortality(spark, data_dir("sf0.001")).count()
    monkeypatch.setattr(common, "TASK_ROWS", 500)
    assert lines > 10_000 and job(spark, data_dir("sf0.001")).rdd.getNumPartitions() == -(-lines // 500)
