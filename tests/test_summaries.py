"""Profiles from saved summaries against all lines."""

import duckdb
import pytest

from helpers import data_dir
from trendforest.jobs import outcomes
from trendforest.operators import summaries
from trendforest.sources import tables


def profile(df):
    return {(r.cause_name, r.sex, r.year_id): r for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_stays_within_its_errors(spark, folder):
    found = profile(outcomes.profile_outcome_files(spark, data_dir(folder)))
    path = tables.table_location(data_dir(folder), "mortality_rates")
    lines = f"(SELECT DISTINCT ON (source_file, line_no) * REPLACE (CASE WHEN isnan(mx) THEN NULL ELSE mx END AS mx) FROM '{path}')"
    exact = duckdb.sql(
        f"SELECT cause_name, sex, year_id, count(*), count(*) - count(mx), count(DISTINCT location_id), list(mx ORDER BY mx) FILTER (mx IS NOT NULL) FROM {lines} GROUP BY ALL"
    ).fetchall()
    assert len(exact) == len(found)
    for *key, rows, missing, locations, rates in exact:
        r = found[tuple(key)]
        assert (r.lines, r.missing) == (rows, missing) and abs(r.locations - locations) <= 0.05 * locations
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            if not rates:
                assert value is None
                continue
            n = len(rates)
            first, last = sum(v < value for v in rates) + 1, sum(v <= value for v in rates)
            assert first <= q * n + 0.01 * n + 1 and last >= q * n - 0.01 * n - 1 and value in rates


def test_a_file_summarised_again_replaces_its_summary(spark, tmp_path):
    schema = "source_file string, line_no long, cause_name string, sex string, year_id int, location_id long, mx double"
    first = [("a", i, "flu", "Both", 2000, i % 50, float(i)) for i in range(100)] + [("b", 1, "flu", "Both", 2000, 7, None)]
    again = [("b", i, "flu", "Both", 2000, 100 + i, 200.0 + i) for i in range(10)] + [("b", 3, "flu", "Both", 2000, 103, 203.0)]
    path = str(tmp_path / "summaries")
    summaries.save_summaries(spark.createDataFrame(first, schema), path)
    before = summaries.saved_profile(spark, path).first()
    assert (before.lines, before.missing, before.locations, before.p50) == (101, 1, 50, 49.0)
    summaries.save_summaries(spark.createDataFrame(again, schema), path)
    after = summaries.saved_profile(spark, path).first()
    assert (after.lines, after.missing, after.locations) == (110, 0, 60)
    summaries.save_summaries(spark.createDataFrame([], schema), path)
    assert summaries.saved_profile(spark, path).first() == after
    alone = summaries.profile_summaries(summaries.save_summaries(spark.createDataFrame(again, schema), path, only_these=True)).first()
    assert (alone.lines, alone.p10) == (10, 200.0)
