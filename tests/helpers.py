"""Where the test tables lie, and comparison of results with SQL over the same tables."""

import math
import os

import duckdb

TABLES = ["mortality_rates", "air_quality_annual", "air_quality_releases", "holdout_predictions", "forest_grid"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(directory: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(directory, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(df, directory: str, sql: str):
    columns, expected = duckdb_rows(directory, sql)
    assert df.columns == list(columns)
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want)
    assert got == want
