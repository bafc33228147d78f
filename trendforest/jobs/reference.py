"""Reference SQL of the queries whose results are exact, for checking them with DuckDB.

Each ``sql/<query>.sql`` states the query's result in plain SQL over views named after
the tables (``mortality_rates``, ``air_quality_annual``, ``holdout_predictions``, ...),
written independently of the Spark plan (for instance the panel as self-joins, AUROC as
a count over all pairs).  Queries that fit models or draw at random have none.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("trendforest.jobs").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("trendforest.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
