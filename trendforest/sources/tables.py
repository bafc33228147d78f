"""Readers of the study's tables, each validated against its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendforest.sources import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it under another type."""


def validate_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Select the declared columns by name, failing on a missing column or another type.

    Nothing is cast: a value of another type must fail the read rather than be guessed.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: T.StructType) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and check it against ``declared``."""
    return validate_schema(spark.read.parquet(table_location(data_dir, name)), declared, name)


def read_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenated per-state mortality lines, one row per physical line (copies included)."""
    return read_table(spark, data_dir, "mortality_rates", schemas.MORTALITY_SCHEMA)


def read_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenated annual air-quality rows; every value is text, exactly as delivered."""
    return read_table(spark, data_dir, "air_quality_annual", schemas.EXPOSURE_TEXT_SCHEMA)


def read_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored hold-out rows of earlier runs."""
    return read_table(spark, data_dir, "holdout_predictions", schemas.HOLDOUT_SCHEMA)


def read_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate forest settings, one row per candidate."""
    return read_table(spark, data_dir, "forest_grid", schemas.GRID_SCHEMA)
