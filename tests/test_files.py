"""CSV and text sinks read back exactly."""

import re

import pytest
from pyspark.sql import types as T

from trendforest.functions.parsing import parse_columns
from trendforest.operators.exposures import clean_exposures, exposure_quarantine
from trendforest.sources.schemas import EXPOSURE_TEXT_SCHEMA


def test_strict_number_parsing(spark):
    # Made-up text values, some deliberately malformed.
    values = [" 12 ", "12.0", "12.5", "1e3", "", "   ", "abc", "NaN", "12d", None, "3000000000"]
    df = spark.createDataFrame([(v, v) for v in values], "i string, d string")
    out = parse_columns(df, {"i": T.IntegerType(), "d": T.DoubleType()}, []).collect()
    ints = [r.i for r in out]
    assert ints == [12, 12, None, None, None, None, None, None, None, None, None]
    doubles = [r.d for r in out]
    assert doubles == [12.0, 12.0, 12.5, 1000.0, None, None, None, None, None, None, 3e9]
    bad = [r._bad for r in out]
    assert bad == [False, False, True, True, False, False, True, True, True, False, True]


def test_cleaning_is_compiled(spark, capsys):
    # The JVM only ever interprets generated methods of more than 8,000 bytes.
    raw = spark.createDataFrame([], EXPOSURE_TEXT_SCHEMA)
    for df in (*clean_exposures(raw), exposure_quarantine(raw)):
        df.explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000
