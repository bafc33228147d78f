"""Cleaning of the annual air-quality rows.

Raw rows are text.  Header lines repeated inside the concatenated file are dropped, values are
typed by strict parsing, and rows holding a value that is not a number of its type go to a
quarantine output instead of the result.  Missing values (NULL, empty, blank) become NULL
and the row stays.  Every step is a per-row projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendforest.functions.keys import exposure_key
from trendforest.functions.parsing import parse_columns
from trendforest.operators.filters import drop_repeated_headers
from trendforest.sources.schemas import (
    EXPOSURE_COLUMNS,
    EXPOSURE_TYPES,
    NUMERIC_EXPOSURES,
)



def typed_exposures(raw: DataFrame) -> DataFrame:
    """Raw rows with typed values, ``key_id``, ``_bad`` and ``_missing`` flags.

    ``_bad`` is true when some value is present but not a number of its type; ``_missing``
    when some value is NULL, empty or blank.  ``_year_text`` keeps the year as delivered.
    """
    keyed = raw.select(
        "*",
        exposure_key("year", "state", "county").alias("key_id"),
        F.col("year").alias("_year_text"),
    )
    keep = ["source_file", "state", "county", "key_id", "_year_text"]
    return parse_columns(keyed, EXPOSURE_TYPES, keep)


def clean_exposures(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(clean, quarantined)`` rows of the raw air-quality table.

    ``clean`` has the 19 typed columns and ``key_id``, one row per kept input row, repeated
    rows included.  ``quarantined`` holds the rows with a non-numeric value: file, state,
    county and year as delivered, plus ``key_id``.
    """
    rows = typed_exposures(drop_repeated_headers(raw))
    clean = rows.where(~F.col("_bad")).select(*EXPOSURE_COLUMNS, "key_id")
    quarantined = rows.where(F.col("_bad")).select(
        "source_file", "state", "county", F.col("_year_text").alias("year"), "key_id"
    )
    return clean, quarantined


RELEASE_ORDER = ["released_at", "entry_id"]


def released_rows(releases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` rows of the releases, each ``entry_id`` once, with time and entry of release."""
    raw = drop_repeated_headers(releases.dropDuplicates(["entry_id"]))
    keyed = raw.select("*", exposure_key("year", "state", "county").alias("key_id"), F.col("year").alias("_year_text"))
    rows = parse_columns(keyed, EXPOSURE_TYPES, ["source_file", "state", "county", "key_id", "_year_text", *RELEASE_ORDER])
    clean = rows.where(~F.col("_bad")).select(*EXPOSURE_COLUMNS, "key_id", *RELEASE_ORDER)
    quarantined = rows.where(F.col("_bad")).select(
        "source_file", "state", "county", F.col("_year_text").alias("year"), "key_id", *RELEASE_ORDER
    )
    return clean, quarantined


def exposure_history(releases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(history, quarantined)``: every version of each county-year, and when it was valid.

    A version begins with the release that changed one of the 16 numbers and is valid from
    then on until the next begins; ``valid_to`` is NULL for the last.  Of several rows in one
    release the greatest ``entry_id`` counts.
    """
    clean, quarantined = released_rows(releases)
    columns = [*EXPOSURE_COLUMNS, "key_id", "released_at"]
    told = clean.groupBy("key_id", F.col("released_at").alias("_at")).agg(F.max_by(F.struct(*columns), "entry_id").alias("_row"))
    in_time = Window.partitionBy("key_id").orderBy("released_at")
    numbers = F.struct(*NUMERIC_EXPOSURES)
    marked = told.select("_row.*").withColumn("_before", F.lag(numbers).over(in_time))
    begun = marked.where(F.col("_before").isNull() | ~numbers.eqNullSafe(F.col("_before")))
    return begun.select(
        *EXPOSURE_COLUMNS, "key_id", F.col("released_at").alias("valid_from"), F.lead("released_at").over(in_time).alias("valid_to")
    ), quarantined


def exposures_as_of(history: DataFrame, time) -> DataFrame:
    """The exposure table as it was known at ``time`` (a timestamp without zone, or its text)."""
    at = F.lit(time).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).drop("valid_from", "valid_to")


def current_exposures(releases: DataFrame, current: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Return ``(current, quarantined)``: the latest clean release of each county-year.

    Later ``released_at`` wins, then the greater ``entry_id``; a row counts whole, with its
    missing values.  Give the ``current`` table of earlier releases to bring it up to date:
    releases may come in any order and more than once.
    """
    clean, quarantined = released_rows(releases)
    columns = clean.columns
    if current is not None:
        clean = clean.unionByName(current.select(*columns))
    latest = clean.groupBy("key_id").agg(F.max_by(F.struct(*columns), F.struct(*RELEASE_ORDER)).alias("_row"))
    return latest.select("_row.*"), quarantined


def exposure_key_rows(raw: DataFrame) -> DataFrame:
    """source_file, state, county, year and ``key_id`` of every non-header row."""
    return drop_repeated_headers(raw).select(
        "source_file", "state", "county", "year",
        exposure_key("year", "state", "county").alias("key_id"),
    )


def exposure_quarantine(raw: DataFrame) -> DataFrame:
    """Rows that cannot become training rows, with the reason.

    ``header`` for a repeated header line; else ``not_numeric`` if a value among year and
    the 16 numeric columns is present but not a number of its type; else ``missing`` if one
    of them is NULL, empty or blank.
    """
    rows = typed_exposures(raw)
    header = F.col("_year_text").eqNullSafe(F.lit("Year"))
    reason = (
        F.when(header, F.lit("header"))
        .when(F.col("_bad"), F.lit("not_numeric"))
        .when(F.col("_missing"), F.lit("missing"))
    )
    return rows.select(
        "source_file", "state", "county", F.col("_year_text").alias("year"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def conflicting_exposures(clean: DataFrame) -> DataFrame:
    """Keys carried by two or more rows: how many rows and how many distinct value tuples.

    Exact copies give ``versions = 1``; a revised repeat gives more.  NULLs compare equal.
    One aggregation per key (partial aggregation first), then one per key over its versions.
    """
    # The typed tuple is encoded as one JSON text (NULL fields omitted, so NULLs compare
    # equal); grouping on two columns keeps the optimizer's work small.
    version = F.to_json(F.struct(*[F.col(n) for n in NUMERIC_EXPOSURES]))
    per_version = (
        clean.where(F.col("key_id").isNotNull())
        .groupBy("key_id", version.alias("_version"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_version.groupBy("key_id")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("versions"))
        .where(F.col("rows") >= 2)
    )
