"""Match places of the outcome side with counties of the exposure side whose names differ.

Both sides name a place their own way: one adds "parish" or "borough", one misspells.  Names
within a few edits are found by a set-similarity join.  A name is cut into pairs of adjacent
characters; one edit changes two of them at most, so of two names within k edits each keeps all
but 2k pairs.  Ordered alike, the first 2k + 1 pairs of both must then share one.  Only names
that meet in such a pair are compared, by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.functions.keys import location_part

#: What follows the name proper in an outcome location.
SUFFIX = " (county|parish|borough|census area)$"


def _first_pairs(name: Column, max_edits: int) -> Column:
    """The pairs of a name that come first in a fixed order; short names also share a mark."""
    framed = F.concat(F.lit("\x02"), name, F.lit("\x03"))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length(name) + 1), lambda i: F.substring(framed, i, F.lit(2)))
    ordered = F.array_sort(F.transform(F.array_distinct(pairs), lambda p: F.struct(F.xxhash64(p).alias("h"), p.alias("pair"))))
    first = F.slice(ordered, 1, 2 * max_edits + 1)["pair"]
    # A name of so few pairs may share none with one that is max_edits longer.
    return F.when(F.size(ordered) <= 3 * max_edits, F.concat(first, F.array(F.lit("")))).otherwise(first)


def match_counties(places: DataFrame, counties: DataFrame, max_edits: int = 1) -> DataFrame:
    """``state``, ``county``, ``location`` and ``edits``: the place that each county belongs to.

    ``places`` has ``state`` and ``location``, ``counties`` has ``state`` and ``county``, all in
    lower case.  A county belongs to the place of its state whose name, without a suffix such as
    " parish", is the fewest edits away, at most ``max_edits``; if two places are equally near,
    to none.  Nulls match nothing.
    """
    named = places.distinct().select("state", "location", F.regexp_replace("location", SUFFIX, "").alias("name"))
    left = named.select("*", F.explode(_first_pairs(F.col("name"), max_edits)).alias("pair"))
    right = counties.distinct().select("state", "county", F.explode(_first_pairs(F.col("county"), max_edits)).alias("pair"))
    near = F.levenshtein("name", "county", max_edits)
    met = left.join(right, ["state", "pair"]).where(F.abs(F.char_length("name") - F.char_length("county")) <= max_edits)
    pairs = met.select("state", "county", "location", near.alias("edits")).where(F.col("edits") >= 0).distinct()
    nearest = pairs.groupBy("state", "county", "edits").agg(F.min("location").alias("location"), F.count(F.lit(1)).alias("_places"))
    best = nearest.groupBy("state", "county").agg(F.min_by(F.struct("location", "edits", "_places"), "edits").alias("_best"))
    return best.select("state", "county", "_best.*").where(F.col("_places") == 1).drop("_places")


def place_years(panel: DataFrame) -> DataFrame:
    """``state``, ``location`` and ``year`` of the panel's rows, read from their keys."""
    # The location has no comma-free law, so it is computed anew; the state is what stands before it.
    location = location_part("location_name")
    year = F.char_length(F.col("year_id").cast("string")) + 3
    length = F.char_length("key_id") - F.char_length(location) - 2 - year + 1
    return panel.select(F.substring(F.col("key_id"), year, length).alias("state"), location.alias("location"), F.col("year_id").alias("year"))


def recover_unmatched_counties(panel: DataFrame, exposures: DataFrame, max_edits: int = 1) -> DataFrame:
    """Counties whose exposure rows the plain key join loses, with the place they belong to.

    ``shared_years`` counts the years in which both have rows.  Counties that the key join
    matches already are left out.
    """
    theirs = written(place_years(panel).distinct(), "place-years")
    ours = written(exposures.select(F.lower("state").alias("state"), F.lower("county").alias("county"), "year").distinct(), "county-years")
    matched = match_counties(theirs.select("state", "location"), ours.select("state", "county"), max_edits)
    matched = written(matched.where(F.col("location") != F.concat("county", F.lit(" county"))), "matched-counties")
    shared = matched.join(ours, ["state", "county"]).join(theirs, ["state", "location", "year"])
    years = shared.groupBy("state", "county").agg(F.count(F.lit(1)).alias("shared_years"))
    found = matched.join(years, ["state", "county"], "left")
    return found.select("state", "county", "location", "edits", F.coalesce("shared_years", F.lit(0)).cast("long").alias("shared_years"))


def renamed_exposures(exposures: DataFrame, matched: DataFrame) -> DataFrame:
    """The exposure rows of ``matched`` counties, with the key of the place they belong to."""
    at = matched.select(F.col("state").alias("_state"), F.col("county").alias("_county"), "location")
    rows = exposures.join(at, (F.lower("state") == F.col("_state")) & (F.lower("county") == F.col("_county")))
    key = F.concat(F.col("year").cast("string"), F.lit(", "), "_state", F.lit(", "), "location")
    return rows.withColumn("key_id", key).select(*exposures.columns)
