"""Keep the labelled table current while mortality files and air-quality releases keep arriving.

Both inputs are read as streams by one query, so one writer brings all tables up to date.  The
lines and the latest readings received so far are kept in versioned tables, cut into parts by
place: the last part of a county-year key, which both inputs know without each other.  A batch
replaces only the parts whose places it touches, and only their labelled rows are computed
anew.  A state file names its state on its first line; if that line comes late, the parts of
all its places are touched.

Taking in a row twice changes nothing, so a batch that is repeated after a stop does no harm.
The states of the files are stored last: until then a repeated batch finds the same changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforest.config import written
from trendforest.functions.keys import location_part
from trendforest.operators.exposures import current_exposures
from trendforest.operators.labelled import labelled_table
from trendforest.operators.panel import county_lines, outcome_panel
from trendforest.sources.schemas import DEFAULT_CAUSE, DEFAULT_SEX, EXPOSURE_TEXT_SCHEMA, FIRST_YEAR, LAST_YEAR, MORTALITY_SCHEMA
from trendforest.sources.versions import find_version, read_table, read_version, write_table

RELEASE_SCHEMA = T.StructType(
    [T.StructField("entry_id", T.LongType()), T.StructField("released_at", T.TimestampNTZType()), *EXPOSURE_TEXT_SCHEMA.fields]
)
#: Parts of each table.  More parts mean less work for a small batch, and more files.
PARTS = 32
_PLACE = "place_part"


def _place(location: Column, parts: int) -> Column:
    last = F.substring_index(location, ", ", -1)
    return F.pmod(F.xxhash64(last), F.lit(parts)).cast("int").alias(_PLACE)


def _held(spark: SparkSession, path: str, like: DataFrame, parts: list[int] | None = None) -> DataFrame:
    """What the table holds in the given parts; nothing if it hasn't been written yet."""
    found = find_version(spark, path)
    if found is None:
        return like.limit(0)
    return read_version(spark, found, None if parts is None else [str(p) for p in parts])


def _touched(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.select(_PLACE).distinct().collect()}  # at most as many as there are parts


def apply_arrivals(lines: DataFrame, releases: DataFrame, root: str, batch: str, parts: int = PARTS) -> None:
    """Take newly arrived mortality lines and air-quality releases into the tables under ``root``."""
    spark = lines.sparkSession
    first = lines.groupBy("source_file").agg(F.min("line_no").alias("line_no"), F.min_by("location_name", "line_no").alias("region"))
    known = _held(spark, f"{root}/regions", first)
    regions = first.unionByName(known).groupBy("source_file").agg(F.min("line_no").alias("line_no"), F.min_by("region", "line_no").alias("region"))
    regions = written(regions, "regions")
    before = known.select("source_file", F.col("region").alias("_before"))
    renamed = regions.join(before, "source_file").where(~F.col("region").eqNullSafe(F.col("_before"))).select("source_file")

    # County lines of the study only; the state rows among them are told by the region later.
    wanted = (F.col("cause_name") == DEFAULT_CAUSE) & (F.col("sex") == DEFAULT_SEX) & F.col("year_id").between(FIRST_YEAR, LAST_YEAR)
    new = written(lines.where(wanted).select("*", _place(location_part("location_name"), parts)), "arrived-lines")
    touched = _touched(new)
    if touched:
        all_lines = _held(spark, f"{root}/lines", new, sorted(touched)).unionByName(new).dropDuplicates(["source_file", "line_no"])
        write_table(all_lines, f"{root}/lines", _PLACE, touched)
    if renamed.count():
        touched |= _touched(_held(spark, f"{root}/lines", new).join(renamed, "source_file", "left_semi"))

    placed = written(releases.select("*", _place(F.concat(F.lower("county"), F.lit(" county")), parts)), "arrived-releases")
    told = _touched(placed)
    if told:
        like, _ = current_exposures(placed.limit(0))
        held = _held(spark, f"{root}/readings", like.withColumn(_PLACE, F.lit(0)), sorted(told))
        current, quarantined = current_exposures(placed, held)
        current = current.withColumn(_PLACE, _place(F.concat(F.lower("county"), F.lit(" county")), parts))
        write_table(current, f"{root}/readings", _PLACE, told)
        write_table(quarantined.withColumn("batch", F.lit(batch)), f"{root}/quarantine", "batch", [batch])
        touched |= told

    if touched:
        some = sorted(touched)
        held = _held(spark, f"{root}/lines", new, some)
        panel = outcome_panel(county_lines(held.drop(_PLACE), regions=regions.drop("line_no")))
        readings = _held(spark, f"{root}/readings", current_exposures(placed.limit(0))[0], some)
        rows = labelled_table(readings, panel)
        write_table(rows.withColumn(_PLACE, _place(F.concat(F.lower("county"), F.lit(" county")), parts)), f"{root}/labelled", _PLACE, touched)
    write_table(regions, f"{root}/regions")


def start_ingest(
    spark: SparkSession, lines_dir: str, releases_dir: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True,
    parts: int = PARTS,
):
    """Start the query that keeps the tables under ``root`` current; returns it.

    The inputs are folders of Parquet files, or patterns for them.  With ``available_now`` it
    takes in what has arrived and stops, otherwise it goes on.  ``parts`` must stay the same.
    """

    def stream(schema: T.StructType, path: str, name: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path).select(F.struct(*schema.names).alias(name))

    both = stream(MORTALITY_SCHEMA, lines_dir, "line").unionByName(stream(RELEASE_SCHEMA, releases_dir, "release"), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(_batches(root, parts)).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _batches(root: str, parts: int) -> Callable[[DataFrame, int], None]:
    def take_in(rows: DataFrame, batch: int) -> None:
        arrived = written(rows, "arrived")
        lines, releases = (arrived.where(F.col(c).isNotNull()).select(f"{c}.*") for c in ("line", "release"))
        apply_arrivals(lines, releases, root, str(batch), parts)

    return take_in


def read_labelled(spark: SparkSession, root: str) -> DataFrame:
    """The labelled table as last brought up to date."""
    return read_table(spark, f"{root}/labelled").drop(_PLACE)
