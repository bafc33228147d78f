"""Keep the cleaned air-quality table current as new yearly files arrive.

Air-quality files are read as a file stream under the declared text schema and cleaned
with the same expressions as the batch job.  Cleaned rows and quarantined rows go to two
Parquet file sinks, each with its own checkpoint.  The file sink records every committed
batch in its metadata log and the checkpoint records which files were read, so a stop and
restart at any point neither loses nor repeats rows; readers of the sink folder see
committed batches only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendforest.operators.exposures import clean_exposures
from trendforest.sources.schemas import EXPOSURE_TEXT_SCHEMA


@dataclass
class IngestPaths:
    table: str  # cleaned exposure rows (file sink)
    quarantine: str  # rows with a value that is not a number (file sink)
    checkpoints: str  # one sub-folder per streaming query

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        root = root.rstrip("/")
        return cls(f"{root}/exposures", f"{root}/quarantine", f"{root}/_checkpoints")


def exposure_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw air-quality rows of every file arriving under ``source_dir`` that matches ``glob``.

    ``source_dir`` may be a path pattern; a match that is a folder stands for its files.
    """
    reader = spark.readStream.schema(EXPOSURE_TEXT_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    paths: IngestPaths,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
):
    """Start the two streaming queries; returns them (cleaned rows, quarantined rows).

    ``available_now`` processes what has arrived and stops; otherwise the queries keep
    running and pick up new files every ``processing_time``.
    """
    raw = exposure_stream(spark, source_dir, glob, max_files_per_trigger)
    clean, quarantined = clean_exposures(raw)
    queries = []
    for name, df, out in (("exposures", clean, paths.table), ("quarantine", quarantined, paths.quarantine)):
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{paths.checkpoints}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        queries.append(writer.start(out))
    return tuple(queries)


def ingest_available(
    spark: SparkSession,
    source_dir: str,
    paths: IngestPaths,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file that has arrived, wait for both queries, and return the table."""
    for query in start_ingest(spark, source_dir, paths, glob, max_files_per_trigger):
        query.awaitTermination()
    return read_ingested(spark, paths)


def read_ingested(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The cleaned exposure table as committed so far."""
    return spark.read.schema(_clean_schema(spark)).parquet(paths.table)


def _clean_schema(spark: SparkSession):
    empty = spark.createDataFrame([], EXPOSURE_TEXT_SCHEMA)
    clean, _ = clean_exposures(empty)
    return clean.schema
