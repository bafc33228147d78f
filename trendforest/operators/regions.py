"""The state each mortality file belongs to.

A state file names its state only on its first line (the statewide row with the smallest
line number).  The region is taken before any filtering, from one partial aggregate per file,
and joined back with a size-checked broadcast: the table has one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.operators.common import bounded_broadcast


def file_regions(lines: DataFrame) -> DataFrame:
    """One row per file: ``source_file`` and ``region``, the name on its smallest line number."""
    return lines.groupBy("source_file").agg(
        F.min_by("location_name", "line_no").alias("region")
    )


def with_region(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach each line's region (an equi-join on the file, broadcast when small enough)."""
    return lines.join(bounded_broadcast(regions), "source_file", "inner")


def distinct_lines(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each (source_file, line_no) once: repeated lines are copies of an interrupted upload.

    ``partitions`` (see ``common.enough_partitions``) keeps what one task holds the same however many lines there are.
    """
    dealt = lines if partitions is None else lines.repartition(partitions, "source_file", "line_no")
    return dealt.dropDuplicates(["source_file", "line_no"])


def attach_file_region(mortality: DataFrame) -> DataFrame:
    """source_file, line_no, location_id, location_name and the file's region, one row per line."""
    regions = file_regions(mortality)
    lines = distinct_lines(
        mortality.select("source_file", "line_no", "location_id", "location_name")
    )
    return with_region(lines, regions).select(
        "source_file", "line_no", "location_id", "location_name", "region"
    )


def drop_region_totals(df: DataFrame) -> DataFrame:
    """Remove statewide lines (named exactly like their region); a NULL name is kept."""
    return df.where(~F.col("location_name").eqNullSafe(F.col("region")))
