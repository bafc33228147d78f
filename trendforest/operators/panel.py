"""County-year panel: each line with its next-year and previous-year rates.

Neighbours are lines of the same file and location key, any age, exactly one year later or
earlier; a gap is never bridged.  A county-year held by two lines (a state that also has
``All Ages`` rows) multiplies: one output row per combination of neighbours.

Instead of one self-join per year, the panel is one shuffle on (source_file, location_key)
and one window sorted by year.  Two RANGE frames of exactly one year collect the next and
the previous lines (a handful per county-year), and ``explode`` emits the combinations.  The
same shuffle also removes repeated copies of a line, because copies share file and key.
Partitions are county series, never a whole file, so a state holding most rows does not
land in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforest.functions.keys import location_key, period_key
from trendforest.operators.common import nan_to_null
from trendforest.operators.regions import drop_region_totals, file_regions, with_region
from trendforest.sources.schemas import DEFAULT_CAUSE, DEFAULT_SEX, FIRST_YEAR, LAST_YEAR

_NEIGHBOUR = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("mx", T.DoubleType())]
)


def county_lines(
    mortality: DataFrame,
    causes: Iterable[str] | None = (DEFAULT_CAUSE,),
    sex: str | None = DEFAULT_SEX,
    first: int | None = None,
    last: int | None = None,
    regions: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Lines of the chosen causes and sex, without statewide rows, each line once.

    Adds ``region`` and ``location_key``; drops lines whose key is NULL (a missing name or a
    name that starts with a note).  ``causes=None`` keeps every cause.  ``regions`` (``source_file``,
    ``region``) is needed if ``mortality`` lacks the first lines of its files.  The result is hash
    partitioned by (source_file, location_key), ready for the neighbour window, into
    ``partitions`` (see ``common.enough_partitions``) or the session's number.
    """
    regions = file_regions(mortality) if regions is None else regions
    lines = mortality
    if causes is not None:
        lines = lines.where(F.col("cause_name").isin(list(causes)))
    if sex is not None:
        lines = lines.where(F.col("sex") == F.lit(sex))
    if first is not None and last is not None:
        lines = lines.where(F.col("year_id").between(first, last))
    lines = drop_region_totals(with_region(lines, regions))
    lines = lines.withColumn("location_key", location_key("region", "location_name")).where(
        F.col("location_key").isNotNull()
    )
    # Copies of a line share file and number.  Keeping one by key, on the shuffle that the
    # neighbour window needs anyway, lets columns that nobody reads be pruned from the scan.
    keys = ["source_file", "location_key"]
    dealt = lines.repartition(*keys) if partitions is None else lines.repartition(partitions, *keys)
    return dealt.dropDuplicates(["source_file", "location_key", "line_no"])


def _series_window(by: Sequence[str]) -> Window:
    return Window.partitionBy("source_file", "location_key", *by).orderBy("year_id")


def _neighbours(offset: int, by: Sequence[str]) -> Column:
    item = F.struct(F.col("line_no").alias("line_no"), nan_to_null("mx").alias("mx"))
    return F.collect_list(item).over(_series_window(by).rangeBetween(offset, offset))


def attach_next_period(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each line with every next-year neighbour; a line without one gives no row."""
    out = lines.select(
        "source_file", "line_no", "year_id", "location_key", nan_to_null("mx").alias("mx"),
        _neighbours(1, by).alias("_next"), *by,
    ).select("*", F.explode("_next").alias("_n"))
    return out.select(
        "source_file", "line_no", "year_id", "location_key", "mx",
        F.col("_n.line_no").alias("next_line_no"), F.col("_n.mx").alias("n_mx"), *by,
    )


def attach_previous_period(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each line with every previous-year neighbour; a line without one gives no row."""
    out = lines.select(
        "source_file", "line_no", "year_id", "location_key", nan_to_null("mx").alias("mx"),
        _neighbours(-1, by).alias("_prev"), *by,
    ).select("*", F.explode("_prev").alias("_p"))
    return out.select(
        "source_file", "line_no", "year_id", "location_key", "mx",
        F.col("_p.line_no").alias("prev_line_no"), F.col("_p.mx").alias("p_mx"), *by,
    )


def panel_rows(
    lines: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR, by: Sequence[str] = ()
) -> DataFrame:
    """All columns of each line with year in first..last-1, plus ``_n`` and ``_p`` neighbours.

    The first year needs only a next neighbour (``_p`` is NULL there); later years need both.
    Year ``last`` is never emitted.  ``mx`` has NaN replaced by NULL.
    """
    year = F.col("year_id")
    lines = lines.where(year.between(first, last))
    no_previous = F.array(F.lit(None).cast(_NEIGHBOUR))
    with_lists = lines.select(
        "*",
        _neighbours(1, by).alias("_next"),
        F.when(year == F.lit(first), no_previous).otherwise(_neighbours(-1, by)).alias("_prev"),
    ).where(year.between(first, last - 1))
    return (
        with_lists.select("*", F.explode("_next").alias("_n"))
        .select("*", F.explode("_prev").alias("_p"))
        .drop("_next", "_prev")
        .withColumn("mx", nan_to_null("mx"))
    )


def build_panel(
    lines: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR, by: Sequence[str] = ()
) -> DataFrame:
    """Line identities of the panel: each county-year with its neighbours' lines and rates."""
    rows = panel_rows(lines, first, last, by)
    return rows.select(
        "source_file", "line_no", "year_id", "location_key", "mx",
        F.col("_n.line_no").alias("next_line_no"), F.col("_n.mx").alias("n_mx"),
        F.col("_p.line_no").alias("prev_line_no"), F.col("_p.mx").alias("p_mx"),
        period_key("year_id", "location_key").alias("key_id"), *by,
    )


def outcome_panel(
    lines: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR, by: Sequence[str] = ()
) -> DataFrame:
    """The 16 outcome columns of each panel line, its county-year key and both neighbours' rates."""
    from trendforest.sources.schemas import OUTCOME_COLUMNS

    rows = panel_rows(lines, first, last, by)
    extra = [c for c in by if c not in OUTCOME_COLUMNS]
    return rows.select(
        *OUTCOME_COLUMNS,
        period_key("year_id", "location_key").alias("key_id"),
        F.col("_n.mx").alias("n_mx"),
        F.col("_p.mx").alias("p_mx"),
        *extra,
    )
