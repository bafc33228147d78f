"""Scores turned into probabilities that agree with the outcomes of other years.

For each run and year, the share of label 1 is fitted as a function of the score that never
falls, by least squares over the run's rows of all other years.  Such a fit pools neighbouring
scores into blocks, and pooling parts of the scores first does not change it.  So a run's scores
are cut into ranges that are pooled side by side; their blocks, far fewer than the scores, are
then pooled across ranges, some ranges at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.operators.common import bounded_broadcast
from trendforest.operators.ordering import global_rank, running_totals

#: Distinct scores of a range, and ranges whose blocks are pooled together at a time.
SCORES, RANGES = 10_000, 64
_BLOCK = ["low", "high", "rows", "ones"]


def pool(blocks: Iterable[tuple]) -> list[tuple]:
    """Merge neighbouring ``(low, high, rows, ones)`` until the share of ones rises throughout."""
    found: list[tuple] = []
    for low, high, rows, ones in blocks:
        while found and found[-1][3] * rows >= ones * found[-1][2]:
            low, _, more, more_ones = found.pop()
            rows, ones = rows + more, ones + more_ones
        found.append((low, high, rows, ones))
    return found


def fit_blocks(scored: DataFrame, by: str = "run_id", time: str = "year") -> DataFrame:
    """Per run and left-out year, the blocks of scores fitted on all its other years.

    Blocks are numbered from 1 by rising ``low`` and ``high`` score; ``share`` is their value.
    """
    kinds = {c: scored.schema[c].dataType.simpleString() for c in (by, time)}
    counts = scored.groupBy(by, "score", time).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("ones"))
    scores = counts.groupBy(by, "score").agg(F.collect_list(F.struct(time, "rows", "ones")).alias("cells"))  # one per year
    ranked = global_rank(scores, [F.col("score")], [by], "_rank").withColumn("range", F.floor((F.col("_rank") - 1) / SCORES))
    cells = written(ranked.select(by, "range", "score", F.inline("cells")), "calibration-cells")
    left_out = written(cells.select(by, "range").distinct().join(cells.select(by, time).distinct(), by), "left-out")

    def fit(part: pd.DataFrame, times: pd.DataFrame) -> pd.DataFrame:
        scores, at = np.unique(part["score"], return_inverse=True)
        sums = np.stack([np.bincount(at, part[c]) for c in ("rows", "ones")])
        out = []
        for year in times[time]:
            own = (part[time] == year).to_numpy()
            rest = sums - np.stack([np.bincount(at[own], part[c][own], len(scores)) for c in ("rows", "ones")])
            some = rest[0] > 0
            known = scores[some].tolist()
            rows, ones = rest[:, some].astype(np.int64).tolist()
            out.append(pd.DataFrame(pool(zip(known, known, rows, ones, strict=True)), columns=_BLOCK).assign(**{time: year}))
        return pd.concat(out).assign(**{by: part[by].iloc[0], "range": part["range"].iloc[0]})

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        rows = part.sort_values("low")[_BLOCK].itertuples(index=False, name=None)
        return pd.DataFrame(pool(rows), columns=_BLOCK).assign(**{c: part[c].iloc[0] for c in (by, time, "range")})

    schema = f"{by} {kinds[by]}, {time} {kinds[time]}, range long, low double, high double, rows long, ones long"
    blocks = written(cells.groupBy(by, "range").cogroup(left_out.groupBy(by, "range")).applyInPandas(fit, schema), "calibration-blocks")
    last = blocks.agg(F.max("range")).first()[0] or 0
    while last > 0:
        wider = blocks.withColumn("range", F.floor(F.col("range") / RANGES))
        blocks = written(wider.groupBy(by, time, "range").applyInPandas(merge, schema), "calibration-blocks")
        last //= RANGES
    number = F.row_number().over(Window.partitionBy(by, time).orderBy("low")).cast("long")
    return blocks.select(by, time, number.alias("block"), "low", "high", (F.col("ones") / F.col("rows")).alias("share"))


def calibrated_scores(scored: DataFrame) -> DataFrame:
    """``run_id``, ``key_id``, ``label``, ``score`` and ``calibrated`` of every scored row.

    A row's year is the part of ``key_id`` before its first comma.  Between neighbouring scores
    of the other years the fit runs in a straight line, and beyond their ends it stays level.
    ``calibrated`` is NULL where a run has no other year, and for a missing score.
    """
    rows = scored.select("run_id", "key_id", "label", "score", F.substring_index("key_id", ",", 1).alias("year"))
    rows = written(rows, "scored-rows")
    group = Window.partitionBy("run_id", "year").orderBy("block")
    blocks = fit_blocks(rows.filter("score is not null and not isnan(score) and label is not null")).select(
        "*", F.lead("low").over(group).alias("next_low"), F.lead("share").over(group).alias("next_share")
    )
    blocks = written(blocks, "calibration")
    # A row belongs to the last block that starts at or below its score: count the starts.
    starts = blocks.select("run_id", F.lit("").alias("key_id"), F.lit(None).cast("double").alias("label"), F.col("low").alias("score"), "year", F.lit(1).alias("start"))
    order = [F.col("score"), F.col("start").desc(), F.col("key_id")]
    placed = running_totals(rows.withColumn("start", F.lit(0)).unionByName(starts), ["run_id", "year"], order, ["start"])
    placed = placed.filter("start = 0").withColumn("block", F.greatest("start_cum", F.lit(1)).cast("long"))
    way = (F.col("score") - F.col("high")) / (F.col("next_low") - F.col("high"))
    between = F.least(F.col("share") + (F.col("next_share") - F.col("share")) * way, F.col("next_share"))
    inside = (F.col("score") <= F.col("high")) | F.col("next_low").isNull()
    value = F.when(F.col("score").isNull() | F.isnan("score"), None).when(inside, F.col("share")).otherwise(between)
    return placed.join(bounded_broadcast(blocks), ["run_id", "year", "block"], "left").select(
        "run_id", "key_id", "label", "score", value.alias("calibrated")
    )
