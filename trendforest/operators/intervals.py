"""Confidence intervals of metrics: the rows of a run drawn again and again.

A redraw takes as many rows as the run has, with replacement.  Metrics only see how often each
score, label and prediction was drawn, so counts are drawn instead of rows.  A run's scores are
cut into ranges.  It is drawn first how many rows of each redraw fall into each range, then,
range by range and for all redraws at once, what they are.  Both steps together are the same as
drawing rows one by one, and no task ever holds a whole run.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.operators import metrics
from trendforest.operators.ordering import global_rank
from trendforest.sources.schemas import SEED

METRICS = ["auroc", "hard_auroc", "accuracy", "precision_1", "recall_1", "f1_1"]
#: A run has at most RANGES ranges of scores; a range has SCORES distinct ones, or more in a very large run.
RANGES, SCORES = 1000, 1000
REDRAWS = 2000
_CELLS = ["n00", "n01", "n10", "n11"]  # actual and predicted label


def metric_intervals(scored: DataFrame, by: str = "run_id", share: float = 0.95, redraws: int = REDRAWS, seed: int = SEED) -> DataFrame:
    """Per run and metric: ``value``, and the ``lower`` and ``upper`` end of the central ``share`` of its redraws.

    Redraws in which a metric is undefined are left out; where it is undefined for the run
    itself, the ends are NULL.  The result depends on the seed and the run's rows alone.
    """
    kind = scored.schema[by].dataType.simpleString()
    cells = scored.groupBy(by, "score").agg(*[
        F.count_if((F.col("label") == int(c[1])) & (F.col("prediction") == int(c[2]))).alias(c) for c in _CELLS
    ])
    ranked = written(global_rank(cells, [F.col("score")], [by], "_rank"), "score-cells")
    width = ranked.groupBy(by).agg(F.greatest(F.lit(SCORES), F.ceil(F.max("_rank") / RANGES)).alias("_width"))
    ranged = written(ranked.join(width, by).withColumn("range", F.floor((F.col("_rank") - 1) / F.col("_width"))).drop("_width"), "score-ranges")
    rows = ranged.groupBy(by, "range").agg(F.sum(F.expr(" + ".join(_CELLS))).alias("rows"))

    def generator(run, *more: int) -> np.random.Generator:
        return np.random.default_rng([seed, zlib.crc32(str(run).encode()), *more])

    def share_out(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("range")
        total = int(run["rows"].sum())
        drawn = generator(run[by].iloc[0]).multinomial(total, run["rows"] / total, size=redraws)
        return run[[by, "range"]].assign(drawn=list(drawn.T))

    def draw(part: pd.DataFrame, sizes: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("score")
        counts = part[_CELLS].to_numpy()
        random = generator(part[by].iloc[0], int(part["range"].iloc[0]) + 1)
        sizes, sums, step = np.asarray(sizes["drawn"].iloc[0]), [], max(1, 2_000_000 // counts.size)
        for first in range(0, redraws, step):
            got = random.multinomial(sizes[first : first + step], counts.ravel() / counts.sum()).reshape(-1, *counts.shape)
            negative, positive = got[:, :, :2].sum(axis=2), got[:, :, 2:].sum(axis=2)
            below = np.cumsum(negative, axis=1) - negative
            pairs = (positive * (below + 0.5 * negative)).sum(axis=1)
            sums.append(np.column_stack([pairs, got.sum(axis=1)]))
        return part[[by, "range"]].head(1).assign(sums=[np.concatenate(sums).ravel()])

    def ends(run: pd.DataFrame) -> pd.DataFrame:
        sums = np.stack(run.sort_values("range")["sums"].to_list()).reshape(len(run), redraws, 5)
        negative = sums[:, :, 1] + sums[:, :, 2]
        positive = (sums[:, :, 3] + sums[:, :, 4])
        pairs = (sums[:, :, 0] + positive * (np.cumsum(negative, axis=0) - negative)).sum(axis=0)
        values = _metrics(pairs, *sums[:, :, 1:].sum(axis=0).T)
        edge = (1 - share) / 2
        # An undefined value is NaN; it counts in neither end.
        known = [v[~np.isnan(v)] for v in values]
        low, high = ([np.quantile(v, q, method="inverted_cdf") if len(v) else None for v in known] for q in (edge, 1 - edge))
        return pd.DataFrame({by: run[by].iloc[0], "metric": METRICS, "lower": low, "upper": high})

    sizes = rows.groupBy(by).applyInPandas(share_out, f"{by} {kind}, range long, drawn array<long>")
    parts = ranged.groupBy(by, "range").cogroup(sizes.groupBy(by, "range"))
    drawn = parts.applyInPandas(draw, f"{by} {kind}, range long, sums array<double>")
    found = drawn.groupBy(by).applyInPandas(ends, f"{by} {kind}, metric string, lower double, upper double")
    summary = metrics.metrics_by_run(scored, [by])
    values = summary.select(by, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("m"))
    known = F.col("value").isNotNull()
    return values.select(by, "m.*").join(found, [by, "metric"]).select(
        by, "metric", "value", F.when(known, F.col("lower")).alias("lower"), F.when(known, F.col("upper")).alias("upper")
    )


def _metrics(pairs: np.ndarray, n00: np.ndarray, n01: np.ndarray, n10: np.ndarray, n11: np.ndarray) -> list[np.ndarray]:
    """The values of ``METRICS`` for each redraw, NaN where undefined."""
    with np.errstate(divide="ignore", invalid="ignore"):
        recall, false = n11 / (n10 + n11), n01 / (n00 + n01)
        precision = np.where(n01 + n11 == 0, 0.0, n11 / (n01 + n11))
        f1 = np.where(precision + recall == 0, 0.0, 2 * precision * recall / (precision + recall))
        auroc = pairs / ((n10 + n11) * (n00 + n01))
        return [auroc, (1 + recall - false) / 2, (n00 + n11) / (n00 + n01 + n10 + n11), precision, recall, f1]
