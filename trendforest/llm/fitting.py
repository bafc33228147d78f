"""Small models fitted on a bounded, labelled sample."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` of at most ``per_class`` documents of each class.

    The documents are the first of their class in a keyed random order, so the same labels
    give the same sample.  Rows without a label or an id are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label in (0, 1) and doc_id is not null")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.filter(F.col("label") == c).distinct().orderBy(*order).limit(per_class) for c in (0, 1)]
    ids = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * per_class rows
    return docs.select("doc_id", "text").join(ids, "doc_id")


def fit_in_task(sample: DataFrame, fit: Callable[[list[str | None], np.ndarray], Any]) -> Any:
    """Run ``fit`` on the texts and labels of a bounded sample inside one task.

    Only the fitted model reaches the driver.  The rows are sorted, so the same sample gives
    the same model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[str | None] = []
        labels: list[int] = []
        for batch in batches:
            texts += batch["text"].to_pylist()
            labels += batch["label"].to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, np.array(labels)))])], names=["model"])

    rows = sample.repartition(1).sortWithinPartitions("doc_id", "text").select("text", "label")
    model = rows.mapInArrow(run, "model binary").first()
    return pickle.loads(bytes(model["model"])) if model else fit([], np.array([]))


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int = 100, memory: int = 8
) -> np.ndarray:
    """Limited-memory BFGS with backtracking.  ``loss`` returns a value and its gradient."""
    x, (value, slope) = start, loss(start)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, alphas = slope.copy(), []
        for s, y in reversed(moves):
            alphas.append((s @ direction) / (s @ y))
            direction -= alphas[-1] * y
        if moves:
            s, y = moves[-1]
            direction *= (s @ y) / (y @ y)
        else:
            direction /= max(1.0, float(np.linalg.norm(slope)))
        for (s, y), alpha in zip(moves, reversed(alphas), strict=True):
            direction += s * (alpha - (y @ direction) / (s @ y))
        rate, fall = 1.0, float(slope @ direction)
        while True:
            new = x - rate * direction
            new_value, new_slope = loss(new)
            if new_value <= value - 1e-4 * rate * fall or rate < 1e-8:
                break
            rate /= 2
        if not value - new_value > 1e-7 * max(1.0, abs(value)):
            return new if new_value < value else x
        if (new - x) @ (new_slope - slope) > 1e-12:
            moves = [*moves[-memory + 1 :], (new - x, new_slope - slope)]
        x, value, slope = new, new_value, new_slope
    return x
