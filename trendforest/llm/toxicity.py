"""Toxicity of documents from a linear model over character n-grams.

Every n-gram that occurs in a text is a feature, scaled by the logarithm of how much more
often toxic training documents hold it than others (the naive Bayes log-count ratio).  A
regularised logistic model is fitted on the scaled features.  Both classes weigh the same in
it, however few toxic documents are labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.llm.fitting import fit_in_task, labelled_sample, minimise

GRAMS = (4, 6)
FEATURE_BITS = 20
#: Documents of each class that the model is fitted on, at most.
PER_CLASS = 1000
#: Documents added to the counts of every feature, shared out like the classes: without evidence its ratio is zero.
SMOOTHING = 6.0
#: Features in fewer training documents are not used.
MIN_DOCUMENTS = 3
THRESHOLD = 0.3
BLOCK_CHARS = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: (text position, feature number), ordered by text.

    Letters are lower-cased and blanks count as one kind of character; a text is read as if
    blanks stood around it.  Null and empty texts have no features.
    """
    framed = [f" {t} ".lower() if t else "" for t in texts]
    chars = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    chars = np.where((chars >= 9) & (chars <= 13), np.uint64(32), chars)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) for t in framed])
    keys = []
    for n in GRAMS:
        last = len(chars) - n + 1
        if last < 1:
            continue
        h = np.full(last, n, dtype=np.uint64)
        for k in range(n):
            h = (h ^ chars[k : k + last]) * _FACTOR
            h ^= h >> np.uint64(29)
        inside = row[:last] == row[n - 1 :]
        keys.append((row[:last] << np.uint64(FEATURE_BITS) | h >> np.uint64(64 - FEATURE_BITS))[inside])
    found = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
    found = found[np.concatenate(([True], found[1:] != found[:-1]))[: len(found)]]
    return (found >> np.uint64(FEATURE_BITS)).astype(np.int64), (found & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of each feature, its ratio included
    intercept: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        out = np.full(len(texts), self.intercept)
        for first, part in _parts(texts):
            row, feature = gram_features(part)
            out[first : first + len(part)] += np.bincount(row, weights=self.weights[feature], minlength=len(part))
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def _parts(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    held: list[str | None] = []
    size = first = 0
    for i, text in enumerate(texts):
        if held and size + len(text or "") > BLOCK_CHARS:
            yield first, held
            held, size, first = [], 0, i
        held.append(text)
        size += len(text or "")
    if held:
        yield first, held


def fit(texts: list[str | None], toxic: np.ndarray, penalty: float = 0.1) -> ToxicityModel:
    """Fit on labelled texts.  With one class only, every text is judged to be of that class;
    without labelled texts nothing is toxic."""
    toxic = np.asarray(toxic, dtype=np.float64)
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(weights, 10.0 if toxic.any() else -10.0)
    rows, features = [], []
    for first, part in _parts(texts):
        r, f = gram_features(part)
        rows.append((r + first).astype(np.int32))
        features.append(f.astype(np.int32))
    row, feature = np.concatenate(rows), np.concatenate(features)
    share = toxic.mean()
    with_toxic = np.bincount(feature, weights=toxic[row], minlength=1 << FEATURE_BITS) + SMOOTHING * share
    without = np.bincount(feature, weights=1 - toxic[row], minlength=1 << FEATURE_BITS) + SMOOTHING * (1 - share)
    ratio = np.log(with_toxic / with_toxic.sum()) - np.log(without / without.sum())
    known = np.bincount(feature, minlength=1 << FEATURE_BITS) >= MIN_DOCUMENTS
    row, feature = row[known[feature]], feature[known[feature]]
    used = np.flatnonzero(known)
    place = np.zeros(1 << FEATURE_BITS, dtype=np.int32)
    place[used] = np.arange(len(used))
    column, scale = place[feature], ratio[feature].astype(np.float32)
    weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        margin = np.bincount(row, weights=x[column] * scale, minlength=len(toxic)) + x[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic)
        value = np.sum(weight * (np.logaddexp(0, margin) - toxic * margin)) + penalty / 2 * (x[:-1] @ x[:-1])
        slope = np.bincount(column, weights=error[row] * scale, minlength=len(used))
        return float(value), np.append(slope + penalty * x[:-1], error.sum())

    x = minimise(loss, np.zeros(len(used) + 1), steps=40)
    weights[used] = x[:-1] * ratio[used]
    return ToxicityModel(weights, float(x[-1]))


def fit_labelled(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many other labelled documents."""
    return fit_in_task(labelled_sample(docs, labels, "toxic", per_class), fit)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic`` for every whole text.

    A null or empty text gets the model's score for no evidence.  Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([t if isinstance(t, str) else None for t in texts]))

    return docs.withColumn("toxicity", probability("text")).withColumn("is_toxic", F.col("toxicity") >= threshold)
