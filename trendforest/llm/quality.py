"""Document quality from the lines: a linear-chain conditional random field.

Every line is labelled good or bad from its own features and those of its neighbours, with
weights for staying in or leaving a state.  A document's quality is the mean of its lines'
probabilities of being good (the forward-backward marginals), weighted by line length.
Lines carry no labels of their own, so training gives each line its document's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.llm.fitting import fit_in_task, labelled_sample, minimise
from trendforest.llm.words import Block, blocks, byte_hashes, find_words, mix

PER_CLASS = 1000
THRESHOLD = 0.7

_B = np.arange(256)
_UPPER = (_B >= 0x41) & (_B <= 0x5A)
_LOWER = (_B >= 0x61) & (_B <= 0x7A)
_DIGIT = (_B >= 0x30) & (_B <= 0x39)
_SYMBOL = np.isin(_B, np.frombuffer(b"#*$%&|<>{}[]\\^~=_@", np.uint8))
_STOP = np.isin(_B, np.frombuffer(b".,;:", np.uint8))
_SHOUT = np.isin(_B, np.frombuffer(b"!?", np.uint8))
_BYTE_CLASSES = [_UPPER, _LOWER | (_B >= 0x80), _DIGIT, _SYMBOL, _STOP, _SHOUT]


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, length in bytes and features of every line with a word, in order.

    A row without any word counts as one empty line.
    """
    data = block.data
    ends = np.flatnonzero(data == 0x0A)
    starts = np.concatenate(([0], ends[:-1] + 1))
    word_starts, word_ends = find_words(data)
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    row = block.row_of(starts)
    worded = last > first
    empty = np.bincount(row[worded], minlength=block.rows) == 0
    kept = worded | (empty[row] & np.concatenate(([True], row[1:] != row[:-1])))
    length = (ends - starts).astype(np.float64)
    words = (last - first).astype(np.float64)
    shares = [np.add.reduceat(c[data], starts, dtype=np.int64) / np.maximum(1, length) for c in _BYTE_CLASSES]
    line = np.repeat(np.arange(len(starts)), last - first)
    hashes = byte_hashes(data, word_starts, word_ends)
    twice = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    again = np.bincount(line[1:][twice], minlength=len(starts)) / np.maximum(1, words)
    repeats = _repeated_share(hashes, line, len(starts))
    mean_word = length / np.maximum(1, words)
    raw = np.stack(
        [
            *shares, *(s > 0.1 for s in shares), again, repeats, repeats > 0.5, np.log1p(words) / 4, words < 4,
            words > 200, np.minimum(mean_word, 40) / 10, mean_word > 12, words == 0,
        ],
        axis=1,
    ).astype(np.float64)[kept]
    row, length = row[kept], length[kept]
    before = np.where((np.concatenate(([-1], row[:-1])) == row)[:, None], np.roll(raw, 1, axis=0), 0.0)
    after = np.where((np.concatenate((row[1:], [-1])) == row)[:, None], np.roll(raw, -1, axis=0), 0.0)
    return row, length, np.concatenate((raw, before, after, np.ones((len(raw), 1))), axis=1)


def _repeated_share(hashes: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    """Share of a line's words that repeat an earlier word of the line."""
    own = mix(hashes + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    later = order[1:][own[order][1:] == own[order][:-1]]
    return np.bincount(line[later], minlength=lines) / np.maximum(1, np.bincount(line, minlength=lines))


class _Chains:
    """Lines of many documents, stepped through together: the k-th lines of all that have one."""

    def __init__(self, row: np.ndarray):
        self.starts = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
        counts = np.diff(np.append(self.starts, len(row)))
        by_length = np.argsort(-counts, kind="stable")
        self.starts, self.counts = self.starts[by_length], counts[by_length]
        longest = int(self.counts[0]) if len(counts) else 0
        self.alive = len(counts) - np.searchsorted(self.counts[::-1], np.arange(longest), side="right")

    def marginals(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Per line P(bad), P(good); expected moves between states; log normaliser of all."""
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        if not len(self.alive):
            return scores, np.zeros((2, 2)), 0.0
        ahead[self.starts] = scores[self.starts]
        for k in range(1, len(self.alive)):
            at = self.starts[: self.alive[k]] + k
            ahead[at] = scores[at] + _logsum(ahead[at - 1][:, :, None] + moves, axis=1)
        for k in range(len(self.alive) - 1, 0, -1):
            at = self.starts[: self.alive[k]] + k
            behind[at - 1] = _logsum(moves + (scores[at] + behind[at])[:, None, :], axis=2)
        total = _logsum(ahead[self.starts + self.counts - 1], axis=1)
        norm = np.empty(len(scores))
        norm[np.repeat(self.starts, self.counts) + _ramp(self.counts)] = np.repeat(total, self.counts)
        inner = np.ones(len(scores), bool)
        inner[self.starts] = False
        to = np.flatnonzero(inner)
        pairs = np.exp(ahead[to - 1][:, :, None] + moves + (scores[to] + behind[to])[:, None, :] - norm[to][:, None, None])
        return np.exp(ahead + behind - norm[:, None]), pairs.sum(axis=0), float(total.sum())


def _ramp(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(*np.moveaxis(x, axis, 0))


@dataclass
class LineModel:
    weights: np.ndarray  # one per feature, towards good
    moves: np.ndarray  # score of moving from a state to another

    def score(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text: length-weighted mean of its lines' P(good)."""
        out = [np.zeros(0)]
        for block in blocks(texts):
            row, length, x = line_features(block)
            good = _Chains(row).marginals(_states(x @ self.weights), self.moves)[0][:, 1]
            weight = length + 1
            mean = np.bincount(row, weights=good * weight, minlength=block.rows) / np.bincount(row, weights=weight, minlength=block.rows)
            out.append(np.clip(mean, 0.0, 1.0))
        return np.concatenate(out)


def _states(good: np.ndarray) -> np.ndarray:
    return np.stack([np.zeros_like(good), good], axis=1)


def fit(texts: list[str | None], good: np.ndarray, penalty: float = 0.1) -> LineModel:
    """Fit on labelled texts by maximum likelihood.

    With one class only, every text is judged to be of that class; without labelled texts
    every line is as likely good as bad.
    """
    good = np.asarray(good, dtype=np.int64)
    rows, parts = [], []
    for block in blocks(pa.array(texts, pa.string())):
        row, _, x = line_features(block)
        rows.append(row + block.first)
        parts.append(x)
    size = line_features(next(blocks(pa.array([""]))))[2].shape[1]
    if not 0 < good.sum() < len(good):
        weights = np.zeros(size)
        weights[-1] = 0.0 if not len(good) else 20.0 if good[0] else -20.0
        return LineModel(weights, np.zeros((2, 2)))
    row, x = np.concatenate(rows), np.concatenate(parts)
    chains, label = _Chains(row), good[row]
    observed = np.zeros((2, 2))
    follows = row[1:] == row[:-1]
    np.add.at(observed, (label[:-1][follows], label[1:][follows]), 1)
    target = x.T @ label

    def loss(p: np.ndarray) -> tuple[float, np.ndarray]:
        moves, scores = p[:4].reshape(2, 2), _states(x @ p[4:])
        marginal, pairs, total = chains.marginals(scores, moves)
        value = total - scores[np.arange(len(label)), label].sum() - (observed * moves).sum() + penalty / 2 * (p @ p)
        return float(value), np.concatenate(((pairs - observed).ravel(), x.T @ marginal[:, 1] - target)) + penalty * p

    p = minimise(loss, np.zeros(4 + size), steps=150)
    return LineModel(p[4:], p[:4].reshape(2, 2))


def fit_labelled(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> LineModel:
    """Fit on at most ``per_class`` good and as many bad labelled documents."""
    return fit_in_task(labelled_sample(docs, labels, "quality", per_class), fit)


def score_quality(docs: DataFrame, model: LineModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``is_good`` for every whole text.

    A null or empty text is judged as one empty line.  Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(pa.array(texts, pa.string(), from_pandas=True)))

    return docs.withColumn("quality", quality("text")).withColumn("is_good", F.col("quality") >= threshold)
