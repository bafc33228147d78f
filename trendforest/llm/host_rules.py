"""Quality rules judged per host.

Each document is measured once and held against simple rules.  Rule failures are summed per
host, each host's failure rate is shrunk towards the corpus by a beta prior fitted to all
hosts, and documents of hosts whose shrunk rate is too high are rejected along with the
documents that fail a base rule themselves.  A failure of another rule is weighed together
with the host's rate: the further a document exceeds the rule, the less its host's good
record excuses it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.llm.words import NOT_BLANK, blocks, byte_hashes, find_words, mix, prefix_hashes, range_hashes

WINDOW = 8
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: A host is rejected when one of its shrunk failure rates exceeds this share.
MAX_HOST_RATE = 0.5
#: The prior weighs at least as much as this many documents.
MIN_PRIOR = 10.0
SALTS = 16

#: Rules a document can fail, over the counts of :func:`measure`.
RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "n_symbols * 10 > n_words",
    "repeated_lines": "n_dup_lines >= 5 and n_dup_lines * 30 > n_words",
    "odd_words": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
}
BASE_RULES = ("short", "repetitive")
#: For each other rule, the share of what a failing document has that the rule would allow.
ALLOWED = {
    "symbols": "n_words / (n_symbols * 10)",
    "repeated_lines": "n_words / (n_dup_lines * 30)",
    "odd_words": "least(word_chars / (2 * n_words), 15 * n_words / word_chars)",
}

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
_STARTS_CHARACTER_IN_WORD = NOT_BLANK & ((np.arange(256) & 0xC0) != 0x80)


def count_text(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` for each text."""
    out = [np.zeros((0, len(COUNTS)), dtype=np.int64)]
    for block in blocks(texts):
        data, rows = block.data, block.rows
        starts, ends = find_words(data)
        row = block.row_of(starts)
        counts = np.zeros((rows, len(COUNTS)), dtype=np.int64)
        counts[:, 0] = np.bincount(row, minlength=rows)
        for column, table in ((1, _STARTS_CHARACTER_IN_WORD), (2, _IS_SYMBOL)):
            counts[:, column] = np.add.reduceat(table[data], block.row_starts[:-1], dtype=np.int64)
        counts[:, 3] = _repeated_lines(data, starts, block)
        counts[:, 4] = _repeated_words(byte_hashes(data, starts, ends), row, rows)
        out.append(counts)
    return np.concatenate(out)


def _repeated_lines(data: np.ndarray, word_starts: np.ndarray, block) -> np.ndarray:
    """Per row, lines with a word that equal an earlier line of the row."""
    ends = np.flatnonzero(data == 0x0A)
    starts = np.concatenate(([0], ends[:-1] + 1))
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[worded], ends[worded]
    row = block.row_of(starts)
    keys = _within_row(byte_hashes(data, starts, ends), row)
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    return np.bincount(row[again], minlength=block.rows)


def _repeated_words(words: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Per row, words inside windows of ``WINDOW`` words that occur twice or more in the row."""
    last = len(words) - WINDOW + 1
    if last < 1:
        return np.zeros(rows, dtype=np.int64)
    at = np.flatnonzero(row[:last] == row[WINDOW - 1 :])
    keys = _within_row(range_hashes(prefix_hashes(words), at, at + WINDOW), row[at])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW, -1)
    return np.bincount(row[np.cumsum(cover[:-1]) > 0], minlength=rows)


def _within_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the counts of every whole text; a null text has no words.

    Words are runs of non-blank characters.  ``word_chars`` counts their code points.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_text(batch["text"])
            arrays = [batch["doc_id"], batch["host"], *(pa.array(c) for c in counts.T.copy())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "host", *COUNTS])

    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, host string, " + ", ".join(f"{c} long" for c in COUNTS))


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host, its documents and each rule's failure rate shrunk by an empirical beta prior.

    The prior of a rule has the mean and spread of the hosts' own rates (method of moments,
    hosts weighted by their documents).  Hosts without a name form one host.  Few documents
    leave a host close to the corpus rate; many make its own rate count.
    """
    fails = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), *fails)
    moments = []
    for name in RULES:
        moments += [F.sum(name).alias(f"{name}_f"), F.sum(F.col(name) * F.col(name) / F.col("n_docs")).alias(f"{name}_ff")]
    total = hosts.agg(F.sum("n_docs").alias("all_docs"), F.count(F.lit(1)).alias("hosts"), *moments)
    out = hosts.crossJoin(F.broadcast(total))  # one row of sums
    for name in RULES:
        mean = F.col(f"{name}_f") / F.col("all_docs")
        spread = F.greatest(F.col(f"{name}_ff") / F.col("all_docs") - mean * mean, F.lit(0.0))
        # Of the spread between observed rates, sampling alone explains this part.
        noise = mean * (1 - mean) * F.col("hosts") / F.col("all_docs")
        between = F.greatest(spread - noise, F.lit(1e-4))
        strength = F.greatest(mean * (1 - mean) / between - 1, F.lit(MIN_PRIOR))
        out = out.withColumn(f"{name}_rate", (F.col(name) + strength * mean) / (F.col("n_docs") + strength))
    return out.select("host", "n_docs", *[f"{name}_rate" for name in RULES])


def judge(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Counts and verdicts of every document: ``base_failed``, ``host_rejected``, ``kept``.

    ``kept`` is false for documents that are short or repetitive, for all documents of a
    rejected host, and for documents whose own failures and host's rate together exceed
    ``max_rate``.  They are joined like independent chances: a document with twice what a rule
    allows counts one half by itself, so any host's rate tips it over the default.  Repeated rows are judged alike; an empty table gives an empty result.
    """
    measured = written(measure(docs, host), "measured")
    worst = F.greatest(*[F.col(f"{name}_rate") for name in RULES])
    verdicts = host_rates(measured).select(
        F.col("host").alias("_host"), (worst > max_rate).alias("host_rejected"), worst.alias("host_rate"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"),
    )
    # A host may hold a large share of all documents, so its documents are dealt over salts.
    salted = measured.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    same = F.col("host").eqNullSafe(F.col("_host")) & (salted["_salt"] == verdicts["_salt"])
    base = F.expr(" or ".join(f"({RULES[name]})" for name in BASE_RULES))
    # What speaks for the document: its host's good record, less for every rule it fails.
    good = 1 - F.col("host_rate")
    for name, allowed in ALLOWED.items():
        good = good * F.when(F.expr(RULES[name]), F.expr(allowed)).otherwise(1.0)
    fails = F.expr(" or ".join(f"({RULES[name]})" for name in ALLOWED))
    rejected = F.col("host_rejected") | (fails & (1 - good > max_rate))
    return salted.join(verdicts, same).select(
        "doc_id", *COUNTS, base.alias("base_failed"), (~base & ~rejected).alias("kept"),
        "host", "host_rejected", "host_rate",
    )
