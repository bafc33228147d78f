"""Passages that a document copies from documents with a smaller id.

A document is factored relative to all earlier text, as in relative Lempel-Ziv parsing: it is
written as pieces copied from the reference and words of its own.  Only factors of ``LENGTH``
words or more count as copies, so factors are grown from windows of that length.

All text together is the reference.  It is cut into blocks by content: each window belongs to
the least of the short word sequences in it, its anchor, and an anchor's hash names the block.
Equal windows thus stand in one block, and neighbours mostly share theirs.  A document is sent
stretch by stretch to every block that can hold a factor of it, and to no other.  A block is
indexed by sorting its windows; each stretch is followed through the index as long as its
windows are known from an earlier document.  Where factors end at the boundary of a stretch,
those on both sides are checked and joined per document.

Windows that one batch of documents holds several times are sent once, for the earliest
document, since the others are known to be copies.  However often a passage occurs, a block
meets it no more often than there are batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendforest.llm.spans import SPANS, cut_words
from trendforest.llm.words import blocks, byte_hashes, find_words, mix, prefix_hashes, range_hashes

LENGTH = 13
ANCHOR_WORDS = 5
#: Bytes of text whose windows make up one reference block, and whose spans are gathered at once.
REFERENCE_BYTES = 1 << 23
#: Bytes of text searched for repeated windows before they are sent.
BATCH_BYTES = 1 << 22
_PARTS = {"ids": np.int64, "keys": np.int64, "starts": np.int64, "known": np.uint64, "asked": np.uint64, "windows": np.uint64}


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _pack(group: np.ndarray, columns: dict[str, np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """One row for each value of the ascending ``group``: the slices of every column as bytes."""
    values, first = np.unique(group, return_index=True)
    last = np.append(first[1:], len(group))
    return values, [pa.array([c[a:b].tobytes() for a, b in zip(first, last)], pa.binary()) for c in columns.values()]


def _unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)


def reference_stretches(docs: DataFrame, n_blocks: int, length: int = LENGTH) -> DataFrame:
    """The windows of every text, packed by reference block.

    A stretch is a row of windows with one anchor, at most 64: ``starts`` is its first word.  Bit i of
    ``known`` marks its i-th window as a copy for certain, bit i of ``asked`` one whose hash is in ``windows``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "key"))
            for block in blocks(batch["text"], max_bytes=BATCH_BYTES):
                starts, ends = find_words(block.data)
                row = block.row_of(starts)
                at = np.arange(len(starts) - length + 1)
                at = at[row[at] == row[at + length - 1]] if len(at) else at
                if not len(at):
                    continue
                sums = prefix_hashes(byte_hashes(block.data, starts, ends))
                short = range_hashes(sums, np.arange(len(starts) - ANCHOR_WORDS + 1), np.arange(ANCHOR_WORDS, len(starts) + 1))
                least, anchor = short[at], at.copy()
                for shift in range(1, length - ANCHOR_WORDS + 1):
                    better = short[at + shift] < least
                    least[better], anchor[better] = short[at + shift][better], at[better] + shift
                windows, doc = range_hashes(sums, at, at + length), ids[block.first + row[at]]
                known = _known_from_smaller(windows, doc)

                opens = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[at][1:] != row[at][:-1])))
                stretch = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(at))))
                bit = np.uint64(1) << (np.arange(len(at)) - opens[stretch]).astype(np.uint64)
                marks = [np.bitwise_or.reduceat(np.where(m, bit, np.uint64(0)), opens) for m in (known, ~known)]
                target = (mix(least[opens]) % np.uint64(n_blocks)).astype(np.int64)

                order = np.argsort(target, kind="stable")
                at_row = row[at[opens]]
                first = np.searchsorted(row, np.arange(block.rows))
                place = at[opens] - first[at_row]
                parts = [ids[block.first + at_row], keys[block.first + at_row], place, *marks]
                values, packed = _pack(target[order], dict(enumerate(c[order] for c in parts)))
                asked = np.flatnonzero(~known)
                asked = asked[np.argsort(target[stretch[asked]], kind="stable")]
                counts = np.searchsorted(target[stretch[asked]], values, side="left"), np.searchsorted(target[stretch[asked]], values, side="right")
                sent = pa.array([windows[asked[a:b]].tobytes() for a, b in zip(*counts)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(values), *packed, sent], names=["block", *_PARTS])

    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select(number.alias("id"), _key().alias("key"), "text").filter("text IS NOT NULL")
    return rows.mapInArrow(run, "block long, " + ", ".join(f"{c} binary" for c in _PARTS))


def _known_from_smaller(windows: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each window also stands in a document with a smaller id."""
    order = np.lexsort((doc, windows))
    w, d = windows[order], doc[order]
    first = np.flatnonzero(np.append(True, w[1:] != w[:-1])[: len(w)])
    known = np.empty(len(w), dtype=bool)
    known[order] = d > np.repeat(d[first], np.diff(np.append(first, len(w))))
    return known


def _factor(n_groups: int):
    """Follow all stretches of one reference block through its index; pack copies by document group."""

    def run(table: pa.Table) -> pa.Table:
        ids, keys, starts, known, asked, windows = (_unpack(table, c, kind) for c, kind in _PARTS.items())
        count = np.bitwise_count(asked).astype(np.int64)
        stretch = np.repeat(np.arange(len(ids)), count)
        copied = _known_from_smaller(windows, ids[stretch])
        # The n-th hash of a stretch belongs to the n-th bit set in ``asked``.
        bits = np.flatnonzero(np.unpackbits(asked.view(np.uint8), bitorder="little")) & 63
        found = known.copy()
        np.bitwise_or.at(found, stretch[copied], np.uint64(1) << bits[copied].astype(np.uint64))
        hit = np.flatnonzero(found)
        group = keys[hit] % n_groups
        order = hit[np.argsort(group, kind="stable")]
        values, packed = _pack(np.sort(group), {"keys": keys[order], "starts": starts[order], "copied": found[order]})
        return pa.table([pa.array(values, pa.int64()), *packed], names=["group", "keys", "starts", "copied"])

    return run


def _join_factors(length: int):
    """Join the factors of each document where they meet: one row per document with its ``spans``."""

    def run(table: pa.Table) -> pa.Table:
        keys, starts, copied = (_unpack(table, c, k) for c, k in (("keys", np.int64), ("starts", np.int64), ("copied", np.uint64)))
        bits = np.flatnonzero(np.unpackbits(copied.view(np.uint8), bitorder="little"))
        key, word = keys[bits >> 6], starts[bits >> 6] + (bits & 63)
        order = np.lexsort((word, key))
        key, word = key[order], word[order]
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        opens = np.flatnonzero(new | np.append(True, word[1:] > word[:-1] + length)[: len(key)])
        last = np.append(opens[1:], len(key)) - 1
        spans = pa.StructArray.from_arrays([pa.array(word[opens]), pa.array(word[last] + length)], names=["start", "end"])
        docs = np.flatnonzero(np.append(True, key[opens][1:] != key[opens][:-1])[: len(opens)])
        lists = pa.ListArray.from_arrays(pa.array(np.append(docs, len(opens)), pa.int32()), spans)
        return pa.table([pa.array(key[opens][docs]), lists], names=["key", "spans"])

    return run


def copied_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key`` (:func:`_key`) and ``spans``, the copied words, of every document that copies.

    A word is copied if it lies in ``length`` consecutive words that also stand, in this order,
    in a document with a smaller ``doc_id``, a whole number.  A null id is smaller than all
    others; documents with the same id don't copy from each other.
    """
    if not ANCHOR_WORDS <= length <= 64:
        raise ValueError(f"length must be between {ANCHOR_WORDS} and 64 words")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // REFERENCE_BYTES
    stretches = reference_stretches(docs, n_blocks, length)
    factors = stretches.groupBy("block").applyInArrow(_factor(n_blocks), "group long, keys binary, starts binary, copied binary")
    return factors.groupBy("group").applyInArrow(_join_factors(length), f"key long, spans {SPANS}")


def drop_copied(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without copied passages: ``text`` holds the other words, joined by single spaces.

    Adds ``n_words`` and ``n_removed``.  All passages are found in the texts as given, not in
    what is left of them.  A null text has no words and becomes empty.
    """
    spans = copied_spans(docs, length).withColumnRenamed("key", "_key").withColumnRenamed("spans", "_spans")
    rows = docs.withColumn("_text_key", _key()).join(spans, F.col("_text_key") == F.col("_key"), "left")
    return cut_words(rows.drop("_text_key", "_key"), "_spans")
