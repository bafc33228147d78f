"""Benchmark passages in training documents, found with a full-text index per shard.

Each task indexes the documents of one shard after another and searches them for all test
phrases, so the corpus is never shuffled.  A phrase is a window of consecutive words of a
benchmark item; an item with fewer words is one phrase.  Only runs of words that occur in
some phrase are indexed: no phrase can reach beyond them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforest.llm.fm_index import FMIndex
from trendforest.llm.words import ALPHANUMERIC, Block, blocks, byte_hashes, find_words

WINDOW = 10
#: Benchmark text is searched for in parts of about this many bytes, one pass for each part.
PART_BYTES = 8 << 20


@dataclass
class Phrases:
    """Distinct phrases as word numbers (from 1), right-aligned, and the items they belong to."""

    vocabulary: np.ndarray  # sorted word hashes; number = position + 1
    words: np.ndarray
    lengths: np.ndarray
    owner_starts: np.ndarray  # phrase i belongs to owners[owner_starts[i]:owner_starts[i + 1]]
    owners: np.ndarray  # positions in items
    items: list

    @classmethod
    def of(cls, items: list, texts: list[str | None], window: int) -> Phrases:
        vocabulary, numbered = np.zeros(0, np.uint64), []
        for block in blocks(pa.array(texts, pa.string()), lower=True):
            starts, ends = find_words(block.data, ALPHANUMERIC)
            hashes = byte_hashes(block.data, starts, ends)
            cuts = np.searchsorted(block.row_of(starts), np.arange(block.rows + 1))
            numbered += [hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            vocabulary = np.union1d(vocabulary, hashes)
        found: dict[tuple, set[int]] = {}
        for item, hashes in enumerate(numbered):
            words = (np.searchsorted(vocabulary, hashes) + 1).tolist()
            for at in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[at : at + window]), set()).add(item)
        table = np.zeros((len(found), window), dtype=np.int64)
        for i, phrase in enumerate(found):
            table[i, window - len(phrase) :] = phrase
        owners = [sorted(x) for x in found.values()]
        return cls(
            vocabulary, table, np.array([len(p) for p in found], dtype=np.int64),
            np.concatenate(([0], np.cumsum([len(x) for x in owners], dtype=np.int64))).astype(np.int64),
            np.array([x for o in owners for x in o], dtype=np.int64), items,
        )


@dataclass
class Found:
    """What one shard holds: its words, which of them are hit, and (row, item) pairs."""

    block: Block
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hit: np.ndarray
    pairs: np.ndarray


def search_shard(block: Block, phrases: Phrases) -> Found:
    """Index one shard and mark every word inside an occurrence of a phrase."""
    starts, ends = find_words(block.data, ALPHANUMERIC)
    row = block.row_of(starts)
    found = Found(block, starts, ends, row, np.zeros(len(starts), bool), np.zeros((0, 2), np.int64))
    if not len(starts) or not len(phrases.lengths):
        return found
    hashes = byte_hashes(block.data, starts, ends)
    number = np.searchsorted(phrases.vocabulary, hashes)
    number[number == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[number] == hashes
    # A run ends at an unknown word and at the end of a row.
    breaks = np.concatenate(([True], (row[1:] != row[:-1]) | ~known[1:] | ~known[:-1]))
    run = np.cumsum(breaks) - 1
    long_enough = np.bincount(run)[run] >= phrases.lengths.min()
    kept = np.flatnonzero(known & long_enough)
    if not len(kept):
        return found
    # Runs are laid out one after another with a separator in front of each.
    place = np.arange(len(kept)) + np.cumsum(np.concatenate(([1], np.diff(run[kept]) != 0)))
    text = np.zeros(place[-1] + 1, dtype=np.int64)
    text[place] = number[kept] + 1
    back = np.full(len(text), -1, dtype=np.int64)
    back[place] = kept
    index = FMIndex(text, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.words, phrases.lengths)
    times = high - low
    phrase = np.repeat(np.arange(len(times)), times)
    if not len(phrase):
        return found
    suffixes = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times) + low[phrase]
    first = back[index.locate(suffixes)]
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + phrases.lengths[phrase], -1)
    found.hit = np.cumsum(cover[:-1]) > 0
    seen = np.unique(row[first] * len(times) + phrase)
    rows, phrase = seen // len(times), seen % len(times)
    many = np.diff(phrases.owner_starts)[phrase]
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(phrases.owner_starts[phrase], many)
    found.pairs = np.unique(np.stack([np.repeat(rows, many), phrases.owners[at]], axis=1), axis=0)
    return found


def spans(found: Found, row_words: np.ndarray) -> np.ndarray:
    """Merged removal spans as pairs of word positions within the block, never across rows."""
    hit = found.hit
    begins = hit & np.concatenate(([True], ~hit[:-1] | (found.row[1:] != found.row[:-1])))
    finishes = hit & np.concatenate((~hit[1:] | (found.row[1:] != found.row[:-1]), [True]))
    return np.stack([np.flatnonzero(begins), np.flatnonzero(finishes) + 1], axis=1) if len(row_words) else np.zeros((0, 2), int)


def _parts(benchmark: DataFrame, window: int) -> list[Phrases]:
    """The phrases of all items, in parts of bounded size."""
    rows = benchmark.select("item_id", "text").filter("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES) + 1
    out = []
    for part in range(parts):
        held = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        out.append(Phrases.of([r["item_id"] for r in held], [r["text"] for r in held], window))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` of every document.

    A word is a run of ASCII letters and digits or characters outside ASCII, with A-Z
    lower-cased.  ``spans`` are the merged ranges of words to remove (first word, one past
    the last), ``n_hit`` the words in them, ``item_ids`` the distinct items that occur.
    Null and empty texts have no words; repeated rows are searched alike; without benchmark
    items nothing is hit.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    parts = [spark.sparkContext.broadcast(p) for p in _parts(benchmark, window)]
    item = benchmark.schema["item_id"].dataType.simpleString()
    kind = rows.schema["doc_id"].dataType.simpleString()
    item_type = pa.int64() if item == "bigint" else pa.int32() if item == "int" else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, items, ranges = [], [], [], []
            for block in blocks(batch["text"], lower=True):
                whole, names = None, [set() for _ in range(block.rows)]
                for part in parts:
                    found = search_shard(block, part.value)
                    for r, i in found.pairs.tolist():
                        names[r].add(part.value.items[i])
                    if whole is None:
                        whole = found
                    else:
                        whole.hit |= found.hit
                words = np.bincount(whole.row, minlength=block.rows)
                offset = np.cumsum(words) - words
                cut = [[] for _ in range(block.rows)]
                for a, b in spans(whole, words).tolist():
                    r = int(whole.row[a])
                    cut[r].append({"first": a - int(offset[r]), "end": b - int(offset[r])})
                n_words.append(words)
                n_hit.append(np.bincount(whole.row[whole.hit], minlength=block.rows))
                items += [sorted(n, key=str) for n in names]
                ranges += cut
            arrays = [
                batch["doc_id"],
                pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                pa.array(np.concatenate(n_hit) if n_hit else [], pa.int64()),
                pa.array(items, pa.list_(item_type)),
                pa.array(ranges, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return rows.mapInArrow(
        run, f"doc_id {kind}, n_words long, n_hit long, item_ids array<{item}>, spans array<struct<first: long, end: long>>"
    )


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages: the removal spans are cut out of each text.

    Documents without a hit are returned unchanged.  A document of which nothing but blanks
    and punctuation is left is dropped.  Other columns stay as they are.
    """
    spark = docs.sparkSession
    parts = [spark.sparkContext.broadcast(p) for p in _parts(benchmark, window)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = batch["text"].to_pylist(), np.ones(batch.num_rows, bool)
            for block in blocks(batch["text"], lower=True):
                whole = None
                for part in parts:
                    found = search_shard(block, part.value)
                    if whole is None:
                        whole = found
                    else:
                        whole.hit |= found.hit
                words = np.bincount(whole.row, minlength=block.rows)
                left = words - np.bincount(whole.row[whole.hit], minlength=block.rows)
                kept[block.first : block.first + block.rows] = (left > 0) | (words == 0)
                cuts: dict[int, list[tuple[int, int]]] = {}
                for a, b in spans(whole, words).tolist():
                    r = int(whole.row[a])
                    start = int(block.row_starts[r])
                    cuts.setdefault(r, []).append((int(whole.starts[a]) - start, int(whole.ends[b - 1]) - start))
                for r, ranges in cuts.items():
                    raw, at, out = texts[block.first + r].encode(), 0, []
                    for a, b in ranges:
                        out.append(raw[at:a])
                        at = b
                    texts[block.first + r] = b"".join([*out, raw[at:]]).decode()
            position = batch.schema.get_field_index("text")
            batch = batch.set_column(position, batch.schema.field(position), pa.array(texts, batch.schema.field(position).type))
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
