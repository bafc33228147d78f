"""Periodic runs: stretches of a text in which the same words come again and again.

A run of period q is a maximal stretch in which words q apart are equal, at least four times
as long as q and six words long.

Periods are searched by octave, from 2**k up to 2**(k+1).  A document is exploded into
overlapping tiles whose width grows with the octave; the lower octaves, for which one width
is wide enough, share their tiles.  Every tile is solved by itself.  Boundaries stand 2**k
words apart in it, so each run crosses one, and from a boundary two Z-functions tell for every
period of the octave how far the words agree with those one period on, forwards and backwards.

A run that leaves its tile is found in parts.  The parts are shuffled by document and period;
parts that overlap by a period or more belong to one run and are stitched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendforest.llm.spans import cut_words, text_key
from trendforest.llm.words import blocks, byte_hashes, find_words, mix, prefix_hashes, range_hashes

MIN_WORDS = 6
MIN_PERIODS = 4
#: Words from one tile to the next in the lower octaves, a power of two; neighbours share a quarter as many more.
STRIDE = 1 << 15
#: Words solved at once; a wider tile is solved alone.
WORDS_AT_ONCE = 1 << 17
_TILE = "key binary, low int, high int, start long, words binary"


def _layout(n: int, stride: int) -> Iterator[tuple[int, int, int, int]]:
    """First and last octave, start and end of every tile of a document of ``n`` words.

    Neighbours share eight times the least period of the last octave: enough for a run to be
    found on both sides.
    """
    low, high = 0, stride.bit_length() - 6
    while n >= max(MIN_WORDS, MIN_PERIODS << low):
        for start in range(0, max(1, n - stride // 4), stride):
            yield low, high, start, min(n, start + stride + stride // 4)
        low, high, stride = high + 1, high + 1, stride * 2


def explode_tiles(docs: DataFrame, stride: int = STRIDE) -> DataFrame:
    """The tiles of every text: ``words`` holds a number for each word, equal for equal words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                starts, ends = find_words(block.data)
                numbers = np.unique(byte_hashes(block.data, starts, ends), return_inverse=True)[1].astype(np.int32)
                first = np.searchsorted(starts, block.row_starts)
                tiles = [
                    (i, *place, numbers[a + place[2] : a + place[3]].tobytes())
                    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()))
                    for place in _layout(b - a, stride)
                ]
                if tiles:
                    row, low, high, start, _, words = map(list, zip(*tiles))
                    keys = batch["key"].take(pa.array(row) if not block.first else pa.array(np.array(row) + block.first))
                    arrays = [keys, pa.array(low, pa.int32()), pa.array(high, pa.int32()), pa.array(start, pa.int64()), pa.array(words, pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays, names=["key", "low", "high", "start", "words"])

    return docs.select(text_key().alias("key"), "text").mapInArrow(run, _TILE)


def solve_tiles(tiles: DataFrame) -> DataFrame:
    """``key``, ``period``, ``start`` and ``end`` of the runs within each tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["words"]).to_numpy() // 4
            first = 0
            while first < len(sizes):
                last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), WORDS_AT_ONCE, side="right")))
                found = _solve(batch.slice(first, last - first), sizes[first:last])
                if len(found[0]):
                    tile, period, start, end = found
                    keys = batch["key"].take(pa.array(tile + first))
                    yield pa.RecordBatch.from_arrays([keys, pa.array(period), pa.array(start), pa.array(end)], names=["key", "period", "start", "end"])
                first = last

    return tiles.mapInArrow(run, "key binary, period long, start long, end long")


def _solve(tiles: pa.RecordBatch, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tile, period, start and end (in the document) of the runs within some tiles."""
    numbers = np.concatenate([np.frombuffer(w.as_buffer(), dtype=np.int32) for w in tiles["words"]])
    tile = np.repeat(np.arange(len(sizes)), sizes)
    words = mix((tile.astype(np.uint64) << np.uint64(32)) + numbers.astype(np.uint64) + np.uint64(1))  # tiles share no word
    sums, edges = prefix_hashes(words), np.append(0, np.cumsum(sizes))
    low, high, offset = (tiles[c].to_numpy() for c in ("low", "high", "start"))
    found = []
    for octave in range(int(high.max()) + 1):
        wide = np.flatnonzero((low <= octave) & (octave <= high) & (sizes >= max(MIN_WORDS, MIN_PERIODS << octave)))
        if len(wide):
            boundaries = np.concatenate([np.arange(edges[t], edges[t + 1], 1 << octave) for t in wide])
            found.append(_runs(words, sums, boundaries, 1 << octave))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 4
    period, start, end = (np.concatenate(c) for c in zip(*found))
    at = tile[start]
    return at, period, start - edges[at] + offset[at], end - edges[at] + offset[at]


def _runs(words: np.ndarray, sums: np.ndarray, boundaries: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
    """Period, start and end of all runs with a period from ``step`` up to twice that.

    Words one period apart are equal over at least three periods of a run, so some boundary is
    followed by ``step`` such words.
    """
    periods = np.arange(step, 2 * step)
    chunk = max(1, WORDS_AT_ONCE // step)
    number, shift = [], []
    for a in range(0, len(boundaries), chunk):
        at = boundaries[a : a + chunk, None]
        ahead = at + periods
        i, q = np.nonzero((words[np.minimum(ahead, len(words) - 1)] == words[at]) & (ahead + step <= len(words)))
        b = boundaries[a + i]
        same = range_hashes(sums, b, b + step) == range_hashes(sums, b + periods[q], b + periods[q] + step)
        number.append(a + i[same])
        shift.append(q[same])
    number, shift = np.concatenate(number), np.concatenate(shift)
    place = number * step + shift
    first = ~np.isin(place - step, place)  # later boundaries in the same run tell the same
    b, q = boundaries[number[first]], periods[shift[first]]
    end, start = b + q + _z_forward(sums, b, q), b - _z_backward(sums, b, q)
    long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * q)
    q, start, end = q[long], start[long], end[long]
    order = np.lexsort((q, end, start))  # of several periods of one stretch the least counts
    q, start, end = q[order], start[order], end[order]
    least = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(q)]
    return q[least], start[least], end[least]


def _z_forward(sums: np.ndarray, b: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Z-function at boundary ``b``: how many words from ``b`` on equal those from ``b + q`` on."""
    return _agreement(len(sums) - 1 - b - q, lambda n, i: range_hashes(sums, b[i], b[i] + n) == range_hashes(sums, b[i] + q[i], b[i] + q[i] + n))


def _z_backward(sums: np.ndarray, b: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The same backwards: how many words before ``b`` equal those before ``b + q``."""
    return _agreement(b.copy(), lambda n, i: range_hashes(sums, b[i] - n, b[i]) == range_hashes(sums, b[i] + q[i] - n, b[i] + q[i]))


def _agreement(most: np.ndarray, equal) -> np.ndarray:
    """The greatest n up to ``most`` with ``equal(n, i)``, for every i; what equals at n does so below."""
    length, every = np.zeros(len(most), dtype=np.int64), np.arange(len(most))
    step = 1 << int(most.max(initial=0)).bit_length()
    while step := step >> 1:
        i = every[length + step <= most]
        length[i[equal(length[i] + step, i)]] += step
    return length


def stitch(parts: DataFrame) -> DataFrame:
    """``key`` and ``runs`` (``start``, ``length``, ``period``, in this order) from the parts of runs."""
    series = Window.partitionBy("key", "period").orderBy("start", "end")
    before = F.max("end").over(series.rowsBetween(Window.unboundedPreceding, -1))
    opens = (before.isNull() | (F.col("start") + F.col("period") > before)).cast("long")
    joined = parts.withColumn("opens", opens).withColumn("run", F.sum("opens").over(series))
    whole = joined.groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    least = whole.groupBy("key", "start", "end").agg(F.min("period").alias("period"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return least.groupBy("key").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def find_runs(docs: DataFrame, stride: int = STRIDE) -> DataFrame:
    """``docs`` and ``runs``: the periodic runs of each ``text``, by start and then period.

    ``start`` counts words from 0, ``length`` and ``period`` are in words; the period is the
    smallest of the stretch.  Null and empty texts have none.  A column ``runs`` is replaced.
    Tiles are solved where their document is read, except those of long documents, which are
    dealt out over all tasks.  ``stride`` (32 or more) changes the tiles, not the result.
    """
    rows = docs.drop("runs")
    long = F.octet_length("text") >= 2 * (stride + stride // 4)  # shorter texts fit into one tile
    tiles = explode_tiles(rows.filter(~long), stride)
    tiles = tiles.union(explode_tiles(rows.filter(long), stride).repartition("key", "low", "start"))
    runs = stitch(solve_tiles(tiles)).withColumnRenamed("key", "_key")
    found = rows.withColumn("_text_key", text_key()).join(runs, F.col("_text_key") == F.col("_key"), "left")
    none = F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>")
    return found.select(*[rows[c] for c in rows.columns], F.coalesce("runs", none).alias("runs"))


def collapse_runs(docs: DataFrame, stride: int = STRIDE) -> DataFrame:
    """``docs`` with only the first period of every run left in ``text``, and its ``runs``.

    The words that stay are joined by single spaces.  Adds ``n_words`` and ``n_removed``.
    """
    again = F.transform("runs", lambda r: F.struct((r["start"] + r["period"]).alias("start"), (r["start"] + r["length"]).alias("end")))
    return cut_words(find_runs(docs, stride).withColumn("_again", again), "_again")
