"""Repeated and nearly repeated lines across a corpus; the earliest of them stays.

Two lines within one edit (a character inserted, deleted or replaced) become equal when the
right character is deleted.  So every line of some length is expanded into its deletion neighbourhood, the
hashes of all strings with one character left out, and equal hashes are joined.  Lines that
meet are compared in full.

The neighbourhood is as large as the line, so lines that cannot have a partner are set aside
first: an edit leaves one half of a line untouched, and a line that shares neither half with
another distinct line has none.

In a short line one edit can change all that it says, as in a number or a name.  Short lines
are therefore repeated only by equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.llm.words import NOT_BLANK, byte_hashes, blocks, mix, prefix_hashes
from trendforest.operators.common import bounded_broadcast

#: Shorter lines are left alone.  Blank lines always are: they only set paragraphs apart.
MIN_BYTES = 1
#: Shorter lines are compared for equality only.
NEAR_BYTES = 20
_HALVES = ["k0", "k1", "k2", "k3"]
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def line_keys(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line`` (a hash) and hashes of its halves, for lines that are not blank.

    Halves are counted in characters, for the line's own length and for one less, so that lines whose lengths
    differ by one are cut at the same place.  They are null for lines under ``NEAR_BYTES``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                ends = np.flatnonzero(block.data == 0x0A)
                starts = np.concatenate(([0], ends[:-1] + 1))
                row = block.row_of(starts)
                number = np.arange(len(starts)) - np.searchsorted(row, np.arange(block.rows))[row]
                kept = (ends - starts >= min_bytes) & np.logical_or.reduceat(NOT_BLANK[block.data], starts)
                starts, ends, row, number = starts[kept], ends[kept], row[kept], number[kept]
                chars = np.flatnonzero((block.data & 0xC0) != 0x80)  # where each character starts
                first, last = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
                columns, short = [byte_hashes(block.data, starts, ends)], ends - starts < NEAR_BYTES
                for length in (last - first, last - first - 1):
                    half, salt = length // 2, length.astype(np.uint64) * np.uint64(2)
                    columns.append(mix(byte_hashes(block.data, starts, chars[first + half]) + salt))
                    columns.append(mix(byte_hashes(block.data, chars[last - half], ends) + salt + np.uint64(1)))
                ids = batch["doc_id"].take(pa.array(row + block.first))
                line, *halves = (c.view(np.int64) for c in columns)
                arrays = [ids, pa.array(number), pa.array(line), *(pa.array(h, mask=short) for h in halves)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "line_no", "line", *_HALVES])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, line_no long, line long, " + ", ".join(f"{k} long" for k in _HALVES))


def deletion_neighbourhood(lines: DataFrame) -> DataFrame:
    """For each row of ``line``, ``place``, ``content``: its hash and those with one character
    left out, as ``variant``; ``cut`` is the character's position, -1 for the whole line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch["content"]):
                chars = np.frombuffer(content.as_py().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
                sums = prefix_hashes(mix(chars + np.uint64(1)))
                variants = np.append(sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE, sums[-1])
                cuts = np.append(np.arange(len(chars)), -1)
                same = pa.array(np.full(len(cuts), i))
                yield pa.RecordBatch.from_arrays(
                    [batch["line"].take(same), batch["place"].take(same), pa.array(mix(variants).view(np.int64)), pa.array(cuts)],
                    names=["line", "place", "variant", "cut"],
                )

    place = lines.schema["place"].dataType.simpleString()
    return lines.select("line", "place", "content").mapInArrow(run, f"line long, place {place}, variant long, cut long")


def near_lines(distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """``line`` of every distinct line with an earlier one exactly one edit away."""
    halves = distinct.filter(F.col(_HALVES[0]).isNotNull()).select("line", "place", F.explode(F.array(*_HALVES)).alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    paired = halves.join(bounded_broadcast(shared), "half").select("line", "place").distinct()
    wanted = bounded_broadcast(paired.select("line", "place", F.col("place.doc_id").alias("_id"), F.col("place.line_no").alias("_no")))
    texts = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("no", "content"))
    same = texts["doc_id"].eqNullSafe(wanted["_id"]) & (texts["no"] == wanted["_no"])
    texts = written(texts.join(wanted, same).select("line", "place", "content").dropDuplicates(["line"]), "line-texts")

    variants = deletion_neighbourhood(texts)
    entry = F.struct("place", "line")
    meeting = Window.partitionBy("variant")
    # Equal after losing the same character: one was replaced.  Equal to a whole line: one was added.
    replaced = F.when(F.col("cut") >= 0, F.min(entry).over(Window.partitionBy("variant", "cut")))
    longer = F.when(F.col("cut") >= 0, F.min(F.when(F.col("cut") < 0, entry)).over(meeting))
    shorter = F.when(F.col("cut") < 0, F.min(F.when(F.col("cut") >= 0, entry)).over(meeting))
    met = variants.select("line", "place", replaced.alias("a"), longer.alias("b"), shorter.alias("c"))
    met = met.select("line", "place", F.explode(F.array("a", "b", "c")).alias("first"))
    pairs = met.filter("first.place < place").select("line", F.col("first.line").alias("earlier")).distinct()
    left, right = texts.select("line", "content"), texts.select(F.col("line").alias("earlier"), F.col("content").alias("before"))
    return pairs.join(left, "line").join(right, "earlier").filter(F.levenshtein("content", "before", 1) == 1).select("line").distinct()


def repeated_lines(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id`` and ``repeated``, the numbers of its lines that an earlier line repeats.

    Documents come in the order of ``doc_id``, lines in that of the text; a line is repeated
    if an earlier one equals it or, from ``NEAR_BYTES`` on, is one edit away.  Rows with the same ``doc_id`` and text
    count as one document.  Documents without such lines are left out.
    """
    lines = written(line_keys(docs, min_bytes), "lines")
    place = F.struct("doc_id", "line_no")
    distinct = written(lines.groupBy("line").agg(F.min(place).alias("place"), *[F.first(k).alias(k) for k in _HALVES]), "distinct-lines")
    near = near_lines(distinct, docs).withColumn("near", F.lit(True))
    firsts = distinct.select("line", F.col("place").alias("first")).join(near, "line", "left")
    again = lines.select("doc_id", "line_no", "line").join(firsts, "line").filter(F.col("near") | (F.col("first") < place))
    return again.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` without repeated lines, and ``n_removed``, how many each text lost.

    Null and empty texts and texts without repeated lines stay as they are.
    """
    found = repeated_lines(docs, min_bytes).withColumnRenamed("doc_id", "_id")
    rows = docs.drop("n_removed")
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]), "left")
    kept = F.array_join(
        F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("repeated", i.cast("long"))), "\n"
    )
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(kept).alias("text")
    return joined.select(
        *[text if c == "text" else rows[c] for c in rows.columns], F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_removed")
    )
