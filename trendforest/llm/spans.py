"""Cutting spans of words out of texts, in whole blocks of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendforest.llm.words import blocks, find_words

SPANS = "array<struct<start: bigint, end: bigint>>"


def text_key() -> Column:
    """16 bytes that tell rows apart by ``doc_id`` and ``text``; only equal rows share them."""
    return F.unhex(F.md5(F.concat_ws(" ", F.col("doc_id").cast("string"), "text").cast("binary")))


def cut_words(docs: DataFrame, spans: str) -> DataFrame:
    """``docs`` with the words of each ``text`` outside its ``spans``, joined by single spaces.

    ``spans`` is a column of type ``SPANS`` that counts words from 0 and leaves out the end; it
    is dropped.  Spans may overlap; null means none.  Adds ``n_words`` and ``n_removed``; a null
    text has no words and becomes empty.
    """
    rows = docs.drop("n_words", "n_removed").withColumn(spans, F.coalesce(F.col(spans).cast(SPANS), F.array().cast(SPANS)))
    names = [c for c in rows.columns if c != spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                part = batch.slice(block.first, block.rows)
                texts, words, removed = _kept(block, part[spans])
                columns = [texts if n == "text" else part[n] for n in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(words), pa.array(removed)], names=[*names, "n_words", "n_removed"])

    fields = rows.drop(spans).withColumn("text", F.col("text").cast("string"))
    result = fields.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    return rows.mapInArrow(run, result.schema)


def _kept(block, spans: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts of a block without the words in ``spans``, and each row's words and removed words."""
    starts, ends = find_words(block.data)
    first = np.searchsorted(starts, block.row_starts)
    counts = np.diff(spans.offsets.to_numpy())
    flat = spans.flatten()
    base = np.repeat(first[:-1], counts)
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edges, base + flat.field("start").to_numpy(), 1)
    np.add.at(edges, base + flat.field("end").to_numpy(), -1)
    kept = np.cumsum(edges)[:-1] == 0

    row = np.repeat(np.arange(block.rows), np.diff(first))[kept]
    starts, stops = starts[kept], ends[kept] + 1  # a word takes the blank after it along
    last = np.append(row[1:] != row[:-1], True)[: len(row)]
    data = np.append(block.data, np.uint8(0x20))
    data[stops - 1] = 0x20
    stops = stops - last  # but not the last word of a text
    take = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(take, starts, 1)
    np.add.at(take, stops, -1)
    out = data[np.cumsum(take, dtype=np.int8)[:-1] > 0]
    offsets = np.zeros(block.rows + 1, dtype=np.int32)
    offsets[1:] = np.cumsum(np.bincount(row, stops - starts, block.rows))
    texts = pa.StringArray.from_buffers(block.rows, pa.py_buffer(offsets), pa.py_buffer(out))
    words = np.diff(first)
    return texts, words, words - np.bincount(row, minlength=block.rows)
