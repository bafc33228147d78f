"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint summarises a text's word shingles in 64 bits.  Fingerprints within
``max_bits`` are linked by multi-index hashing.  They are cut into ``max_bits + 2`` segments, of
which a near copy leaves at least two untouched.  So there is one table for each pair of
segments, keyed by what they hold, and fingerprints that share an entry are compared in full.

An entry shared by many fingerprints, as in a large group of near copies, is not expanded into
pairs.  Its members are looked up by small Hamming balls instead: all values that differ from a
fingerprint in up to half of ``max_bits``.  Two fingerprints within the distance always meet at
a common value, and at most one ball's worth of fingerprints can meet at any value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.llm.components import connected_components

HASH_SEED = 42
#: Fingerprints that may share an entry of a segment table before they are looked up by balls.
CROWD = 32


def simhash_texts(texts: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprints (unsigned 64-bit) of a column of texts; no words give zero."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for i, value in enumerate(texts.cast(pa.binary())):
        words = (value.as_py() or b"").lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        n = max(1, len(words) - shingle + 1)
        spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), dtype=np.uint64, count=n)
        out[i] = majority_bits(hashes)
    return out


def majority_bits(hashes: np.ndarray, chunk: int = 1 << 16) -> np.uint64:
    """The 64-bit value whose bits are set in over half of ``hashes``."""
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), chunk):
        part = hashes[at : at + chunk].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).view(">u8")[0].astype(np.uint64)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = simhash_texts(batch["text"], shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], names=["doc_id", "bits"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def segment_pairs(max_bits: int) -> list[int]:
    """Signed masks, each of two segments; ``max_bits`` flips leave at least one mask untouched."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    segments = [(1 << high) - (1 << low) for low, high in pairwise(edges)]
    return [_signed(a | b) for a, b in combinations(segments, 2)]


def ball(radius: int) -> list[int]:
    """Signed masks that flip up to ``radius`` bits."""
    return [_signed(sum(1 << b for b in flips)) for r in range(radius + 1) for flips in combinations(range(64), r)]


def _differ(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def link_fingerprints(bits: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``bits`` within ``max_bits`` of each other.

    Every two fingerprints within the distance are connected, directly or, in a crowd, through
    the smallest fingerprint they share a lookup value with.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even: two balls of half that radius must meet")
    tables = F.posexplode(F.array(*[F.lit(m).cast("long") for m in segment_pairs(max_bits)])).alias("table", "mask")
    entries = bits.select("bits").distinct().select("bits", tables)
    entries = entries.select("bits", "table", F.col("bits").bitwiseAND(F.col("mask")).alias("held"))
    shared = entries.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("table", "held"))).filter("members > 1")
    shared = written(shared, "segment-tables")

    small = shared.filter(F.col("members") <= CROWD).groupBy("table", "held").agg(F.collect_list("bits").alias("near"))
    near = small.select("near", F.explode("near").alias("a"))
    links = near.select("a", F.explode(F.filter("near", lambda b: (b < F.col("a")) & (_differ(F.col("a"), b) <= max_bits))).alias("b"))

    masks = F.array(*[F.lit(m).cast("long") for m in ball(max_bits // 2)])
    probes = shared.filter(F.col("members") > CROWD).select("bits").distinct().select("bits", F.explode(masks).alias("mask"))
    met = probes.select("bits", F.min("bits").over(Window.partitionBy(F.col("bits").bitwiseXOR(F.col("mask")))).alias("least"))
    through = met.filter((F.col("bits") > F.col("least")) & (_differ(F.col("bits"), F.col("least")) <= max_bits))
    return links.union(through).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Words are runs of non-blank characters with A-Z lower-cased; a text of fewer words than
    a shingle is one shingle, and a null or blank text has fingerprint zero, which links like
    any other.  ``component_id`` is the smallest ``doc_id`` reachable over links.  Repeated
    rows stay, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    known = written(fingerprints(docs, shingle), "fingerprints")
    first = written(known.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(link_fingerprints(first, max_bits))
    rooted = first.join(linked.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    least = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(least, "component").select("bits", "component_id")
    return known.join(classes, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest ``doc_id``.

    Of rows that share both ``doc_id`` and text one stays.  Rows without a ``doc_id`` are
    compared like all others, and stay only if no near duplicate has one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, max_bits)
    kept = found.filter("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    rows = docs.withColumn("_key", key).join(kept, "_key", "left_semi")
    copy = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return rows.withColumn("_copy", copy).filter("_copy = 1").select(*docs.columns)
