"""Source mixing, curve shards and the whole pipeline."""

import os
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from trendforest.llm import curve_shards, mixing


def filled(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing again and again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight, capped = {s: weights[i % len(weights)] for i, s in enumerate(names)}, {}
    while True:
        left, open_ = sum(sizes.values()) - sum(capped.values()), [s for s in names if s not in capped]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return capped | share
        capped |= over


def test_mix_meets_targets(spark, sample, odd):
    small = [(10**6 + i, "rare words " * 60, None, "z-small") for i in range(3)]
    docs = sample.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(small, "doc_id long, text string, lang string, source string"))
    rows = mixing.mix_sources(docs, block_words=16).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = {}, {}
    for r in rows:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r["size"]
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    want = filled(sizes)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and np.isclose(r.target, want[source[r.doc_id]])
    assert all(abs(taken[s] - want[s]) <= 48 for s in sizes)
    assert sorted(map(tuple, mixing.mix_sources(docs, block_words=16).collect())) == sorted(map(tuple, rows))
    texts = mixing.mixed_documents(docs, block_words=16)
    got = {r[0]: r[1] for r in texts.groupBy("doc_id").agg(F.sum(mixing.word_count("text"))).collect()}
    assert texts.columns == docs.columns and got == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixing.mix_sources(odd).count() == odd.count() and mixing.mix_sources(odd.limit(0)).count() == 0
    assert mixing.mixed_documents(odd.limit(0)).count() == 0


def test_small_sources_give_all_they_may(spark):
    sizes = {"large": 20_000, "one": 1, "some": 21, "two blocks": 130}
    docs = spark.createDataFrame([(i, "word " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    taken = {r["size"]: r.taken for r in mixing.mix_sources(docs).collect()}
    assert [taken[n] for n in (1, 21, 130)] == [3, 63, 390]


def test_many_small_sources_meet_their_targets(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "repeat('word ', 50) as text", "concat('s', id) as source")
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 200 and all(abs(r.taken - r.target) <= 0.5 for r in rows)
    mixed = mixing.mixed_documents(docs).groupBy("doc_id").agg(F.sum(mixing.word_count("text"))).collect()
    assert dict(map(tuple, mixed)) == {r.doc_id: r.taken for r in rows}


def test_a_source_without_words_takes_nothing(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", "a"), (3, "x y z", "b")], "doc_id long, text string, source string")
    found = {r.doc_id: (r.taken, r.shards) for r in mixing.mix_sources(docs).collect()}
    assert found == {1: (0, []), 2: (0, []), 3: (found[3][0], [0])} and found[3][0] > 0
    assert [r.doc_id for r in mixing.mixed_documents(docs).collect()] == [3]


def test_blocks_hold_the_words_that_documents_give(spark, odd):
    texts = {i: " ".join(f"{i}_{w}" for w in range(20 + 37 * i)) for i in range(30)}
    docs = spark.createDataFrame([(i, t, "abc"[i % 3] if i % 4 else None) for i, t in texts.items()], "doc_id long, text string, source string")
    blocks = mixing.mixed_blocks(docs, block_words=16).collect()
    assert {(b.shard, b.slot) for b in blocks} == {(0, i) for i in range(len(blocks))}
    assert all(b.n_words == len(b.text.split(" ")) <= 16 for b in blocks) and sum(b.n_words < 16 for b in blocks) <= 16
    given = Counter(int(w.split("_")[0]) for b in blocks for w in b.text.split(" "))
    assert given == Counter({r.doc_id: r.taken for r in mixing.mix_sources(docs, block_words=16).collect() if r.taken})
    for b in blocks:  # within a block, each document's words stand in their order
        words = [tuple(map(int, w.split("_"))) for w in b.text.split(" ")]
        assert all(y == x + 1 for (i, x), (j, y) in pairwise(words) if i == j)
    assert mixing.mixed_blocks(odd.limit(0)).count() == 0 and mixing.mixed_blocks(odd).count() > 0


def test_documents_lie_in_the_shards_that_drew_them(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 20)
    docs = spark.range(40).selectExpr("id as doc_id", "repeat(concat('w', id, ' '), 60) as text", "if(id % 5 = 0, 'a', 'b') as source")
    held = {}
    for b in mixing.mixed_blocks(docs, block_words=16).collect():
        for word in b.text.split(" "):
            held.setdefault(int(word[1:]), set()).add(b.shard)
    found = {r.doc_id: r.shards for r in mixing.mix_sources(docs, block_words=16).collect()}
    assert found == {i: sorted(held.get(i, ())) for i in range(40)} and len(set().union(*held.values())) > 5


def test_permutation_maps_a_range_onto_itself(spark):
    for size in (1, 2, 97):
        mixed = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(3)).alias("x")).collect()
        assert sorted(r.x for r in mixed) == list(range(size))


def test_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        grid = np.stack([a.ravel() for a in np.meshgrid(*[np.arange(1 << bits)] * dims)])
        index = curve_shards.hilbert_index(grid, bits)
        order = np.argsort(index)
        assert (index[order] == np.arange(len(index))).all()
        assert (np.abs(np.diff(grid[:, order], axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_and_narrow(spark, sample, odd):
    sized = sample.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)))
    rows = curve_shards.shard_by_curve(sized, 10).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == sample.count() and len(slots) == 10
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    boxes = {s: {r.source for r in rows if r.shard == s} for s in slots}
    assert sum(map(len, boxes.values())) < 0.75 * 10 * len({r.source for r in rows})
    strange = curve_shards.shard_by_curve(odd.withColumn("size", F.length("text")), 4)
    assert strange.count() == odd.count() and strange.columns.count("shard") == 1
    assert curve_shards.shard_by_curve(odd.withColumn("size", F.length("text")).limit(0), 4).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.count() > 0.7 * docs.count(), name
    done = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) <= set(done.columns) and done.select("shard").distinct().count() == 40
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs.limit(0), folder).count()
