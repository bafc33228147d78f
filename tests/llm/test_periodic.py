"""Periodic runs against brute force over all stretches."""

import random

from trendforest.llm import periodic


def brute_force(words):
    """Every maximal stretch with smallest period q that is long enough."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q), q)
            i = max(j, i) + 1
    return sorted((a, b - a, q) for (a, b), q in best.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(docs, stride=periodic.STRIDE):
    rows = periodic.collapse_runs(docs, stride).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        want = brute_force(words)
        assert [tuple(x) for x in r.runs] == want, r.doc_id
        assert r.text == collapsed(words, want) and r.n_words == len(words)
    return rows


def made_up_texts(rng, count, size):
    texts = []
    for _ in range(count):
        words = []
        while len(words) < size:
            unit = [rng.choice("ab" if rng.random() < 0.5 else "abcdefghijk") for _ in range(rng.choice([1, 2, 3, 7, 12, 40]))]
            words += unit * rng.choice([1, 1, 2, 4, 5, 9])
            words += unit[: rng.randrange(len(unit))]
        texts.append(" ".join(words[:size]))
    return texts


def test_runs_match_brute_force(spark, sample):
    rng = random.Random(7)
    texts = [t for n in (4, 6, 40, 300) for t in made_up_texts(rng, 50, n)]
    rows = check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sum(len(r.runs) for r in rows) > 200
    check(sample.limit(60))


def test_runs_are_stitched_over_tiles(spark):
    rng = random.Random(8)
    texts = made_up_texts(rng, 20, 700) + ["same " * 900, "a b c " * 250]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(docs, stride=32)
    check(docs, stride=64)


def test_odd_rows(spark, odd):
    check(odd.filter("doc_id not in (8, 9)"))
    found = periodic.find_runs(odd)
    assert found.columns == [*odd.columns, "runs"] and found.count() == odd.count()
    repeated = [r.runs for r in found.collect() if r.doc_id == 8][0]
    assert [tuple(r) for r in repeated] == [(0, 33000, 11)]
    assert periodic.collapse_runs(odd.limit(0)).count() == 0
