"""Classifiers on held-out texts and the language model's probabilities."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trendforest.llm import pitman_yor, quality, toxicity


def made_up(n, seed):
    """Made-up texts; toxic ones hold an insult, bad ones lines full of symbols."""
    rng, out = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice(["ba", "ne", "tor", "li", "mu", "sa"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(8, 80))]
        toxic, good = i % 3 == 0, i % 2 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Idiot", "moron", "scumbag"])
        text = "\n".join(" ".join(words[k : k + 10]) for k in range(0, len(words), 10))
        out.append((i, text if good else text.replace(" ", " ### "), int(good), int(toxic)))
    return out


def test_classifiers_on_held_out_texts(spark, odd):
    train, test = made_up(400, 1), made_up(200, 2)
    docs = spark.createDataFrame([r[:2] for r in train], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in train] + [(1, 0, 0), (999, None, 1)], "doc_id long, quality int, toxic int")
    texts = [r[1] for r in test]
    toxic = toxicity.fit_labelled(docs, labels)
    assert np.mean((toxic.score(texts) >= 0.3) == [r[3] for r in test]) > 0.97
    good = quality.fit_labelled(docs, labels)
    assert np.mean((good.score(pa.array(texts)) >= 0.7) == [r[2] for r in test]) > 0.97
    for scored, name in ((toxicity.score_toxicity(odd, toxic), "toxicity"), (quality.score_quality(odd, good), "quality")):
        assert scored.count() == odd.count() and scored.filter(f"{name} between 0 and 1").count() == odd.count()
    empty = toxicity.fit_labelled(docs, labels.limit(0))
    assert empty.score(["x", None]).max() < 0.3
    assert quality.fit_labelled(docs, labels.limit(0)).score(pa.array(["x", None])).tolist() == [0.5, 0.5]


def test_marginals_match_all_paths():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    row = np.array([0, 0, 0, 1, 1])
    found = quality._Chains(row).marginals(scores, moves)[0]
    for lines in ([0, 1, 2], [3, 4]):
        total = np.zeros((len(lines), 2))
        for path in np.ndindex(*[2] * len(lines)):
            weight = sum(scores[k, s] for k, s in zip(lines, path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
            total[np.arange(len(lines)), path] += math.exp(weight)
        assert np.allclose(found[lines], total / total.sum(axis=1, keepdims=True))


def test_tokens_are_found_in_little_memory():
    texts = pa.array([" ".join(f"w{i * j % 997}" for j in range(300)) for i in range(2000)])
    list(pitman_yor.text_tokens(texts[:1]))  # tables that stay in memory
    tracemalloc.start()
    tokens = sum(len(word) for *_, word in pitman_yor.text_tokens(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens == 2000 * 301 and peak < 15_000_000


def test_language_model_scores(spark, sample, odd, monkeypatch):
    monkeypatch.setattr(pitman_yor, "CONTEXTS", 20)
    monkeypatch.setattr(pitman_yor, "GROUP_TOKENS", 5000)
    docs = sample.select("doc_id", "text").union(odd.select(F.col("doc_id") + 10**6, "text"))
    held = F.pmod("doc_id", F.lit(5)) == 2
    found = pitman_yor.score_texts(docs, ~held).collect()
    tokens = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + ["\n"]) for r in docs.collect()]
    counts = Counter(w for i, words in tokens if i % 5 != 2 for w in words)
    total, size = sum(counts.values()), len(counts)
    expected = sorted((i, len(w), sum(x in counts for x in w), total, sum(math.log10((counts[x] + 1) / (total + size + 1)) for x in w)) for i, w in tokens)
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert np.allclose([g[4] for g in got], [e[4] for e in expected])
    test = [r for r in found if r.held_out]
    assert sum(r.score for r in test) > sum(r.base_score for r in test)
    assert pitman_yor.score_texts(docs.limit(0), ~held).count() == 0
    assert all(r.n_known == 0 and abs(r.score) + abs(r.base_score) < 1e-6 for r in pitman_yor.score_texts(odd, F.lit(False)).collect())


def test_rare_words_have_contexts_of_their_own(spark, monkeypatch):
    """Each made-up first word is always followed by the same second word."""
    monkeypatch.setattr(pitman_yor, "CONTEXTS", 3)
    texts = [(i, f"a{i} b{i}") for i in range(40) for _ in range(6 + i % 3)]
    asked = [(100 + i, f"a{i} b{i}") for i in range(40)] + [(200 + i, f"a{i} b{(i + 1) % 40}") for i in range(40)]
    docs = spark.createDataFrame(texts + asked, "doc_id long, text string")
    scores = []
    for listed in (3, 30, 1000):
        monkeypatch.setattr(pitman_yor, "LISTED", listed, raising=False)
        found = {r.doc_id: r.score for r in pitman_yor.score_texts(docs, F.col("doc_id") < 100).collect()}
        assert all(found[100 + i] > found[200 + i] + 1 for i in range(40))
        scores.append([found[i] for i in range(100, 140)])
    assert np.allclose(scores[0], scores[2], atol=0.2) and np.allclose(scores[1], scores[2], atol=0.2)


def test_probabilities_sum_to_one():
    """Over the vocabulary and one unknown word, in every context."""
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 6, (30, 5)) * (rng.random((30, 5)) < 0.6)
    word, context = np.nonzero(counts)
    columns = pitman_yor.Columns(word, context + 1, counts[word, context], 30)
    start = np.append(30.0, np.maximum(1, counts.sum(axis=0)))
    totals = pitman_yor.Totals(30, start, start, start, np.full(6, 0.5))
    for _ in range(5):
        seats = pitman_yor.sample_seats(columns, totals, rng)
        assert ((seats[0] >= 1) & (seats[0] <= columns.count)).all() and (seats[2] <= seats[1]).all()
        totals = pitman_yor._updated(totals, pitman_yor._sums(columns, seats, 6))
    t, above, above_tables = seats
    table = np.zeros((31, 6))
    table[word, context + 1] = (columns.count - 0.5 * t) / (totals.strength + totals.customers)[context + 1]
    parent = pitman_yor.parent_probability(np.append(above, 0), np.append(above_tables, 0), totals)
    table += parent[:, None] * ((totals.strength + 0.5 * totals.tables) / (totals.strength + totals.customers))[None, :]
    assert np.isclose(parent.sum(), 1) and np.allclose(table.sum(axis=0)[1:], 1)


def test_tables_follow_their_conditional_distribution():
    def partitions(n, largest=None):
        """Table sizes of n customers, largest first."""
        if n == 0:
            yield ()
        for first in range(min(n, largest or n), 0, -1):
            for rest in partitions(n - first, first):
                yield (first, *rest)

    def expected(n, base, d):
        total = tables = 0.0
        for sizes in partitions(n):
            ways = math.factorial(n)
            for m, times in Counter(sizes).items():
                ways /= math.factorial(m) ** times * math.factorial(times)
            weight = ways * base ** len(sizes) * math.prod(k - d for m in sizes for k in range(1, m))
            total, tables = total + weight, tables + weight * len(sizes)
        return tables / total

    rng, many = np.random.default_rng(1), 40_000
    for n, base, d in ((2, 0.3, 0.5), (7, 2.0, 0.8), (30, 1.0, 0.8), (30, 40.0, 0.3)):
        drawn = pitman_yor._seat(rng, np.full(many, n), np.full(many, base), d)
        assert drawn.min() >= 1 and drawn.max() <= n and abs(drawn.mean() - expected(n, base, d)) < 0.03 * expected(n, base, d)
    # Beyond the exact range: compare with the exact recursion, carried on.
    for base in (0.01, 1.0, 60.0, 2000.0):
        n, d = 300, 0.7
        logs = np.array([0.0])
        for k in range(1, n):
            t = np.arange(1, k + 1)
            logs = np.logaddexp(np.append(-np.inf, logs), np.append(np.log(k - d * t) + logs, -np.inf))
        weight = np.exp((w := logs + np.arange(1, n + 1) * math.log(base)) - w.max())
        want = (weight * np.arange(1, n + 1)).sum() / weight.sum()
        drawn = pitman_yor._seat(rng, np.full(many, n), np.full(many, base), d)
        assert abs(drawn.mean() - want) < 0.05 * want + 0.1
