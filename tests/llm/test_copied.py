"""Copied passages against a plain search for windows in smaller documents."""

import random

from trendforest.llm import copied


def remaining(texts, length):
    """The words of each (id, text) outside windows that start in a text with a smaller id."""
    words = [(number, (text or "").split()) for number, text in texts]
    first = {}
    for number, w in words:
        for i in range(len(w) - length + 1):
            window = tuple(w[i : i + length])
            first[window] = min(number, first.get(window, number))
    out = []
    for number, w in words:
        gone = {j for i in range(len(w) - length + 1) if first[tuple(w[i : i + length])] < number for j in range(i, i + length)}
        out.append((number, " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return sorted(out)


def made_up_texts(count):
    rng = random.Random(5)
    passages = [[f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 13, 14, 40]))] for _ in range(12)]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(6)):
            words += [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20))]
            words += rng.choice(passages)[: rng.choice([5, 13, 99])] * rng.choice([1, 1, 2])
        texts.append(" ".join(words))
    return texts


def check(docs, length=13):
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    rows = copied.drop_copied(docs, length).collect()
    assert sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in rows) == remaining(texts, length)
    return sum(r.n_removed for r in rows)


def test_copies_match_brute_force(spark, sample, monkeypatch):
    docs = spark.createDataFrame([(i * 37 % 301, t) for i, t in enumerate(made_up_texts(300))], "doc_id long, text string")
    assert check(docs.repartition(7)) > 1000
    check(docs, length=5)
    check(sample)
    monkeypatch.setattr(copied, "REFERENCE_BYTES", 2000)
    monkeypatch.setattr(copied, "BATCH_BYTES", 3000)
    check(docs.repartition(3))


def test_odd_rows(spark, odd):
    check(odd)
    assert copied.drop_copied(odd).columns == [*odd.columns, "n_words", "n_removed"]
    assert copied.drop_copied(odd.limit(0)).count() == 0
    passage = " ".join(f"x{i}" for i in range(20))
    rows = [(3, passage), (3, passage + " more"), (None, passage), (2, None), (4, "own " + passage)]
    kept = copied.drop_copied(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, passage), (2, ""), (3, ""), (3, "more"), (4, "own")]
