"""Near-duplicate documents and repeated lines against brute force."""

import random
import re

import pytest
import xxhash

from trendforest.llm import line_dedup, simhash
from trendforest.llm.components import connected_components


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    parts = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def check_groups(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    marks = {i: fingerprint(t) for i, t in texts.items()}
    expected = groups(sorted(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{marks[i]:016x}", expected[i]) for i in marks
    }


def test_groups_match_brute_force(sample, odd):
    check_groups(sample)
    check_groups(odd)
    assert simhash.near_duplicates(odd.limit(0)).count() == 0
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {1, 3, 6, 7, 8}


def test_one_row_of_each_group_stays(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (5, "x y z"), (None, "a B c d"), (None, "q r s t"), (None, "q r s T"), (7, None), (None, "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4
    assert {(r.doc_id, (r.text or "").lower()) for r in kept} == {(5, "a b c d"), (5, "x y z"), (None, "q r s t"), (7, "")}


@pytest.mark.parametrize(("crowd", "most"), [(32, 2), (3, 2), (1, 2), (8, 4), (32, 0)])
def test_links_join_all_close_fingerprints(spark, monkeypatch, crowd, most):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bits = {c ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randrange(5))}) for c in centres for _ in range(60)}
    bits = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    links = simhash.link_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits long"), most)
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= most
    assert all(near(r.a, r.b) for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {b: found.get(b, b) for b in bits} == groups(bits, near)


def test_few_keys_find_every_near_copy():
    masks = simhash.segment_pairs(2)
    assert len(masks) == 6
    flips = [1 << a | 1 << b for a in range(64) for b in range(64)]
    assert all(any(f & m & (2**64 - 1) == 0 for m in masks) for f in flips)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (7, 8)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == dict.fromkeys(range(201), 0)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_repeated_lines_match_brute_force(spark, odd):
    rng, rows = random.Random(3), []
    base = [f"the quick brown fox jumps {i}" for i in range(4)] + [f"ñandú über straße line {i} x" for i in range(3)]
    for i in range(50):
        lines = []
        for _ in range(4):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(line))
                line[at : at + rng.choice([0, 1])] = rng.choice(["", "a", "ñ"])
            lines.append("".join(line))
        rows.append((i, "\n".join([*lines, "", " \t", "short", f"shor{i % 10}"])))
    seen, expected = [], {}
    for i, text in rows:
        for number, line in enumerate(text.split("\n")):
            if line.strip():
                if line in seen or len(line.encode()) >= 20 and any(one_edit(line, s) for s in seen if len(s.encode()) >= 20):
                    expected.setdefault(i, []).append(number)
                seen.append(line)
    docs = spark.createDataFrame([*rows, (98, None), (99, "")], "doc_id long, text string")
    assert {r.doc_id: r.repeated for r in line_dedup.repeated_lines(docs).collect()} == expected
    clean = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(clean) == 52 and clean[98].text is None and clean[99].text == ""
    for i, text in rows:
        gone = expected.get(i, [])
        assert clean[i].text == "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
        assert clean[i].n_removed == len(gone)
    assert line_dedup.drop_repeated_lines(odd).count() == odd.count()
    assert line_dedup.drop_repeated_lines(odd.limit(0)).count() == 0
