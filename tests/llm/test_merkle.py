"""The Merkle manifest against a tree hashed in plain Python."""

import hashlib

from pyspark.sql import functions as F

from trendforest.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, subroot string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return sha(*fields)


def climb(nodes, at):
    """Root over the nodes, and the siblings met from position ``at`` on."""
    met = []
    while len(nodes) > 1:
        first = at - at % 16
        met += nodes[first:at] + nodes[at + 1 : first + 16]
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at //= 16
    return nodes[0], met


def proofs(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    subroots = [climb([leaf(r) for r in groups[s]], 0)[0] for s in sources]
    out = {}
    for number, s in enumerate(sources):
        root, above = climb(subroots, number)
        for i, r in enumerate(groups[s]):
            _, met = climb([leaf(x) for x in groups[s]], i)
            out[r[0]] = (leaf(r), subroots[number], root, sha(*met, *above))
    return out


def made_up_rows():
    sizes = {"big": 600, "b": 17, "c": 16, "one": 1, None: 5, "": 2, "ü": 3, **{f"s{i}": 1 for i in range(14)}}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 1
            text = [None, "", f"Text Ü {number}", "same"][number % 4]
            rows.append((number * 7 % 1009, source, None if number % 5 else "en", number, text, "x"))
    return rows


def test_proofs_match_plain_tree(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = proofs(rows)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = merkle.verify(changed, merkle.build_manifest(docs)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.siblings_sha256) for r in got} == want and len(got) == len(rows)
    texts = {r[0]: r[4] for r in rows}
    for r in got:
        untouched = r.doc_id % 3 != 0 or texts[r.doc_id] == (texts[r.doc_id] or "").lower() or texts[r.doc_id] is None
        assert r.verified == untouched == (r.folded_root == r.root)


def test_hot_nodes_are_stored_in_copies(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEAVES_PER_COPY", 32)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle.build_manifest(docs)
    assert manifest.nodes.groupBy("node").count().agg(F.max("count")).first()[0] > 10
    got = merkle.verify(docs, manifest).collect()
    assert all(r.verified for r in got) and {r.doc_id: r.siblings_sha256 for r in got} == {k: v[3] for k, v in proofs(rows).items()}


def test_few_or_odd_rows(spark, odd):
    one = spark.createDataFrame([(5, None, None, None, None, None)], SCHEMA)
    manifest = merkle.build_manifest(one)
    row = merkle.verify(one, manifest).first()
    assert row.verified and row.leaf == row.subroot == row.root == manifest.root and row.siblings_sha256 == sha("")
    other = merkle.verify(one.withColumn("doc_id", F.lit(6).cast("long")), manifest).first()
    assert not other.verified and other.leaf is None and other.root is None
    assert merkle.verify(one.limit(0), merkle.build_manifest(one.limit(0))).count() == 0
    docs = odd.withColumn("n_chars", F.length("text")).withColumn("doc_id", F.when(F.col("doc_id") != 4, F.col("doc_id")))
    rows = merkle.verify(docs, merkle.build_manifest(docs)).collect()
    assert len(rows) == docs.count() and all(r.verified for r in rows)
