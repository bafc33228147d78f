"""A Merkle manifest of a dataset: stored hashes that prove each row against one root.

Every row is a leaf.  Within a source, leaves ascend by ``doc_id`` and every ``FAN_OUT``
consecutive nodes are hashed into their parent until one is left, the source's subroot.
Subroots, in the order of sources, are raised to the root in the same way.

The manifest keeps each built level as node rows linked to their parents.  To check a row, a
recursive query climbs from its leaf to the root: each step joins the parent's row, notes
which siblings the leaf met there, and hashes the presented digest together with them.

Upper nodes lie above very many leaves.  Their rows are stored in several copies, so that no
copy is met by more than ``LEAVES_PER_COPY`` climbing rows and no join key grows hot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.operators.common import bounded_broadcast
from trendforest.operators.ordering import global_rank

FAN_OUT = 16
LEAVES_PER_COPY = 4096
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
_TOP = "/"  # the tree over all subroots; trees of sources are named '' or 's...'


@dataclass(frozen=True)
class Manifest:
    """``leaves``: one row per document with its digest and parent; ``nodes``: one row per inner node."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 over the fields, each as its length in bytes and its value, or ``-`` if null."""
    values = [F.col(f"`{f}`").cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def build_manifest(docs: DataFrame) -> Manifest:
    """Hash all rows of ``docs`` up to one root.

    Needs the columns of ``FIELDS``; others are ignored.  A null source comes first and a null
    ``doc_id`` before other ids.  Rows with the same id are ordered by their digests.  An empty
    table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("tree")
    digests = written(docs.select("doc_id", tree, leaf_digest().alias("digest")), "leaf-digests")
    order = [F.col("doc_id").asc_nulls_first(), F.col("digest")]
    sizes = digests.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(digests, order, ["tree"], "idx").withColumn("idx", F.col("idx") - 1)
    leaves = written(ranked.join(bounded_broadcast(sizes), "tree").withColumn("leaves", F.lit(1).cast("long")), "leaves")

    nodes = _raise(leaves)
    level = ["tree", "n", "digest", "leaves"]
    tops = leaves.filter("n = 1").select(*level)
    for built in nodes:
        tops = tops.union(built.filter("n = 1").select(*level))
    tops = written(global_rank(tops, [F.col("tree")], (), "rank").withColumn("rank", F.col("rank") - 1), "subroots")
    count = tops.count()
    joint = tops.select(F.lit(_TOP).alias("tree"), F.col("rank").alias("idx"), F.lit(count).alias("n"), "digest", "leaves")
    nodes += _raise(joint)
    if count == 0:
        root = None
    else:
        root = (joint if count == 1 else nodes[-1]).first()["digest"]

    links = bounded_broadcast(tops.select("tree", "rank", F.col("digest").alias("subroot")))
    linked = leaves.withColumn("level", F.lit(0)).join(links, "tree").select(
        "doc_id", "digest", "subroot", *_parent(count)
    )
    return Manifest(linked, _with_copies(_union(leaves, nodes).join(links, "tree", "left"), count), root)


def _raise(rows: DataFrame) -> list[DataFrame]:
    """The inner nodes over ``rows`` (``tree``, ``idx``, ``n`` nodes in the tree, ``digest``), one table a level."""
    levels: list[DataFrame] = []
    left = rows.agg(F.max("n")).first()[0] or 0
    while left > 1:
        children = F.transform(F.array_sort(F.collect_list(F.struct("idx", "digest"))), lambda c: c["digest"])
        groups = rows.filter("n > 1").groupBy("tree", F.floor(F.col("idx") / FAN_OUT).alias("idx"))
        raised = groups.agg(
            F.ceil(F.max("n") / FAN_OUT).alias("n"), F.sum("leaves").alias("leaves"), children.alias("children")
        )
        digest = F.sha2(F.array_join("children", "").cast("binary"), 256)
        rows = written(raised.select("tree", "idx", "n", "leaves", "children", digest.alias("digest")), "nodes")
        levels.append(rows.withColumn("level", F.lit(len(levels) + 1)))
        rows, left = levels[-1], -(-left // FAN_OUT)
    return levels


def _union(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """All inner nodes in one table, also when there are none."""
    none = leaves.limit(0).select("tree", "idx", "n", "leaves", F.array("digest").alias("children"), "digest", F.lit(0).alias("level"))
    for level in levels:
        none = none.union(level)
    return none


def _name(level: Column, idx: Column, tree: Column) -> Column:
    return F.concat_ws(":", level.cast("string"), idx.cast("string"), tree)


def _parent(subroots: int) -> tuple[Column, Column]:
    """Name of a node's ``parent`` and its ``place`` among the parent's children; null for the root."""
    inside, top = F.col("n") > 1, (F.col("tree") != _TOP) & F.lit(subroots > 1)
    group = lambda c: F.floor(F.col(c) / FAN_OUT)
    parent = F.when(inside, _name(F.col("level") + 1, group("idx"), F.col("tree"))).when(top, _name(F.lit(1), group("rank"), F.lit(_TOP)))
    place = F.when(inside, F.col("idx") % FAN_OUT).when(top, F.col("rank") % FAN_OUT)
    return parent.alias("parent"), place.cast("int").alias("place")


def _with_copies(nodes: DataFrame, subroots: int) -> DataFrame:
    """Node rows, each repeated for its leaves, and how many copies its parent has."""
    copies = F.ceil(F.col("leaves") / LEAVES_PER_COPY).cast("int")
    named = written(nodes.select(_name(F.col("level"), F.col("idx"), F.col("tree")).alias("node"), *_parent(subroots), copies.alias("copies"), "children"), "named-nodes")
    above = named.select(F.col("node").alias("parent"), F.col("copies").alias("parent_copies"))
    each = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    return written(named.join(above, "parent", "left").select("node", each, "parent", "place", "parent_copies", "children"), "manifest")


CLIMB = """
WITH RECURSIVE climb (row, node, copy, place, folded, met) AS (
    SELECT row, parent, 0, place, presented, CAST(array() AS array<struct<node: string, place: int>>)
    FROM {starts}
    UNION ALL
    SELECT c.row, n.parent, CAST(pmod(c.row, n.parent_copies) AS int), n.place,
           sha2(array_join(transform(n.children, (h, i) -> if(i = c.place, c.folded, h)), ''), 256),
           array_append(c.met, struct(c.node, c.place))
    FROM climb c JOIN {nodes} n ON c.node = n.node AND coalesce(c.copy, 0) = n.copy
)
SELECT row, folded, met FROM climb WHERE node IS NULL
"""


def _climb(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each start row: the hash ``folded`` up to the root, and where it ``met`` siblings.

    The query runs here and now, because only for it is Spark's limit on the rows of a
    recursion lifted.
    """
    spark: SparkSession = starts.sparkSession
    before = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        return written(spark.sql(CLIMB, starts=starts, nodes=nodes), "climbed")
    finally:
        spark.conf.set(_ROW_LIMIT, before)


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check every row of ``docs``, as it is now, against the manifest's root.

    ``leaf``, ``subroot`` and ``root`` are the manifest's.  ``siblings_sha256`` hashes the digests
    of all siblings on the way up, those of the lowest level first.  ``folded_root`` is the root
    that follows from the row as presented; ``verified`` tells whether it is the manifest's.
    Rows with the same ``doc_id`` are matched in the order of their digests.  A row whose id the
    manifest lacks has nulls and isn't verified.
    """
    by_id = Window.partitionBy("doc_id").orderBy("digest")
    numbered = lambda rows: rows.withColumn("nth", F.row_number().over(by_id))
    now = numbered(docs.select("doc_id", leaf_digest().alias("digest"))).withColumnRenamed("digest", "presented")
    known = numbered(manifest.leaves).select(F.col("doc_id").alias("_id"), F.col("nth").alias("_nth"), "digest", "subroot", "parent", "place")
    same = now["doc_id"].eqNullSafe(known["_id"]) & (now["nth"] == known["_nth"])
    rows = written(now.join(known, same, "left").withColumn("row", F.monotonically_increasing_id()), "presented")

    climbed = _climb(rows.filter("digest IS NOT NULL").select("row", "parent", "place", "presented"), manifest.nodes)
    found = rows.select("row", "doc_id", "digest", "subroot", "parent", "place").join(climbed, "row", "left")
    proven = found.join(_siblings_above(climbed, manifest.nodes), "parent", "left")
    proof = F.concat(F.coalesce(_others("children", "place"), F.lit("")), F.coalesce("above", F.lit("")))
    root = F.lit(manifest.root).cast("string")
    there = F.col("digest").isNotNull()
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.when(there, root).alias("root"),
        F.when(there, F.sha2(proof.cast("binary"), 256)).alias("siblings_sha256"),
        F.col("folded").alias("folded_root"), F.coalesce(F.col("folded") == root, F.lit(False)).alias("verified"),
    )


def _others(children: str, place: str) -> Column:
    return F.array_join(F.filter(children, lambda h, i: i != F.col(place)), "")


def _siblings_above(climbed: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each lowest inner node: its ``children``, and the siblings met ``above`` it, joined in order.

    All leaves of such a node share the way up, so the digests are gathered once for it.
    """
    ways = climbed.filter("size(met) > 0").groupBy(F.col("met")[0]["node"].alias("parent")).agg(F.first("met").alias("met"))
    steps = ways.select("parent", F.posexplode("met").alias("step", "at"))
    met = steps.select("parent", "step", F.col("at.node").alias("node"), F.col("at.place").alias("at_place"))
    spread = F.pmod(F.xxhash64("parent"), F.col("copies")).cast("int")
    counts = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("copies"))
    held = met.join(counts, "node").withColumn("copy", spread).join(nodes.select("node", "copy", "children"), ["node", "copy"])
    digests = F.when(F.col("step") > 0, _others("children", "at_place")).alias("digests")
    above = F.transform(F.array_sort(F.collect_list(F.struct("step", digests))), lambda s: F.coalesce(s["digests"], F.lit("")))
    return held.groupBy("parent").agg(
        F.array_join(above, "").alias("above"), F.max(F.when(F.col("step") == 0, F.col("children"))).alias("children")
    )
