"""Mix document sources to target weights.

Each source's words are packed into blocks of a fixed length, its documents laid end to end
in a pseudorandom order.  Output shards are filled with slots; how many slots of a shard go
to each source is a multinomial draw, made without replacement so that the totals meet the
targets.  A source's slots run through pseudorandom permutations of its block numbers, one
permutation for each pass over the source, and blocks are joined by number.  Every block of
a source is thus used equally often, give or take one.

Everything runs as Spark SQL expressions; every draw depends on a seed and the data only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.operators.ordering import running_totals

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 8192
SEED = 17
_BLANK = r"\x20\x09-\x0D"
_CHUNK = 4096


def word_count(text: str | Column) -> Column:
    """Runs of non-blank characters in a text; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_BLANK}]+")), F.lit(0)).cast("long")


def permuted(x: Column, size: Column, *key: Column, rounds: int = 12) -> Column:
    """A pseudorandom permutation of ``0 .. size - 1``, chosen by ``key``, applied to ``x``.

    In each round a number and its mirror image about a keyed point swap places or stay, as
    a keyed bit of the pair decides, so every round maps the range onto itself.
    """

    def swap(at: Column, r: Column) -> Column:
        other = F.pmod(F.xxhash64(F.lit("mirror"), r, size, *key), size)
        other = F.pmod(other - at, size)
        coin = F.xxhash64(F.lit("swap"), r, F.greatest(at, other), *key).bitwiseAND(F.lit(1))
        return F.when(coin == 1, other).otherwise(at)

    # Never null, so that joins on the result need no filter that would compute it again.
    return F.coalesce(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), x, swap), F.lit(0).cast("long"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of every source.

    Sources in code point order, null last, take the ``weights`` in turn and share the total
    size by them.  No target exceeds ``max_repeats`` times its source's size; what a capped
    source leaves goes to the others by weight.  Sources fill up in the order of size per
    weight, so the common level is found in one pass over the sorted sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - cap)
    share = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    # The level rises while sources that fill up are set aside, and falls beyond them.
    level = F.max("_level").over(everything)
    return sources.withColumn("_level", share).select(
        "source", "source_size", F.least(cap, level * F.col("weight")).alias("target")
    )


def _place(rows: DataFrame, block_words: int) -> DataFrame:
    """Every row's pieces: the part of each block it covers, as a range of its own words.

    A piece starts ``at`` that word of its block.
    """
    shuffled = F.xxhash64(F.lit("layout"), F.lit(SEED), "_row")
    laid = running_totals(rows.filter("size > 0").withColumn("_at", shuffled), ["_source"], [F.col("_at"), F.col("_row")], ["size"])
    start = F.col("size_cum") - F.col("size")
    blocks = F.sequence(F.floor(start / block_words), F.floor((F.col("size_cum") - 1) / block_words))
    pieces = laid.select("_row", "_source", "size", start.alias("_start"), F.explode(blocks).alias("_block"))
    first = F.greatest(F.col("_block") * block_words - F.col("_start"), F.lit(0))
    at = F.greatest(F.col("_start") - F.col("_block") * block_words, F.lit(0)).alias("at")
    end = F.least((F.col("_block") + 1) * block_words - F.col("_start"), F.col("size"))
    return pieces.select("_row", "_source", "_block", at, first.alias("first"), end.alias("end"))


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``source``, ``block``, ``shard``, ``slot`` and ``keep`` of every block that the mix uses.

    All slots are numbered; a permutation of the numbers deals them to the sources.  The
    slots of one source are made in chunks, so a large source spreads over many tasks.  A
    source whose target is all it may give uses every block ``max_repeats`` times.  Of others,
    the last slot takes only the first ``keep`` words of its block, so that even a source
    smaller than a block meets its target.
    """
    has = F.ceil(F.col("source_size") / block_words)
    most, full = has * max_repeats, F.col("target") >= F.col("source_size") * max_repeats
    mean = F.try_divide("source_size", has)  # words of a block, the short last one included
    wanted = F.when(full, most).otherwise(F.least(F.ceil(F.col("target") / mean), most))
    rest = F.when(full, block_words).otherwise(F.round(F.col("target") - (F.col("_wanted") - 1) * mean)).cast("long")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    plan = targets.select("source", has.alias("_has"), wanted.alias("_wanted"), "source_size", "target").select(
        "source", "_has", "_wanted", rest.alias("_rest"),
        (F.sum("_wanted").over(order) - F.col("_wanted")).alias("_before"), F.sum("_wanted").over(Window.partitionBy()).alias("_all"),
    ).filter("_wanted > 0")
    chunks = plan.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_wanted") - 1) / _CHUNK))))
    in_chunk = F.sequence(F.col("_chunk") * _CHUNK, F.least((F.col("_chunk") + 1) * _CHUNK, F.col("_wanted")) - 1)
    # A stated number of partitions stays, however small the table of chunks is.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(tasks, "source", "_chunk").withColumn("_i", F.explode(in_chunk))
    turn = F.floor(F.col("_i") / F.col("_has"))
    block = permuted(F.pmod("_i", "_has"), F.col("_has"), F.lit(seed), F.col("source"), turn)
    place = permuted(F.col("_before") + F.col("_i"), F.col("_all"), F.lit(seed))
    keep = F.when(F.col("_i") == F.col("_wanted") - 1, F.col("_rest")).otherwise(block_words)
    return slots.select("source", block.alias("block"), keep.alias("keep"), place.alias("_place")).select(
        "source", "block", "keep", F.floor(F.col("_place") / SHARD_SLOTS).alias("shard"), F.pmod("_place", F.lit(SHARD_SLOTS)).alias("slot")
    )


def _plan(docs: DataFrame, weights: Sequence[float], max_repeats: int, block_words: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The numbered documents, the targets, the pieces of documents, and the slots that hold their blocks."""
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    rows = docs.withColumn("_source", key)
    targets = written(source_targets(rows.select("source", "size"), weights, max_repeats), "mix-targets")
    # The slots come from a table of a few rows, so their number must not be guessed from its size.
    slots = draw_slots(targets, block_words, max_repeats).select(key.alias("_source"), F.col("block").alias("_block"), "shard", "slot", "keep")
    return rows, targets, _place(rows.select("_row", "_source", "size"), block_words), slots.hint("merge")


def _sized(docs: DataFrame) -> DataFrame:
    return written(docs.select("_row", "doc_id", F.col("source").cast("string").alias("source"), word_count("text").alias("size")), "mix-sizes")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` words and ``shards`` of every document.

    ``taken`` counts repeats and never exceeds ``max_repeats`` times the size.  ``shards`` are
    the output shards that hold words of the document, in order.  Documents without words take
    nothing, documents without a source form a source of their own, and repeated rows are mixed
    each on its own.
    """
    rows, targets, pieces, slots = _plan(_sized(docs.withColumn("_row", F.monotonically_increasing_id())), weights, max_repeats, block_words)
    words = F.least(F.col("end") - F.col("first"), F.col("keep") - F.col("at"))
    taken = pieces.join(slots, ["_source", "_block"]).withColumn("_words", words).filter("_words > 0").groupBy("_row").agg(
        F.sum("_words").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards")
    )
    return (
        rows.join(taken, "_row", "left")
        .join(F.broadcast(targets).alias("t"), rows["source"].eqNullSafe(F.col("t.source")))  # one row per source
        .select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
            F.coalesce("shards", F.array().cast("array<long>")).alias("shards"),
        )
    )


def mixed_blocks(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The mix as training blocks: ``shard``, ``slot``, ``source``, ``n_words`` and ``text`` of every slot.

    A slot holds ``block_words`` words of one source, joined by one space.  Only a source's last
    block, and the slot that completes its target, can be shorter.
    """
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-documents")
    _, _, pieces, slots = _plan(_sized(numbered), weights, max_repeats, block_words)
    cuts = pieces.groupBy("_row", "_source").agg(F.collect_list(F.struct("_block", "at", "first", "end")).alias("_cuts"))
    words = F.regexp_extract_all("text", F.lit(f"[^{_BLANK}]+"), F.lit(0)).alias("_words")
    parts = numbered.select("_row", "source", words).join(cuts, "_row").select(
        "source", "_source",
        F.explode(F.transform("_cuts", lambda c: F.struct(
            c["_block"].alias("_block"), c["at"].alias("at"),
            F.slice("_words", (c["first"] + 1).cast("int"), (c["end"] - c["first"]).cast("int")).alias("words"),
        ))).alias("p"),
    )
    blocks = parts.groupBy("source", "_source", "p._block").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("p.at", "p.words"))), lambda p: p["words"])).alias("_words")
    )
    kept = F.slice("_words", F.lit(1), F.col("keep").cast("int"))
    return blocks.join(slots, ["_source", "_block"]).withColumn("_words", kept).select(
        "shard", "slot", "source", F.size("_words").alias("n_words"), F.array_join("_words", " ").alias("text")
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each text reduced to the words it takes.

    A document comes once for each time that some of its words are used; the n-th copy holds
    the words used at least n times, with the blanks between them.  Words a document does
    not contribute are left out, and a document without any is dropped.
    """
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-documents")
    _, _, pieces, slots = _plan(_sized(numbered), weights, max_repeats, block_words)
    part = F.col("keep") < block_words
    used = slots.groupBy("_source", "_block").agg(F.count_if(~part).alias("times"), F.max(F.when(part, F.col("keep"))).alias("more")).hint("merge")
    most = F.max(F.col("times") + (F.col("more") > F.col("at")).cast("long")).alias("_most")
    piece = F.struct("_block", "at", "first", "end", "times", "more")
    parts = pieces.join(used, ["_source", "_block"], "left").fillna(0, ["times", "more"]).groupBy("_row").agg(
        F.array_sort(F.collect_list(piece)).alias("_parts"), most
    ).filter("_most > 0")

    def nth_copy(words: Column, n: Column) -> Column:
        def taken(p: Column) -> Column:
            size = p["end"] - p["first"]
            cut = F.when(p["times"] == n - 1, F.least(size, F.greatest(p["more"] - p["at"], F.lit(0)))).otherwise(0)
            return F.slice(words, (p["first"] + 1).cast("int"), F.when(p["times"] >= n, size).otherwise(cut).cast("int"))

        return F.array_join(F.flatten(F.transform("_parts", taken)), "")

    # An array of one text's words, so that the lambda binds them once for all copies.
    words = F.array(F.regexp_extract_all("text", F.lit(f"[{_BLANK}]*[^{_BLANK}]+"), F.lit(0)))
    copies = F.flatten(F.transform(words, lambda w: F.transform(F.sequence(F.lit(1).cast("long"), "_most"), lambda n: nth_copy(w, n))))
    rows = numbered.join(parts, "_row").withColumn("_copy", F.explode(copies))
    return rows.select(*[F.col("_copy").alias("text") if c == "text" else F.col(c) for c in docs.columns])
