"""Text scores from a hierarchical Pitman-Yor language model over word pairs.

Every context (the word before) is a restaurant whose customers are the words that follow
it.  A customer joins a table of its word or opens a new one, and each new table sends a
customer to the parent restaurant that all contexts share, whose own new tables draw from a
uniform distribution over the vocabulary and one unknown word.

Given every restaurant's totals, the seats of different words are independent.  In each Gibbs
sweep the tables of every word in every restaurant are drawn anew from their distribution given
all other customers, and totals are combined between sweeps.  The probabilities of several
seatings are averaged.

All words are dealt out to groups, each of which meets in one task.  What a task must know of words
from other groups is limited to the ``LISTED`` most frequent words, whose totals every task gets:

- Pairs of two of the ``CONTEXTS`` most frequent words are counted before the shuffle, seated from
  their counts, and scored where their texts are read, as they would fill a task by themselves.
- A pair with one listed word is kept with the other word.
- A pair of two unlisted words is kept with both.  Its customers share one table: a second one would
  need the parent to draw so rare a word twice.  Its probability is put together from both sides.

Unlisted contexts differ in their customers and tables, but have one strength in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendforest.config import written
from trendforest.llm.words import blocks, byte_hashes, find_words, mix

CONTEXTS = 1024
#: Words whose totals every task gets.
LISTED = 1 << 16
CUSTOMERS, TABLES = 0, 1
SWEEPS = 3
SAMPLES = 4
#: Word occurrences in one group of words, about.
GROUP_TOKENS = 250_000
#: Occurrences a task gathers before it sends them on.
FLUSH_TOKENS = 400_000
#: Bytes of short texts taken at once; finding and hashing their words takes about 40 times as much memory.
TEXT_BYTES = 1 << 18
#: Up to so many customers of one word in one restaurant, their tables are drawn exactly.
EXACT_CUSTOMERS = 64
#: Hash that stands for the end of a text; it is also the context of the first word.
END = np.uint64(0xE5D0F7E27E57E9D1)


def text_tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block: first row, rows, and the row and hash of every token, ends included."""
    for block in blocks(texts, lower=True, max_bytes=TEXT_BYTES):
        starts, ends = find_words(block.data)
        row = np.concatenate((block.row_of(starts), np.arange(block.rows)))
        word = np.concatenate((byte_hashes(block.data, starts, ends), np.full(block.rows, END)))
        order = np.argsort(row, kind="stable")
        yield block.first, block.rows, row[order], word[order]


def _sorted_counts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(words, return_counts=True)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n``, its occurrences in training documents (``train``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts, size = [], [], 0

        def merged() -> pa.RecordBatch:
            words, place = np.unique(np.concatenate(held), return_inverse=True)
            n = np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            train = batch["train"].to_numpy(zero_copy_only=False)
            for first, _, row, word in text_tokens(batch["text"]):
                words, n = _sorted_counts(word[train[first + row]])
                held.append(words)
                counts.append(n)
                size += len(words)
                if size > FLUSH_TOKENS:
                    yield merged()
                    held, counts, size = [], [], 0
        if size:
            yield merged()

    return docs.select("text", "train").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Totals:
    """What all restaurants know of each other.  Position 0 is the parent, the others listed contexts."""

    vocabulary: int
    customers: np.ndarray
    tables: np.ndarray
    strength: np.ndarray
    discount: np.ndarray
    #: Contexts after this position have one strength in common.
    frequent: int | None = None
    #: Customers and tables of the listed words in the parent restaurant, by position.
    above: np.ndarray = field(default_factory=lambda: np.zeros((2, 0)))
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # sorted hashes of listed words
    places: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # their positions

    def __post_init__(self) -> None:
        # Where the hashes with given leading 18 bits start: much faster than a binary search.
        self.starts = np.searchsorted(self.words, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))

    def place(self, word: np.ndarray) -> np.ndarray:
        """Positions of listed words; all others get the first position after them."""
        last = len(self.words) - 1
        at = np.minimum(self.starts[word >> np.uint64(46)], last)
        left = np.flatnonzero(self.words[at] < word)
        while len(left):
            left = left[at[left] < last]
            at[left] += 1
            left = left[self.words[at[left]] < word[left]]
        return np.where(self.words[at] == word, self.places[at], len(self.customers))


def _before(row: np.ndarray, values: np.ndarray, end: int | np.uint64) -> np.ndarray:
    """The value of the token before each; the first token of a text follows an end."""
    out = np.concatenate((np.array([end], values.dtype), values[:-1]))
    out[1:][row[1:] != row[:-1]] = end
    return out


@dataclass
class Columns:
    """Training counts of word pairs: entry i counts ``word[i]`` in ``context[i]``.

    The group's own ``words`` come first, then the listed ones by position.  Contexts start
    with the listed ones by position; the group's own words follow if it keeps ``apart``: for each
    own word its customers and tables after other unlisted words, and those it has as their context.
    """

    word: np.ndarray
    context: np.ndarray
    count: np.ndarray
    words: int
    apart: np.ndarray | None = None

    def by_word(self, weights: np.ndarray, kind: int, listed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Sums over the group's own words and over the listed ones."""
        sums = np.bincount(self.word, weights=weights, minlength=self.words + listed)
        return sums[: self.words] + (0 if self.apart is None else self.apart[kind]), sums[self.words :]

    def by_context(self, weights: np.ndarray, kind: int, listed: int) -> tuple[np.ndarray, np.ndarray]:
        """Sums over the listed contexts and over the group's own ones."""
        if self.apart is None:
            return np.bincount(self.context, weights=weights, minlength=listed), np.zeros(0)
        sums = np.bincount(self.context, weights=weights, minlength=listed + self.words)
        return sums[:listed], sums[listed:] + self.apart[2 + kind]


@lru_cache(maxsize=4)
def _seatings(discount: float) -> np.ndarray:
    """Logarithm of the summed weights of all ways to seat n customers at t tables, at [n, t].

    A table of m customers weighs (1 - d)(2 - d)...(m - 1 - d).
    """
    out = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
    out[1, 1] = 0.0
    for n in range(1, EXACT_CUSTOMERS):
        t = np.arange(1, n + 2)
        joins = np.append(np.log(n - discount * t[:-1]), -np.inf)
        out[n + 1, t] = np.logaddexp(out[n, t - 1], joins + out[n, t])
    return out


def _seat(rng: np.random.Generator, count: np.ndarray, base: np.ndarray, discount: float) -> np.ndarray:
    """Tables of ``count`` customers of one word, drawn given all other customers.

    ``base`` weighs a new table.  The tables of up to ``EXACT_CUSTOMERS`` are drawn from their
    exact distribution.  For more, the number of tables besides the first is a Poisson draw around
    the most probable one.
    """
    tables = np.minimum(count, 1).astype(np.float64)
    small = np.flatnonzero((count > 1) & (count <= EXACT_CUSTOMERS))
    small = small[np.argsort(count[small], kind="stable")]
    sizes, first = np.unique(count[small], return_index=True)
    for n, at in zip(sizes, np.split(small, first[1:])):
        t = np.arange(1, n + 1)
        if n <= 16:  # powers of the base can't overflow yet
            below = np.cumsum(np.vander(base[at], n, increasing=True) * np.exp(_seatings(discount)[n, t]), axis=1)
        else:
            weight = _seatings(discount)[n, t] + t * np.log(np.maximum(base[at], 1e-300))[:, None]
            below = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
        tables[at] = 1 + (below < rng.random(len(at))[:, None] * below[:, -1:]).sum(axis=1)
    large = np.flatnonzero(count > EXACT_CUSTOMERS)
    if len(large):
        # With tables of every size arriving at random, x sets how fast their number falls with
        # size; it is chosen so that ``count`` customers are expected.  z is log(1 - x).
        n, new = count[large], np.maximum(base[large], 1e-300)
        low, high = np.full(len(large), -700.0 / (1 - discount)), np.full(len(large), -1e-12)
        for _ in range(60):
            z = (low + high) / 2
            many = np.log(new) + np.log(-np.expm1(z)) + (discount - 1) * z > np.log(n)
            low, high = np.where(many, z, low), np.where(many, high, z)
        tables[large] = np.minimum(n, 1 + rng.poisson(np.minimum(-new * np.expm1(discount * low) / discount, n)))
    return tables


Seats = tuple[np.ndarray, np.ndarray, np.ndarray]


def sample_seats(columns: Columns, totals: Totals, rng: np.random.Generator, rounds: int = 3, seats: Seats | None = None) -> Seats:
    """Gibbs steps for all pairs: tables per entry, and per own word its parent customers and tables.

    All restaurants have the same discount.  Steps go on from ``seats``, or else from one table for each pair.
    """
    d = float(totals.discount[0])
    uniform = np.full(columns.words, (totals.strength[0] + d * totals.tables[0]) / (totals.vocabulary + 1))

    def with_parent(t: np.ndarray) -> Seats:
        above = columns.by_word(t, TABLES)[0]
        return t, above, _seat(rng, above.astype(np.int64), uniform, d)

    seats = seats or with_parent(np.minimum(columns.count, 1).astype(np.float64))
    again = np.flatnonzero(columns.count > 1)
    word, context, count = columns.word[again], columns.context[again], columns.count[again]
    for _ in range(rounds):
        new, parent = _bases(columns, totals, seats)
        t = seats[0].copy()
        t[again] = _seat(rng, count, new[context] * parent[word], d)
        seats = with_parent(t)
    return seats


def _bases(columns: Columns, totals: Totals, seats: Seats) -> tuple[np.ndarray, np.ndarray]:
    """Weight of a new table in every context, and probability of every word in the parent."""
    t, above, above_tables = seats
    own = totals.strength[-1] + totals.discount[0] * columns.by_context(t, TABLES, len(totals.customers))[1]
    parent = parent_probability(above, above_tables, totals), parent_probability(*totals.above, totals)
    return np.append(totals.strength + totals.discount * totals.tables, own), np.concatenate(parent)


def parent_probability(customers: np.ndarray, tables: np.ndarray, totals: Totals) -> np.ndarray:
    """Probability of words in the parent restaurant, from their customers and tables there."""
    new = (totals.strength[0] + totals.discount[0] * totals.tables[0]) / (totals.vocabulary + 1)
    return (customers - totals.discount[0] * tables + new) / (totals.strength[0] + totals.customers[0])


def _sums(columns: Columns, seats: Seats, size: int) -> np.ndarray:
    """Customers and tables of every listed restaurant, the parent first."""
    t, above, above_tables = seats
    customers, tables = columns.by_context(columns.count, CUSTOMERS, size)[0], columns.by_context(t, TABLES, size)[0]
    customers[0], tables[0] = above.sum(), above_tables.sum()
    return np.stack([customers, tables])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function of positive numbers, by Stirling's series from x + 6 on."""
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _strengths(customers: np.ndarray, tables: np.ndarray, discount: np.ndarray, frequent: int | None) -> np.ndarray:
    """The most probable strength of each restaurant, given its totals, from a fixed grid.

    Those after position ``frequent`` get the one that suits them best together.
    """
    grid = np.geomspace(0.1, 1e9, 51)
    c, t, d = np.maximum(customers, 1), np.maximum(tables, 1), discount
    fits = np.stack([t * np.log(d) + _log_gamma(s / d + t) - _log_gamma(s / d + 1) - _log_gamma(s + c) + _log_gamma(s + np.ones(1)) for s in grid])
    out = np.where(customers > 1, grid[np.argmax(fits, axis=0)], 1.0)
    if frequent is not None:
        out[frequent + 1 :] = grid[np.argmax(fits[:, frequent + 1 :].sum(axis=1))]
    return out


def _updated(totals: Totals, sums: np.ndarray) -> Totals:
    strength = _strengths(sums[0], sums[1], totals.discount, totals.frequent)
    return replace(totals, customers=sums[0], tables=sums[1], strength=strength)


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; equal bytes of neighbouring numbers are stored side by side."""
    raw = b"".join(len(a).to_bytes(8, "little") + np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(packed: bytes, *kinds: str) -> list[np.ndarray]:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    out, at = [], 0
    for kind in map(np.dtype, kinds):
        n = int.from_bytes(raw[at : at + 8], "little")
        planes = np.frombuffer(raw, np.uint8, n * kind.itemsize, at + 8).reshape(kind.itemsize, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).reshape(n))
        at += 8 + planes.size
    return out


def frequent_counts(docs: DataFrame, totals: Totals) -> Columns:
    """How often each frequent word follows each frequent word in training documents.

    Counts are summed in every task before the shuffle; at most one row for each pair reaches the driver.
    """
    shared, size = docs.sparkSession.sparkContext.broadcast(totals), totals.frequent + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, cells = shared.value, np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for _, _, row, word in text_tokens(batch["text"]):
                place = state.place(word)
                context = _before(row, place, 1)
                known = (place < size) & (context < size)
                cells += np.bincount(place[known] * size + context[known], minlength=len(cells))
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], names=["cell", "n"])

    cells = docs.filter("train").select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    held = cells.orderBy("cell").toPandas()
    cell = held["cell"].to_numpy(np.int64)
    return Columns(cell // size, cell % size, held["n"].to_numpy(np.int64), 0)


def _link(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for a pair of words."""
    return mix(mix(context) + word)


def word_groups(docs: DataFrame, totals: Totals, groups: int) -> DataFrame:
    """One row for each group of words, with all pairs but those of two frequent words.

    ``counts`` are those in training and ``occurrences`` all tokens; ``links`` are the pairs of two unlisted
    words, once as tokens of the group's words and once as what follows them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(totals)
    size, frequent = len(totals.customers), totals.frequent

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, held, waiting = shared.value, [], 0

        def dealt(key: np.ndarray, *values: np.ndarray) -> list[list[np.ndarray]]:
            """Values by group, ordered by key."""
            group = (mix(key) % np.uint64(groups)).astype(np.int64)
            order = np.lexsort((key, group))
            cuts = np.searchsorted(group[order], np.arange(1, groups))
            return list(zip(*(np.split(v[order], cuts) for v in (key, *values)), strict=True))

        def flushed() -> Iterator[pa.RecordBatch]:
            key, other, at, word, before, seen = (np.concatenate(x) for x in zip(*held, strict=True))
            parts = zip(dealt(key, other, at), dealt(word, before, seen), dealt(before, word, seen), strict=True)
            for g, (tokens, follows, followed) in enumerate(parts):
                if len(tokens[0]) + len(follows[0]) + len(followed[0]):
                    keys, n = np.unique(tokens[0], return_counts=True)
                    raw = _pack(keys, n.astype(np.int32), tokens[1].astype(np.int32), tokens[2], *follows, *followed[:2], followed[2] & 1 == 1)
                    yield pa.RecordBatch.from_arrays([pa.array([g], pa.int64()), pa.array([raw])], names=["group", "raw"])

        for batch in batches:
            doc = batch["row"].to_numpy() * 2 + batch["train"].to_numpy(zero_copy_only=False)
            for first, _, row, word in text_tokens(batch["text"]):
                place, before, at = state.place(word), _before(row, word, END), doc[first + row]
                context = _before(row, place, 1)
                both = (place == size) & (context == size)
                with_word = (place > frequent) & (context < size)
                with_context = ~both & ~with_word & (context > frequent)
                key = np.concatenate((word[with_word], before[with_context]))
                other = np.concatenate((context[with_word] * 2, place[with_context] * 2 + 1))
                held.append((key, other, np.concatenate((at[with_word], at[with_context])), word[both], before[both], at[both]))
                waiting += len(key) + 2 * both.sum()
                if waiting > FLUSH_TOKENS:
                    yield from flushed()
                    held, waiting = [], 0
        if waiting:
            yield from flushed()

    def gather(table: pa.Table) -> pa.Table:
        kinds = "<u8", "<i4", "<i4", "<i8", "<u8", "<u8", "<i8", "<u8", "<u8", "?"
        parts = zip(*(_unpack(raw.as_py(), *kinds) for raw in table["raw"]), strict=True)
        keys, n, other, at, word, before, seen, context, after, train = (np.concatenate(x) for x in parts)
        # Own words that are not listed are numbered from 0.
        own = np.unique(np.concatenate((keys, word, context)))
        place = shared.value.place(own)
        own, words = own[place == size], int((place == size).sum())
        place = shared.value.place(keys)
        unlisted, number = place == size, np.searchsorted(own, keys)
        as_word = np.repeat(np.where(unlisted, number, words + place), n)
        as_context = np.repeat(np.where(unlisted, size + number, place), n)
        entry = np.where(other & 1, (words + (other >> 1).astype(np.int64)) << 32 | as_context, as_word << 32 | other >> 1)
        pairs, count = np.unique(entry[at & 1 == 1], return_counts=True)

        follows, word = _link(before, word), np.searchsorted(own, word)
        learnt = np.flatnonzero(seen & 1)
        once = learnt[np.unique(follows[learnt], return_index=True)[1]]
        followed, first, link = np.unique(_link(context, after), return_index=True, return_inverse=True)
        times, context = np.bincount(link, weights=train, minlength=len(first)), np.searchsorted(own, context[first])
        sums = (word[learnt], None), (word[once], None), (context, times), (context, times > 0)
        apart = np.concatenate([np.bincount(x, weights=w, minlength=words) for x, w in sums])
        return pa.table({
            "group": table["group"][:1],
            "counts": [_pack(np.array([words]), pairs, count.astype(np.int32), apart.astype(np.int32))],
            "occurrences": [_pack(entry, at >> 1)],
            "links": [_pack(follows, word.astype(np.int32), seen >> 1, followed, context.astype(np.int32), times.astype(np.int32))],
        })

    sent = docs.select("row", "text", "train").mapInArrow(send, "group long, raw binary")
    return sent.groupBy("group").applyInArrow(gather, "group long, counts binary, occurrences binary, links binary")


def _columns(raw: bytes) -> Columns:
    words, pairs, count, apart = _unpack(raw, "<i8", "<i8", "<i4", "<i4")
    return Columns(pairs >> 32, pairs & 0xFFFFFFFF, count.astype(np.int64), int(words[0]), apart.reshape(4, -1).astype(np.float64))


def _chances(columns: Columns, totals: Totals, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Averages over seatings: what an entry's own tables give it, each context's share for new tables, and each word's parent probability.

    The last array has each context's strength and customers together.
    """
    customers = np.append(totals.strength + totals.customers, totals.strength[-1] + columns.by_context(columns.count, CUSTOMERS, len(totals.customers))[1])
    own, new, parent, seats = 0.0, 0.0, 0.0, None
    for sample in range(SAMPLES):
        seats = sample_seats(columns, totals, rng, 1 if sample else 3, seats)
        bases = _bases(columns, totals, seats)
        own, new, parent = own + columns.count - totals.discount[0] * seats[0], new + bases[0], parent + bases[1]
    return own / SAMPLES / customers[columns.context], new / SAMPLES / customers, parent / SAMPLES, customers


def score_texts(docs: DataFrame, train: Column, seed: int = 11) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Learns from the rows where ``train`` holds and scores all.  Tokens are runs of non-blank
    characters with A-Z lower-cased, and one end of text; a null text has only its end.
    ``score`` is the text's log10 probability; ``base_score`` that of a one-word model with
    one added to every count.  ``n_known`` tokens occur in training.  Repeated rows are scored alike, each for
    itself.  Without training rows every token is unknown.
    """
    # Texts are read several times; rows are numbered once so that every pass agrees.
    ids = written(docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")).withColumn("row", F.monotonically_increasing_id()), "texts", "zstd")
    counts = written(word_counts(ids), "word-counts")
    end, n = F.col("word") == int(END.astype(np.int64)), F.coalesce(F.sum("n"), F.lit(0))
    known = counts.agg(F.count(F.lit(1)), n, F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), F.coalesce(F.sum(F.when(end, F.col("n"))), F.lit(0))).first()
    vocabulary, total, once, twice, ends = (int(x) for x in known)
    top = counts.filter(~end).orderBy(F.desc("n"), "word").limit(LISTED).toPandas()
    # The end of a text is the first listed word.
    listed = np.append(END, top["word"].to_numpy(np.int64).view(np.uint64))
    customers = np.concatenate(([total, ends], top["n"].to_numpy(np.float64)))
    discount = np.full(len(customers), min(0.95, max(0.05, once / max(1, once + 2 * twice))))
    order, above = np.argsort(listed), np.zeros((2, len(customers)))
    totals = Totals(vocabulary, customers, np.zeros(len(customers)), np.ones(len(customers)), discount, min(CONTEXTS, len(top)) + 1, above, listed[order], order + 1)

    tokens = ids.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // 6
    grouped = written(word_groups(ids, totals, max(1, int(tokens // GROUP_TOKENS))), "word-groups")
    common = frequent_counts(ids, totals)
    # The first seating has one table for each pair.
    for sweep in range(SWEEPS + 1):
        totals = _swept(grouped, common, totals, [seed, sweep], 3 if sweep else 0)
    return _scored(ids, grouped, common, totals, total, seed)


def _swept(grouped: DataFrame, common: Columns, totals: Totals, seed: list[int], rounds: int) -> Totals:
    """Reseat all words and combine what they add to the listed restaurants and words."""
    shared, size = grouped.sparkSession.sparkContext.broadcast(totals), len(totals.customers)

    def seated(columns: Columns, state: Totals, rng: np.random.Generator) -> np.ndarray:
        """Tables of every listed context, and parent customers of every listed word; at 0 those of all others."""
        seats = sample_seats(columns, state, rng, rounds)
        customers = columns.by_word(seats[0], TABLES, size)[1]
        customers[0] = seats[1].sum()
        return np.stack([_sums(columns, seats, size)[1], customers])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size))
        for batch in batches:
            for group, raw in zip(batch["group"].to_pylist(), batch["counts"], strict=True):
                sums += seated(_columns(raw.as_py()), shared.value, np.random.default_rng([*seed, group]))
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[:, used])], names=["place", "tables", "customers"])

    rng = np.random.default_rng(seed)
    tables, customers = seated(common, totals, rng)
    rows = grouped.select("group", "counts").mapInArrow(run, "place long, tables double, customers double")
    held = rows.groupBy("place").agg(F.sum("tables").alias("tables"), F.sum("customers").alias("customers")).toPandas()
    tables[held["place"]] += held["tables"]
    customers[held["place"]] += held["customers"]

    d = float(totals.discount[0])
    uniform = (totals.strength[0] + d * totals.tables[0]) / (totals.vocabulary + 1)
    above = np.stack([customers, _seat(rng, customers.astype(np.int64), np.full(size, uniform), d)])
    above[:, 0] = 0
    tables[0] += above[1].sum()
    return _updated(replace(totals, above=above), np.stack([np.append(customers.sum(), totals.customers[1:]), tables]))


def _scored(ids: DataFrame, grouped: DataFrame, common: Columns, totals: Totals, trained: int, seed: int) -> DataFrame:
    """Add up every text's tokens: pairs of frequent words where the text is read, others by group."""
    base_total, discount = math.log10(trained + totals.vocabulary + 1), float(totals.discount[0])
    size, frequent = len(totals.customers), totals.frequent + 1
    own, share, parent, _ = _chances(common, totals, np.random.default_rng([seed, 99]))
    table = share[None, :frequent] * parent[:frequent, None]
    table[common.word, common.context] += own
    shared = ids.sparkSession.sparkContext.broadcast((totals, np.log10(np.maximum(table, 1e-300)).astype(np.float32)))

    def frequent_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, logs = shared.value
        counts = np.append(state.customers, 0)  # listed words occur as often as they are contexts
        for batch in batches:
            sums = np.zeros((4, batch.num_rows))
            for first, rows, row, word in text_tokens(batch["text"]):
                place, at = state.place(word), slice(first, first + rows)
                context, here = _before(row, place, 1), place < size
                count, common = counts[place[here]], (place < frequent) & (context < frequent)
                sums[0, at] = np.bincount(row, minlength=rows)
                sums[1, at] = np.bincount(row[here], weights=count > 0, minlength=rows)
                sums[2, at] = np.bincount(row[here], weights=np.log10(count + 1) - base_total, minlength=rows)
                sums[3, at] = np.bincount(row[common], weights=logs[place[common], context[common]], minlength=rows)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *(pa.array(s.astype(np.int64)) for s in sums[:2]), *(pa.array(s) for s in sums[2:])], names=names
            )

    def seated(group: int, raw: pa.Scalar) -> tuple[Columns, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        columns = _columns(raw.as_py())
        return columns, *_chances(columns, shared.value[0], np.random.default_rng([seed, 99, group]))

    def group_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, raw, found, links in zip(batch["group"].to_pylist(), batch["counts"], batch["occurrences"], batch["links"], strict=True):
                columns, own, share, parent, _ = seated(group, raw)
                entry, doc = _unpack(found.as_py(), "<i8", "<i8")
                _, linked, linked_doc = _unpack(links.as_py(), "<u8", "<i4", "<i8")
                word, context = entry >> 32, entry & 0xFFFFFFFF
                chance, keys = share[context] * parent[word], (columns.word << 32) | columns.context
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, entry), len(keys) - 1)
                    chance += np.where(keys[at] == entry, own[at], 0.0)
                # Listed words are counted where the text is read, pairs of unlisted ones scored by link.
                here = word < columns.words
                count = columns.by_word(columns.count, CUSTOMERS)[0][np.append(word[here], linked)]
                rows, at = np.unique(np.concatenate((doc[here], linked_doc, doc)), return_inverse=True)
                counted, scored = at[: len(count)], at[len(count) :]
                sums = (counted, count > 0), (counted, np.log10(count + 1) - base_total), (scored, np.log10(np.maximum(chance, 1e-300)))
                known, base, score = (np.bincount(x, weights=w, minlength=len(rows)).astype(np.float64) for x, w in sums)
                values = rows, np.zeros(len(rows), np.int64), known.astype(np.int64), base, score
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], names=names)

    def link_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each side knows of a pair of unlisted words: the word's tokens, and once the context."""
        for batch in batches:
            for group, raw, links in zip(batch["group"].to_pylist(), batch["counts"], batch["links"], strict=True):
                follows, word, doc, followed, context, times = _unpack(links.as_py(), "<u8", "<i4", "<i8", "<u8", "<i4", "<i4")
                _, _, share, parent, customers = seated(group, raw)
                own = np.where(times > 0, times - discount, 0.0) / customers[size + context]
                values = (follows, doc, parent[word], None), (followed, None, own, share[size + context])
                for link, row, first, second in values:
                    columns = link.view(np.int64), row, first, second
                    kinds = pa.int64(), pa.int64(), pa.float64(), pa.float64()
                    arrays = [pa.nulls(len(link), k) if x is None else pa.array(x, k) for x, k in zip(columns, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, names=["link", "row", "chance", "share"])

    names = ["row", "n_tokens", "n_known", "base_score", "score"]
    schema = "row long, n_tokens long, n_known long, base_score double, score double"
    linked = grouped.select("group", "counts", "links").mapInArrow(link_part, "link long, row long, chance double, share double")
    pair, zero = Window.partitionBy("link"), F.lit(0).cast("long")
    own = F.max(F.when(F.col("row").isNull(), F.col("chance"))).over(pair)
    score = F.log10(own + F.max("share").over(pair) * F.col("chance"))
    linked = linked.select("row", zero.alias("n_tokens"), zero.alias("n_known"), F.lit(0.0).alias("base_score"), score.alias("score")).filter("row is not null")
    sums = ids.select("row", "text").mapInArrow(frequent_part, schema).union(grouped.mapInArrow(group_part, schema)).union(linked)
    sums = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in names[1:]])
    return ids.select("row", "doc_id", (~F.col("train")).alias("held_out")).join(sums, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
