"""Replace personal data with surrogates of the same type.

Mail addresses, network addresses, phone and card numbers, secret tokens and names after a
form of address are found by pattern.  Each distinct entity gets one surrogate, drawn from a
keyed digest of the entity, for the whole corpus: the same person or number stays
recognisable as the same, different ones stay different.  Surrogates keep the format
(punctuation, letter case, valid check digits), the script, and for names the gender.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendforest.config import written

_FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Г-жа"]
_MALE = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Г-н"]

#: Tried in this order at each place of a text.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "token": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,64}(?![\p{L}\p{N}])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "card": r"(?<![\d.+])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\d.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)",
    "person": rf"(?<!\p{{L}})(?:{'|'.join(_FEMALE + _MALE)})\.? \p{{Lu}}[\p{{Ll}}]+(?: \p{{Lu}}[\p{{Ll}}]+)?",
}
ANY = "|".join(PATTERNS.values())

#: A text without any of these, or a digit or an at sign, holds no entity.
_FORMS = ["Mr", "Ms", "Miss", "Herr", "Frau", "Madame", "Mme", "Monsieur", "Señor", "Sr", "Госпо", "Г-"]

_SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pa", "re", "si", "to", "vu", "wa", "ze"],
    "cyrillic": ["ба", "де", "фи", "го", "ху", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ву", "ва", "зе"],
    "greek": ["βα", "δε", "φι", "γο", "χυ", "κα", "λε", "μι", "νο", "πα", "ρε", "σι", "το", "θυ", "ξα", "ζε"],
}
_ENDINGS = {"latin": {"given-f": "na", "given-m": "rik", "surname": "ler"}, "cyrillic": {"given-f": "на", "given-m": "рик", "surname": "енко"},
            "greek": {"given-f": "να", "given-m": "ρης", "surname": "ιδης"}}
_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя"]
#: Letters of other scripts, and what they are replaced by; letters of any script not named here become Latin ones.
_SCRIPTS = {
    r"\p{IsHan}": "山川田水火木金土日月人大小上下中", r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ", r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하", r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω", r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת", r"\p{IsDevanagari}": "कखगघचछजझटठडढतथदधनपफबभमयरलवशषसह",
}
#: After so many draws, the surrogates of what is left are made longer than the entity.
MAX_DRAWS = 12


def _kind(entity: Column) -> Column:
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike("^[0-9A-Fa-f]{32,}$"), "token")
        .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
        .when(entity.rlike(r"^\p{L}"), "person")
        .when(entity.rlike(r"^[+(]|^\d{3}-\d{3}-\d{4}$"), "phone")
        .otherwise("card")
    )


def _keys(entity: Column) -> Column:
    """The parts of an entity that get a surrogate each, as ``kind:value`` in a common form."""
    kind = _kind(entity)
    names = F.filter(F.split(entity, " "), lambda w, i: i > 0)
    given = F.when(entity.rlike(rf"^(?:{'|'.join(_FEMALE)})[. ]"), "given-f:").otherwise("given-m:")
    people = F.transform(names, lambda w, i: F.concat(F.when(i == F.size(names) - 1, "surname:").otherwise(given), F.lower(w)))
    digits = F.array(F.concat(kind, F.lit(":"), F.regexp_replace(entity, r"\D", "")))
    return F.when(kind == "person", people).when(kind.isin("phone", "card"), digits).otherwise(
        F.array(F.concat(kind, F.lit(":"), F.lower(entity)))
    )


def _draw(digest: Column) -> Column:
    """A surrogate for the value in column ``value``; ``digest`` holds 128 keyed hex digits."""
    value, kind = F.col("value"), F.col("kind")

    def number(i: Column) -> Column:
        return F.conv(F.substr(digest, (F.pmod(i * 4, F.lit(124)) + 1).cast("int"), F.lit(4)), 16, 10).cast("int")

    def letter(c: Column, i: Column) -> Column:
        pick = lambda alphabet: F.substr(F.lit(alphabet), F.pmod(number(i), F.lit(len(alphabet))) + 1, F.lit(1))
        other = reduce(lambda rest, s: F.when(c.rlike(s), pick(_SCRIPTS[s])).otherwise(rest), _SCRIPTS, pick(_ALPHABETS[1]))
        out = F.when(c.rlike(r"\p{L}"), other).when(c.rlike(r"\p{N}"), pick(_ALPHABETS[0])).otherwise(c)
        return reduce(lambda rest, a: F.when(F.lit(a).contains(c), pick(a)).otherwise(rest), _ALPHABETS, out)

    chars = F.split(value, "")
    hexed = F.array_join(F.transform(chars, lambda c, i: F.lower(F.hex(F.pmod(number(i), F.lit(16))))), "")
    replaced = F.array_join(F.transform(chars, lambda c, i: F.when((kind != "email") & (i == 0), c).otherwise(letter(c, i))), "")
    head = F.substr(replaced, F.lit(1), F.length(value) - 1)
    checked = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(head, d)))
    card = F.when(F.call_function("luhn_check", value) & (F.length(value) > 1), F.concat(head, F.element_at(checked, 1))).otherwise(replaced)
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (F.pmod(number(i), F.lit(254)) + 1).cast("string"))
    cyrillic, greek = value.rlike(r"\p{IsCyrillic}"), value.rlike(r"\p{IsGreek}")

    def name(script: str) -> Column:
        table = F.array(*[F.lit(s) for s in _SYLLABLES[script]])
        many = F.sequence(F.lit(0), F.lit(2) + F.floor(F.col("attempt") / 4).cast("int"))
        ending = reduce(lambda rest, k: F.when(kind == k, _ENDINGS[script][k]).otherwise(rest), _ENDINGS[script], F.lit(""))
        return F.concat(F.array_join(F.transform(many, lambda i: F.element_at(table, F.pmod(number(i), F.lit(16)) + 1)), ""), ending)

    return (
        F.when(kind == "token", hexed).when(kind == "ip", F.array_join(octets, ".")).when(kind == "card", card)
        .when(kind.isin("email", "phone"), replaced).when(cyrillic, name("cyrillic")).when(greek, name("greek")).otherwise(name("latin"))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity``, ``surrogate`` for distinct ``kind:value`` entities.

    A surrogate that another entity got first, or that is itself a real entity of the
    corpus, is drawn again, so no two entities share one.  Where a format is too short for all
    entities that have it, the last surrogates get further digits.
    """
    open_ = entities.select("entity").distinct().select(
        "entity", F.substring_index("entity", ":", 1).alias("kind"), F.expr("substr(entity, instr(entity, ':') + 1)").alias("value")
    )
    real = open_ = written(open_, "entities")
    settled = None
    for attempt in range(MAX_DRAWS):
        digest = F.sha2(F.concat_ws("\x1f", F.lit(key), "entity", F.lit(str(attempt))).cast("binary"), 512)
        drawn = open_.withColumn("attempt", F.lit(attempt)).withColumn("_digest", digest)
        drawn = drawn.withColumn("surrogate", _draw(F.col("_digest"))).drop("_digest", "attempt")
        used = real.select("kind", F.col("value").alias("surrogate"))
        if settled is not None:
            used = used.union(settled.select("kind", "surrogate"))
        free = drawn.join(used.distinct(), ["kind", "surrogate"], "left_anti")
        won = written(free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")), "surrogates")
        settled = won if settled is None else settled.union(won)
        open_ = open_.join(won, "entity", "left_anti")
        if open_.isEmpty():
            return settled.select("entity", "surrogate")
        open_ = written(open_, "entities")
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), "entity").cast("binary"), 512)
    more = F.translate(F.substr(digest, F.lit(1), F.lit(18)), "abcdef", "012345")
    drawn = open_.withColumn("attempt", F.lit(MAX_DRAWS)).withColumn("_digest", digest)
    return settled.select("entity", "surrogate").union(drawn.select("entity", F.concat(_draw(F.col("_digest")), more)))


def _formatted(entity: Column, known: Column) -> Column:
    """The surrogate of an entity in the entity's own format."""
    kind, keys = _kind(entity), _keys(entity)
    plain = F.element_at(known, F.element_at(keys, 1))
    spaced = F.array_join(
        F.zip_with(F.split(entity, "[0-9]", -1), F.split(plain, ""), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), ""
    )
    cased = F.array_join(
        F.zip_with(F.split(entity, ""), F.split(plain, ""), lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new)), ""
    )
    names = F.transform(keys, lambda k: F.initcap(F.element_at(known, k)))
    people = F.concat_ws(" ", F.substring_index(entity, " ", 1), F.array_join(names, " "))
    return F.when(kind == "person", people).when(kind.isin("phone", "card"), spaced).when(kind == "ip", plain).otherwise(cased)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_replaced``, their number.

    Texts without entities, null and empty ones included, stay as they are; repeated rows
    change alike.  The same ``key`` gives the same surrogates for the same corpus.
    """
    text_hash = F.xxhash64("text")
    likely = reduce(lambda a, b: a | b, [F.contains("text", F.lit(w)) for w in _FORMS], F.col("text").rlike("[0-9@]"))
    found = docs.filter(likely).select("doc_id", text_hash.alias("_text"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("_found"))
    found = written(found.filter(F.size("_found") > 0), "mentions")
    mentions = found.select("doc_id", "_text", F.explode("_found").alias("_mention"))
    mentions = mentions.select("doc_id", "_text", F.explode(_keys(F.col("_mention"))).alias("entity")).distinct()
    known = mentions.join(assign_surrogates(mentions, key), "entity")
    per_text = known.groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash")).agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_known")
    )
    rows = docs.drop("n_replaced").withColumn("_text", text_hash)
    joined = rows.join(per_text, rows["doc_id"].eqNullSafe(per_text["_id"]) & (rows["_text"] == per_text["_hash"]), "left")
    spotted = F.when(F.col("_known").isNotNull(), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    gaps = F.split("text", ANY, -1)
    new = F.array_join(
        F.zip_with(gaps, F.transform(spotted, lambda e: _formatted(e, F.col("_known"))), lambda gap, s: F.concat(gap, F.coalesce(s, F.lit("")))), ""
    )
    return joined.select(
        *[F.when(F.col("_known").isNull(), F.col("text")).otherwise(new).alias("text") if c == "text" else rows[c] for c in rows.columns if c != "_text"],
        F.coalesce(F.size(spotted), F.lit(0)).cast("long").alias("n_replaced"),
    )
