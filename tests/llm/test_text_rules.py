"""Host rules, benchmark passages and surrogates."""

import re
from collections import Counter

import numpy as np

from trendforest.llm import decontamination, host_rules, surrogates
from trendforest.llm.fm_index import FMIndex

WORD = r"[^\x20\x09-\x0D]+"


def test_counts_match_plain_python(sample, odd):
    for docs in (sample, odd):
        expected = []
        for row in docs.collect():
            text = row.text or ""
            words, seen, repeated_lines = re.findall(WORD, text), set(), 0
            windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
            inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
            for line in text.split("\n"):
                if re.search(WORD, line):
                    repeated_lines += line in seen
                    seen.add(line)
            failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
            expected.append((row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside), failed))
        found = host_rules.judge(docs).collect()
        assert sorted(tuple(r[:7]) for r in found) == sorted(expected)
        assert not any(r.kept and r.base_failed for r in found)
    assert host_rules.judge(odd.limit(0)).count() == 0


def test_bad_host_is_rejected_and_small_one_is_not(spark):
    good = "some plain words that make a clean document of more than twenty words in all so that no rule fails here today {}"
    bad = "### " + good
    rows = [(i, good.format(i), f"host{i % 20}") for i in range(400)]
    rows += [(1000 + i, bad.format(i) if i % 10 else good.format(i), "bad") for i in range(100)] + [(2000, bad.format(1), "tiny")]
    found = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i].kept for i in range(400)) and found[2000].kept
    assert not any(found[1000 + i].kept for i in range(100))
    assert found[1000].host_rejected and not found[1000].base_failed


def test_junk_in_a_good_host_is_rejected(spark):
    good = "some plain words that make a clean document of more than twenty words in all so that no rule fails here today {}"
    # Made-up junk: many symbols, a repeated line between others, words of one letter.
    junk = ["so### many$$$ signs%%% " * 2 + good, "\n".join([good, *["again"] * 7]), " ".join("abcdefghijklmnopqrstuvwxyz")]
    rows = [(i, good.format(i), f"host{i % 4}") for i in range(400)] + [(1000 + i, text, f"host{i}") for i, text in enumerate(junk)]
    found = host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert not any(r.host_rejected or r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == {1000, 1001, 1002}


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 5, 400)
    patterns = np.zeros((40, 6), dtype=np.int64)
    lengths = rng.integers(1, 7, 40)
    for i, n in enumerate(lengths):
        patterns[i, 6 - n :] = rng.integers(1, 5, n)
    index = FMIndex(text, 5)
    low, high = index.search(patterns, lengths)
    for i, n in enumerate(lengths):
        places = [k for k in range(401 - n) if (text[k : k + n] == patterns[i, 6 - n :]).all()]
        assert sorted(index.locate(np.arange(low[i], high[i])).tolist()) == places


def brute_hits(docs, items, window=10):
    rule = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: rule.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            phrases.setdefault(tuple(w[i : i + window]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in phrases}:
            for i in range(len(w) - n + 1):
                if owners := phrases.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= owners
        out.append((doc, len(w), len(hit), tuple(sorted(found))))
    return sorted(out)


def test_benchmark_passages_match_brute_force(spark, sample, odd, monkeypatch):
    items = [(1, "fox jumps over the LAZY dog, and runs away from it"), (2, "so weiter"), (3, None), (4, "--"), (5, "brown fox jumps over the lazy dog and runs away from")]
    texts = sample.select("text").filter("length(text) > 200").orderBy("doc_id").limit(5).collect()
    items += [(10 + i, r.text[20:180]) for i, r in enumerate(texts)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part in (8 << 20, 200):  # in one part, and in several
        monkeypatch.setattr(decontamination, "PART_BYTES", part)
        for docs in (sample, odd):
            found = decontamination.find_contamination(docs, benchmark)
            got = sorted((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect())
            assert got == brute_hits([(r.doc_id, r.text) for r in docs.collect()], items)
            assert all(sum(s.end - s.first for s in r.spans) == r.n_hit for r in found.collect())
    clean = decontamination.remove_contamination(odd, benchmark)
    assert clean.columns == odd.columns
    assert "weiter" not in "".join(r.text or "" for r in clean.collect()) and clean.filter("doc_id = 8").first().text == odd.filter("doc_id = 8").first().text
    assert decontamination.find_contamination(odd, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.find_contamination(odd.limit(0), benchmark).count() == 0


def test_surrogates_keep_type_format_and_identity(spark, odd):
    # Made-up personal data.
    rows = [
        (1, "Ask Mrs. Anna Smith or Mr Smith, MAIL Bob.X1@Mail.Example.com! +1 (826) 555-7388 or 4111 1111 1111 1111; 10.2.3.4"),
        (2, "bob.x1@mail.example.com, 4111-1111-1111-1111, Госпожа Анна Петрова, 9b0b3c6a43eb78aa99cbd7049c572391524f37a8."),
        (3, None), (4, "no data in 2 words"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    one, two = found[1].text, found[2].text
    for secret in ("Smith", "Anna", "Bob.X1", "555-7388", "4111", "10.2.3.4", "bob.x1", "Анна", "Петрова", "9b0b3c6a"):
        assert secret not in one + two
    shape = r"Ask Mrs\. (\w+)na (\w+) or Mr (\w+), MAIL ([A-Z]\w+\.[A-Z]\d@\S+)! \+1 \(\d{3}\) \d{3}-\d{4} or ((?:\d{4} ?){4}); (\d+\.){3}\d+"
    match = re.fullmatch(shape, one)
    assert match and match[2] == match[3]
    assert two.startswith(match[4].lower()) and match[5].replace(" ", "-") in two
    digits = [int(d) for d in re.sub(r"\D", "", match[5])][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.search(r"Госпожа [а-яА-Я]+на [а-яА-Я]+, [0-9a-f]{40}\.$", two)
    assert found[3].text is None and found[4].text == rows[3][1] and found[1].n_replaced == 6
    assert surrogates.replace_personal_data(docs, "other").filter("doc_id = 1").first().text != one
    same = surrogates.replace_personal_data(odd, "key")
    assert same.select(*odd.columns).exceptAll(odd).count() == 0 and same.count() == odd.count()
    assert surrogates.replace_personal_data(odd.limit(0), "key").count() == 0


def test_no_two_entities_share_a_surrogate(spark):
    names = spark.range(3000).selectExpr("concat('given-f:', 'name', char(97 + id % 26), id) as entity")
    found = surrogates.assign_surrogates(names, "key")
    assert found.count() == found.select("surrogate").distinct().count() == 3000


def test_every_script_and_crowded_format_gets_surrogates(spark):
    # Made-up addresses, some in scripts of their own, and more short ones than their format can tell apart.
    rows = [(0, "用户@例子.广告 and Mr Παπαδόπουλος"), (1, "ՀայԱ@ԲԳ.ԴԵ"), *[(i, f"{i % 10}@{i // 10 % 10}.x") for i in range(2, 102)]]
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert re.fullmatch(r"[^\x00-\x7f]{2}@[^\x00-\x7f]{2}\.[^\x00-\x7f]{2} and Mr [Α-Ωα-ωά-ώ]+ιδης", found[0]) and "Παπα" not in found[0]
    assert "@" in found[1] and not re.search("[Ա-և]", found[1])
    assert all(found[i] != text for i, text in rows)
    assert len({found[i] for i in range(2, 102)}) == 100
