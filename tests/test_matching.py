"""Counties matched by name against comparing all pairs."""

import random
from trendforest.operators import matching


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matches_equal_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcé ") for _ in range(rng.randrange(0, 9)))
    places = [(s, word() + rng.choice([" county", " parish", " borough", " census area", " city", ""])) for s in "xy" for _ in range(60)]
    counties = [(s, word()) for s in "xyz" for _ in range(150)] + [(None, "a"), ("x", None)]
    for most in (0, 1, 2, 3):
        found = matching.match_counties(
            spark.createDataFrame(places + [(None, "a county")], "state string, location string"),
            spark.createDataFrame(counties, "state string, county string"), most,
        ).collect()
        want = set()
        for state, county in set(counties):
            names = {p for s, p in places if s == state} if county is not None else ()
            by = {p: edits(next((p[: -len(e)] for e in (" county", " parish", " borough", " census area") if p.endswith(e)), p), county) for p in names}
            near = [p for p in by if by[p] == min(by.values())]
            if len(near) == 1 and by[near[0]] <= most:
                want.add((state, county, near[0], by[near[0]]))
        assert {(r.state, r.county, r.location, r.edits) for r in found} == want and len(found) == len(want)
