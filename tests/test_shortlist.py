"""Unbeaten areas against a comparison of all pairs on small invented rows."""

from __future__ import annotations

import random

from arealens.operators import shortlist

SCHEMA = "city string, area_id string, price double, n_within bigint, n_categories bigint"


def test_unbeaten_areas_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = [(city, f"a{i}", rng.randint(8, 20) + rng.choice([0.0, 1e-9]), rng.randint(0, 40), rng.randint(0, 9))
            for city, n in (("X", 90), ("Y", 25), ("Z", 1)) for i in range(n)]
    rows += [("X", "copy", *rows[0][2:]), ("W", "p", 9.0, 0, 0), ("W", "q", 9.0, 0, 0)]
    measures = lambda r: (-round(r[2], 6), r[3], r[4])
    beats = lambda a, b: a[0] == b[0] and measures(a) != measures(b) and all(x >= y for x, y in zip(measures(a), measures(b)))
    want = {(*r, sum(beats(r, o) for o in rows)) for r in rows if not any(beats(o, r) for o in rows)}
    got = shortlist.unbeaten_areas(spark.createDataFrame(rows + [("X", "none", None, 99, 9)], SCHEMA)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_no_areas_give_no_shortlist(spark):
    assert shortlist.unbeaten_areas(spark.createDataFrame([], SCHEMA)).count() == 0
