"""Merged table cells, misspelt names and crowded profiles, on small invented rows."""

from __future__ import annotations

import random

from arealens.operators import names, segments
from arealens.sources import html_tables, venue_json


def grid(rows):
    """Plain fill: every cell takes the free places from the left and stays open for its further rows."""
    open_cells, lines = {}, []
    for row in rows:
        line, copies = {at: cell for at, cell in open_cells.items() if cell[1] > 0}, [(text, high) for text, wide, high in row for _ in range(wide)]
        at = 0
        while copies:
            if at not in line:
                line[at] = copies.pop(0)
            at += 1
        lines.append([line.get(i, ("", 0))[0] for i in range(max(line, default=-1) + 1)])
        open_cells = {i: (text, high - 1) for i, (text, high) in line.items()}
    return lines


def test_merged_cells_equal_a_plain_grid_fill(spark):
    rng, tables = random.Random(1), []
    for _ in range(60):
        tables.append([[(f"c{r}.{c}", rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 1, 2, 4])) for c in range(rng.randint(0, 4))] for r in range(rng.randint(1, 7))])
    html = ["<table>" + "".join("<tr>" + "".join(f"<td colspan={w} class='a b' RowSpan='{h}'>{t}</td>" for t, w, h in row) + "</tr>" for row in table) + "</table>"
            for table in tables]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string")
    got = {}
    for row in html_tables.extract_html_tables(pages, merged=True).collect():
        got.setdefault(row["page_id"], {})[row["row_idx"]] = row["cells"]
    for page, table in enumerate(tables):
        assert [got[page][r] for r in range(len(table))] == grid(table)


def test_only_real_span_attributes_count(spark):
    html = ('<table><tr><td data-colspan=3>a<td title="x colspan=4">b<td COLSPAN = "2">c<td colspan=0>d</tr>'
            "<tr><td rowspan=0>e<td>f</tr><tr><td>g</tr><tr><td>h</tr></table>")
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    rows = lambda merged: [r["cells"] for r in html_tables.extract_html_tables(pages, merged=merged).orderBy("row_idx").collect()]
    assert rows(False) == [["a", "b", "c", "c", "d"], ["e", "f"], ["g"], ["h"]]
    assert rows(True) == [["a", "b", "c", "c", "d"], ["e", "f"], ["e", "g"], ["e", "h"]]
    wide = spark.createDataFrame([(1, "<table><tr><td colspan=99999999999>a</table>")], "page_id long, html string")
    assert len(html_tables.extract_html_tables(wide).first()["cells"]) == html_tables.MAX_SPAN


def test_bodies_that_name_a_key_twice_are_readable(spark):
    bodies = {'{"a":1,"a":2}': True, '{"a":{"b":1,"b":[]}}': True, "null": True, '{"a":1': False, "{} x": False, "1,2": False, "{'a':1}": False, "": False}
    table = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r["body"]: r["ok"] for r in table.select("body", venue_json.readable(table.body).alias("ok")).collect()} == bodies


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(above + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_name_repairs_equal_comparing_all_names(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abü") for _ in range(rng.randint(1, 7)))
    places = [(i, f"{word()} {word()}" if i % 3 else f" {word().upper()} ", "XA" if i % 4 else "XB", rng.choice([None, 5, 9])) for i in range(60)]
    used = [("XA" if i % 3 else "XB", rng.choice([word(), f" {word()} {word()}", "", None])) for i in range(200)]
    known = spark.createDataFrame(places, "place_id long, place string, country string, population long")
    got = names.name_repairs(spark.createDataFrame(used, "country string, name string"), known)
    assert "CartesianProduct" not in (plan := got._jdf.queryExecution().executedPlan().toString()) and "NestedLoop" not in plan
    forms = lambda place: {place.strip().lower(), place.strip().lower().split(" ")[0]}
    want = {}
    for country, name in used:
        name = (name or "").strip(" ").lower()
        here = [(edits(name, f), -p if p is not None else 1, i, place) for i, place, c, p in places if c == country for f in forms(place)]
        if not name or min(here)[0] == 0:
            continue
        best = min(here)
        n = want.get((country, name), (0,))[0] + 1
        want[country, name] = (n, best[2], best[3], best[0]) if best[0] <= 2 else (n, None, None, None)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want and any(v[3] == 2 for v in want.values())


def test_five_clusters_where_most_areas_share_a_profile(spark):
    common, others = [1.0] + [0.0] * 6, [[0.0] * i + [1.0] + [0.0] * (6 - i) for i in range(1, 7)]
    rows = [("C", f"a{i:03}", common) for i in range(300)] + [("C", f"b{i}", v) for i, v in enumerate(others)]
    vectors = spark.createDataFrame(rows, "city string, area_id string, vec array<double>")
    labels = {r["area_id"]: r["cluster"] for r in segments.fit_segments(vectors, 5)[0].collect()}
    assert set(labels.values()) == set(range(5)) and len({labels[f"a{i:03}"] for i in range(300)}) == 1
    means = {c: [sum(x) / len(x) for x in zip(*(v for _, a, v in rows if labels[a] == c))] for c in range(5)}
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, means[c]))
    assert all(far(v, labels[a]) <= min(far(v, c) for c in range(5)) + 1e-9 for _, a, v in rows)
    few, _ = segments.fit_segments(vectors.where("area_id < 'b2'"), 5)
    assert few.select("cluster").distinct().count() == 3
