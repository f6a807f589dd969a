"""Rent regions, the spatial test, hotspots and repeated venues against plain versions on small invented rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

from arealens.functions.geo import reached_cubes
from arealens.operators import hotspots, regions
from tests.test_spatial import _hav

AREA = "city string, area_id string, price double, lat double, lon double"


def invented_areas(seed=3):
    rng = random.Random(seed)
    rows = [("A", f"a{i:02}", round(rng.uniform(10, 20) + (8 if i % 2 else 0), 1), 48 + rng.random() / 9 + (2 if i % 7 == 0 else 0), 11 + rng.random() / 9) for i in range(40)]
    rows += [("B", f"b{i}", 10.0 + i // 2, 0.01 * i, 179.99 if i % 2 else -179.99) for i in range(6)]
    return rows + [("C", "c0", 9.0, 1.0, 1.0), ("C", "c1", 9.0, None, 1.0)]


def neighbours(areas):
    """Five nearest others of each area of one city: {id: [(distance, other), ...]}."""
    return {i: sorted((_hav(y, x, v, u), j) for j, _, v, u in areas if j != i)[:5] for i, _, y, x in areas}


def parts_of(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for _, _, a, b in links:
        root[max(top(a), top(b))] = min(top(a), top(b))
    return {n: top(n) for n in nodes}


def plain_regions(areas):
    """Kruskal's tree, then the best cut until there are five regions."""
    price = {i: p for i, p, _, _ in areas}
    near = neighbours(areas)
    links = sorted({(round(abs(price[i] - price[j]), 6), d, min(i, j), max(i, j)) for i in near for d, j in near[i]})
    tree = []
    for link in links:
        at = parts_of(price, tree)
        if at[link[2]] != at[link[3]]:
            tree.append(link)

    def cost(tree):
        at, groups = parts_of(price, tree), {}
        for n, r in at.items():
            groups.setdefault(r, []).append(price[n])
        return sum(sum((p - sum(g) / len(g)) ** 2 for p in g) for g in groups.values()), len(groups)

    while cost(tree)[1] < 5 and tree:
        gain, link = min((-round(cost(tree)[0] - cost([x for x in tree if x != link])[0], 6), link) for link in tree)
        if gain >= 0:
            break
        tree.remove(link)
    at = parts_of(price, tree)
    numbers = {r: n for n, r in enumerate(sorted(set(at.values())))}
    return {n: numbers[r] for n, r in at.items()}


def test_rent_regions_equal_kruskal_and_single_cuts(spark):
    rows = invented_areas()
    got = {(r["city"], r["area_id"]): r["region"] for r in regions.rent_regions(spark.createDataFrame(rows, AREA)).collect()}
    want = {}
    for city in "ABC":
        here = [r[1:] for r in rows if r[0] == city and r[3] is not None]
        want |= {(city, area): region for area, region in plain_regions(here).items()}
    assert got == want and len({r for (city, _), r in got.items() if city == "A"}) == 5


def test_spatial_test_finds_planted_patterns(spark):
    rng = random.Random(4)
    grid = [(i, j) for i in range(8) for j in range(8)]
    rows = [("sorted", f"{i}{j}", 10.0 + i, i / 100, j / 100) for i, j in grid]
    rows += [("mixed", f"{i}{j}", p, i / 100, j / 100) for (i, j), p in zip(grid, rng.sample([10.0 + i for i, _ in grid], 64))]
    rows += [("small", str(i), p, 0.0, i / 50) for i, p in enumerate([1.0, 2.0, 4.0, 4.0, 7.0, 9.0, 9.5])]
    rows += [("flat", str(i), 5.0, 0.0, i / 50) for i in range(5)] + [("two", str(i), float(i), 0.0, 0.0) for i in range(2)]
    got = {r["city"]: (r["n_areas"], r["moran_i"], r["p_value"]) for r in regions.rent_spatial_test(spark.createDataFrame(rows, AREA)).collect()}
    assert got["sorted"][2] < 0.001 and got["mixed"][2] > 0.01 and got["flat"] == (5, None, None) and got["two"] == (2, None, None)
    near = neighbours([r[1:] for r in rows if r[0] == "small"])
    prices = [r[2] for r in rows if r[0] == "small"]
    mean = sum(prices) / 7
    moran = lambda deal: sum((p - mean) * sum(deal[int(j)] - mean for _, j in near[str(i)]) / 5 for i, p in enumerate(deal)) / sum((p - mean) ** 2 for p in deal)
    real, deals = moran(prices), [moran(d) for d in itertools.permutations(prices)]
    assert math.isclose(got["small"][1], real, abs_tol=1e-6)
    assert abs(got["small"][2] - sum(d >= real - 1e-9 for d in deals) / len(deals)) < 0.02


def invented_pois():
    """Crowds of different density, one of them across the date line, and many POIs at one point."""
    rng, rows = random.Random(5), []
    for lat, lon, n, spread in [(48.0, 11.0, 150, 0.0012), (0.0, 180.0, 120, 0.0015), (60.0, 5.0, 60, 0.01), (10.0, 10.0, 40, 0.0)]:
        for _ in range(n):
            x = lon + rng.uniform(-spread, spread)
            rows.append((len(rows), rng.choice(["Bar", " bar ", "Café", f"x{len(rows)}"]), lat + rng.uniform(-spread, spread), x - 360 if x > 180 else x,
                         rng.choice(["Bar", "Cafe", None]), rng.randint(0, 5)))
    return rows


POI = "poi_id long, name string, lat double, lon double, category string, updated_at int"


def groups_of(ids, near):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            least = min([root[i]] + [root[j] for j in near[i]])
            changed |= least < root[i]
            root[i] = least
    return root


def test_hotspots_equal_comparing_all_pois(spark):
    rows = invented_pois()
    far = {(a[0], b[0]): _hav(a[2], a[3], b[2], b[3]) for a in rows for b in rows}
    ids = [r[0] for r in rows]
    dense = {i for i in ids if sum(far[i, j] <= 100 for j in ids) >= 30}
    root = groups_of(dense, {i: [j for j in dense if far[i, j] <= 100] for i in dense})
    for i in set(ids) - dense:
        if reach := [(far[i, j], j) for j in dense if far[i, j] <= 100]:
            root[i] = root[min(reach)[1]]
    members = hotspots.hotspot_members(spark.createDataFrame(rows, POI))
    assert {r["poi_id"]: r["hotspot_id"] for r in members.collect()} == root and len(set(root.values())) >= 3
    for row in hotspots.hotspots(members).collect():
        held = [r for r in rows if root.get(r[0]) == row["hotspot_id"]]
        top = min((-n, c) for c, n in Counter(r[4] for r in held if r[4]).items())[1]
        assert (row["n_pois"], row["n_dense"], row["category"], row["lat"]) == (len(held), sum(r[0] in dense for r in held), top, rows[row["hotspot_id"]][2])


def test_venue_duplicates_equal_comparing_all_pois(spark):
    rows = invented_pois()
    near = {a[0]: [b[0] for b in rows if a[1].strip().lower() == b[1].strip().lower() and _hav(a[2], a[3], b[2], b[3]) <= 50] for a in rows}
    root = groups_of([r[0] for r in rows], near)
    sizes = Counter(root.values())
    keep = {v: max((r[5], -r[0]) for r in rows if root[r[0]] == v)[1] for v in sizes}
    want = {i: (v, sizes[v], i == -keep[v]) for i, v in root.items() if sizes[v] > 1}
    got = hotspots.venue_duplicates(spark.createDataFrame(rows, POI)).collect()
    assert {r["poi_id"]: (r["venue_id"], r["n_ids"], r["keep"]) for r in got} == want


def test_near_cubes_are_paired_once_from_few_rows(spark):
    rng = random.Random(6)
    cubes = sorted({tuple(rng.randint(-10, 10) for _ in range(3)) for _ in range(600)})
    table = spark.createDataFrame([(i, *c) for i, c in enumerate(cubes)], "head long, cx long, cy long, cz long")
    assert hotspots._reached_blocks(table).count() < 2 * len(cubes)
    got = [(r["head"], r["near_head"]) for r in hotspots._cube_pairs(table, []).collect()]
    want = {(i, j) for i, a in enumerate(cubes) for j, b in enumerate(cubes) if i < j and all(abs(p - q) <= 2 for p, q in zip(a, b))}
    assert len(got) == len(want) > 1000 and set(got) == want


def test_points_reach_few_cubes_and_miss_no_neighbour(spark):
    rng = random.Random(7)
    rows = [(i, lat + rng.uniform(-0.003, 0.003), (lon + rng.uniform(-0.003, 0.003) + 180) % 360 - 180) for i, (lat, lon) in enumerate([(48.0, 11.0), (0.0, 180.0), (-33.0, 70.0)] * 100)]
    points = spark.createDataFrame(rows, "poi_id long, lat double, lon double")
    others = points.toDF("near_id", "near_lat", "near_lon")
    assert reached_cubes(others, "near_lat", "near_lon", 100.0, 300.0).count() < 5 * len(rows)
    got = [(r["poi_id"], r["near_id"]) for r in hotspots._near(points, others, 100.0).collect()]
    want = {(a[0], b[0]) for a in rows for b in rows if _hav(*a[1:], *b[1:]) <= 100}
    assert len(got) == len(want) > 2 * len(rows) and set(got) == want
