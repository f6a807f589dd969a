"""The change streams against plain versions, with input files that arrive between runs. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from arealens.operators import geography
from arealens.streaming import change_bursts, change_check
from tests.test_spatial import _hav

START, DAY = dt.datetime(2026, 1, 1), dt.timedelta(days=1)
CHANGE = ("change_id long, poi_id long, op string, changed_at timestamp, received_at timestamp, name string, lat double, lon double, category string")
RESPONSE = ("response_id long, city string, area_id string, lat double, lon double, radius_m int, requested_at timestamp, status int, body string")


def tables():
    rng = random.Random(1)
    pois = [(i, f"p{i}", *((None, None) if i % 9 == 0 else (48 + rng.random() / 60, 11 + rng.random() / 60)), "Bar", START - DAY) for i in range(50)]
    changes = []
    for i in range(500):
        changed = START + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 80))
        received = changed + dt.timedelta(minutes=rng.choice([0, 5, 60, 2 * 1440, 2 * 1440 + 1, 9000]))
        at = rng.choice([(48 + rng.random() / 60, 11 + rng.random() / 60), (None, None)])
        changes.append((i, rng.randrange(60), rng.choice(["upsert", "delete"]), changed, received, rng.choice([None, "Bar", "Pub"]), *at, None))
    changes = sorted(changes + changes[:20], key=lambda c: (c[4], c[0]))
    body = lambda: json.dumps({"response": {"groups": [{"items": [{"venue": {"name": n}} for n in rng.sample(["Bar", "Pub", "Inn"], rng.randint(0, 2))]}]}})
    searches = [(i, "C", f"a{i % 6}", 48 + (i % 3) / 180, 11 + (i % 6) / 360, 500, START + dt.timedelta(hours=31 * i), rng.choice([200, 200, 500]), rng.choice([body(), body(), "{"]))
                for i in range(60)]
    return pois, changes, searches


def run_in_parts(spark, folder, job):
    """Add a third of both streams, run, and go on; the last run finds nothing new."""
    pois, changes, searches = tables()
    spark.createDataFrame(pois, "poi_id long, name string, lat double, lon double, category string, updated_at timestamp").write.parquet(f"{folder}/pois.parquet")
    for part in range(3):
        for name, rows, schema in (("poi_changes", changes, CHANGE), ("venue_responses", searches, RESPONSE)):
            if name == "venue_responses" and job is change_bursts.change_bursts_stream:  # it reads the searches as a finished table
                if part == 0:
                    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
                continue
            third = -(-len(rows) // 3)
            spark.createDataFrame(rows[part * third:(part + 1) * third], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        job(spark, str(folder))
    return job(spark, str(folder)).collect(), pois, changes, searches


def test_bursts_equal_a_plain_walk_through_the_changes(spark, tmp_path):
    got, pois, changes, searches = run_in_parts(spark, tmp_path, change_bursts.change_bursts_stream)
    at = {p[0]: p[2:4] for p in pois if p[2] is not None}
    points = {s[2]: s[3:5] for s in searches}
    near = {}
    for change in dict.fromkeys(changes):
        place = change[6:8] if change[6] is not None else at.get(change[1])
        if place and change[4] - change[3] <= 2 * DAY:
            for area, point in points.items():
                if _hav(*point, *place) <= 500:
                    near.setdefault(area, []).append(change)
    want = set()
    for area, held in near.items():
        burst = []
        for change in sorted(held, key=lambda c: (c[3], c[0])) + [None]:
            if burst and (change is None or change[3] - burst[-1][3] >= DAY):
                want.add(("C", area, burst[0][3], burst[-1][3], len(burst), len({c[1] for c in burst}), sum(c[2] == "delete" for c in burst)))
                burst = []
            burst.append(change)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    late = spark.read.parquet(f"{change_bursts.stream_root(spark, 'change_bursts_stream', str(tmp_path))}/late_changes")
    assert {r["change_id"] for r in late.collect()} == {c[0] for c in changes if c[4] - c[3] > 2 * DAY}


def test_changes_meet_the_searches_of_the_next_thirty_days(spark, tmp_path):
    got, _, changes, searches = run_in_parts(spark, tmp_path, change_check.change_check_stream)
    want = set()
    for c in dict.fromkeys(changes):
        for s in searches:
            if c[2] == "upsert" and c[6] is not None and c[4] - c[3] <= 2 * DAY and s[7] == 200 and s[8] != "{" and c[3] <= s[6] <= c[3] + 30 * DAY and _hav(*c[6:8], *s[3:5]) <= 500:
                names = [i["venue"]["name"] for i in json.loads(s[8])["response"]["groups"][0]["items"]]
                want.add((c[0], s[0], c[1], c[3], s[6], c[5] in names))
    assert len(got) == len(want) > 20 and set(map(tuple, got)) == want


def test_changes_enter_the_join_once(spark):
    """There are many more changes than searches, so only searches may be repeated for the cubes around them."""
    _, changes, searches = tables()
    wanted = {c[0] for c in changes if c[2] == "upsert" and c[6] is not None and c[4] - c[3] <= 2 * DAY}
    assert change_check.dated_changes(spark.createDataFrame(changes, CHANGE)).count() == len(wanted)
    usable = sum(s[7] == 200 and s[8] != "{" for s in searches)
    assert usable <= change_check.usable_searches(spark.createDataFrame(searches, RESPONSE)).count() < 8 * usable


def test_addresses_fall_back_to_their_town(spark):
    geo = spark.createDataFrame([("Au, Alt", "01234", 1.0, 2.0), ("Au, Alt", "01235", None, 2.0)], "city string, area_id string, lat double, lon double")
    places = spark.createDataFrame([(1, " AU, alt", "XA", 5.0, 6.0, None), (2, "au, alt", "XA", 7.0, 8.0, 9)], "place_id long, place string, country string, lat double, lon double, population long")
    texts = ["01234 Au, Alt, XA", "01235 Au, Alt, XA", "Au, Alt, XA", "Au, Alt, XB", "01234 Au, Alt, XB", "nothing", "Au, Alt, XA"]
    got = geography.geocode_addresses(spark.createDataFrame([(t,) for t in texts], "address string"), geo, places)
    assert {tuple(r) for r in got.collect()} == {
        (texts[0], "area", 1.0, 2.0), (texts[1], "place", 7.0, 8.0), (texts[2], "place", 7.0, 8.0), (texts[3], None, None, None), (texts[4], "area", 1.0, 2.0), ("nothing", None, None, None)}
