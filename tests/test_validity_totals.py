"""As-of joins, totals on several levels and stored sketches against plain versions on small invented rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from arealens.operators import totals, validity

START = dt.datetime(2025, 1, 1)


def test_asof_join_equals_looking_up_each_row(spark):
    rng = random.Random(1)
    moment = lambda: START + dt.timedelta(hours=rng.randint(0, 9000))
    values = list({(key, since): (key, since, i, rng.choice([None, i])) for i in range(60) for key, since in [(rng.choice("abbb"), moment())]}.values())
    rows = [(i, rng.choice(["a", "b", "b", "c", None]), rng.choice([moment(), values[i % 9][1]]), None) for i in range(900)]
    got = validity.asof_join(spark.createDataFrame(rows, "id int, key string, at timestamp, price int").repartition(4),
                             spark.createDataFrame(values, "key string, since timestamp, sheet int, rent int"), ["key"], "at", "since")
    assert got.columns == ["id", "key", "at", "price", "since", "sheet", "rent"]
    want = {}
    for i, key, at, _ in rows:
        held = [v for v in values if v[0] == key and v[1] <= at]
        want[i] = max(held, key=lambda v: v[1])[1:] if held else (None, None, None)
    assert {r["id"]: (r["since"], r["sheet"], r["rent"]) for r in got.collect()} == want and got.count() == 900
    assert "CartesianProduct" not in (plan := got._jdf.queryExecution().executedPlan().toString()) and "NestedLoop" not in plan


def test_market_totals_keep_nulls_apart_from_totals(spark):
    rng = random.Random(2)
    areas = {(city, f"a{i}"): (rng.choice([None, 0, 1]), float(rng.randint(10, 20))) for city in "XY" for i in range(6)}
    venues = list({(city, area, rng.randrange(30)): None for city, area in list(areas) * 9})
    venues = [(*v, ["Bar", "Cafe", None][v[2] % 3]) for v in venues]
    table = spark.createDataFrame([(*k, *v) for k, v in areas.items()], "city string, area_id string, cluster int, price double")
    got = totals.market_totals(spark.createDataFrame(venues + [("Z", "z", 1, "Bar")], "city string, area_id string, poi_id long, category string"), table)
    want = {}
    for city, area, poi, category in venues:
        keys = (city, areas[city, area][0], category)
        for level in range(4):
            want.setdefault((level, *keys[:level], *[None] * (3 - level)), []).append((city, area, poi))
    figures = {}
    for key, rows in want.items():
        held = {r[:2] for r in rows}
        figures[key] = (len(rows), len({r[2] for r in rows}), len(held), round(sum(areas[a][1] for a in held) / len(held), 9))
    assert {tuple(r[:4]): (*r[4:7], round(r[7], 9)) for r in got.collect()} == figures
    assert totals.market_totals(spark.createDataFrame([], "city string, area_id string, poi_id long, category string"), table).count() == 0


def test_merged_sketches_stay_near_the_exact_counts(spark):
    near = spark.range(60_000).select(
        F.lit("X").alias("city"), F.col("id").alias("change_id"), (F.hash("id") % 20_000).cast("long").alias("poi_id"),
        F.timestamp_micros(F.lit(1735689600000000) + F.col("id") % 300 * 86_400_000_000).alias("changed_at"))
    months = totals.monthly_changes(near.union(near.limit(500)))  # some changes come twice
    exact = near.withColumn("month", F.trunc("changed_at", "MM")).groupBy("month").agg(F.collect_set("poi_id").alias("pois"), F.count("*").alias("n")).collect()
    for row in totals.changes_by_period(months).collect():
        inside = [r for r in exact if row["first_month"] <= r["month"] <= row["last_month"]]
        pois = len(set().union(*(r["pois"] for r in inside)))
        assert row["n_changes"] == sum(r["n"] for r in inside) and abs(row["approx_pois"] - pois) <= 0.05 * pois
