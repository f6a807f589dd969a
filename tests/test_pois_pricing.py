"""POI merges and pricing joins on invented rows."""

from __future__ import annotations

import datetime as dt

from arealens.operators import geography, pois, pricing

POIS = "poi_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE, category STRING, updated_at TIMESTAMP"
CHANGES = (
    "change_id BIGINT, poi_id BIGINT, op STRING, changed_at TIMESTAMP, received_at TIMESTAMP, "
    "name STRING, lat DOUBLE, lon DOUBLE, category STRING"
)
T0 = dt.datetime(2025, 1, 1)


def _t(days):
    return T0 + dt.timedelta(days=days)


def test_upsert_late_repeated_ties_and_deletes(spark):
    base = spark.createDataFrame(
        [(1, "a", 1.0, 1.0, "Bar", T0), (1, "a", 1.0, 1.0, "Bar", T0), (2, "b", 2.0, 2.0, "Pub", T0), (3, "c", 3.0, 3.0, None, T0)],
        POIS,
    )
    changes = spark.createDataFrame(
        [
            (10, 1, "upsert", _t(5), _t(5), "a2", 1.5, 1.5, "Bar"),
            (9, 1, "upsert", _t(3), _t(9), "late", 0.0, 0.0, "Old"),  # arrives late and loses
            (10, 1, "upsert", _t(5), _t(5), "a2", 1.5, 1.5, "Bar"),  # delivered twice
            (11, 2, "delete", _t(4), _t(4), None, None, None, None),
            (12, 4, "upsert", _t(6), _t(6), "new", None, None, "Zoo"),
            (13, 5, "delete", _t(6), _t(6), None, None, None, None),  # unknown POI
            (14, 3, "upsert", _t(7), _t(7), "c1", 3.0, 3.0, "X"),
            (15, 3, "upsert", _t(7), _t(7), "c2", 3.0, 3.0, "Y"),  # equal time, larger id wins
        ],
        CHANGES,
    )
    got = {r.poi_id: (r.name, r.category, r.updated_at) for r in pois.poi_upsert(base, changes).collect()}
    assert got == {1: ("a2", "Bar", _t(5)), 3: ("c2", "Y", _t(7)), 4: ("new", "Zoo", _t(6))}
    again = {r.poi_id: (r.name, r.category, r.updated_at) for r in pois.poi_upsert(base, changes.union(changes)).collect()}
    assert again == got
    asof = {r.poi_id: r.name for r in pois.poi_snapshot_asof(base, changes, _t(4)).collect()}
    assert asof == {1: "late", 3: "c"}


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(
        [(1, "ok", 1.0, 1.0, "Bar", T0), (2, "n", None, 1.0, None, T0), (3, "r", 91.0, 1.0, None, T0),
         (4, "z", 0.0, 0.0, None, T0), (5, "  ", 1.0, 1.0, None, T0), (6, "r", -1.0, 181.0, None, T0)],
        POIS,
    )
    got = {r.poi_id: r.reason for r in pois.poi_quarantine(df).collect()}
    assert got == {2: "null_position", 3: "out_of_range", 4: "zero_position", 5: "empty_name", 6: "out_of_range"}


def test_area_prices_keep_repeats_and_drop_unpriced(spark):
    bridge = spark.createDataFrame(
        [(1, "M", 0, "Dale", "A1"), (2, "M", 1, "Fen", "A1"), (3, "M", 2, "Fen", "A1"), (4, "M", 3, "None", "A2"), (5, "M", 4, "Dale", "A3")],
        "entry_id BIGINT, city STRING, line_no INT, district STRING, postal_code STRING",
    )
    prices = spark.createDataFrame([("M", "Dale", 9.0), ("M", "Fen", 12.0), ("M", "Unused", 1.0)], "city STRING, district STRING, price DOUBLE")
    geo = spark.createDataFrame([("M", "A1", 1.5, 2.5), ("M", "A2", 1.6, 2.6)], "city STRING, area_id STRING, lat DOUBLE, lon DOUBLE")
    priced = pricing.attach_prices(bridge, prices)
    area = {r.area_id: (r.districts, round(r.price, 10)) for r in pricing.area_prices(priced, geo).collect()}
    assert area == {"A1": ("Dale//Fen//Fen", 11.0)}
    unpriced = {(r.district): (r.n_rows, r.n_codes, r.lost_codes) for r in pricing.unpriced_districts(bridge, prices).collect()}
    assert unpriced == {"None": (1, 1, 1)}
    assert [r.district for r in pricing.unused_rent_rows(prices, bridge).collect()] == ["Unused"]


def test_geocode_normalises_and_ranks_population(spark):
    sheets = spark.createDataFrame([("Velden", "DE"), ("Nowhere", "DE")], "city STRING, country STRING")
    gaz = spark.createDataFrame(
        [(1, " velden ", "DE", 1.0, 1.0, None), (2, "VELDEN", "DE", 2.0, 2.0, 100), (3, "Velden", "AT", 3.0, 3.0, 999), (4, "Velden", "DE", 4.0, 4.0, 100)],
        "place_id BIGINT, place STRING, country STRING, lat DOUBLE, lon DOUBLE, population BIGINT",
    )
    got = {r.city: r.place_id for r in geography.geocode(sheets, gaz).collect()}
    assert got == {"Velden": 2, "Nowhere": None}
