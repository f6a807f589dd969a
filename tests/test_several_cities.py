"""Comparisons between areas stay within their city, also where cities share postal codes."""

from __future__ import annotations

from arealens.operators import estimates, pricing, segments


def test_rent_estimates_use_areas_of_the_same_city(spark):
    vectors = spark.createDataFrame(
        [("Aldford", "1", [1.0, 0.0]), ("Aldford", "2", [0.9, 0.1]), ("Aldford", "3", [0.0, 1.0]), ("Brack", "1", [1.0, 0.0])],
        "city STRING, area_id STRING, vec ARRAY<DOUBLE>",
    )
    prices = spark.createDataFrame(
        [("Aldford", "2", 10.0), ("Aldford", "3", 20.0), ("Brack", "1", 99.0)], "city STRING, area_id STRING, price DOUBLE"
    )
    got = {(r.city, r.area_id): (r.price, r.estimate, r.comparables) for r in estimates.area_rent_estimates(vectors, prices).collect()}
    assert got == {
        ("Aldford", "1"): (None, 15.0, ["2", "3"]),
        ("Aldford", "2"): (10.0, 20.0, ["3"]),
        ("Aldford", "3"): (20.0, 10.0, ["2"]),
        ("Brack", "1"): (99.0, None, []),
    }


def test_outliers_are_judged_within_city_and_cluster(spark):
    rows = [("Aldford", str(i), 0, 10.0 + i % 2) for i in range(10)] + [("Aldford", "far", 0, 40.0), ("Brack", "1", 0, 40.0)]
    table = spark.createDataFrame(rows, "city STRING, area_id STRING, cluster INT, price DOUBLE")
    got = {(r.city, r.area_id): (r.n_areas, r.outlier) for r in segments.rent_outliers(table).collect()}
    assert [k for k, (_, outlier) in got.items() if outlier] == [("Aldford", "far")]
    assert got["Brack", "1"] == (1, False)


def test_price_coverage_names_the_rule_that_brings_a_price(spark):
    codes = spark.createDataFrame(
        [("Aldford", 0, "Harbor", "1"), ("Aldford", 1, "Moor", "2"), ("Aldford", 2, "Hill", "3"), ("Brack", 0, "Harbor", "1")],
        "city STRING, line_no INT, district STRING, postal_code STRING",
    )
    rules = spark.createDataFrame(
        [(1, "Aldford", "bridge", 1, "bor$", "bour", None, None), (2, "Aldford", "bridge", 2, "Hall", "Hill", None, None)],
        "rule_id BIGINT, city STRING, target STRING, rule_order INT, pattern STRING, replacement STRING, line_from INT, line_to INT",
    )
    prices = spark.createDataFrame([("Aldford", "Harbour"), ("Aldford", "Moor")], "city STRING, district STRING")
    got = {(r.city, r.rule_id): (r.n_codes, r.n_listed, r.n_priced) for r in pricing.district_price_coverage(codes, rules, prices).collect()}
    assert got == {("Aldford", None): (1, 3, 2), ("Aldford", 1): (1, 3, 2), ("Aldford", 2): (0, 3, 2), ("Brack", None): (0, 1, 0)}


def test_clusters_are_matched_by_their_nearest_mean(spark):
    shares = lambda rows: spark.createDataFrame([("Aldford", a, c, s) for a, c, s in rows], "city STRING, area_id STRING, category STRING, share DOUBLE")
    labels = lambda rows: spark.createDataFrame([("Aldford", a, c) for a, c in rows], "city STRING, area_id STRING, cluster INT")
    old = shares([("1", "Bar", 1.0), ("2", "Bar", 1.0)]), labels([("1", 0), ("2", 0)])
    new = shares([("1", "Zoo", 1.0), ("2", "Bar", 1.0)]), labels([("1", 0), ("2", 1)])
    got = [tuple(r) for r in segments.cluster_drift(*old, *new).orderBy("new_cluster").collect()]
    assert got == [(None, 0, None, 0, 1, 0, None, [0.0, 1.0]), (0, 1, 0.0, 2, 1, 1, [1.0, 0.0], [1.0, 0.0])]
