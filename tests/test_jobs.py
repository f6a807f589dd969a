"""Properties of the jobs that have no single exact answer (estimates, k-means, reports)."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from arealens.plans import inputs as I
from arealens.plans import jobs, queries as q
from arealens.plans import reference_sql as R
from tests.conftest import duck_rows


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _fixed_point(vectors, labels, group=None):
    """Every area is no farther from its cluster's mean than from any other mean (1e-9)."""
    by_group = {}
    for r in vectors:
        g = r[group] if group else None
        by_group.setdefault(g, []).append(r)
    for g, rows in by_group.items():
        clusters = {}
        for r in rows:
            c = labels[(g, r.area_id)]
            if c is not None:
                clusters.setdefault(c, []).append(r.vec)
        means = {c: [sum(x) / len(vs) for x in zip(*vs)] for c, vs in clusters.items()}
        for r in rows:
            c = labels[(g, r.area_id)]
            if c is None:
                continue
            d = {k: sum((a - b) ** 2 for a, b in zip(r.vec, m)) for k, m in means.items()}
            assert d[c] <= min(d.values()) + 1e-9


def test_approx_distinct_categories_within_five_percent(spark, sf):
    got = {r.city: (r.approx_categories, r.n_pairs) for r in q.approx_distinct_categories(spark, sf).collect()}
    exact = duck_rows(sf, "WITH " + R._VENUES + " SELECT city, count(DISTINCT category), count(*) FROM nearby_pois GROUP BY city")
    for city, n_cat, n_pairs in exact:
        assert got[city][1] == n_pairs
        assert abs(got[city][0] - n_cat) <= 0.05 * n_cat


def test_quantiles_lie_near_exact_positions(spark, sf):
    counts = {}
    for r in q.area_venue_counts(spark, sf).collect():
        counts.setdefault(r.city, []).append(r.n_within)
    for r in q.approx_venue_count_quantiles(spark, sf).collect():
        vals = sorted(counts[r.city])
        n = len(vals)
        assert r.n_areas == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1


def test_fit_segments_is_a_fixed_point_numbered_by_smallest_member(spark, sf):
    vecs = I.vectors(spark, sf)
    labels = jobs.fit_segments_job(spark, sf)
    lab = {(None, r.area_id): r.cluster for r in labels.collect()}
    rows = vecs.collect()
    assert len(lab) == len(rows)
    _fixed_point(rows, lab)
    firsts = labels.groupBy("cluster").agg(F.min(F.struct("city", "area_id")).alias("f")).orderBy("f").collect()
    assert [r.cluster for r in firsts] == list(range(len(firsts)))


def test_per_city_segments_are_fixed_points(spark, sf):
    from arealens.operators import segments

    vecs = segments.group_vectors(I.capped(spark, sf), "city")
    labels = {(r.city, r.area_id): r.cluster for r in q.segment_areas_per_city(spark, sf).collect()}
    rows = vecs.collect()
    assert len(labels) == len(rows)
    _fixed_point(rows, labels, group="city")


def test_segment_areas_and_report_agree(spark, sf):
    seg = jobs.segment_areas_job(spark, sf)
    prices = duck_rows(sf, R.AREA_PRICES_SQL)
    assert seg.count() == len(prices)
    rows = seg.collect()
    from arealens.session import input_dir

    venues = spark.read.parquet(input_dir(spark, "segment_areas", sf) + "/area_venue")
    named = {(r.city, r.area_id) for r in venues.where("category IS NOT NULL").select("city", "area_id").distinct().collect()}
    for r in rows:
        assert (r.cluster is not None) == ((r.city, r.area_id) in named)
    report = {r.cluster: r for r in jobs.segment_report_job(spark, sf).collect()}
    assert sum(r.n_areas for r in report.values()) == len(named)


def test_wide_shares_match_long_shares(spark, sf):
    wide = q.category_shares_wide(spark, sf)
    long = {(r.area_id, r.category): r.share for r in q.category_shares(spark, sf).collect()}
    cats = [c for c in wide.columns if c not in ("city", "area_id")]
    for r in wide.collect():
        assert math.isclose(sum(r[c] for c in cats), 1.0, rel_tol=1e-9)
        for c in cats:
            assert r[c] == long.get((r.area_id, c), 0.0)


def test_marker_features_follow_segments(spark, sf):
    seg = {(r.city, r.area_id): r for r in q.attach_segments(spark, sf).collect()}
    feats = jobs.marker_features_job(spark, sf).collect()
    assert len(feats) == len(seg)
    for f in feats:
        s = seg[(f.city, f.area_id)]
        g = json.loads(f.feature)
        assert g["type"] == "Feature"
        if s.lat is None or s.lon is None:
            assert g["geometry"] is None
        else:
            assert g["geometry"]["coordinates"] == [s.lon, s.lat]
        assert g["properties"]["cluster"] == s.cluster


def test_k_sweep_covers_two_to_ten(spark, sf):
    rows = q.segment_k_sweep(spark, sf).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 11))
    assert all(r.wssse >= 0 for r in rows)


def test_rerun_replaces_outputs(spark, data_root):
    data = f"{data_root}/sf0.001"
    first = jobs.area_prices_job(spark, data).count()
    again = jobs.area_prices_job(spark, data)
    assert again.count() == first
    assert again.dropDuplicates(["city", "area_id"]).count() == first
