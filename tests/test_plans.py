"""Physical plans: no Python UDFs or pair-producing joins, pruned scans and pushed filters."""

from __future__ import annotations

import pytest

from arealens.plans import queries as q

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

PLANNED = [
    q.replace_all, q.group_mean_rent, q.attach_prices, q.concat_labels, q.unpriced_districts,
    q.fold_rows, q.split_fields, q.area_geo_conflicts, q.city_areas, q.geocode,
    q.flatten_venue_responses, q.latest_venue_responses, q.nearby_pois, q.nearby_pois_capped,
    q.area_venue_counts, q.category_shares, q.category_vocabulary, q.one_hot, q.top_categories,
    q.top_categories_padded, q.ranking_wide, q.approx_distinct_categories, q.poi_dedup,
    q.poi_snapshot_asof, q.city_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", PLANNED, ids=lambda f: f.__name__)
def test_plan_has_no_python_udf_or_pair_join(spark, data_root, fn):
    plan = _plan(fn(spark, f"{data_root}/sf0.001"))
    for word in BANNED:
        assert word not in plan, f"{fn.__name__} plans {word}"


def test_scans_read_only_needed_columns_and_push_filters(spark, data_root):
    plan = _plan(q.nearby_pois(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<poi_id:bigint,lat:double,lon:double>" in plan
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon)]" in plan
    snap = _plan(q.poi_snapshot_asof(spark, f"{data_root}/sf0.001"))
    assert "LessThanOrEqual(changed_at" in snap


@pytest.mark.parametrize("fn", [q.area_venue_counts, q.one_hot, q.top_categories_padded, q.city_summary], ids=lambda f: f.__name__)
def test_pois_are_scanned_at_most_once(spark, data_root, fn):
    plan = _plan(fn(spark, f"{data_root}/sf0.001"))
    assert plan.count("pois.parquet") <= 1


def test_top_k_uses_window_group_limit(spark, data_root):
    assert "WindowGroupLimit" in _plan(q.nearby_pois_capped(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in _plan(q.top_categories(spark, f"{data_root}/sf0.001"))
