"""Spark queries against independent reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from arealens.plans import jobs, queries as q
from arealens.plans import reference_sql as R
from tests.conftest import assert_same_rows, duck_rows

# Queries whose row order is part of the result.
ORDERED = {"sorted_preview"}

CASES = {
    "replace_all": (q.replace_all, R.REPLACE_ALL_SQL),
    "override_ranges": (q.override_ranges, R.OVERRIDE_RANGES_SQL),
    "duplicate_bridge_rows": (q.duplicate_bridge_rows, R.DUPLICATE_BRIDGE_ROWS_SQL),
    "bridge_overlap": (q.bridge_overlap, R.BRIDGE_OVERLAP_SQL),
    "read_rent_csv": (jobs.rent_lines_job, R.READ_RENT_CSV_SQL),
    "rent_sheet_quarantine": (jobs.rent_quarantine_job, R.RENT_SHEET_QUARANTINE_SQL),
    "group_mean_rent": (q.group_mean_rent, R.GROUP_MEAN_RENT_SQL),
    "round_half_even": (q.round_half_even, R.ROUND_HALF_EVEN_SQL),
    "district_prices": (jobs.district_prices_job, R.DISTRICT_PRICES_SQL),
    "attach_prices": (q.attach_prices, R.ATTACH_PRICES_SQL),
    "concat_labels": (q.concat_labels, R.CONCAT_LABELS_SQL),
    "unpriced_districts": (q.unpriced_districts, R.UNPRICED_DISTRICTS_SQL),
    "unused_rent_rows": (q.unused_rent_rows, R.UNUSED_RENT_ROWS_SQL),
    "rent_sheet_changes": (q.rent_sheet_changes, R.RENT_SHEET_CHANGES_SQL),
    "latest_place_pages": (q.latest_place_pages, R.LATEST_PLACE_PAGES_SQL),
    "geocode": (q.geocode, R.GEOCODE_SQL),
    "flatten_venue_responses": (q.flatten_venue_responses, R.FLATTEN_VENUE_RESPONSES_SQL),
    "latest_venue_responses": (q.latest_venue_responses, R.LATEST_VENUE_RESPONSES_SQL),
    "venue_ingest": (jobs.venue_ingest_job, R.VENUE_INGEST_SQL),
    "nearby_pois": (q.nearby_pois, R.NEARBY_POIS_SQL),
    "nearby_pois_capped": (q.nearby_pois_capped, R.NEARBY_POIS_CAPPED_SQL),
    "nearest_venue": (q.nearest_venue, R.NEAREST_VENUE_SQL),
    "area_venue_counts": (q.area_venue_counts, R.AREA_VENUE_COUNTS_SQL),
    "best_value_areas": (q.best_value_areas, R.BEST_VALUE_AREAS_SQL),
    "category_shares": (q.category_shares, R.CATEGORY_SHARES_SQL),
    "category_vocabulary": (q.category_vocabulary, R.CATEGORY_VOCABULARY_SQL),
    "one_hot": (q.one_hot, R.ONE_HOT_SQL),
    "top_categories": (q.top_categories, R.TOP_CATEGORIES_SQL),
    "top_categories_padded": (q.top_categories_padded, R.TOP_CATEGORIES_PADDED_SQL),
    "ranking_wide": (q.ranking_wide, R.RANKING_WIDE_SQL),
    "assign_segments": (q.assign_segments, R.ASSIGN_SEGMENTS_SQL),
    "poi_dedup": (q.poi_dedup, R.POI_DEDUP_SQL),
    "poi_quarantine": (jobs.poi_quarantine_job, R.POI_QUARANTINE_SQL),
    "poi_upsert": (jobs.poi_upsert_job, R.POI_UPSERT_SQL),
    "poi_snapshot_asof": (q.poi_snapshot_asof, R.POI_SNAPSHOT_ASOF_SQL),
    "extract_html_tables": (q.extract_html_tables, R.EXTRACT_HTML_TABLES_SQL),
    "fold_rows": (q.fold_rows, R.FOLD_ROWS_SQL),
    "split_fields": (q.split_fields, R.SPLIT_FIELDS_SQL),
    "cast_columns": (jobs.cast_columns_job, R.CAST_COLUMNS_SQL),
    "area_geo": (jobs.area_geo_job, R.AREA_GEO_SQL),
    "area_geo_conflicts": (q.area_geo_conflicts, R.AREA_GEO_CONFLICTS_SQL),
    "city_areas": (q.city_areas, R.CITY_AREAS_SQL),
    "area_prices": (jobs.area_prices_job, R.AREA_PRICES_SQL),
    "located_prices": (q.located_prices, R.LOCATED_PRICES_SQL),
    "sorted_preview": (q.sorted_preview, R.SORTED_PREVIEW_SQL),
    "attach_segments": (q.attach_segments, R.ATTACH_SEGMENTS_SQL),
    "cluster_members": (q.cluster_members, R.CLUSTER_MEMBERS_SQL),
    "cluster_mean_price": (q.cluster_mean_price, R.CLUSTER_MEAN_PRICE_SQL),
    "cluster_mean_price_by_area": (q.cluster_mean_price_by_area, R.CLUSTER_MEAN_PRICE_BY_AREA_SQL),
    "cluster_venue_counts": (q.cluster_venue_counts, R.CLUSTER_VENUE_COUNTS_SQL),
    "cluster_top_categories": (q.cluster_top_categories, R.CLUSTER_TOP_CATEGORIES_SQL),
    "marker_label": (q.marker_label, R.MARKER_LABEL_SQL),
    "cluster_colour": (q.cluster_colour, R.CLUSTER_COLOUR_SQL),
    "city_summary": (q.city_summary, R.CITY_SUMMARY_SQL),
    "area_rent_outliers": (q.area_rent_outliers, R.AREA_RENT_OUTLIERS_SQL),
    "area_rent_estimates": (q.area_rent_estimates, R.AREA_RENT_ESTIMATES_SQL),
    "venue_source_check": (q.venue_source_check, R.VENUE_SOURCE_CHECK_SQL),
    "district_price_coverage": (q.district_price_coverage, R.DISTRICT_PRICE_COVERAGE_SQL),
    "area_venue_history": (q.area_venue_history, R.AREA_VENUE_HISTORY_SQL),
    "district_profiles": (q.district_profiles, R.DISTRICT_PROFILES_SQL),
    "category_rent_links": (q.category_rent_links, R.CATEGORY_RENT_LINKS_SQL),
    "table_shape": (q.table_shape, R.TABLE_SHAPE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    fn, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    got = fn(spark, data_dir).collect()
    assert_same_rows(got, duck_rows(data_dir, sql), ordered=name in ORDERED)
