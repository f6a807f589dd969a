"""Jobs that write tables: the price, geography, venue, POI and segmentation outputs.

Each job writes below ``input_dir(spark, <job>, data_dir)`` in the shared work
folder (one folder per job and input) with overwrite semantics, so a rerun after a stop replaces its outputs instead of
adding to them, and returns its main table read back from storage (which also
cuts the lineage for later steps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators import (cleaning, geography, hotspots, pois as poi_ops, pricing, profiles, regions, segments, spatial, totals,
                                validity)
from arealens.plans import inputs as I
from arealens.session import input_dir
from arealens.sources import rent_csv, venue_json


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing what was there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _root(spark: SparkSession, job: str, out: str | None, data_dir: str) -> str:
    """Output root of a job: the given folder, or the job's folder for this input below the work folder."""
    return out or input_dir(spark, job, data_dir)


def district_prices_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Read every current sheet as CSV, quarantine bad lines, write the district price table."""
    root = _root(spark, "district_prices", out, data_dir)
    sheets = I.table(spark, data_dir, "rent_sheets")
    write_table(rent_csv.rent_sheet_quarantine(pricing.current_sheets(sheets)), f"{root}/rent_line_quarantine")
    return write_table(I.prices(spark, data_dir), f"{root}/district_price")


def rent_lines_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All rent sheet lines typed, with the invalid ones also written to a quarantine."""
    root = _root(spark, "read_rent_csv", out, data_dir)
    sheets = I.table(spark, data_dir, "rent_sheets")
    lines = write_table(rent_csv.read_rent_csv(sheets), f"{root}/rent_lines")
    write_table(rent_csv.rent_sheet_quarantine(sheets), f"{root}/rent_line_quarantine")
    return lines


def rent_quarantine_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every unreadable rent sheet line, with its reason, to the quarantine table."""
    root = _root(spark, "rent_sheet_quarantine", out, data_dir)
    return write_table(rent_csv.rent_sheet_quarantine(I.table(spark, data_dir, "rent_sheets")), f"{root}/rent_line_quarantine")


def area_geo_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Latest page per url, repaired city names, the area_geo table."""
    root = _root(spark, "area_geo", out, data_dir)
    pages = I.latest_pages(spark, data_dir)
    write_table(geography.place_quarantine(pages, I.table(spark, data_dir, "name_rules")), f"{root}/place_quarantine")
    return write_table(I.geo(spark, data_dir), f"{root}/area_geo")


def cast_columns_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Strictly typed place records; rows that do not parse go to a quarantine."""
    root = _root(spark, "cast_columns", out, data_dir)
    records = cleaning.fold_rows(I.latest_pages(spark, data_dir))
    typed = write_table(cleaning.cast_columns(cleaning.split_fields(records)), f"{root}/place_records")
    write_table(typed.where(~F.col("valid")), f"{root}/place_record_quarantine")
    return typed


def area_prices_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bridge rules, prices and coordinates combined into the area price table."""
    root = _root(spark, "area_prices", out, data_dir)
    prices = write_table(I.prices(spark, data_dir), f"{root}/district_price")
    geo = write_table(I.geo(spark, data_dir), f"{root}/area_geo")
    priced = pricing.attach_prices(I.bridge(spark, data_dir), prices)
    return write_table(pricing.area_prices(priced, geo), f"{root}/area_price")


def venue_ingest_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Area-venue table from each area's chosen response; unreadable bodies quarantined."""
    root = _root(spark, "venue_ingest", out, data_dir)
    responses = I.table(spark, data_dir, "venue_responses")
    write_table(venue_json.unreadable_responses(responses), f"{root}/response_quarantine")
    return write_table(venue_json.venue_ingest(responses), f"{root}/area_venue")


def poi_quarantine_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Split the POI export into a clean table and a quarantine with reasons."""
    root = _root(spark, "poi_quarantine", out, data_dir)
    checked = write_table(poi_ops.with_quality(I.table(spark, data_dir, "pois")), f"{root}/poi_checked")
    write_table(checked.where(F.col("reason").isNull()).select(*poi_ops.POI_COLUMNS), f"{root}/poi_clean")
    return write_table(
        checked.where(F.col("reason").isNotNull()).select("poi_id", "name", "lat", "lon", "reason"),
        f"{root}/poi_quarantine",
    )


def poi_upsert_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into the POI table and write it (a rerun gives the same table)."""
    root = _root(spark, "poi_upsert", out, data_dir)
    merged = poi_ops.poi_upsert(I.table(spark, data_dir, "pois"), I.table(spark, data_dir, "poi_changes"))
    return write_table(merged, f"{root}/poi")


def fit_segments_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """k-means over the venue-search areas; the centroids are saved with their numbers."""
    root = _root(spark, "fit_segments", out, data_dir)
    vecs = write_table(I.vectors(spark, data_dir), f"{root}/area_vector")
    labels, cents = segments.fit_segments(vecs, I.N_CLUSTERS, seed=0)
    write_table(cents, f"{root}/centroids")
    return write_table(labels, f"{root}/labels")


def cluster_profile_drift_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cluster the areas with the POI export and again with the changed POI table, then compare the clusters.

    Both runs' labels and numbered centroids are written.
    """
    root = _root(spark, "cluster_profile_drift", out, data_dir)
    tables = {"old": I.table(spark, data_dir, "pois"), "new": poi_upsert_job(spark, data_dir, f"{root}/new")}
    runs = []
    for name, pois in tables.items():
        shares = write_table(profiles.category_shares(I.capped(spark, data_dir, pois=pois)), f"{root}/{name}/area_share")
        vocabulary = profiles.share_vocabulary(shares)
        labels, cents = segments.fit_segments(segments.area_vectors(shares, vocabulary), I.N_CLUSTERS, seed=0)
        write_table(cents, f"{root}/{name}/centroids")
        runs += [shares, write_table(labels, f"{root}/{name}/labels")]
    return write_table(segments.cluster_drift(*runs), f"{root}/drift")


def segment_areas_job(
    spark: SparkSession, data_dir: str, out: str | None = None, area_price: DataFrame | None = None
) -> DataFrame:
    """Profile and segment every priced area; writes area_venue, area_segment and centroids."""
    root = _root(spark, "segment_areas", out, data_dir)
    ap = area_price if area_price is not None else area_prices_job(spark, data_dir, f"{root}/prices")
    pts = ap.select("city", "area_id", "lat", "lon")
    venues = write_table(I.capped(spark, data_dir, pts), f"{root}/area_venue")
    shares = profiles.category_shares(venues)
    vocab = profiles.category_vocabulary(venues)
    vecs = write_table(segments.area_vectors(shares, vocab), f"{root}/area_vector")
    labels, cents = segments.fit_segments(vecs, I.N_CLUSTERS, seed=0)
    write_table(cents, f"{root}/centroids")
    ranks = profiles.ranking_wide(profiles.top_categories(shares, I.N_RANKS), I.N_RANKS)
    return write_table(segments.attach_segments(ap, labels, ranks), f"{root}/area_segment")


def segment_report_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Segment the areas, then report rent, venues and areas per cluster of that run."""
    root = _root(spark, "segment_report", out, data_dir)
    seg = segment_areas_job(spark, data_dir, f"{root}/segments")
    venues = spark.read.parquet(f"{root}/segments/area_venue")
    priced = pricing.attach_prices(I.bridge(spark, data_dir), spark.read.parquet(f"{root}/segments/prices/district_price"))
    return write_table(segments.segment_report(priced, seg, venues), f"{root}/segment_report")


def area_segmentation_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The whole job: prices, geography, venues, segments, report, map features and centres.

    Unreadable inputs (rent lines, POIs) are written to quarantine tables.  All
    outputs are overwritten, so a restart after a stop leaves no duplicates.
    """
    root = _root(spark, "area_segmentation_run", out, data_dir)
    sheets = I.table(spark, data_dir, "rent_sheets")
    prices = district_prices_job(spark, data_dir, f"{root}/pricing")
    geo = area_geo_job(spark, data_dir, f"{root}/geography")
    priced = pricing.attach_prices(I.bridge(spark, data_dir), prices)
    ap = write_table(pricing.area_prices(priced, geo), f"{root}/area_price")
    poi_quarantine_job(spark, data_dir, f"{root}/pois")
    seg = segment_areas_job(spark, data_dir, f"{root}/segments", area_price=ap)
    venues = spark.read.parquet(f"{root}/segments/area_venue")
    report = write_table(segments.segment_report(priced, seg, venues), f"{root}/segment_report")
    write_table(geography.geocode(sheets, I.table(spark, data_dir, "gazetteer")), f"{root}/city_centre")
    features = write_table(segments.marker_features(seg), f"{root}/marker_features")
    segments.feature_collections(features).write.mode("overwrite").partitionBy("city").text(f"{root}/map")
    return report


def marker_features_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """GeoJSON point features of the priced areas, also written as one collection per city."""
    root = _root(spark, "marker_features", out, data_dir)
    features = write_table(segments.marker_features(I.fixed_segments(spark, data_dir)), f"{root}/marker_features")
    segments.feature_collections(features).write.mode("overwrite").partitionBy("city").text(f"{root}/map")
    return features


def clean_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable POIs, one row per id."""
    return poi_ops.with_quality(I.table(spark, data_dir, "pois")).where("reason is null").drop("reason")


def rent_regions_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Connected regions of similar rent in each city."""
    return write_table(regions.rent_regions(I.area_price_table(spark, data_dir)), f"{_root(spark, 'rent_regions', out, data_dir)}/region")


def rent_spatial_test_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Test per city whether areas with similar rents lie together."""
    return write_table(regions.rent_spatial_test(I.area_price_table(spark, data_dir)), f"{_root(spark, 'rent_spatial_test', out, data_dir)}/test")


def venue_hotspots_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Dense venue districts; each member POI's district is written too."""
    root = _root(spark, "venue_hotspots", out, data_dir)
    members = write_table(hotspots.hotspot_members(clean_pois(spark, data_dir)), f"{root}/poi_hotspot")
    return write_table(hotspots.hotspots(members), f"{root}/hotspot")


def venue_duplicates_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """POIs listed under several ids; the POI table without the surplus ids is written too."""
    root = _root(spark, "venue_duplicates", out, data_dir)
    found = write_table(hotspots.venue_duplicates(clean_pois(spark, data_dir)), f"{root}/duplicate")
    rest = poi_ops.poi_dedup(I.table(spark, data_dir, "pois")).join(found.where("not keep").select("poi_id"), "poi_id", "left_anti")
    write_table(rest, f"{root}/poi")
    return found


def search_time_rents_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The rent that each venue search's area had at that time; the dated area rents are written too."""
    root = _root(spark, "search_time_rents", out, data_dir)
    sheets, rules = I.table(spark, data_dir, "rent_sheets"), I.table(spark, data_dir, "name_rules")
    rents = write_table(validity.area_rents(sheets, rules, I.bridge(spark, data_dir)), f"{root}/area_rent")
    found = validity.search_time_rents(I.table(spark, data_dir, "venue_responses"), validity.sheet_periods(sheets), rents)
    return write_table(found, f"{root}/search_rent")


def market_totals_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Venues, areas and rents with totals per city, cluster and category."""
    root = _root(spark, "market_totals", out, data_dir)
    venues = write_table(I.capped(spark, data_dir), f"{root}/area_venue")
    segments_table = write_table(I.fixed_segments(spark, data_dir, venues), f"{root}/area_segment")
    return write_table(totals.market_totals(venues, segments_table), f"{root}/total")


def changed_pois_by_period_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Changed POIs near a city's areas in every span of months, from stored monthly summaries."""
    root = _root(spark, "changed_pois_by_period", out, data_dir)
    changes = poi_ops.located_changes(I.table(spark, data_dir, "poi_changes").drop("name", "category"), I.table(spark, data_dir, "pois"))
    near = spatial.within_radius(I.points(spark, data_dir), changes, I.SEARCH_RADIUS_M, carry=["change_id", "changed_at"])
    return write_table(totals.changes_by_period(write_table(totals.monthly_changes(near), f"{root}/month")), f"{root}/period")
