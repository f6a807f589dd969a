"""Read-only queries over the raw tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.operators import cleaning, estimates, geography, history, names, pois as poi_ops, pricing, profiles, segments, shortlist, spatial
from arealens.plans import inputs as I
from arealens.session import materialize
from arealens.sources import html_tables, rent_csv, venue_json

KEY = ["city", "area_id"]


# Bridge and prices -----------------------------------------------------------------------

def replace_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows with each city's ordered bridge rules applied to the district name."""
    return I.bridge(spark, data_dir)


def override_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows with only the line-range rules applied; ``changed`` marks covered lines."""
    return cleaning.override_ranges(I.table(spark, data_dir, "district_codes"), I.table(spark, data_dir, "name_rules"))


def duplicate_bridge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bridge rows that occur more than once per (city, district, postal code)."""
    return pricing.duplicate_bridge_rows(I.bridge(spark, data_dir))


def bridge_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cleaned districts cover each postal code, with their names."""
    return pricing.bridge_overlap(I.bridge(spark, data_dir))


def group_mean_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean rent per city and cleaned district over each city's current sheet."""
    return pricing.group_mean_rent(I.table(spark, data_dir, "rent_sheets"), I.table(spark, data_dir, "name_rules"))


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean district rents with their NumPy-style half-to-even rounding at two decimals."""
    return pricing.round_prices(group_mean_rent(spark, data_dir))


def rent_sheet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded district prices of each city's current sheet against its previous sheet."""
    return pricing.rent_sheet_changes(I.table(spark, data_dir, "rent_sheets"), I.table(spark, data_dir, "name_rules"))


def attach_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned bridge row with the price of its district (inner join)."""
    return I.priced_bridge(spark, data_dir)


def concat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced area's district names joined into one sorted label, repeats kept."""
    return pricing.concat_labels(I.priced_bridge(spark, data_dir))


def located_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced bridge rows with their area's coordinates."""
    return pricing.located_prices(I.priced_bridge(spark, data_dir), I.geo(spark, data_dir))


def unpriced_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge districts that get no price, with the rows and codes that drop out."""
    return pricing.unpriced_districts(I.bridge(spark, data_dir), I.prices(spark, data_dir))


def unused_rent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """District prices that no cleaned bridge district uses."""
    return pricing.unused_rent_rows(I.prices(spark, data_dir), I.bridge(spark, data_dir))


def district_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's postal codes that get a price, and the bridge rules that bring it."""
    return pricing.district_price_coverage(
        I.table(spark, data_dir, "district_codes"), I.table(spark, data_dir, "name_rules"), I.prices(spark, data_dir)
    )


def sorted_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` area price rows in (city, area_id) order."""
    return I.area_price_table(spark, data_dir).orderBy(*KEY).limit(n)


# Directory pages -------------------------------------------------------------------------

def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table row of every stored page as cleaned cell texts."""
    return html_tables.extract_html_tables(I.table(spark, data_dir, "place_pages"))


def latest_place_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetch of each directory page url, with its fetch count."""
    return cleaning.latest_place_pages(I.table(spark, data_dir, "place_pages"))


def fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the third table of each latest page, two rows folded into one."""
    return cleaning.fold_rows(I.latest_pages(spark, data_dir))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded place and code texts split into city, latitude, longitude and code texts."""
    return cleaning.split_fields(fold_rows(spark, data_dir))


def area_geo_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas whose coordinates differ between fetches or records, with the largest shift."""
    return geography.area_geo_conflicts(I.table(spark, data_dir, "place_pages"), I.table(spark, data_dir, "name_rules"))


def city_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located areas of the cities that have rent sheets."""
    return geography.city_areas(I.geo(spark, data_dir), I.table(spark, data_dir, "rent_sheets"))


def geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gazetteer point per rent sheet city, in place of a remote geocoder."""
    return geography.geocode(I.table(spark, data_dir, "rent_sheets"), I.table(spark, data_dir, "gazetteer"))


# Venue responses -------------------------------------------------------------------------

def flatten_venue_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per venue of the first result group of every usable stored response."""
    return venue_json.flatten_venue_responses(I.table(spark, data_dir, "venue_responses"))


def latest_venue_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response that counts for each area: its latest usable one."""
    return venue_json.latest_venue_responses(I.table(spark, data_dir, "venue_responses"))


# Spatial ---------------------------------------------------------------------------------

def nearby_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every POI within 500 m of each area's request point, with the distance."""
    pois = spatial.located_pois(I.table(spark, data_dir, "pois"), ["poi_id", "lat", "lon"])
    return spatial.nearby_pois(I.points(spark, data_dir), pois, I.SEARCH_RADIUS_M)


def nearby_pois_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's 100 nearest POIs within 500 m, with name and category."""
    return I.capped(spark, data_dir)


def nearest_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's nearest POI at any distance."""
    pois = spatial.located_pois(I.table(spark, data_dir, "pois"), ["poi_id", "lat", "lon"])
    return spatial.nearest_poi(I.points(spark, data_dir), pois, I.SEARCH_RADIUS_M)


def area_venue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues within the radius per area point, before and after the cap."""
    nearest = F.dense_rank().over(Window.partitionBy(*KEY).orderBy("distance_m", "poi_id"))
    ranked = I.pairs(spark, data_dir).select(*KEY, "category", nearest.alias("rank"))
    counts = ranked.groupBy(*KEY).agg(
        F.max("rank").alias("n_within"),
        F.count_distinct(F.when(F.col("rank") <= I.SEARCH_LIMIT, F.col("category"))).alias("n_categories"),
    ).withColumn("n_kept", F.least("n_within", F.lit(I.SEARCH_LIMIT)))
    out = I.points(spark, data_dir).select(*KEY).join(counts, KEY, "left")
    return out.select(
        *KEY,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_within", "n_kept", "n_categories")],
    )


def best_value_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced areas that no other area of their city beats on rent, venues and variety together."""
    prices = materialize(I.area_price_table(spark, data_dir).select(*KEY, "price"))
    counts = materialize(area_venue_counts(spark, data_dir).drop("n_kept"))
    return shortlist.unbeaten_areas(prices.join(counts, KEY))


def approx_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct categories (HyperLogLog++, 1% standard error) near each city's areas."""
    return I.pairs(spark, data_dir).drop("venue").distinct().groupBy("city").agg(
        F.approx_count_distinct("category", rsd=0.01).alias("approx_categories"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def approx_venue_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of venues within the radius per area, per city."""
    counts = area_venue_counts(spark, data_dir)
    q = F.percentile_approx("n_within", [0.5, 0.9], 10000)
    agg = counts.groupBy("city").agg(F.count(F.lit(1)).alias("n_areas"), q.alias("q"))
    return agg.select(
        "city", "n_areas", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def venue_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's stored search results compared with the POIs around it."""
    responses = I.table(spark, data_dir, "venue_responses")
    found = materialize(venue_json.venue_ingest(responses).select(*KEY, "venue", "category"))
    pairs = materialize(I.pairs(spark, data_dir))
    shares = profiles.category_shares(spatial.cap_nearest(pairs, I.SEARCH_LIMIT))
    return profiles.venue_source_check(responses, found, pairs, shares)


def area_venue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues near each area month by month, with those that appeared and vanished."""
    return history.area_venue_history(
        I.points(spark, data_dir), I.table(spark, data_dir, "pois"), I.table(spark, data_dir, "poi_changes"), I.SEARCH_RADIUS_M
    )


# Profiles --------------------------------------------------------------------------------

def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the kept venues with counts and their sorted index."""
    return I.vocabulary(spark, data_dir)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot code of each kept venue's category."""
    venues = materialize(I.capped(spark, data_dir))
    return profiles.one_hot(venues, profiles.category_vocabulary(venues))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's share of kept venues per category."""
    return I.shares(spark, data_dir)


def category_shares_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares as a dense area-by-category matrix."""
    venues = materialize(I.capped(spark, data_dir))
    return profiles.category_shares_wide(profiles.category_shares(venues), profiles.category_vocabulary(venues))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's ten largest category shares."""
    return profiles.top_categories(I.shares(spark, data_dir), I.N_RANKS)


def top_categories_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten categories per area over the whole vocabulary, absent ones padded with share 0."""
    venues = materialize(I.capped(spark, data_dir))
    return profiles.top_categories_padded(profiles.category_shares(venues), profiles.category_vocabulary(venues), I.N_RANKS)


def ranking_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's top ten categories as one column per rank."""
    return I.ranks(spark, data_dir)


# Segments --------------------------------------------------------------------------------

def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profiled area labelled with the nearest of five centroids taken from the data."""
    return segments.assign_segments(I.vectors(spark, data_dir), I.N_CLUSTERS)


def attach_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every priced area with its fixed-centroid cluster and top-ten ranks."""
    return I.fixed_segments(spark, data_dir)


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustered areas with their top-ten categories."""
    return segments.cluster_members(I.fixed_segments(spark, data_dir))


def cluster_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rent per cluster over priced bridge rows."""
    return segments.cluster_mean_price(I.priced_bridge(spark, data_dir), I.fixed_segments(spark, data_dir))


def cluster_mean_price_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rent per cluster with each area counted once."""
    return segments.cluster_mean_price_by_area(I.fixed_segments(spark, data_dir))


def cluster_venue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named venue rows per cluster."""
    venues = materialize(I.capped(spark, data_dir))
    return segments.cluster_venue_counts(venues, I.fixed_segments(spark, data_dir, venues))


def cluster_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's five most common venue categories."""
    venues = materialize(I.capped(spark, data_dir))
    return segments.cluster_top_categories(venues, I.fixed_segments(spark, data_dir, venues))


def marker_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popup text of each priced area's map marker."""
    return segments.marker_labels(I.fixed_segments(spark, data_dir))


def cluster_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker colour of each priced area from the five-colour rainbow palette."""
    return segments.cluster_colours(I.fixed_segments(spark, data_dir))


def segment_areas_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means within each city over the city's own category vocabulary."""
    vecs = segments.group_vectors(I.capped(spark, data_dir), "city")
    return segments.fit_segments_per_group(vecs, "city", I.N_CLUSTERS)


def area_rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas whose rent lies far from that of their city's areas in the same cluster."""
    return segments.rent_outliers(materialize(I.fixed_segments(spark, data_dir)))


def area_rent_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent of every profiled area estimated from the five most similar priced areas of its city."""
    vecs = materialize(segments.group_vectors(I.capped(spark, data_dir), "city"))
    return estimates.area_rent_estimates(vecs, materialize(I.area_price_table(spark, data_dir)))


def segment_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2 to 10, to choose k."""
    return segments.segment_k_sweep(I.vectors(spark, data_dir))


# POIs ------------------------------------------------------------------------------------

def poi_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The POI export with one row per poi_id."""
    return poi_ops.poi_dedup(I.table(spark, data_dir, "pois"))


def poi_snapshot_asof(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """The POI table at ``at`` (default 2026-04-01 00:00 UTC)."""
    at = at or dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    return poi_ops.poi_snapshot_asof(I.table(spark, data_dir, "pois"), I.table(spark, data_dir, "poi_changes"), at)


# Summaries -------------------------------------------------------------------------------

def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: postal codes listed, priced areas and their mean rent, profiled areas, venue pairs."""
    cities = I.table(spark, data_dir, "district_codes").groupBy("city").agg(
        F.count_distinct("postal_code").alias("n_codes")
    )
    priced = I.area_price_table(spark, data_dir).groupBy("city").agg(
        F.count(F.lit(1)).alias("n_priced"), F.avg("price").alias("mean_price")
    )
    venues = I.capped(spark, data_dir).groupBy("city").agg(
        F.count_distinct(F.when(F.col("category").isNotNull(), F.col("area_id"))).alias("n_profiled"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    out = cities.join(priced, "city", "left").join(venues, "city", "left")
    return out.select(
        "city",
        "n_codes",
        F.coalesce("n_priced", F.lit(0)).cast("bigint").alias("n_priced"),
        "mean_price",
        F.coalesce("n_profiled", F.lit(0)).cast("bigint").alias("n_profiled"),
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the main intermediate tables.

    Each intermediate is materialised once and the later tables are built from
    it, as the job builds them.
    """
    geo = materialize(I.geo(spark, data_dir))
    prices = materialize(I.prices(spark, data_dir))
    area = pricing.area_prices(pricing.attach_prices(I.bridge(spark, data_dir), prices), geo)
    venues = materialize(I.capped(spark, data_dir))
    tables = {
        "area_geo": geo,
        "district_prices": prices,
        "area_prices": area,
        "nearby_pois_capped": venues,
        "category_shares": profiles.category_shares(venues),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Place names and addresses ------------------------------------------------------------------

def used_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of a place name that may be misspelt: directory records, and priced districts the bridge lacks."""
    pages = I.latest_pages(spark, data_dir)
    places = cleaning.page_records(pages, 2).select("page_id", F.get("first_row", 1).alias("name")).join(pages.select("page_id", "country"), "page_id")
    sheets = I.table(spark, data_dir, "rent_sheets")
    lines = rent_csv.read_rent_csv(sheets).where("valid").select("sheet_id", "city", "district")
    lines = lines.join(I.table(spark, data_dir, "district_codes").select("city", "district"), ["city", "district"], "left_anti")
    districts = lines.join(sheets.select("sheet_id", "country"), "sheet_id").select("country", F.col("district").alias("name"))
    return places.select("country", "name").union(districts)


def name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A known place for every unknown place name, where one is at most two letters away."""
    return names.name_repairs(used_names(spark, data_dir), I.table(spark, data_dir, "gazetteer"))


# Rents and venues together ------------------------------------------------------------------

def district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent, postal areas, venues and main categories of every district."""
    return profiles.district_profiles(materialize(I.bridge(spark, data_dir)), I.prices(spark, data_dir), I.pairs(spark, data_dir))


def category_rent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which venue categories go along with high or low rents in each city."""
    return profiles.category_rent_links(materialize(I.area_price_table(spark, data_dir)), materialize(I.shares(spark, data_dir)))
