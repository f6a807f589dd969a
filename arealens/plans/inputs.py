"""Shared building blocks of the jobs, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators import cleaning, geography, pricing, profiles, segments, spatial
from arealens.session import materialize, read_table
from arealens.sources import venue_json

# The venue search covers 500 m around an area and returns at most 100 venues.
SEARCH_RADIUS_M = 500.0
SEARCH_LIMIT = 100
# Number of clusters and ranked categories of the segmentation.
N_CLUSTERS = 5
N_RANKS = 10


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw input table of the data folder."""
    return read_table(spark, data_dir, name)


def bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-to-postcode rows after each city's ordered bridge rules."""
    return cleaning.replace_all(table(spark, data_dir, "district_codes"), table(spark, data_dir, "name_rules"))


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded price per city and cleaned district from the current sheets."""
    return pricing.district_prices(table(spark, data_dir, "rent_sheets"), table(spark, data_dir, "name_rules"))


def priced_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bridge rows joined to their district prices."""
    return pricing.attach_prices(bridge(spark, data_dir), prices(spark, data_dir))


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetch of each directory page url."""
    return cleaning.latest_place_pages(table(spark, data_dir, "place_pages")).drop("n_fetches")


def geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located areas from the latest directory pages."""
    return geography.area_geo(latest_pages(spark, data_dir), table(spark, data_dir, "name_rules"))


def area_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One priced, located row per postal area."""
    return pricing.area_prices(priced_bridge(spark, data_dir), geo(spark, data_dir))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area request points of the stored venue searches."""
    return venue_json.area_points(table(spark, data_dir, "venue_responses"))


def pairs(spark: SparkSession, data_dir: str, area_points: DataFrame | None = None, pois: DataFrame | None = None) -> DataFrame:
    """(area, POI row) pairs within the search radius, with POI name and category.

    A POI that the export repeats is repeated here too.
    """
    pts = area_points if area_points is not None else points(spark, data_dir)
    named = spatial.located_pois(pois if pois is not None else table(spark, data_dir, "pois"))
    return spatial.within_radius(pts, named.withColumnRenamed("name", "venue"), SEARCH_RADIUS_M, carry=["venue", "category"])


def capped(spark: SparkSession, data_dir: str, area_points: DataFrame | None = None, pois: DataFrame | None = None) -> DataFrame:
    """The nearest ``SEARCH_LIMIT`` venues of each area within the radius."""
    return spatial.cap_nearest(pairs(spark, data_dir, area_points, pois), SEARCH_LIMIT).select(
        "city", "area_id", "poi_id", "distance_m", F.col("rank").cast("int"), "venue", "category"
    )


def shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares of the venue-search areas."""
    return profiles.category_shares(capped(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted category vocabulary of the venue-search areas."""
    return profiles.category_vocabulary(capped(spark, data_dir))


def vectors(spark: SparkSession, data_dir: str, venues: DataFrame | None = None) -> DataFrame:
    """Share vectors of the venue-search areas, materialised once for the plans that reuse them."""
    v = venues if venues is not None else materialize(capped(spark, data_dir))
    vecs = segments.area_vectors(profiles.category_shares(v), profiles.category_vocabulary(v))
    return materialize(vecs)


def ranks(spark: SparkSession, data_dir: str, venues: DataFrame | None = None) -> DataFrame:
    """Top-ten category columns per area."""
    v = venues if venues is not None else capped(spark, data_dir)
    return profiles.ranking_wide(profiles.top_categories(profiles.category_shares(v), N_RANKS), N_RANKS)


def fixed_segments(spark: SparkSession, data_dir: str, venues: DataFrame | None = None) -> DataFrame:
    """Priced areas with fixed-centroid clusters and top-ten ranks."""
    v = venues if venues is not None else materialize(capped(spark, data_dir))
    labels = segments.assign_segments(vectors(spark, data_dir, v), N_CLUSTERS)
    return segments.attach_segments(area_price_table(spark, data_dir), labels, ranks(spark, data_dir, v))
