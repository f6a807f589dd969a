"""Located areas from postcode directory pages, and the gazetteer lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions.geo import haversine_m
from arealens.operators.cleaning import apply_rules, page_records, point_from_text
from arealens.session import materialize


def global_rules(rules: DataFrame, target: str):
    """All rules of one target as a single array ordered by (city, rule_order).

    Returned as a scalar subquery: Spark runs it once and hands every task the
    (small) rule list as a value, with no join.
    """
    rule = F.struct("city", "rule_order", "rule_id", "pattern", "replacement", "line_from", "line_to")
    return rules.where(F.col("target") == target).agg(F.array_sort(F.collect_list(rule))).scalar()


def place_rows(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per record of each page's third table: city, area_id, lat, lon.

    city is the first row's Place cell after the place rules of all cities;
    area_id is its Code cell; lat and lon come from the second row's
    ``lat/lon`` cell and are both null when anything is missing. The rules run
    once for each different Place text, not for each record.
    """
    recs = page_records(pages, 2)
    lat, lon = point_from_text(F.get(F.col("second_row"), 0))
    read = materialize(recs.select(
        "page_id",
        F.col("record_idx").cast("int"),
        F.get(F.col("first_row"), 1).alias("place"),
        F.get(F.col("first_row"), 2).alias("area_id"),
        lat.alias("lat"),
        lon.alias("lon"),
    ))
    names = read.select("place").distinct().withColumn("place_rules", global_rules(rules, "place"))
    cities = names.select("place", apply_rules(F.col("place"), F.col("place_rules")).alias("city"))
    return read.join(cities, "place", "left").select("page_id", "record_idx", "city", "area_id", "lat", "lon")


def place_quarantine(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Place records that cannot be located: no code, or no readable ``lat/lon`` cell."""
    recs = page_records(pages, 2)
    lat, _ = point_from_text(F.get(F.col("second_row"), 0))
    bad = recs.where(F.col("first_row").isNull() | (F.coalesce(F.get(F.col("first_row"), 2), F.lit("")) == "") | lat.isNull())
    return bad.select(
        "page_id",
        F.col("record_idx").cast("int"),
        F.get(F.col("first_row"), 1).alias("place"),
        F.get(F.col("first_row"), 2).alias("code"),
        F.get(F.col("second_row"), 0).alias("point_text"),
        F.when(F.coalesce(F.get(F.col("first_row"), 2), F.lit("")) == "", F.lit("no_code"))
        .when(F.col("second_row").isNull(), F.lit("no_point_row"))
        .otherwise(F.lit("bad_point"))
        .alias("reason"),
    )


def area_geo(latest_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One located row per (city, area_id); repeats keep the smallest page_id, then record."""
    rows = place_rows(latest_pages, rules)
    agg = rows.groupBy("city", "area_id").agg(
        F.min_by(F.struct("lat", "lon", "page_id"), F.struct("page_id", "record_idx")).alias("r")
    )
    return agg.select("city", "area_id", "r.lat", "r.lon", "r.page_id")


def area_geo_conflicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Areas whose coordinates differ between fetches or records, with the largest shift.

    Distinct points of one area are few (one per disagreeing fetch), so the
    pairwise maximum runs over that small array inside the row.
    """
    rows = place_rows(pages, rules)
    point = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    agg = rows.groupBy("city", "area_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.collect_set(point).alias("points")
    )
    pts = F.col("points")
    farthest = F.array_max(
        F.transform(
            pts,
            lambda a: F.array_max(F.transform(pts, lambda b: haversine_m(a["lat"], a["lon"], b["lat"], b["lon"]))),
        )
    )
    return agg.where(F.size(pts) >= 2).select(
        "city",
        "area_id",
        "n_records",
        F.size(pts).cast("bigint").alias("n_points"),
        farthest.alias("max_shift_m"),
    )


def city_areas(geo: DataFrame, sheets: DataFrame) -> DataFrame:
    """Located areas of cities that have rent sheets (exact city text)."""
    return geo.join(sheets.select("city").distinct(), "city", "left_semi")


def geocode(sheets: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One point per (city, country) of the rent sheets from the gazetteer.

    Names match after trimming spaces and lower-casing; the largest population
    wins (nulls last), ties to the smaller place_id.  Unmatched pairs keep nulls.
    """
    wanted = sheets.select("city", "country").distinct().withColumn("key", F.lower(F.trim(F.col("city"))))
    order = F.struct(
        F.col("population").isNotNull(), F.coalesce(F.col("population"), F.lit(0)), -F.col("place_id")
    )
    best = (
        gazetteer.withColumn("key", F.lower(F.trim(F.col("place"))))
        .groupBy("key", "country")
        .agg(F.max_by(F.struct("place_id", "lat", "lon"), order).alias("g"))
    )
    return wanted.join(best, ["key", "country"], "left").select(
        "city", "country", F.col("g.place_id").alias("place_id"), F.col("g.lat").alias("lat"), F.col("g.lon").alias("lon")
    )


def geocode_addresses(addresses: DataFrame, area_geo: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find the point of each different address text: ``address, level, lat, lon``.

    An address reads ``TOWN, COUNTRY`` or ``12345 TOWN, COUNTRY``, and the country follows the last comma. With a known
    postal code its area's point counts and ``level`` is ``area``. Otherwise it is that of the town in the
    gazetteer (see ``geocode``) and ``level`` is ``place``. All three are null where neither is known.
    """
    part = lambda pattern, group: F.regexp_extract("address", pattern, group)
    pattern = r"(?s)^(?:([0-9]{5}) )?(.*), (.*?)$"
    read = addresses.select("address").distinct().select(
        "address", part(pattern, 1).alias("area_id"), part(pattern, 2).alias("city"), part(pattern, 3).alias("country"))
    areas = area_geo.where("lat is not null and lon is not null").select("city", "area_id", F.struct(F.lit("area").alias("level"), "lat", "lon").alias("area"))
    towns = geocode(read, gazetteer).where("place_id is not null").select("city", "country", F.struct(F.lit("place").alias("level"), "lat", "lon").alias("town"))
    found = read.join(areas, ["city", "area_id"], "left").join(towns, ["city", "country"], "left")
    return found.select("address", F.coalesce("area", "town").alias("at")).select("address", "at.level", "at.lat", "at.lon")
