"""POI table maintenance: de-duplication, quarantine and merging the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POI_COLUMNS = ["poi_id", "name", "lat", "lon", "category", "updated_at"]


def poi_dedup(pois: DataFrame) -> DataFrame:
    """One row per poi_id; repeated export rows are exact copies, so any one is kept."""
    return pois.dropDuplicates(["poi_id"]).select(*POI_COLUMNS)


def bad_reason(lat: Column, lon: Column, name: Column) -> Column:
    """First reason a POI cannot be used, or null when it is clean."""
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("null_position"))
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero_position"))
        .when(F.trim(F.coalesce(name, F.lit(""))) == "", F.lit("empty_name"))
    )


def with_quality(pois: DataFrame) -> DataFrame:
    """Deduplicated POIs with ``reason`` (null for clean rows)."""
    return poi_dedup(pois).withColumn("reason", bad_reason(F.col("lat"), F.col("lon"), F.col("name")))


def poi_quarantine(pois: DataFrame) -> DataFrame:
    """POIs whose position or name cannot be used, with the first reason."""
    return with_quality(pois).where(F.col("reason").isNotNull()).select("poi_id", "name", "lat", "lon", "reason")


def base_rows(pois: DataFrame) -> DataFrame:
    """The base table as merge candidates that lose to any change."""
    return pois.select(
        "poi_id",
        F.struct(
            F.lit("upsert").alias("op"),
            "name",
            "lat",
            "lon",
            "category",
            F.col("updated_at").alias("updated_at"),
        ).alias("v"),
        F.struct(F.lit(0).alias("is_change"), F.col("updated_at").alias("t"), F.lit(None).cast("bigint").alias("id")).alias("o"),
    )


def change_rows(changes: DataFrame) -> DataFrame:
    """Changes as merge candidates ordered by (changed_at, change_id)."""
    return changes.select(
        "poi_id",
        F.struct("op", "name", "lat", "lon", "category", F.col("changed_at").alias("updated_at")).alias("v"),
        F.struct(F.lit(1).alias("is_change"), F.col("changed_at").alias("t"), F.col("change_id").alias("id")).alias("o"),
    )


def merge_candidates(candidates: DataFrame) -> DataFrame:
    """Resolve candidates per poi_id: the greatest ordering wins; a winning delete removes it.

    One aggregate with ``max_by``: it combines map-side, so repeated deliveries
    and busy POIs shrink before the shuffle, and replaying the same changes
    gives the same table.
    """
    win = candidates.groupBy("poi_id").agg(F.max_by("v", "o").alias("v"))
    return win.where(F.col("v.op") != "delete").select(
        "poi_id", "v.name", "v.lat", "v.lon", "v.category", "v.updated_at"
    )


def poi_upsert(pois: DataFrame, changes: DataFrame) -> DataFrame:
    """Current POI table: the export merged with the change feed."""
    base = base_rows(pois)  # merging leaves one row per POI, so copies need no step of their own
    return merge_candidates(base.unionByName(change_rows(changes)))


def poi_snapshot_asof(pois: DataFrame, changes: DataFrame, at) -> DataFrame:
    """The POI table as it stood at ``at``: only changes with changed_at <= at count."""
    return poi_upsert(pois, changes.where(F.col("changed_at") <= F.lit(at)))


def located_changes(changes: DataFrame, pois: DataFrame) -> DataFrame:
    """Changes with a position: their own, or that of their POI in the export where they have none."""
    own = changes.where("lat is not null and lon is not null")
    at = pois.where("lat is not null and lon is not null").select("poi_id", "lat", "lon").dropDuplicates(["poi_id"])
    return own.unionByName(changes.where("lat is null or lon is null").drop("lat", "lon").join(at, "poi_id").select(changes.columns))
