"""Keep area category shares current while POI changes stream in.

Each micro-batch finds the areas a change can affect (those within the search
radius of the POI's old or new position), recomputes only their nearest-venue
profile against the POI table as of that batch, and logs the result.  The
maintained table holds, per area, the profile of the last batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.functions.geo import cube_cell, neighbour_offsets
from arealens.operators import pois as poi_ops, profiles, spatial
from arealens.session import read_table
from arealens.sources import venue_json
from arealens.streaming.common import read_log, run_available, stream_root, stream_table, write_batch
from arealens.streaming.poi_state import CHANGE_LOG_SCHEMA, batch_winners, merged_table

RADIUS_M = 500.0
LIMIT = 100
SHARES_SCHEMA = "city STRING, area_id STRING, category STRING, n BIGINT, share DOUBLE"
TOUCHED_SCHEMA = "city STRING, area_id STRING"
INPUTS_SCHEMA = "pois STRING, points STRING"


def _fingerprint(base: DataFrame, points: DataFrame) -> DataFrame:
    """One row that changes with any row of the two tables."""
    total = lambda table: table.agg(F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")).cast("string")).scalar()
    return base.sparkSession.range(1).select(total(base).alias("pois"), total(points).alias("points"))


def _profile(points: DataFrame, poi_table: DataFrame) -> DataFrame:
    named = spatial.located_pois(poi_table).withColumnRenamed("name", "venue")
    pairs = spatial.within_radius(points, named, RADIUS_M, carry=["venue", "category"])
    return profiles.category_shares(spatial.cap_nearest(pairs, LIMIT))


def _near_ids(points: DataFrame, base: DataFrame, log: DataFrame) -> DataFrame:
    """poi_ids with any base or logged row in the 27 cubes around the given points.

    A POI whose current position lies within the radius of one of the points
    has its current row (base or change) in those cubes, so merging only these
    ids gives every POI the profile can use.
    """
    cells = (
        points.select(cube_cell(F.col("lat"), F.col("lon"), RADIUS_M).alias("c"))
        .select("c", F.explode(neighbour_offsets()).alias("o"))
        .select(
            (F.col("c.cx") + F.col("o.dx")).alias("cx"),
            (F.col("c.cy") + F.col("o.dy")).alias("cy"),
            (F.col("c.cz") + F.col("o.dz")).alias("cz"),
        )
        .distinct()
    )
    rows = base.select("poi_id", "lat", "lon").unionByName(log.select("poi_id", "lat", "lon"))
    located = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "poi_id", cube_cell(F.col("lat"), F.col("lon"), RADIUS_M).alias("c")
    ).select("poi_id", "c.cx", "c.cy", "c.cz")
    return located.join(cells, ["cx", "cy", "cz"], "left_semi").select("poi_id").distinct()


def profile_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares of every area point, refreshed by the POI change stream.

    After a new POI export, a restart profiles all areas again.
    """
    root = stream_root(spark, "profile_refresh_stream", data_dir)
    poi_ops.poi_dedup(read_table(spark, data_dir, "pois")).write.mode("overwrite").parquet(f"{root}/base")
    venue_json.area_points(read_table(spark, data_dir, "venue_responses")).write.mode("overwrite").parquet(
        f"{root}/points"
    )
    base = spark.read.parquet(f"{root}/base")
    points = spark.read.parquet(f"{root}/points")
    change_log, shares_log, touched_log = f"{root}/change_log", f"{root}/shares_log", f"{root}/touched_log"

    # Batch -1 is the starting profile of every area from the export alone.
    write_batch(_profile(points, base), shares_log, -1)
    write_batch(points.select("city", "area_id"), touched_log, -1)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_winners(batch), change_log, batch_id)
        log = read_log(spark, change_log, CHANGE_LOG_SCHEMA, with_batch=True)
        batch_rows = spark.read.parquet(f"{change_log}/batch_id={batch_id}")
        changed = batch_rows.select("poi_id")

        # Old positions: merge only the changed POIs' base rows and earlier changes.
        earlier = log.where(F.col("batch_id") < batch_id).drop("batch_id")
        before = merged_table(
            base.join(changed, "poi_id", "left_semi"), earlier.join(changed, "poi_id", "left_semi")
        )
        old_pos = before.select("poi_id", "lat", "lon")
        new_pos = batch_rows.where(F.col("op") == "upsert").select("poi_id", "lat", "lon")
        moved = spatial.located_pois(old_pos.unionByName(new_pos), ["poi_id", "lat", "lon"])
        touched = spatial.nearby_pois(points, moved, RADIUS_M).select("city", "area_id").distinct()
        write_batch(touched, touched_log, batch_id)
        touched = spark.read.parquet(f"{touched_log}/batch_id={batch_id}")
        affected_points = points.join(touched, ["city", "area_id"], "left_semi")

        # Current state only of POIs with a row in the cubes around affected areas.
        upto = log.where(F.col("batch_id") <= batch_id).drop("batch_id")
        near = _near_ids(affected_points, base, upto)
        after = merged_table(base.join(near, "poi_id", "left_semi"), upto.join(near, "poi_id", "left_semi"))
        write_batch(_profile(affected_points, after), shares_log, batch_id)

    changes = stream_table(spark, data_dir, "poi_changes")
    run_available(changes.writeStream.foreachBatch(refresh), f"{root}/checkpoint")

    # Earlier batches saw other POIs or area points: put all areas right as of the last one.
    seen, now = read_log(spark, f"{root}/inputs_seen", INPUTS_SCHEMA).first(), _fingerprint(base, points)
    log = read_log(spark, change_log, CHANGE_LOG_SCHEMA, with_batch=True)
    newest = log.agg(F.max("batch_id")).first()[0]
    if seen is not None and seen != now.first() and newest is not None:
        write_batch(_profile(points, merged_table(base, log.drop("batch_id"))), shares_log, newest)
        write_batch(points.select("city", "area_id"), touched_log, newest)
    write_batch(now, f"{root}/inputs_seen", 0)

    last = read_log(spark, touched_log, TOUCHED_SCHEMA, with_batch=True).groupBy("city", "area_id").agg(
        F.max("batch_id").alias("batch_id")
    )
    shares = read_log(spark, shares_log, SHARES_SCHEMA, with_batch=True)
    current = shares.join(last, ["city", "area_id", "batch_id"], "inner").drop("batch_id")
    current.write.mode("overwrite").parquet(f"{root}/category_shares")
    return spark.read.parquet(f"{root}/category_shares")
