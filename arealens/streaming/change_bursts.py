"""Bursts of POI changes near each area, found while the changes stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.operators import pois as poi_ops, spatial
from arealens.session import read_table
from arealens.sources import venue_json
from arealens.streaming.common import read_log, run_available, stream_root, stream_table, write_batch

RADIUS_M = 500.0
#: Changes of a burst follow each other within this time, and later arrivals than this are late, in microseconds.
PAUSE, LATE = 24 * 3_600_000_000, 48 * 3_600_000_000
NEAR_SCHEMA = "city STRING, area_id STRING, change_id BIGINT, poi_id BIGINT, op STRING, changed_at TIMESTAMP"
BURST_SCHEMA = "city STRING, area_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, n_changes BIGINT, n_pois BIGINT, n_deletes BIGINT"


def is_late(changed_at: str = "changed_at", received_at: str = "received_at") -> Column:
    return F.unix_micros(received_at) - F.unix_micros(changed_at) > LATE


def with_burst(near: DataFrame) -> DataFrame:
    """Number the bursts of each area: a pause of 24 hours or more starts a new one."""
    order = Window.partitionBy("city", "area_id").orderBy("changed_at", "change_id")
    pause = F.unix_micros("changed_at") - F.unix_micros(F.lag("changed_at").over(order))
    return near.withColumn("starts", (F.coalesce(pause, F.lit(PAUSE)) >= PAUSE).cast("int")).withColumn("burst", F.sum("starts").over(order)).drop("starts")


def bursts(near: DataFrame) -> DataFrame:
    """One row per area and burst of the given changes."""
    return with_burst(near).groupBy("city", "area_id", "burst").agg(
        F.min("changed_at").alias("started_at"), F.max("changed_at").alias("ended_at"), F.count("*").alias("n_changes"),
        F.count_distinct("poi_id").alias("n_pois"), F.count_if(F.col("op") == "delete").alias("n_deletes")).drop("burst")


def change_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of changes within 500 m of each area; late changes go to the table ``late_changes``.

    Only the changes of open bursts are carried from one micro-batch to the next. A burst is closed once any further change
    of it would be late. Each batch writes its own folders, so a repeated batch replaces them.
    """
    root = stream_root(spark, "change_bursts_stream", data_dir)
    venue_json.area_points(read_table(spark, data_dir, "venue_responses")).write.mode("overwrite").parquet(f"{root}/points")
    points, pois = spark.read.parquet(f"{root}/points"), read_table(spark, data_dir, "pois")
    logs = {name: f"{root}/{name}" for name in ("clock", "late_changes", "open", "closed")}

    def advance(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.max("received_at").alias("now")), logs["clock"], batch_id)
        now = read_log(spark, logs["clock"], "now TIMESTAMP", with_batch=True).where(F.col("batch_id") <= batch_id).agg(F.max(F.unix_micros("now"))).first()[0]
        write_batch(batch.where(is_late()).distinct(), logs["late_changes"], batch_id)
        located = poi_ops.located_changes(batch.where(~is_late()).drop("name", "category"), pois)
        pairs = spatial.within_radius(points, located, RADIUS_M, carry=["change_id", "op", "changed_at"]).drop("distance_m")
        earlier = read_log(spark, logs["open"], NEAR_SCHEMA, with_batch=True).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        rows = with_burst(earlier.unionByName(pairs).dropDuplicates(["city", "area_id", "change_id"]))
        ended = F.max(F.unix_micros("changed_at")).over(Window.partitionBy("city", "area_id", "burst"))
        rows = rows.withColumn("is_open", ended + PAUSE + LATE > F.lit(now)).drop("burst")
        write_batch(rows.where("is_open").drop("is_open"), logs["open"], batch_id)
        write_batch(bursts(rows.where("not is_open").drop("is_open")), logs["closed"], batch_id)

    run_available(stream_table(spark, data_dir, "poi_changes").writeStream.foreachBatch(advance), f"{root}/checkpoint")
    last = read_log(spark, logs["clock"], "now TIMESTAMP", with_batch=True).agg(F.max("batch_id")).first()[0]
    still = read_log(spark, logs["open"], NEAR_SCHEMA, with_batch=True).where(F.col("batch_id") == F.lit(last)).drop("batch_id")
    found = read_log(spark, logs["closed"], BURST_SCHEMA).unionByName(bursts(still))
    found.write.mode("overwrite").parquet(f"{root}/bursts")
    return spark.read.parquet(f"{root}/bursts")
