"""POI changes checked against the venue searches that follow them, as a join of two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.functions.geo import cube_cell, haversine_m, reached_cubes
from arealens.sources import venue_json
from arealens.streaming.change_bursts import is_late
from arealens.streaming.common import read_log, run_available, stream_root, stream_table, write_batch

RADIUS_M = 500.0
#: Side of the cubes by which changes and searches meet.
SIDE_M = 3 * RADIUS_M
CHECK_SCHEMA = "change_id BIGINT, response_id BIGINT, poi_id BIGINT, changed_at TIMESTAMP, requested_at TIMESTAMP, confirmed BOOLEAN"


def dated_changes(changes: DataFrame) -> DataFrame:
    """New POI states that arrived in time, each once, with the cube that holds them."""
    rows = changes.where((F.col("op") == "upsert") & F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~is_late())
    rows = rows.withWatermark("changed_at", "2 days").dropDuplicates(["change_id", "changed_at"])
    rows = rows.select("change_id", "poi_id", "changed_at", "name", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
                       cube_cell(F.col("lat"), F.col("lon"), SIDE_M).alias("c"))
    return rows.select(*rows.columns[:6], "c.*")


def usable_searches(responses: DataFrame) -> DataFrame:
    """Successful searches with the names of the venues that they found, in every cube that they reach.

    There are far fewer searches than changes, so the state of the join stays small when they are the ones to be repeated.
    """
    usable = venue_json.with_usability(responses).where("usable").withWatermark("requested_at", "0 seconds")
    names = F.transform(venue_json.first_group_items(F.col("parsed")), lambda item: item["venue"]["name"])
    rows = usable.select("response_id", "requested_at", "lat", "lon", names.alias("venues"))
    return reached_cubes(rows, "lat", "lon", RADIUS_M, SIDE_M).withColumnsRenamed({f"c{x}": f"s{x}" for x in "xyz"})


def change_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change with each search near it in the following 30 days, and whether the search found its name.

    Both streams have a watermark, and the time limit of the join tells Spark when a change or search can meet nothing any more. Its state
    then lets it go. The result doesn't depend on which stream runs ahead.
    """
    root = f'{stream_root(spark, "change_check_stream", data_dir)}/by_search'
    changes = dated_changes(stream_table(spark, data_dir, "poi_changes"))
    searches = usable_searches(stream_table(spark, data_dir, "venue_responses"))
    met = F.expr("cx = sx and cy = sy and cz = sz and requested_at >= changed_at and requested_at <= changed_at + interval 720 hours")
    pairs = changes.join(searches, met).where(haversine_m(F.col("c_lat"), F.col("c_lon"), F.col("lat"), F.col("lon")) <= RADIUS_M)
    confirmed = F.coalesce(F.array_contains("venues", F.col("name")), F.lit(False)).alias("confirmed")
    out = pairs.select("change_id", "response_id", "poi_id", "changed_at", "requested_at", confirmed)
    run_available(out.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, f"{root}/checks", batch_id)), f"{root}/checkpoint")
    return read_log(spark, f"{root}/checks", CHECK_SCHEMA)
