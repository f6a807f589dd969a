"""Keep the POI table current from the change feed, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators import pois as poi_ops
from arealens.session import read_table
from arealens.streaming.common import read_log, run_available, stream_root, stream_table, write_batch

# Per POI, the winning change of a micro-batch (deletes kept as tombstones).
CHANGE_LOG_SCHEMA = (
    "poi_id BIGINT, op STRING, name STRING, lat DOUBLE, lon DOUBLE, category STRING, "
    "changed_at TIMESTAMP, change_id BIGINT"
)


def batch_winners(changes: DataFrame) -> DataFrame:
    """The latest change per poi_id within one batch, by (changed_at, change_id)."""
    v = F.struct("op", "name", "lat", "lon", "category", "changed_at", "change_id")
    win = changes.groupBy("poi_id").agg(F.max_by(v, F.struct("changed_at", "change_id")).alias("w"))
    return win.select("poi_id", "w.*")


def merged_table(base: DataFrame, log: DataFrame) -> DataFrame:
    """The POI table: base rows merged with every logged change (merge on read)."""
    changes = log.select(
        "change_id", "poi_id", "op", "changed_at", "name", "lat", "lon", "category"
    )
    return poi_ops.merge_candidates(poi_ops.base_rows(base).unionByName(poi_ops.change_rows(changes)))


def poi_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream to the POI table and return the current table.

    The stream checkpoint records progress; each micro-batch logs one winning
    change per POI; the current table is written after the stream catches up.
    """
    root = stream_root(spark, "poi_state_stream", data_dir)
    base = poi_ops.poi_dedup(read_table(spark, data_dir, "pois"))
    base.write.mode("overwrite").parquet(f"{root}/base")
    log_dir = f"{root}/change_log"

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_winners(batch), log_dir, batch_id)

    changes = stream_table(spark, data_dir, "poi_changes")
    run_available(changes.writeStream.foreachBatch(apply), f"{root}/checkpoint")
    current = merged_table(spark.read.parquet(f"{root}/base"), read_log(spark, log_dir, CHANGE_LOG_SCHEMA))
    current.write.mode("overwrite").parquet(f"{root}/poi")
    return spark.read.parquet(f"{root}/poi")
