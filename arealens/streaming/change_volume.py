"""Daily counts of POI changes per operation, as a stream that counts late rows too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.streaming.common import read_log, run_available, stream_root, stream_table, write_batch

# Partial counts of one micro-batch at (day, op, poi_id) grain.
VOLUME_LOG_SCHEMA = "day DATE, op STRING, poi_id BIGINT, n BIGINT, n_late BIGINT"


def batch_volume(changes: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Changes of one batch counted per (day, op, poi_id), with late arrivals."""
    late = (F.unix_micros("received_at") - F.unix_micros("changed_at")) > F.lit(late_after_s * 1_000_000)
    # The UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / F.lit(86_400_000_000)).cast("int"))
    return changes.groupBy(day.alias("day"), "op", "poi_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(late, 1)).alias("n_late")
    )


def volume_from_log(log: DataFrame) -> DataFrame:
    """Final counts per (day, op) from the partial counts of all batches."""
    return log.groupBy("day", "op").agg(
        F.sum("n").alias("n_changes"), F.count_distinct("poi_id").alias("n_pois"), F.sum("n_late").alias("n_late")
    )


def change_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per day and operation over the whole stream.

    Repeated deliveries are dropped by change_id in the stream's state, so each
    change counts once however late it arrives; every batch adds partial
    counts at (day, op, poi_id) grain, which the final read sums.
    """
    root = stream_root(spark, "change_volume_stream", data_dir)
    log_dir = f"{root}/volume_log"

    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_volume(batch), log_dir, batch_id)

    changes = stream_table(spark, data_dir, "poi_changes").dropDuplicates(["change_id"])
    run_available(changes.writeStream.foreachBatch(count), f"{root}/checkpoint")
    out = volume_from_log(read_log(spark, log_dir, VOLUME_LOG_SCHEMA))
    out.write.mode("overwrite").parquet(f"{root}/change_volume")
    return spark.read.parquet(f"{root}/change_volume").select(
        "day", "op", F.col("n_changes").cast("bigint"), F.col("n_pois").cast("bigint"), F.col("n_late").cast("bigint")
    )
