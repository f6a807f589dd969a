"""Ingest venue responses as a stream; a newer response of an area replaces its venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.sources import venue_json
from arealens.streaming.common import read_log, run_available, stream_root, stream_table, write_batch

_ITEM = "STRUCT<venue: STRUCT<name: STRING, location: STRUCT<lat: DOUBLE, lng: DOUBLE>, categories: ARRAY<STRUCT<name: STRING>>>>"
# One chosen response per area and micro-batch, with its items.
CHOSEN_LOG_SCHEMA = (
    "city STRING, area_id STRING, requested_at TIMESTAMP, response_id BIGINT, lat DOUBLE, lon DOUBLE, "
    f"items ARRAY<{_ITEM}>"
)
QUARANTINE_LOG_SCHEMA = "response_id BIGINT, city STRING, area_id STRING, requested_at TIMESTAMP, body STRING"


def venue_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-venue table kept current by a stream of responses, in any order.

    Each micro-batch logs its own best response per area; reading the log keeps
    the latest per area across batches, so an older response that arrives late
    never replaces a newer one.  Unreadable bodies go to a quarantine log.
    """
    root = stream_root(spark, "venue_ingest_stream", data_dir)
    log_dir = f"{root}/chosen_log"
    quarantine_dir = f"{root}/quarantine_log"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        write_batch(venue_json.chosen_responses(batch), log_dir, batch_id)
        write_batch(venue_json.unreadable_responses(batch), quarantine_dir, batch_id)

    responses = stream_table(spark, data_dir, "venue_responses")
    run_available(responses.writeStream.foreachBatch(ingest), f"{root}/checkpoint")
    log = read_log(spark, log_dir, CHOSEN_LOG_SCHEMA)
    payload = F.struct("response_id", "lat", "lon", "items")
    latest = log.groupBy("city", "area_id").agg(
        F.max_by(payload, F.struct("requested_at", "response_id")).alias("c")
    ).select("city", "area_id", "c.*")
    venue_json.area_venues_from_chosen(latest).write.mode("overwrite").parquet(f"{root}/area_venue")
    return spark.read.parquet(f"{root}/area_venue")
