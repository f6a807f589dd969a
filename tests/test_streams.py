"""Stream jobs: their maintained tables equal the batch answers, also after a restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from arealens.plans import reference_sql as R
from arealens.streaming import change_volume, poi_state, profile_refresh, venue_stream
from tests.conftest import assert_same_rows, duck_rows

STREAMS = {
    "poi_state_stream": (poi_state.poi_state_stream, R.POI_STATE_STREAM_SQL),
    "change_volume_stream": (change_volume.change_volume_stream, R.CHANGE_VOLUME_STREAM_SQL),
    "venue_ingest_stream": (venue_stream.venue_ingest_stream, R.VENUE_INGEST_STREAM_SQL),
    "profile_refresh_stream": (profile_refresh.profile_refresh_stream, R.PROFILE_REFRESH_STREAM_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_batch_answer(spark, data_root, name, scale):
    fn, sql = STREAMS[name]
    data_dir = f"{data_root}/{scale}"
    expected = duck_rows(data_dir, sql)
    assert_same_rows(fn(spark, data_dir).collect(), expected)
    # A second run restarts from the checkpoint: nothing is applied twice.
    assert_same_rows(fn(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_files_that_arrive_between_runs_are_added(spark, data_root, tmp_path, name):
    fn, sql = STREAMS[name]
    source = f"{data_root}/sf0.001"
    streamed = "venue_responses" if name == "venue_ingest_stream" else "poi_changes"
    for table in {"pois", "poi_changes", "venue_responses"} - {streamed}:
        shutil.copy(f"{source}/{table}.parquet", tmp_path)
    rows = pq.read_table(f"{source}/{streamed}.parquet")
    os.mkdir(tmp_path / f"{streamed}.parquet")
    third = -(-rows.num_rows // 3)
    for part in range(3):
        pq.write_table(rows.slice(part * third, third), tmp_path / f"{streamed}.parquet" / f"part-{part}.parquet")
        got = fn(spark, str(tmp_path))
    assert_same_rows(got.collect(), duck_rows(source, sql))


def test_profiles_follow_a_new_poi_export(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for table in ("pois", "poi_changes", "venue_responses"):
        shutil.copyfile(f"{source}/{table}.parquet", tmp_path / f"{table}.parquet")  # the copy must be writable
    profile_refresh.profile_refresh_stream(spark, str(tmp_path))
    pois = pq.read_table(f"{source}/pois.parquet")
    pq.write_table(pois.slice(0, pois.num_rows // 2), tmp_path / "pois.parquet")  # the new export lacks half of the POIs
    assert_same_rows(profile_refresh.profile_refresh_stream(spark, str(tmp_path)).collect(), duck_rows(str(tmp_path), R.PROFILE_REFRESH_STREAM_SQL))


def test_change_volume_uses_utc_days_and_exact_lateness(spark):
    import datetime as dt

    from arealens.streaming.change_volume import batch_volume

    utc = dt.timezone.utc
    rows = [
        (1, 7, "upsert", dt.datetime(2026, 1, 1, 23, 30, tzinfo=utc), dt.datetime(2026, 1, 2, 0, 30, 0, 500000, tzinfo=utc)),
        (2, 7, "upsert", dt.datetime(2026, 1, 2, 0, 10, tzinfo=utc), dt.datetime(2026, 1, 2, 1, 10, tzinfo=utc)),
    ]
    df = spark.createDataFrame(rows, "change_id BIGINT, poi_id BIGINT, op STRING, changed_at TIMESTAMP, received_at TIMESTAMP")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted((str(r.day), r.n, r.n_late) for r in batch_volume(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert got == [("2026-01-01", 1, 1), ("2026-01-02", 1, 0)]
