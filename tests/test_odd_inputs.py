"""Odd pages, lines and responses on invented rows: none may stop a job or hide good data."""

from __future__ import annotations

import os
import shutil

import pytest

from arealens.operators import profiles
from arealens.plans import reference_sql as R
from arealens.sources import html_tables, rent_csv, venue_json
from arealens.streaming import change_volume, poi_state, profile_refresh, venue_stream
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("html, cells", [
    ('<script>var s="<!--";</script><table><tr><td>x</table>', ["x"]),
    ("<!-- <script> --><table><tr><td>x</table>", ["x"]),
    ("<table><tr><td>&#9999999;&#xFFFFFF;&#0000000065;&#x0041;&#99999999999999999999;&#xD800;</table>", ["\ufffd\ufffdAA\ufffd\ufffd"]),
    ("<table><tr><td>&lbrack;&amp;&nosuch;</table>", ["[&&nosuch;"]),
    ('<table class="a>b"><tr><td title="a>b">x <i title=">">y</i> 1 < 2</table>', ["x y 1 < 2"]),
    ("<table><tr><td colspan=1200>x</table>", ["x"] * 1200),
])
def test_odd_pages(spark, html, cells):
    rows = html_tables.extract_html_tables(spark.createDataFrame([(1, html)], "page_id long, html string")).collect()
    assert [r.cells for r in rows] == [cells]


def test_odd_rent_lines(spark):
    long = "d" * 50_000
    body = f'h,p\n,12.3\n"",4.5\n"{long}",6\n"a ""b"", c",7'
    sheets = spark.createDataFrame([(1, "A", body)], "sheet_id long, city string, body string")
    got = [(r.district, r.price, r.valid) for r in rent_csv.read_rent_csv(sheets).orderBy("line_no").collect()]
    assert got == [("", 12.3, True), ("", 4.5, True), (long, 6.0, True), ('a "b", c', 7.0, True)]


def test_valid_responses_win_whatever_their_fields_hold(spark):
    venue = '{"response": {"groups": [{"items": [{"venue": {"name": "x", "location": {"lat": "1.0"}}}]}]}}'
    bodies = [venue, '{"response": {"groups": {}}}', "[]", venue + " trailing", venue[:-1], "", "1, 2"]
    rows = [(i, f"a{i}", b) for i, b in enumerate(bodies)] + [(10 + i, f"a{i}", venue) for i in range(7)]
    table = spark.sql("select 200 as status, 'c' as city, 0D as lat, 0D as lon").crossJoin(
        spark.createDataFrame(rows, "response_id long, area_id string, body string"))
    table = table.selectExpr("*", "timestamp_seconds(100 - response_id) as requested_at")
    chosen = {r.area_id: r.response_id for r in venue_json.latest_venue_responses(table).collect()}
    assert chosen == {"a0": 0, "a1": 1, "a2": 2, "a3": 13, "a4": 14, "a5": 15, "a6": 16}


def test_share_matrix_takes_any_category_name(spark):
    names = ["Bar.Pub", "a`b", "Bar", "bar"]
    shares = spark.createDataFrame([("c", f"a{i}", n, 1.0) for i, n in enumerate(names)], "city string, area_id string, category string, share double")
    vocabulary = spark.createDataFrame(list(enumerate(names)), "category_index int, category string")
    rows = profiles.category_shares_wide(shares, vocabulary).orderBy("area_id").collect()
    assert [list(r)[2:] for r in rows] == [[float(i == j) for j in range(4)] for i in range(4)]


@pytest.mark.parametrize("job, table, sql", [
    (poi_state.poi_state_stream, "poi_changes", R.POI_STATE_STREAM_SQL),
    (change_volume.change_volume_stream, "poi_changes", R.CHANGE_VOLUME_STREAM_SQL),
    (venue_stream.venue_ingest_stream, "venue_responses", R.VENUE_INGEST_STREAM_SQL),
    (profile_refresh.profile_refresh_stream, "poi_changes", R.PROFILE_REFRESH_STREAM_SQL),
])
def test_streams_take_tables_that_grow_by_part_files(spark, data_root, tmp_path, job, table, sql):
    source = os.path.join(data_root, "sf0.001")
    for name in ("pois", "poi_changes", "venue_responses"):
        if name != table:
            shutil.copy(os.path.join(source, f"{name}.parquet"), tmp_path)
    rows = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    for part in rows.randomSplit([1.0, 1.0, 1.0], seed=1):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))
        result = job(spark, str(tmp_path))
    assert_same_rows(result.collect(), duck_rows(source, sql))
