"""HTML, CSV and JSON readers on small invented inputs with awkward cases."""

from __future__ import annotations

from arealens.sources import html_tables, rent_csv, venue_json


def _tables(spark, html):
    df = spark.createDataFrame([(1, html)], "page_id BIGINT, html STRING")
    rows = html_tables.extract_html_tables(df).orderBy("table_idx", "row_idx").collect()
    return [(r.table_idx, r.row_idx, list(r.cells)) for r in rows]


def test_html_skips_comments_and_scripts_and_repeats_colspan(spark):
    html = (
        '<script>var t = "<table><tr><td>no</td></tr></table>";</script>'
        "<!-- <table><tr><td>old</td></tr></table> -->"
        "<TABLE class=x><TR><TH>A</TH><th>B</th></TR>"
        '<tr><td colspan="2"><small>1.5/2.5</small></td></tr></TABLE>'
        "<table><tr><td>  Gr&uuml;nau \n Nord </td><td>&#233;&#xE9;&amp;lt;</td><td><a href='#'>x</a> y</td></tr>"
    )
    assert _tables(spark, html) == [
        (0, 0, ["A", "B"]),
        (0, 1, ["1.5/2.5", "1.5/2.5"]),
        (1, 0, ["Grünau Nord", "éé&lt;", "x y"]),
    ]


def test_html_without_tables_gives_no_rows(spark):
    assert _tables(spark, "<html><p>Service unavailable</p><!-- <table><tr><td>0</td></tr></table> --></html>") == []


def test_html_truncated_table_ends_at_page_end(spark):
    rows = _tables(spark, "<table><tr><td>a</td></tr><tr><td>b</td><td>c")
    assert rows == [(0, 0, ["a"]), (0, 1, ["b", "c"])]


def _lines(spark, body):
    df = spark.createDataFrame([(7, "X", body)], "sheet_id BIGINT, city STRING, body STRING")
    return [tuple(r) for r in rent_csv.read_rent_csv(df).orderBy("line_no").collect()]


def test_csv_bom_crlf_quotes_and_no_final_newline(spark):
    body = '\ufeffDistrict,Monthly rent (EUR/Sq meter)\r\n"Nord,Süd",22.46\r\nÖstl. Au,19.65\r\nWest;14.5\r\nOst,k.A.\r\n"a ""b""",1'
    assert _lines(spark, body) == [
        (7, "X", 1, "Nord,Süd", 22.46, True),
        (7, "X", 2, "Östl. Au", 19.65, True),
        (7, "X", 3, "West;14.5", None, False),
        (7, "X", 4, "Ost", None, False),
        (7, "X", 5, 'a "b"', 1.0, True),
    ]


def test_csv_quarantine_reasons(spark):
    body = "District,Monthly rent\nA;1\nB,x\nC,1,2\nD,2"
    lines = {r.line_no: (r.district, r.price, r.valid) for r in rent_csv.read_rent_csv(
        spark.createDataFrame([(1, "X", body)], "sheet_id BIGINT, city STRING, body STRING")).collect()}
    assert lines == {1: ("A;1", None, False), 2: ("B", None, False), 3: ("C", 1.0, False), 4: ("D", 2.0, True)}
    df = spark.createDataFrame([(1, "X", body)], "sheet_id BIGINT, city STRING, body STRING")
    got = [(r.line_no, r.raw_line, r.reason) for r in rent_csv.rent_sheet_quarantine(df).orderBy("line_no").collect()]
    assert got == [(1, "A;1", "fields"), (2, "B,x", "price"), (3, "C,1,2", "fields")]


def _responses(spark, rows):
    schema = (
        "response_id BIGINT, city STRING, area_id STRING, lat DOUBLE, lon DOUBLE, radius_m INT, "
        "requested_at TIMESTAMP, status INT, body STRING"
    )
    return spark.createDataFrame(rows, schema)


def test_flatten_first_group_first_category_and_bad_bodies(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    good = (
        '{"response":{"groups":[{"items":['
        '{"venue":{"name":"A","location":{"lat":1.0,"lng":2.0},"categories":[{"name":"Bar"},{"name":"Pub"}]}},'
        '{"venue":{"name":"B","location":{"lat":1.5,"lng":2.5},"categories":[]}}]},'
        '{"items":[{"venue":{"name":"Sponsored","location":{"lat":0,"lng":0},"categories":[]}}]}]}}'
    )
    rows = [
        (1, "C", "01", 1.0, 2.0, 500, t, 200, good),
        (2, "C", "02", 1.0, 2.0, 500, t, 200, '{"response":{"groups":[{"items":[{"ven'),
        (3, "C", "03", 1.0, 2.0, 500, t, 200, '{"response":{"groups":[]}}'),
        (4, "C", "04", 1.0, 2.0, 500, t, 429, None),
    ]
    flat = venue_json.flatten_venue_responses(_responses(spark, rows)).orderBy("item_idx").collect()
    assert [(r.response_id, r.item_idx, r.venue, r.category) for r in flat] == [(1, 0, "A", "Bar"), (1, 1, "B", None)]
    bad = venue_json.unreadable_responses(_responses(spark, rows)).collect()
    assert [r.response_id for r in bad] == [2]


def test_latest_usable_response_wins_even_if_a_failure_is_later(spark):
    import datetime as dt

    ok = '{"response":{"groups":[{"items":[]}]}}'
    rows = [
        (1, "C", "01", 1.0, 2.0, 500, dt.datetime(2025, 1, 1), 200, ok),
        (2, "C", "01", 1.0, 2.0, 500, dt.datetime(2025, 1, 2), 200, ok),
        (3, "C", "01", 1.0, 2.0, 500, dt.datetime(2025, 1, 3), 503, None),
        (4, "C", "01", 1.0, 2.0, 500, dt.datetime(2025, 1, 4), 200, "{broken"),
    ]
    got = venue_json.latest_venue_responses(_responses(spark, rows)).collect()
    assert [(r.response_id, r.n_requests, r.n_failed) for r in got] == [(2, 4, 2)]
