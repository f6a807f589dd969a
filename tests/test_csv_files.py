"""Reading CSV files into rent sheets and bridge rows, with BOM, CRLF and quoted commas."""

from __future__ import annotations

import os
import tempfile

from arealens.operators import cleaning, pricing
from arealens.sources import csv_files


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_files_feed_the_price_and_bridge_jobs(spark):
    folder = tempfile.mkdtemp(prefix="arealens-csv-")
    rent = _write(folder, "rent.csv", '\ufeffQuarter,Rent\r\n"Mill, Lower",8.5\r\nHarbor,11\r\nHarbour,12.25\r\nMoor,7.1')
    bridge = _write(folder, "bridge.csv", "Quarter,Code\nHarbour,00017\nMoor,00017\nLower Mill,00940\nHill,00500\n")
    sheets = csv_files.rent_sheets_from_files(spark, rent, "Aldford", "XX", "2025-01-01 00:00:00")
    codes = csv_files.district_codes_from_files(spark, bridge, "Aldford")
    assert [(r.line_no, r.district, r.postal_code) for r in codes.orderBy("line_no").collect()] == [
        (0, "Harbour", "00017"), (1, "Moor", "00017"), (2, "Lower Mill", "00940"), (3, "Hill", "00500")
    ]
    rules = spark.createDataFrame(
        [(1, "Aldford", "rent", 1, "bor$", "bour", None, None), (2, "Aldford", "bridge", 1, None, "Mill, Lower", 2, 2)],
        "rule_id BIGINT, city STRING, target STRING, rule_order INT, pattern STRING, replacement STRING, line_from INT, line_to INT",
    )
    table = pricing.district_prices(sheets, rules)
    # (11 + 12.25) / 2 = 11.625 is exact in binary and rounds to the even digit.
    assert {r.district: r.price for r in table.collect()} == {"Mill, Lower": 8.5, "Harbour": 11.62, "Moor": 7.1}
    labels = pricing.concat_labels(pricing.attach_prices(cleaning.replace_all(codes, rules), table))
    assert {r.area_id: r.districts for r in labels.collect()} == {"00017": "Harbour//Moor", "00940": "Mill, Lower"}


def test_typed_table_keeps_texts_as_written(spark):
    folder = tempfile.mkdtemp(prefix="arealens-csv-")
    _write(folder, "a.csv", '\ufeffid,name,code\r\n1," Quay, ""Old"" ",007\r\n2,,null\r\n3,a\\b,')
    _write(folder, "b.csv", '\ufeffid,name,code\r\n1," Quay, ""Old"" ",007')
    table = csv_files.read_csv_table(spark, folder, "id BIGINT, name STRING, code STRING")
    assert sorted(map(tuple, table.collect())) == [
        (1, ' Quay, "Old" ', "007"), (1, ' Quay, "Old" ', "007"), (2, "", "null"), (3, "a\\b", "")
    ]
