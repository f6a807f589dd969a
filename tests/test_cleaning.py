"""Ordered rules, folding, splitting, strict casts and rounding on invented rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from arealens.functions.numbers import round_half_even
from arealens.operators import cleaning

RULES = "rule_id BIGINT, city STRING, target STRING, rule_order INT, pattern STRING, replacement STRING, line_from INT, line_to INT"
CODES = "entry_id BIGINT, city STRING, line_no INT, district STRING, postal_code STRING"


def test_rules_apply_in_order_once_with_literal_replacement(spark):
    codes = spark.createDataFrame([(1, "A", 0, "xyx", "1"), (2, "A", 1, "cost", "3"), (3, "B", 0, "xyx", "4")], CODES)
    rules = spark.createDataFrame(
        [
            (12, "A", "bridge", 3, "^zz", "start ", None, None),
            (10, "A", "bridge", 1, "x", "z", None, None),
            (11, "A", "bridge", 2, "zy", "z", None, None),
            (14, "A", "bridge", 4, "cost", "$1 \\ off", None, None),
            (13, "A", "rent", 1, "x", "other target", None, None),
        ],
        RULES,
    )
    got = {r.entry_id: r.district for r in cleaning.replace_all(codes, rules).collect()}
    # Each rule sees the text the one before left: xyx, zyz, zz, start.
    assert got == {1: "start ", 2: "$1 \\ off", 3: "xyx"}


def test_range_rules_cover_both_ends(spark):
    codes = spark.createDataFrame([(i, "A", i, f"d{i}", str(i)) for i in range(6)], CODES)
    rules = spark.createDataFrame(
        [(1, "A", "bridge", 1, None, "X", 1, 3), (2, "A", "bridge", 2, None, "Y", 3, 4)], RULES
    )
    got = {r.entry_id: (r.district, r.changed) for r in cleaning.override_ranges(codes, rules).collect()}
    assert got == {0: ("d0", False), 1: ("X", True), 2: ("X", True), 3: ("Y", True), 4: ("Y", True), 5: ("d5", False)}
    replaced = {r.entry_id: r.district for r in cleaning.replace_all(codes, rules).collect()}
    assert replaced == {0: "d0", 1: "X", 2: "X", 3: "Y", 4: "Y", 5: "d5"}


def test_fold_pairs_with_odd_row_count(spark):
    rows = [["", "Place", "Code"], ["1", "Foo Bar", "00069"], ["1.5/2.5", "1.5/2.5", "1.5/2.5"], ["2", "Baz", ""]]
    df = spark.createDataFrame([(rows,)], "rows ARRAY<ARRAY<STRING>>")
    recs = df.select(F.explode(cleaning.fold_pairs(F.col("rows"))).alias("r")).select("r.*").collect()
    assert [(r.record_idx, r.counter, r.place, r.code) for r in recs] == [
        (0, "1 1.5/2.5", "Foo Bar 1.5/2.5", "00069 1.5/2.5"),
        (1, "2", "Baz", ""),
    ]


def test_split_and_strict_cast(spark):
    recs = spark.createDataFrame(
        [(1, 0, "Velden 48.1/11.5", "00069 48.1/11.5"), (1, 1, "Bad Ölz 47.7/11.5", "83646 x"), (1, 2, "Solo", ""), (1, 3, "X 1e3/2", "12")],
        "page_id BIGINT, record_idx INT, place STRING, code STRING",
    )
    split = cleaning.split_fields(recs)
    got = [tuple(r) for r in split.orderBy("record_idx").collect()]
    assert got == [
        (1, 0, "Velden", "48.1", "11.5", "00069"),
        (1, 1, "Bad", "Ölz", "47.7 11.5", "83646"),
        (1, 2, "Solo", None, None, ""),
        (1, 3, "X", "1e3", "2", "12"),
    ]
    typed = [tuple(r) for r in cleaning.cast_columns(split).orderBy("record_idx").collect()]
    assert typed == [
        (1, 0, 48.1, 11.5, 69, True),
        (1, 1, None, None, None, False),
        (1, 2, None, None, None, False),
        (1, 3, None, None, None, False),
    ]


def test_round_half_even_in_double_arithmetic(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (19.994999999999997,), (2.675,), (None,)], "x DOUBLE")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [1.01, 0.12, 19.99, 2.68, None]


def test_point_from_text(spark):
    df = spark.createDataFrame([(" 1.5/-2.25 ",), ("1.5/",), ("",), (None,), ("a/1",)], "t STRING")
    got = [tuple(r) for r in df.select(*cleaning.point_from_text(F.col("t"))).collect()]
    assert got == [(1.5, -2.25), (None, None), (None, None), (None, None), (None, None)]
