"""Rent sheets: one headed CSV file per row, split into typed district price lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The schema every rent sheet line is read with; a third field means a bad line.
RENT_LINE_SCHEMA = "district STRING, price STRING, extra STRING"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_PRICE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def sheet_lines(sheets: DataFrame) -> DataFrame:
    """Data lines of each sheet body: ``sheet_id, city, line_no, raw_line``.

    The byte-order mark is dropped, lines end with CRLF or LF, line 0 is the
    header and data lines are numbered from 1.
    """
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    lines = sheets.select(
        "sheet_id", "city", F.posexplode(F.split(body, r"\r?\n", -1)).alias("line_no", "raw_line")
    )
    return lines.where(F.col("line_no") > 0).select(
        "sheet_id", "city", F.col("line_no").cast("int"), "raw_line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` as CSV with the rent line schema.

    Adds ``n_fields`` (commas outside double quotes plus one), ``district``,
    ``price`` (the second field as a decimal number, else null) and ``valid``
    (exactly two fields and a price).  A line without a comma outside quotes is one field: the whole line.
    """
    unquoted = F.regexp_replace(F.col("raw_line"), r'"[^"]*"', "")
    n_fields = F.size(F.split(unquoted, ",", -1))
    parsed = F.from_csv(F.col("raw_line"), RENT_LINE_SCHEMA, _CSV_OPTIONS)
    price_text = parsed["price"]
    price = F.when(price_text.rlike(_PRICE), F.trim(price_text).try_cast("double"))
    district = F.when(n_fields == 1, F.col("raw_line")).otherwise(F.coalesce(parsed["district"], F.lit("")))
    return lines.select(
        "*",
        n_fields.alias("n_fields"),
        district.alias("district"),
        F.when(n_fields >= 2, price).alias("price"),
    ).withColumn("valid", (F.col("n_fields") == 2) & F.col("price").isNotNull())


def read_rent_csv(sheets: DataFrame) -> DataFrame:
    """Every data line of every sheet: ``sheet_id, city, line_no, district, price, valid``."""
    return parse_lines(sheet_lines(sheets)).select(
        "sheet_id", "city", "line_no", "district", "price", "valid"
    )


def rent_sheet_quarantine(sheets: DataFrame) -> DataFrame:
    """Lines that are not one district and one numeric price, with the reason.

    ``reason`` is ``'fields'`` when the line does not have two fields, else ``'price'``.
    """
    parsed = parse_lines(sheet_lines(sheets))
    return parsed.where(~F.col("valid")).select(
        "sheet_id",
        "city",
        "line_no",
        "raw_line",
        F.when(F.col("n_fields") != 2, F.lit("fields")).otherwise(F.lit("price")).alias("reason"),
    )
