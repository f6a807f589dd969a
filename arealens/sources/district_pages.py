"""District-to-code lists from web tables in which neighbouring rows share merged cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.sources.html_tables import extract_html_tables

FIELDS = {"entry_id": "bigint", "line_no": "int", "district": "string", "postal_code": "string"}


def read_district_pages(pages: DataFrame) -> DataFrame:
    """One row per data row of every page's first table: ``entry_id, city, line_no, district, postal_code``.

    The first row names the city over all columns and the second one the columns, in any
    order. A district or code cell that covers several rows stands in each of them.
    """
    rows = extract_html_tables(pages, merged=True).where("table_idx = 0")
    heads = rows.where("row_idx < 2").groupBy("page_id").agg(
        F.max(F.when(F.col("row_idx") == 0, F.get("cells", 0))).alias("city"),
        F.max(F.when(F.col("row_idx") == 1, F.col("cells"))).alias("names"),
    )
    cell = lambda name: F.get("cells", F.array_position("names", F.lit(name)).cast("int") - 1)
    return rows.where("row_idx > 1").join(heads, "page_id").select(*(cell(name).cast(kind).alias(name) for name, kind in FIELDS.items()), "city").select(
        "entry_id", "city", "line_no", "district", "postal_code")
