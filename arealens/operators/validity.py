"""Values in force at a time: as-of joins, and the rents that venue searches met."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealens.functions.numbers import round_half_even
from arealens.operators.cleaning import latest_per_key
from arealens.operators.pricing import cleaned_rent_lines

#: Rows of one key are worked through in slices of this many days.
SLICE_DAYS = 30


def asof_join(rows: DataFrame, values: DataFrame, by: list[str], at: str, since: str) -> DataFrame:
    """Give every row the latest value of its key that began at or before its time.

    Adds ``since`` and the other columns of ``values``, null before a key's first value. Both tables are merged in order of time and
    the last value is carried forward, so no row is compared with a range of values. A key's rows
    are cut into slices of time, each starting with the value left by earlier ones, so that a busy key spreads over tasks.
    """
    span = SLICE_DAYS * 86_400_000_000
    slice_of = lambda time: F.floor(F.unix_micros(time) / span).alias("slice")
    value = F.struct(since, *(c for c in values.columns if c not in (*by, since)))
    began = values.select(*by, slice_of(since), F.unix_micros(since).alias("time"), value.alias("value"))
    asked = rows.select(*by, slice_of(at), F.unix_micros(at).alias("time"), F.struct(*(c for c in rows.columns if c not in by)).alias("row"))
    slices = asked.select(*by, "slice").distinct().join(began.groupBy(*by, "slice").agg(F.max_by("value", "time").alias("value")), [*by, "slice"], "full")
    earlier = Window.partitionBy(*by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    start = slices.select(*by, "slice", F.lit(None).cast("long").alias("time"), F.last("value", True).over(earlier).alias("value"))
    marks = start.unionByName(began).withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy(*by, "slice").orderBy(F.col("time").asc_nulls_first(), "asks").rowsBetween(Window.unboundedPreceding, 0)
    held = marks.withColumn("value", F.last("value", True).over(so_far)).where("asks = 1")
    return held.select(*by, "row.*", "value.*").select(*rows.columns, *(c for c in values.columns if c not in by))


def sheet_periods(sheets: DataFrame) -> DataFrame:
    """When each rent sheet was in force: ``city, sheet_id, valid_from, valid_to``; of sheets published together the last id counts."""
    kept = latest_per_key(sheets.select("city", "published_at", "sheet_id"), ["city", "published_at"], ["sheet_id"])
    following = F.lead("published_at").over(Window.partitionBy("city").orderBy("published_at"))
    return kept.select("city", "sheet_id", F.col("published_at").alias("valid_from"), following.alias("valid_to"))


def area_rents(sheets: DataFrame, rules: DataFrame, bridge: DataFrame) -> DataFrame:
    """Mean rent of every postal area under each sheet, with the period in which it was valid."""
    periods = sheet_periods(sheets)
    lines = cleaned_rent_lines(sheets.join(periods.select("sheet_id"), "sheet_id", "left_semi"), rules)
    districts = lines.groupBy("sheet_id", "city", "district").agg(round_half_even(F.avg("price")).alias("price"))
    areas = districts.join(bridge.select("city", "district", F.col("postal_code").alias("area_id")), ["city", "district"])
    return areas.groupBy("sheet_id", "city", "area_id").agg(F.avg("price").alias("price")).join(periods.drop("city"), "sheet_id")


def search_time_rents(responses: DataFrame, periods: DataFrame, rents: DataFrame) -> DataFrame:
    """Every venue search with the sheet in force at its time and the rent of its area under that sheet."""
    searches = responses.select("response_id", "city", "area_id", "requested_at")
    dated = asof_join(searches, periods, ["city"], "requested_at", "valid_from")
    priced = dated.join(rents.select("sheet_id", "area_id", "price"), ["sheet_id", "area_id"], "left")
    later = F.when(F.col("sheet_id").isNotNull(), F.col("valid_to").isNotNull())
    return priced.select("response_id", "city", "area_id", "requested_at", "sheet_id", "price", later.alias("superseded"))
