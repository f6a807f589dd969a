"""Shortlists of areas that no other area of their city beats.

Comparing areas pairwise grows with the square of a city. Here every area is counted into
blocks of doubling width along two measures, and a range from zero is the union of a few such blocks.
Running sums along the third measure then give exact counts, with work that grows almost in proportion.
The largest block of a city is summed in one task; it holds a row for each postal area of the city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _blocks(value: Column, most: Column) -> Column:
    """The block that holds a value, for every width up to that of the largest value."""
    return F.transform(F.sequence(F.lit(0), F.length(F.bin(most + 1)) - 1), lambda b: F.struct(
        b.alias("bits"), F.call_function("shiftright", value, b).alias("block")))


def _below(value: Column) -> Column:
    """The blocks that together hold all numbers from 0 to a value."""
    end = value + 1
    bits = F.filter(F.sequence(F.lit(0), F.length(F.bin(end)) - 1), lambda b: F.call_function("shiftright", end, b) % 2 == 1)
    return F.transform(bits, lambda b: F.struct(b.alias("bits"), (F.call_function("shiftright", end, b) - 1).alias("block")))


def count_weaker(rows: DataFrame, group: str, key: str, high: Column, low: Column, lower: Column, name: str) -> DataFrame:
    """For every row the number of rows in its group, itself included, that are nowhere stronger.

    These have ``high`` at least as large and the whole numbers ``low`` and ``lower``, both from 0, at most as large.
    Returns ``group``, ``key`` and the count as ``name``; ``key`` is unique in its group.
    """
    city = Window.partitionBy(group)
    rows = rows.select(group, key, high.alias("high"), low.cast("bigint").alias("low"), lower.cast("bigint").alias("lower"))
    rows = rows.withColumns({"most": F.max("low").over(city), "mosts": F.max("lower").over(city)})
    cells = lambda first, second, counts: rows.select(group, key, "high", F.explode(first).alias("a"), second.alias("b")).select(
        group, key, "high", "a", F.explode("b").alias("b"), F.lit(counts).alias("counts"))
    held = cells(_blocks(F.col("low"), F.col("most")), _blocks(F.col("lower"), F.col("mosts")), 1)
    asked = cells(_below(F.col("low")), _below(F.col("lower")), 0)
    running = F.sum("counts").over(Window.partitionBy(group, "a", "b").orderBy(F.desc("high")).rangeBetween(Window.unboundedPreceding, 0))
    return held.union(asked).withColumn("n", running).where("counts = 0").groupBy(group, key).agg(F.sum("n").alias(name))


def unbeaten_areas(areas: DataFrame) -> DataFrame:
    """Areas that no other of their city beats on low ``price``, ``n_within`` and ``n_categories`` together.

    An area beats another if it is at least as good in all three and better in one. Prices compare
    to six decimals. ``n_beaten`` counts the areas of the city that an area beats. Equal areas
    stay or go together. Areas without a price take no part.
    """
    price, city = F.round("price", 6), Window.partitionBy("city")
    areas = areas.where("price is not null")
    sized = areas.withColumns({"most": F.max("n_within").over(city), "mosts": F.max("n_categories").over(city)})
    weaker = count_weaker(areas, "city", "area_id", price, F.col("n_within"), F.col("n_categories"), "weaker")
    stronger = count_weaker(sized, "city", "area_id", -price, F.col("most") - F.col("n_within"), F.col("mosts") - F.col("n_categories"), "stronger")
    equal = F.count(F.lit(1)).over(Window.partitionBy("city", price, "n_within", "n_categories"))
    out = areas.withColumn("equal", equal).join(weaker, ["city", "area_id"]).join(stronger, ["city", "area_id"])
    return out.where("stronger = equal").select(
        "city", "area_id", "price", "n_within", "n_categories", (F.col("weaker") - F.col("equal")).alias("n_beaten"))
