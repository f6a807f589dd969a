"""Rent estimates for areas from priced areas with a similar venue mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.operators.profiles import KEY
from arealens.operators.segments import squared_distance

# Priced areas that one row holds while areas are compared with them.
BLOCK = 64


def area_rent_estimates(vectors: DataFrame, area_prices: DataFrame, k: int = 5) -> DataFrame:
    """Mean rent of each area's ``k`` most similar priced areas in its city, itself excluded.

    The priced areas of a city are dealt into blocks. An area meets whole blocks instead of
    single areas and keeps the best ``k`` of each, so no table of all pairs arises and a row
    never holds more than about one block, however large the city.
    """
    prices = area_prices.select(*KEY, "price")
    priced = vectors.join(prices, KEY)
    blocks = priced.groupBy("city").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_blocks"))
    rows = priced.join(blocks, "city").groupBy("city", F.expr("pmod(xxhash64(area_id), n_blocks)").alias("block")).agg(
        F.collect_list(F.struct("area_id", "price", "vec")).alias("others")
    )
    distance = lambda o: F.round(squared_distance(F.col("vec"), o["vec"]), 12).alias("distance")
    others = F.filter("others", lambda o: o["area_id"] != F.col("area_id"))
    best = F.array_sort(F.transform(others, lambda o: F.struct(distance(o), o["area_id"].alias("area_id"), o["price"].alias("price"))))
    near = vectors.join(rows, "city").select(*KEY, F.slice(best, 1, k).alias("best"))
    near = near.groupBy(*KEY).agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    total = F.aggregate("best", F.lit(0.0), lambda acc, o: acc + o["price"])
    return vectors.select(*KEY).join(prices, KEY, "left").join(near, KEY, "left").select(
        *KEY, "price", F.when(F.size("best") > 0, total / F.size("best")).alias("estimate"),
        F.coalesce(F.transform("best", lambda o: o["area_id"]), F.array().cast("array<string>")).alias("comparables"),
    )
