"""Where rents change: connected regions of similar rent, and a test whether similar rents lie together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.operators.graphs import divided, spanning_tree
from arealens.operators.spatial import nearest_others
from arealens.session import materialize

NEIGHBOURS, REGIONS = 5, 5
#: Random deals of a city's rents to its areas; their share is then within 0.02 of the exact one, four standard errors.
DEALS, DEALS_PER_TASK = 10_000, 500


def rent_regions(area_prices: DataFrame, regions: int = REGIONS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Divide each city into up to ``regions`` connected regions of similar rent.

    Areas are linked to their nearest neighbours. The links between the most similar rents that keep the areas connected form a
    tree, and the tree is cut where that lowers the differences within regions most. Areas without a position take no
    part. Regions are numbered from 0 by their smallest area_id.
    """
    areas = materialize(area_prices.where("lat is not null and lon is not null").select("city", "area_id", "price", "lat", "lon"))
    price = areas.select("city", F.col("area_id").alias("near_id"), F.col("price").alias("near_price"))
    pairs = nearest_others(areas, neighbours).join(areas.select("city", "area_id", "price"), ["city", "area_id"]).join(price, ["city", "near_id"])
    ends = [F.least("area_id", "near_id").alias("a"), F.greatest("area_id", "near_id").alias("b")]
    step = F.round(F.abs(F.col("price") - F.col("near_price")), 6)
    links = pairs.select("city", *ends, step.alias("step"), "distance_m").groupBy("city", "a", "b").agg(F.min("step").alias("step"), F.min("distance_m").alias("distance_m"))
    tree = spanning_tree(links.select("city", "a", "b", F.struct("step", "distance_m", "a", "b").alias("weight")), ["city"])
    nodes = areas.select("city", F.col("area_id").alias("node"), F.col("price").alias("value"))
    named = divided(nodes, tree, ["city"], regions).withColumnRenamed("node", "area_id").join(areas, ["city", "area_id"])
    sizes = named.groupBy("city", "region").agg(F.min("area_id").alias("first"), F.count("*").alias("n_areas"), F.avg("price").alias("mean_price"))
    numbers = sizes.groupBy("city").agg(F.array_sort(F.collect_list("first")).alias("firsts"))  # a few names for each city
    sizes = sizes.join(numbers, "city").withColumn("number", (F.array_position("firsts", F.col("first")) - 1).cast("int"))
    return named.join(sizes, ["city", "region"]).select("city", "area_id", "price", F.col("number").alias("region"), "n_areas", "mean_price")


def _dealt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often dealing out the rents at random gives neighbours that are at least as alike."""
    for frame in frames:
        rows = []
        for city, seed, z, starts, near in zip(*(frame[c] for c in ("city", "seed", "z", "starts", "near"))):
            z, starts, near = np.asarray(z, float), np.asarray(starts), np.asarray(near)
            share, spread = np.diff(np.append(starts, len(near))), (z * z).sum()
            alike = lambda v: (v * np.add.reduceat(v[near], starts) / share).sum() / spread
            rng, real = np.random.default_rng(seed), alike(z)
            rows.append((city, real, sum(alike(rng.permutation(z)) >= real - 1e-9 for _ in range(DEALS_PER_TASK))))
        yield pd.DataFrame(rows, columns=["city", "moran_i", "n"])


def rent_spatial_test(area_prices: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Moran's I of each city's rents and the share of random deals that reach it.

    Both are null with fewer than three areas or without differences in rent. The deals of a city are spread over tasks, each of
    which holds the city's rents and neighbours once.
    """
    areas = materialize(area_prices.where("lat is not null and lon is not null").select("city", "area_id", "price", "lat", "lon"))
    mean = areas.groupBy("city").agg(F.count("*").alias("n_areas"), F.avg("price").alias("mean"))
    near = nearest_others(areas, neighbours).groupBy("city", "area_id").agg(F.collect_list("near_id").alias("near"))
    rows = areas.join(mean, "city").join(near, ["city", "area_id"]).withColumn("z", F.col("price") - F.col("mean"))
    cities = rows.groupBy("city").agg(F.array_sort(F.collect_list(F.struct("area_id", "z", "near"))).alias("a"), F.sum(F.col("z") ** 2).alias("spread"), F.count("*").alias("n"))
    place = F.map_from_entries(F.transform("a", lambda x, i: F.struct(x["area_id"], i)))
    cities = cities.where("spread >= 1e-9 and n >= 3").select("city", "a", place.alias("place"))
    starts = F.transform(F.sequence(F.lit(0), F.size("a") - 1), lambda i: F.aggregate(F.slice("a", F.lit(1), i), F.lit(0), lambda n, x: n + F.size(x["near"])))
    arrays = cities.select("city", F.col("a.z").alias("z"), starts.alias("starts"), F.transform(F.flatten("a.near"), lambda x: F.element_at("place", x)).alias("near"))
    seeds = arrays.select("*", F.explode(F.sequence(F.lit(0), F.lit(DEALS // DEALS_PER_TASK - 1))).alias("seed")).repartition("city", "seed")
    dealt = seeds.mapInPandas(_dealt, "city string, moran_i double, n long").groupBy("city").agg(
        F.round(F.min("moran_i"), 6).alias("moran_i"), (F.sum("n") / DEALS).alias("p_value"))
    return mean.join(dealt, "city", "left").select("city", "n_areas", "moran_i", "p_value")
