"""Totals on several levels at once, and counts of changed POIs from small stored summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ["city", "cluster", "category"]
#: Sketches of 2 ** 14 registers: a standard error below 1 %.
SKETCH_BITS = 14


def market_totals(venues: DataFrame, segments: DataFrame) -> DataFrame:
    """Venues, areas and rents in total, per city, per cluster and per category.

    ``level`` is the number of columns a row is grouped by. It tells a total from a group whose own
    cluster or category is null. An area counts once in the mean price of a row, however many venues it has.
    """
    rows = venues.select("city", "area_id", "poi_id", "category").join(segments.select("city", "area_id", "cluster", "price"), ["city", "area_id"])
    rows = rows.withColumn("area", F.struct("city", "area_id"))

    def grouped(column: str, *figures) -> DataFrame:
        sets = [[*LEVELS[:n], column] for n in range(len(LEVELS) + 1)]
        # Grouping ids count the columns left out: three, two, one or none before the last.
        level = F.lit(len(LEVELS)) - F.bit_count(F.grouping_id())
        return rows.groupingSets(sets, *LEVELS, column).agg(level.cast("int").alias("level"), *figures)

    by_area = grouped("area", F.count("*").alias("n"), F.first("price").alias("price")).groupBy("level", *LEVELS).agg(
        F.sum("n").alias("n_pairs"), F.count("*").alias("n_areas"), F.avg("price").alias("mean_price"))
    by_poi = grouped("poi_id").groupBy("level", *LEVELS).agg(F.count("*").alias("n_pois"))
    by_poi = by_poi.withColumnsRenamed({c: f"poi_{c}" for c in ("level", *LEVELS)})
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"poi_{c}")) for c in ("level", *LEVELS)))
    return by_area.join(by_poi, same).select("level", *LEVELS, "n_pairs", "n_pois", "n_areas", "mean_price")


def monthly_changes(near: DataFrame) -> DataFrame:
    """Changes of each city and UTC month, with a sketch of the POIs that changed.

    ``near`` has ``city``, ``change_id``, ``poi_id`` and ``changed_at``; a change near several areas of a city counts once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / 86_400_000_000).cast("int"))
    once = near.select("city", "change_id", "poi_id", F.trunc(day, "MM").alias("month")).distinct()
    return once.groupBy("city", "month").agg(F.count("*").alias("n_changes"), F.hll_sketch_agg("poi_id", SKETCH_BITS).alias("pois"))


def changes_by_period(summaries: DataFrame) -> DataFrame:
    """Changes and different POIs of every span of a city's months, from the monthly summaries alone."""
    ends = summaries.select("city", F.col("month").alias("last_month"))
    spans = summaries.select("city", F.col("month").alias("first_month")).join(ends, "city").where("first_month <= last_month")
    inside = spans.join(summaries, "city").where(F.col("month").between(F.col("first_month"), F.col("last_month")))
    return inside.groupBy("city", "first_month", "last_month").agg(
        F.sum("n_changes").alias("n_changes"), F.hll_sketch_estimate(F.hll_union_agg("pois")).alias("approx_pois"))
