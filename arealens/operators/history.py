"""How the venues near each area change from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.operators.profiles import KEY
from arealens.operators.spatial import located_pois, within_radius

# Stands for the time before the first change.
START = "0001-01-01"


def month_of(time: str) -> Column:
    """First day of a timestamp's UTC calendar month, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def poi_versions(pois: DataFrame, changes: DataFrame) -> DataFrame:
    """The states a POI had at month ends: position and category, valid ``since`` a month and before ``until``.

    Months are UTC calendar months. Only the last change of a month leaves a state, repeated
    rows count once, and a deleted POI has none.
    """
    state = ["lat", "lon", "category"]
    base = pois.select("poi_id", F.lit(START).cast("date").alias("since"), F.struct(F.lit("upsert").alias("op"), *state).alias("v"),
                       F.struct(F.lit(None).cast("timestamp").alias("t"), F.lit(None).cast("bigint").alias("id")).alias("o"))
    later = changes.select("poi_id", month_of("changed_at").alias("since"), F.struct("op", *state).alias("v"),
                           F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("id")).alias("o"))
    last = base.unionByName(later).groupBy("poi_id", "since").agg(F.max_by("v", "o").alias("v"))
    until = F.lead("since").over(Window.partitionBy("poi_id").orderBy("since"))
    return last.withColumn("until", until).where("v.op <> 'delete'").select("poi_id", "since", "until", "v.lat", "v.lon", "v.category")


def area_venue_history(areas: DataFrame, pois: DataFrame, changes: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Venues near each area at the end of every month with changes, and how many came and went.

    Each state of a POI near an area is a +1 in the month it starts and a -1 in the month it
    ends. Sums of these give arrivals and departures, and running sums the venues and categories
    present, so no POI is repeated for the months in which nothing happens to it.
    """
    versions = poi_versions(pois, changes)
    near = within_radius(areas, located_pois(versions, ["poi_id", "lat", "lon", "category", "since", "until"]),
                         radius_m, carry=["category", "since", "until"])
    steps = near.select(*KEY, "poi_id", "category", F.explode(F.array(
        F.struct(F.col("since").alias("month"), F.lit(1).alias("step")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("step")))).alias("s")
    ).select(*KEY, "poi_id", "category", "s.*").where("month IS NOT NULL")
    moves = steps.groupBy(*KEY, "poi_id", "month").agg(F.sum("step").alias("step")).groupBy(*KEY, "month").agg(
        F.count_if(F.col("step") > 0).alias("n_added"), F.count_if(F.col("step") < 0).alias("n_gone"))
    kinds = steps.where("category IS NOT NULL").groupBy(*KEY, "category", "month").agg(F.sum("step").alias("step"))
    now = F.sum("step").over(Window.partitionBy(*KEY, "category").orderBy("month"))
    kinds = kinds.select(*KEY, "month", "step", now.alias("now")).select(
        *KEY, "month", ((F.col("now") > 0).cast("int") - (F.col("now") - F.col("step") > 0).cast("int")).alias("kinds"))
    # The months are one short list, whatever the number of changes.
    months = changes.agg(F.collect_set(month_of("changed_at"))).scalar()
    grid = areas.select(*KEY).distinct().withColumn("months", months).select(*KEY, F.explode("months").alias("month"))
    zero = F.lit(0).cast("bigint")
    rows = (grid.select(*KEY, "month", zero.alias("n_added"), zero.alias("n_gone"), zero.alias("kinds"))
            .unionByName(moves.withColumn("kinds", zero))
            .unionByName(kinds.select(*KEY, "month", zero.alias("n_added"), zero.alias("n_gone"), F.col("kinds").cast("bigint"))))
    rows = rows.groupBy(*KEY, "month").agg(*(F.sum(c).alias(c) for c in ("n_added", "n_gone", "kinds")))
    w = Window.partitionBy(*KEY).orderBy("month")
    return rows.select(
        *KEY, "month", F.sum(F.col("n_added") - F.col("n_gone")).over(w).alias("n_venues"),
        F.sum("kinds").over(w).alias("n_categories"), "n_added", "n_gone",
    ).where(F.col("month") > F.lit(START).cast("date"))
