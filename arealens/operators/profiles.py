"""Venue-category profiles of areas: shares, vocabulary, one-hot codes and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["city", "area_id"]


def ordinal(n: int) -> str:
    """Rank column suffix: 1st, 2nd, 3rd, then 'th' for every later rank."""
    suffix = {1: "st", 2: "nd", 3: "rd"}.get(n, "th")
    return f"{n}{suffix}"


def rank_columns(k: int = 10) -> list[str]:
    """Names of the wide ranking columns: rank_1st .. rank_{k}th."""
    return [f"rank_{ordinal(i)}" for i in range(1, k + 1)]


def category_shares(area_venues: DataFrame) -> DataFrame:
    """Per area and category: count ``n`` and share of the area's categorized venues.

    Long form: only categories present get a row, so the matrix stays sparse.
    The count groups by (area, category) and the total is a window over the
    area, which reuses the same hash partitioning on the area key.
    """
    counts = area_venues.where(F.col("category").isNotNull()).groupBy(*KEY, "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy(*KEY))
    return counts.select(*KEY, "category", "n", (F.col("n") / total).alias("share"))


def category_vocabulary(area_venues: DataFrame) -> DataFrame:
    """Distinct categories with pair and area counts and their 0-based sorted index.

    The index is a window over the whole (small) vocabulary, in code point order.
    """
    vocab = area_venues.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct(*KEY).alias("n_areas")
    )
    idx = F.row_number().over(Window.orderBy("category")) - 1
    return vocab.select("category", "n_pairs", "n_areas", idx.cast("int").alias("category_index"))


def share_vocabulary(shares: DataFrame) -> DataFrame:
    """Categories of a share table with their 0-based sorted index."""
    idx = F.row_number().over(Window.orderBy("category")) - 1
    return shares.select("category").distinct().select("category", idx.cast("int").alias("category_index"))


def one_hot(area_venues: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Long-form one-hot code: each categorized venue's index and the vocabulary size."""
    size = vocabulary.agg(F.count(F.lit(1)).cast("int")).scalar()
    coded = area_venues.where(F.col("category").isNotNull()).join(
        vocabulary.select("category", "category_index"), "category", "inner"
    )
    return coded.withColumn("vocab_size", size).select(
        *KEY, "poi_id", "category", "category_index", "vocab_size"
    )


def one_hot_vectors(area_venues: DataFrame) -> DataFrame:
    """One-hot code as MLlib vectors: categories indexed alphabetically, none dropped.

    ``StringIndexer`` learns the sorted vocabulary (its labels are the only
    thing gathered on the driver) and ``OneHotEncoder`` builds sparse vectors.
    Rows with a null category are left out.
    """
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    venues = area_venues.where(F.col("category").isNotNull())
    indexer = StringIndexer(
        inputCol="category", outputCol="category_index", stringOrderType="alphabetAsc", handleInvalid="error"
    ).fit(venues)
    indexed = indexer.transform(venues)
    encoder = OneHotEncoder(inputCol="category_index", outputCol="one_hot", dropLast=False, handleInvalid="error")
    out = encoder.fit(indexed).transform(indexed)
    return out.select(*KEY, "poi_id", "category", F.col("category_index").cast("int"), "one_hot")


def category_shares_wide(shares: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Dense area-by-category matrix: one share column per category, 0 where absent.

    The column list is the vocabulary, collected once (it is bounded by the
    number of categories, not by the data); the values come from a pivot.
    """
    cats = [r["category"] for r in vocabulary.orderBy("category_index").select("category").collect()]
    wide = shares.groupBy(*KEY).pivot("category", cats).agg(F.first("share"))
    return wide.fillna(0.0)


def top_categories(shares: DataFrame, k: int = 10) -> DataFrame:
    """Each area's ``k`` largest shares, ties by category; categories absent are never ranked."""
    w = Window.partitionBy(*KEY).orderBy(F.col("share").desc(), F.col("category"))
    ranked = shares.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*KEY, F.col("rank").cast("int"), "category", "share")


def top_categories_padded(shares: DataFrame, vocabulary: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` over the whole vocabulary, absent categories taking share 0.

    Present categories all have a positive share, so they rank first; the rest
    of the ``k`` places go to absent categories in code point order.  Those lie
    among the first ``2k`` vocabulary entries, so each area filters one short
    array instead of pairing with the whole vocabulary.
    """
    top = top_categories(shares, k)
    head = (
        vocabulary.where(F.col("category_index") < 2 * k)
        .agg(F.array_sort(F.collect_list("category")))
        .scalar()
    )
    per_area = top.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_top"), F.collect_list("category").alias("present")
    ).withColumn("head", head)
    pad = per_area.where(F.col("n_top") < k).select(
        *KEY,
        "n_top",
        F.slice(
            F.filter(F.col("head"), lambda c: ~F.array_contains(F.col("present"), c)),
            1,
            F.lit(k) - F.col("n_top"),
        ).alias("pad"),
    )
    padded = pad.select(*KEY, "n_top", F.posexplode("pad").alias("pos", "category")).select(
        *KEY, (F.col("n_top") + F.col("pos") + 1).cast("int").alias("rank"), "category", F.lit(0.0).alias("share")
    )
    return top.unionByName(padded)


def ranking_wide(top: DataFrame, k: int = 10) -> DataFrame:
    """One column per rank (rank_1st .. rank_10th); ranks an area lacks are null."""
    cols = rank_columns(k)
    aggs = [F.max(F.when(F.col("rank") == i + 1, F.col("category"))).alias(c) for i, c in enumerate(cols)]
    return top.groupBy(*KEY).agg(*aggs)


def share_distance(left: DataFrame, right: DataFrame) -> DataFrame:
    """Squared Euclidean distance between two share tables per area that is in both, rounded to twelve decimals."""
    both = left.select(*KEY, "category", F.col("share").alias("a")).join(
        right.select(*KEY, "category", F.col("share").alias("b")), [*KEY, "category"], "full_outer"
    )
    gap = F.coalesce("a", F.lit(0.0)) - F.coalesce("b", F.lit(0.0))
    sums = both.groupBy(*KEY).agg(F.sum(gap * gap).alias("d"), F.count("a").alias("n_a"), F.count("b").alias("n_b"))
    return sums.where("n_a > 0 AND n_b > 0").select(*KEY, F.round("d", 12).alias("profile_distance"))


def venue_source_check(areas: DataFrame, found: DataFrame, pairs: DataFrame, shares: DataFrame) -> DataFrame:
    """Per area: venues the search returned (``found``), how many of them the POI table (``pairs``) has
    nearby under the same name, POIs nearby, and how far apart the category shares of both are.
    """
    names = pairs.select(*KEY, "venue").distinct().withColumn("known", F.lit(1))
    service = found.select(*KEY, "venue").join(names, [*KEY, "venue"], "left").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_service"), F.count("known").alias("n_found")
    )
    near = pairs.groupBy(*KEY).agg(F.count_distinct("poi_id").alias("n_pois"))
    out = areas.select(*KEY).distinct().join(service, KEY, "left").join(near, KEY, "left")
    out = out.join(share_distance(shares, category_shares(found)), KEY, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_service", "n_found", "n_pois")]
    return out.select(*KEY, *counts, "profile_distance")


def district_profiles(bridge: DataFrame, prices: DataFrame, pairs: DataFrame, k: int = 10) -> DataFrame:
    """One row per city and district: rent, postal areas, nearby venues and main categories.

    ``pairs`` holds the POIs near each area with their category. One near two areas of a district counts once.
    """
    own = bridge.select("city", "district", F.col("postal_code").alias("area_id")).distinct()
    areas = own.groupBy("city", "district").agg(F.count("*").alias("n_areas"))
    venues = own.join(pairs.select(*KEY, "poi_id", "category"), KEY).groupBy("city", "district", "poi_id").agg(F.max("category").alias("category"))
    counts = venues.groupBy("city", "district", "category").agg(F.count("*").alias("n"))
    ranked = F.array_sort(F.collect_list(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("n"), "category"))))
    tops = counts.groupBy("city", "district").agg(F.sum("n").alias("n_venues"), F.transform(F.slice(ranked, 1, k), lambda x: x["category"]).alias("top"))
    rows = areas.join(prices, ["city", "district"], "left").join(tops, ["city", "district"], "left")
    none = F.array().cast("array<string>")
    return rows.select("city", "district", "price", "n_areas", F.coalesce("n_venues", F.lit(0)).cast("long").alias("n_venues"), F.coalesce("top", none).alias("top_categories"))


def category_rent_links(area_prices: DataFrame, shares: DataFrame) -> DataFrame:
    """How each city's rents go along with the share of each venue category.

    An area without the category counts with share 0. Sums over the areas that have it are enough for that, so no row is made for the others.
    """
    keys = shares.select(*KEY).distinct()
    areas = area_prices.select(*KEY, "price").join(keys, KEY)
    mean = areas.groupBy("city").agg(F.avg("price").alias("mean"))
    rows = areas.join(mean, "city").withColumn("z", F.col("price") - F.col("mean"))
    city = rows.groupBy("city").agg(F.count("*").alias("n"), F.sum("price").alias("total"), F.sum(F.col("z") ** 2).alias("zz"))
    of = rows.join(shares.select(*KEY, "category", "share"), KEY).groupBy("city", "category").agg(
        F.count("*").alias("n_with"), F.sum("price").alias("with"), F.sum("share").alias("s"), F.sum(F.col("share") ** 2).alias("ss"), F.sum(F.col("share") * F.col("z")).alias("sz"))
    spread = F.col("ss") - F.col("s") ** 2 / F.col("n")
    enough = (F.col("n") >= 3) & (F.col("zz") / F.col("n") >= 1e-12) & (spread / F.col("n") >= 1e-12)
    return of.join(city, "city").select(
        "city", "category", F.col("n").alias("n_areas"), "n_with", (F.col("with") / F.col("n_with")).alias("mean_with"),
        F.when(F.col("n") > F.col("n_with"), (F.col("total") - F.col("with")) / F.nullif(F.col("n") - F.col("n_with"), F.lit(0))).alias("mean_without"),
        F.when(enough, F.round(F.col("sz") / F.sqrt(F.col("zz") * F.when(spread > 0, spread)), 6)).alias("correlation"))
