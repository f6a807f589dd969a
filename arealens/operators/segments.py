"""Segmenting areas by their category profiles: vectors, k-means and cluster summaries."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.functions.markers import cluster_colour, marker_label
from arealens.operators.profiles import KEY, rank_columns


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def nearest(vec: Column, centroids: Column) -> Column:
    """struct(distance, cluster) of the nearest centroid, ties to the smaller cluster.

    ``centroids`` is an array of struct(cluster int, center array<double>).
    """
    return F.array_min(
        F.transform(
            centroids,
            lambda c: F.struct(squared_distance(vec, c["center"]).alias("distance"), c["cluster"].alias("cluster")),
        )
    )


def area_vectors(shares: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Dense share vector per profiled area, one entry per vocabulary index, 0 where absent."""
    size = vocabulary.agg(F.count(F.lit(1)).cast("int")).scalar()
    coded = shares.join(vocabulary.select("category", "category_index"), "category", "inner")
    per_area = coded.groupBy(*KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("category_index", "share"))).alias("m")
    ).withColumn("vocab_size", size)
    vec = F.transform(
        F.sequence(F.lit(0), F.col("vocab_size") - 1), lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0))
    )
    return per_area.select(*KEY, vec.alias("vec"))


def _centroid_literal(spark: SparkSession, centers: list[list[float]]) -> Column:
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(centers)]
    df = spark.createDataFrame(rows, "cluster INT, center ARRAY<DOUBLE>")
    return df.agg(F.array_sort(F.collect_list(F.struct("cluster", "center")))).scalar()


def assign_to(vectors: DataFrame, centroids: Column) -> DataFrame:
    """Label each vector with its nearest centroid: city, area_id, cluster, distance."""
    with_c = vectors.withColumn("centroids", centroids)
    best = nearest(F.col("vec"), F.col("centroids"))
    return with_c.select(*KEY, "vec", best["cluster"].alias("cluster"), best["distance"].alias("distance"))


def first_area_centroids(vectors: DataFrame, k: int = 5) -> Column:
    """Centroids taken from the data: the vectors of the k smallest (city, area_id)."""
    first = vectors.orderBy(*KEY).limit(k)
    arr = first.agg(F.array_sort(F.collect_list(F.struct(*KEY, "vec"))).alias("a")).select(
        F.transform("a", lambda x, i: F.struct(i.alias("cluster"), x["vec"].alias("center")))
    )
    return arr.scalar()


def assign_segments(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Nearest of the k fixed centroids per profiled area, with the squared distance."""
    out = assign_to(vectors, first_area_centroids(vectors, k))
    return out.select(*KEY, F.col("cluster").cast("int"), "distance")


def _means(labeled: DataFrame) -> dict[int, list[float]]:
    means = labeled.groupBy("cluster").agg(Summarizer.mean(array_to_vector(F.col("vec"))).alias("m"))
    return {r["cluster"]: list(r["m"]) for r in means.select("cluster", vector_to_array("m").alias("m")).collect()}


def renumber(labels: DataFrame, key: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Number clusters 0.. by their smallest member key, within each ``by`` group."""
    key = key or KEY
    by = by or []
    firsts = labels.groupBy(*by, "cluster").agg(F.min(F.struct(*key)).alias("first"))
    w = Window.partitionBy(*by).orderBy("first") if by else Window.orderBy("first")
    mapping = firsts.select(*by, "cluster", (F.row_number().over(w) - 1).cast("int").alias("new_cluster"))
    return labels.join(mapping, [*by, "cluster"], "inner").drop("cluster").withColumnRenamed("new_cluster", "cluster")


def fit_segments(
    vectors: DataFrame,
    k: int = 5,
    seed: int = 0,
    max_iter: int = 20,
    refine_iter: int = 1000,
    tol: float = 1e-12,
) -> tuple[DataFrame, DataFrame]:
    """k-means on the share vectors; returns (labels, centroids).

    MLlib's k-means (seeded, on a fixed partitioning and order so a rerun
    repeats) gives the start; Lloyd steps then run until the centroids stop
    moving, so every area sits in the cluster whose mean is nearest.  Only the
    k centroids reach the driver.  Clusters are numbered by their smallest
    (city, area_id) member.
    """
    from arealens.session import ensure_checkpoint_dir

    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = vectors.checkpoint(eager=True)
    n = vectors.count()
    if n < k:
        raise ValueError(f"k-means needs at least k={k} areas, got {n}")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = (
        vectors.repartition(parts, *KEY)
        .sortWithinPartitions(*KEY)
        .select(*KEY, "vec", array_to_vector(F.col("vec")).alias("features"))
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(data)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:  # MLlib returns fewer where many areas share a profile; far vectors fill up
        labeled = assign_to(vectors, _centroid_literal(spark, centers))
        far = labeled.where("distance > 0").orderBy(F.desc("distance"), *KEY).select("vec").first()
        if far is None:  # fewer than k different vectors
            break
        centers.append(list(far["vec"]))
    for _ in range(refine_iter):
        labeled = assign_to(vectors, _centroid_literal(spark, centers))
        means = _means(labeled)
        new = [means.get(i, c) for i, c in enumerate(centers)]
        empty = [i for i in range(len(centers)) if i not in means]
        if empty:  # an emptied cluster starts again from the vector farthest from its centre
            far = labeled.where("distance > 0").orderBy(F.desc("distance"), *KEY).limit(len(empty)).select("vec").collect()
            for i, row in zip(empty, far):
                new[i] = list(row["vec"])
        moved = max(abs(a - b) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1))
        centers = new
        if moved <= tol:
            break
    else:
        raise RuntimeError(f"k-means did not settle within {refine_iter} rounds")
    labeled = assign_to(vectors, _centroid_literal(spark, centers)).select(*KEY, "cluster")
    mapping_src = labeled.groupBy("cluster").agg(F.min(F.struct(*KEY)).alias("first"))
    order = [r["cluster"] for r in mapping_src.orderBy("first").collect()]
    new_id = {old: i for i, old in enumerate(order)}
    remap = F.create_map(*[x for old, i in new_id.items() for x in (F.lit(old), F.lit(i))])
    labels = labeled.select(*KEY, F.element_at(remap, F.col("cluster")).cast("int").alias("cluster"))
    cents = spark.createDataFrame(
        [(new_id[i], c) for i, c in enumerate(centers) if i in new_id], "cluster INT, center ARRAY<DOUBLE>"
    )
    return labels, cents


def segment_k_sweep(vectors: DataFrame, ks: range = range(2, 11), seed: int = 0, max_iter: int = 20) -> DataFrame:
    """Within-cluster sum of squares of an MLlib k-means fit per k, to choose k by the elbow.

    The feature vectors are cached once (recomputable from lineage if an
    executor is lost) and every fit reads them.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = (
        vectors.repartition(parts, *KEY)
        .sortWithinPartitions(*KEY)
        .select(array_to_vector(F.col("vec")).alias("features"))
        .persist()
    )
    try:
        n = data.count()
        rows = []
        for k in ks:
            if k <= n:
                model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(data)
                rows.append((k, float(model.summary.trainingCost)))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "k INT, wssse DOUBLE")


def attach_segments(area_prices: DataFrame, labels: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every priced area with its cluster and top-ten ranks; nulls where it has none."""
    out = area_prices.join(labels.select(*KEY, "cluster"), KEY, "left").join(ranks, KEY, "left")
    return out.select(
        *KEY, "districts", "price", "lat", "lon", F.col("cluster").cast("int"), *rank_columns(10)
    )


def cluster_members(segments: DataFrame) -> DataFrame:
    """Clustered areas with their top-ten ranks; filter on ``cluster`` for one cluster."""
    return segments.where(F.col("cluster").isNotNull()).select(*KEY, "cluster", *rank_columns(10))


def cluster_mean_price(priced: DataFrame, segments: DataFrame) -> DataFrame:
    """Mean district price per cluster over priced bridge rows (areas weigh by rows)."""
    labels = segments.where(F.col("cluster").isNotNull()).select(*KEY, "cluster")
    joined = priced.join(labels, KEY, "inner")
    return joined.groupBy("cluster").agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("n_rows"))


def cluster_mean_price_by_area(segments: DataFrame) -> DataFrame:
    """Mean area price per cluster, each area once."""
    return (
        segments.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("n_areas"))
    )


def cluster_venue_counts(area_venues: DataFrame, segments: DataFrame) -> DataFrame:
    """Named venue rows per cluster; a venue shared by two areas counts for each.

    Venues are counted per area first, so only one row per area meets the join.
    """
    per_area = area_venues.groupBy(*KEY).agg(F.count("venue").alias("n"))
    labels = segments.where(F.col("cluster").isNotNull()).select(*KEY, "cluster")
    return per_area.join(labels, KEY, "inner").groupBy("cluster").agg(F.sum("n").alias("n_venues"))


def cluster_top_categories(area_venues: DataFrame, segments: DataFrame, k: int = 5) -> DataFrame:
    """Each cluster's k most common venue categories with counts and shares."""
    per_area = area_venues.where(F.col("category").isNotNull()).groupBy(*KEY, "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    labels = segments.where(F.col("cluster").isNotNull()).select(*KEY, "cluster")
    counts = per_area.join(labels, KEY, "inner").groupBy("cluster", "category").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("cluster"))
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("category"))
    ranked = counts.select("*", (F.col("n") / total).alias("share"), F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "cluster", F.col("rank").cast("int"), "category", "n", "share"
    )


def segment_report(priced: DataFrame, segments: DataFrame, area_venues: DataFrame) -> DataFrame:
    """Per cluster: mean rent over bridge rows and over areas, venue rows and areas.

    Each figure is aggregated on its own and only the per-cluster results meet.
    """
    by_rows = cluster_mean_price(priced, segments).select("cluster", "mean_price")
    by_area = cluster_mean_price_by_area(segments).select(
        "cluster", F.col("mean_price").alias("mean_price_by_area"), "n_areas"
    )
    venues = cluster_venue_counts(area_venues, segments)
    out = by_area.join(by_rows, "cluster", "left").join(venues, "cluster", "left")
    return out.select(
        F.col("cluster").cast("int"),
        "mean_price",
        "mean_price_by_area",
        F.coalesce(F.col("n_venues"), F.lit(0)).cast("bigint").alias("n_venues"),
        "n_areas",
    )


def marker_labels(segments: DataFrame) -> DataFrame:
    """Popup text of each area's map marker."""
    return segments.select(*KEY, marker_label(F.col("area_id"), F.col("cluster")).alias("label"))


def cluster_colours(segments: DataFrame, palette: list[str] | None = None) -> DataFrame:
    """Marker colour of each area from the rainbow palette (null without a cluster)."""
    return segments.select(*KEY, "cluster", cluster_colour(F.col("cluster"), palette).alias("colour"))


def marker_features(segments: DataFrame, palette: list[str] | None = None) -> DataFrame:
    """One GeoJSON point Feature per area, as JSON text, coordinates [lon, lat]."""
    colour = cluster_colour(F.col("cluster"), palette)
    geometry = F.when(
        F.col("lat").isNotNull() & F.col("lon").isNotNull(),
        F.struct(F.lit("Point").alias("type"), F.array(F.col("lon"), F.col("lat")).alias("coordinates")),
    )
    props = F.struct(
        marker_label(F.col("area_id"), F.col("cluster")).alias("popup"),
        colour.alias("color"),
        colour.alias("fill_color"),
        F.lit(5).alias("radius"),
        F.lit(0.7).alias("fill_opacity"),
        F.col("cluster").alias("cluster"),
    )
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), props.alias("properties"))
    return segments.select(*KEY, F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def feature_collections(features: DataFrame) -> DataFrame:
    """One GeoJSON FeatureCollection text per city, for map files."""
    return features.groupBy("city").agg(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.array_join(F.array_sort(F.collect_list("feature")), ","),
            F.lit("]}"),
        ).alias("geojson")
    )


def group_vectors(area_venues: DataFrame, group: str = "city") -> DataFrame:
    """Share vectors over each group's own vocabulary (categories seen in that group).

    Columns: group, area_id, vec (dense, in the group's category order).
    """
    from arealens.operators.profiles import category_shares

    shares = category_shares(area_venues)
    vocab = shares.select(group, "category").distinct()
    w = Window.partitionBy(group).orderBy("category")
    vocab = vocab.select(
        group, "category", (F.row_number().over(w) - 1).alias("idx"), F.count(F.lit(1)).over(Window.partitionBy(group)).alias("size")
    )
    coded = shares.join(vocab, [group, "category"], "inner")
    per_area = coded.groupBy(group, "area_id").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "share"))).alias("m"), F.first("size").alias("size")
    )
    vec = F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0)))
    return per_area.select(group, "area_id", vec.alias("vec"))


def farthest_point_start(vectors: DataFrame, group: str, k: int) -> DataFrame:
    """Deterministic k-means start per group: the smallest area's vector, then k - 1 times
    the vector farthest from the centres chosen so far (ties to the smaller area_id).

    Runs for all groups at once; a group with fewer distinct vectors gets fewer centres.
    """
    first = vectors.groupBy(group).agg(F.min_by("vec", "area_id").alias("center"))
    centers = first.select(group, F.lit(0).alias("cluster"), "center").checkpoint(eager=True)
    for i in range(1, k):
        arr = centers.groupBy(group).agg(F.collect_list(F.struct("cluster", "center")).alias("centroids"))
        d = vectors.join(arr, group, "inner").select(
            group, "area_id", "vec", nearest(F.col("vec"), F.col("centroids"))["distance"].alias("d")
        )
        # A row-number filter plans as a window group limit: each task keeps its
        # own best candidate per group before the shuffle.
        w = Window.partitionBy(group).orderBy(F.col("d").desc(), F.col("area_id"))
        far = (
            d.where(F.col("d") > 0)
            .withColumn("r", F.row_number().over(w))
            .where(F.col("r") == 1)
            .select(group, F.lit(i).alias("cluster"), F.col("vec").alias("center"))
        )
        centers = centers.unionByName(far).checkpoint(eager=True)
    return centers


def refilled(centers: DataFrame, labeled: DataFrame, group: str) -> DataFrame:
    """Start each emptied cluster (null ``new_center``) again from a vector of its group, the one farthest from its centre first.

    A group whose vectors all lie on their centres has none to give, and its centres stay.
    """
    order = Window.partitionBy(group, "empty").orderBy("cluster")
    numbered = centers.withColumn("empty", F.col("new_center").isNull()).withColumn("n", F.row_number().over(order))
    most = numbered.where("empty").agg(F.max("n")).first()[0]
    far = labeled.where("distance > 0").withColumn(
        "n", F.row_number().over(Window.partitionBy(group).orderBy(F.desc("distance"), "area_id"))).where(F.col("n") <= most)
    far = far.select(group, "n", F.lit(True).alias("empty"), "vec")
    return numbered.join(far, [group, "n", "empty"], "left").select(
        group, "cluster", F.coalesce("new_center", "vec", "center").alias("new_center"), "center")


def fit_segments_per_group(
    vectors: DataFrame, group: str = "city", k: int = 5, max_iter: int = 1000, tol: float = 1e-12
) -> DataFrame:
    """k-means within every group at once; groups with fewer than k areas get a null cluster.

    All groups iterate together as DataFrame jobs: the centre table (group,
    cluster, center) joins the vectors on the group, each area takes its nearest
    centre, and new centres are the cluster means (MLlib ``Summarizer``).  An emptied
    cluster starts again from a far vector (see ``refilled``).  The
    start is a farthest-point choice per group (see ``farthest_point_start``).  Iteration stops
    when no centre moves, which makes every area's cluster the one whose mean is
    nearest.  Clusters are numbered per group by their smallest area_id.
    """
    from arealens.session import ensure_checkpoint_dir

    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    # Every round reads the vectors; materialise them once so rounds do not
    # recompute the spatial join behind them.
    vectors = vectors.checkpoint(eager=True)
    sizes = vectors.groupBy(group).agg(F.count(F.lit(1)).alias("n_areas"))
    eligible = vectors.join(sizes.where(F.col("n_areas") >= k).select(group), group, "left_semi")

    centers = farthest_point_start(eligible, group, k)

    def assign(centers_df: DataFrame) -> DataFrame:
        arr = centers_df.groupBy(group).agg(F.collect_list(F.struct("cluster", "center")).alias("centroids"))
        joined = eligible.join(arr, group, "inner")
        best = nearest(F.col("vec"), F.col("centroids"))
        return joined.select(group, "area_id", "vec", best["cluster"].alias("cluster"), best["distance"].alias("distance"))

    for _ in range(max_iter):
        labeled = assign(centers)
        means = labeled.groupBy(group, "cluster").agg(
            vector_to_array(Summarizer.mean(array_to_vector(F.col("vec")))).alias("mean")
        )
        new = (
            centers.join(means, [group, "cluster"], "left")
            .select(group, "cluster", F.col("mean").alias("new_center"), "center")
            .checkpoint(eager=True)
        )
        if not new.where("new_center is null").isEmpty():
            new = refilled(new, labeled, group).checkpoint(eager=True)
        moved = new.select(
            F.max(
                F.array_max(F.zip_with("new_center", "center", lambda a, b: F.abs(a - b)))
            ).alias("moved")
        ).first()["moved"]
        centers = new.select(group, "cluster", F.col("new_center").alias("center"))
        if moved is None or moved <= tol:
            break
    else:
        raise RuntimeError(f"k-means did not settle within {max_iter} rounds")

    labels = assign(centers).select(group, "area_id", "cluster")
    labels = renumber(labels, key=["area_id"], by=[group])
    return vectors.select(group, "area_id").join(labels, [group, "area_id"], "left").select(
        group, "area_id", F.col("cluster").cast("int")
    )


def rent_outliers(segments: DataFrame, limit: float = 2.0) -> DataFrame:
    """Each clustered area's rent against the areas of its city and cluster; ``outlier`` beyond ``limit`` deviations."""
    group = ["city", "cluster"]
    rows = segments.where(F.col("cluster").isNotNull()).select(*KEY, "cluster", "price")
    sd = F.stddev_pop("price")
    stats = rows.groupBy(*group).agg(
        F.avg("price").alias("cluster_mean"), F.when(sd < 1e-9, 0.0).otherwise(sd).alias("cluster_sd"),
        F.count(F.lit(1)).alias("n_areas"),
    )
    score = F.when(F.col("cluster_sd") > 0, F.round((F.col("price") - F.col("cluster_mean")) / F.col("cluster_sd"), 6))
    return rows.join(stats, group).withColumn("z_score", score).select(
        *KEY, "cluster", "price", "cluster_mean", "cluster_sd", "n_areas", "z_score",
        F.coalesce(F.abs("z_score") > limit, F.lit(False)).alias("outlier"),
    )


def cluster_means(shares: DataFrame, labels: DataFrame, categories: Column) -> DataFrame:
    """Per cluster the number of areas and their mean share vector over the given array of categories."""
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    sums = shares.join(labels, KEY).groupBy("cluster", "category").agg(F.sum("share").alias("s"))
    entries = F.map_from_entries(F.collect_list(F.struct("category", "s")))
    means = sums.groupBy("cluster").agg(entries.alias("m")).join(sizes, "cluster").withColumn("categories", categories)
    mean = F.transform("categories", lambda c: F.coalesce(F.element_at("m", c) / F.col("n"), F.lit(0.0)))
    return means.select("cluster", "n", mean.alias("mean"))


def cluster_drift(old_shares: DataFrame, old_labels: DataFrame, new_shares: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Match every earlier cluster with the later one whose mean profile is nearest.

    Gives the distance of the two means (``drift``), the areas of each and those in both. A later
    cluster that no earlier one matches has a row of its own.
    """
    union = old_shares.select("category").union(new_shares.select("category"))
    categories = union.agg(F.array_sort(F.collect_set("category"))).scalar()
    old = cluster_means(old_shares, old_labels, categories)
    new = cluster_means(new_shares, new_labels, categories)
    centres = new.agg(F.collect_list(F.struct("cluster", F.col("mean").alias("center")))).scalar()
    best = old.withColumn("centres", centres).withColumn("best", nearest(F.col("mean"), F.col("centres")))
    matched = best.select("cluster", F.col("best.cluster").alias("new_cluster"), F.sqrt("best.distance").alias("drift"),
                          F.col("n").alias("n_old"), F.col("mean").alias("old_mean"))
    both = old_labels.join(new_labels.withColumnRenamed("cluster", "new_cluster"), KEY).groupBy(
        "cluster", "new_cluster").agg(F.count(F.lit(1)).alias("n_both"))
    later = new.select(F.col("cluster").alias("new_cluster"), F.col("n").alias("n_new"), F.col("mean").alias("new_mean"))
    out = matched.join(later, "new_cluster", "full_outer").join(both, ["cluster", "new_cluster"], "left")
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return out.select("cluster", "new_cluster", "drift", none("n_old"), none("n_new"), none("n_both"), "old_mean", "new_mean")
