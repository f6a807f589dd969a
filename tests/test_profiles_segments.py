"""Shares, rankings, padding, fixed-centroid labels, k-means fixed points and markers."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from arealens.operators import profiles, segments

VENUES = "city STRING, area_id STRING, poi_id BIGINT, venue STRING, category STRING"


def _venues(spark):
    rows = [
        ("C", "a", 1, "v1", "Bar"),
        ("C", "a", 2, "v2", "Bar"),
        ("C", "a", 3, "v3", "Café"),
        ("C", "a", 4, None, None),
        ("C", "b", 5, "v5", "Zoo"),
        ("C", "b", 6, "v6", "Bar.Pub"),
        ("C", "c", 7, "v7", None),
    ]
    return spark.createDataFrame(rows, VENUES)


def test_shares_sum_to_one_and_ignore_null_categories(spark):
    shares = profiles.category_shares(_venues(spark).repartition(3))
    got = {(r.area_id, r.category): (r.n, r.share) for r in shares.collect()}
    assert got == {("a", "Bar"): (2, 2 / 3), ("a", "Café"): (1, 1 / 3), ("b", "Zoo"): (1, 0.5), ("b", "Bar.Pub"): (1, 0.5)}


def test_vocabulary_sorted_by_code_point(spark):
    vocab = profiles.category_vocabulary(_venues(spark)).orderBy("category_index").collect()
    assert [(r.category, r.category_index, r.n_pairs, r.n_areas) for r in vocab] == [
        ("Bar", 0, 2, 1), ("Bar.Pub", 1, 1, 1), ("Café", 2, 1, 1), ("Zoo", 3, 1, 1)
    ]


def test_top_categories_ties_and_padding(spark):
    v = _venues(spark)
    shares = profiles.category_shares(v)
    vocab = profiles.category_vocabulary(v)
    top = [(r.area_id, r["rank"], r.category) for r in profiles.top_categories(shares, 3).orderBy("area_id", "rank").collect()]
    assert top == [("a", 1, "Bar"), ("a", 2, "Café"), ("b", 1, "Bar.Pub"), ("b", 2, "Zoo")]
    padded = profiles.top_categories_padded(shares, vocab, 3).orderBy("area_id", "rank").collect()
    assert [(r.area_id, r["rank"], r.category, r.share) for r in padded] == [
        ("a", 1, "Bar", 2 / 3), ("a", 2, "Café", 1 / 3), ("a", 3, "Bar.Pub", 0.0),
        ("b", 1, "Bar.Pub", 0.5), ("b", 2, "Zoo", 0.5), ("b", 3, "Bar", 0.0),
    ]
    wide = profiles.ranking_wide(profiles.top_categories(shares, 10)).where("area_id = 'a'").first()
    assert (wide.rank_1st, wide.rank_2nd, wide.rank_3rd, wide.rank_10th) == ("Bar", "Café", None, None)


def _planted(spark):
    rows = []
    for g, cats in enumerate([["A", "B"], ["C", "D"], ["E"], ["F", "G", "H"], ["I"]]):
        for i in range(6):
            area = f"g{g}_{i}"
            for j, c in enumerate(cats):
                for _ in range(1 + (i + j) % 2):
                    rows.append(("C", area, len(rows), "v", c))
    return spark.createDataFrame(rows, VENUES)


def test_kmeans_recovers_planted_groups_and_is_a_fixed_point(spark):
    v = _planted(spark)
    vecs = segments.area_vectors(profiles.category_shares(v), profiles.category_vocabulary(v))
    labels, cents = segments.fit_segments(vecs, 5, seed=0)
    lab = {r.area_id: r.cluster for r in labels.collect()}
    for g in range(5):
        assert len({lab[f"g{g}_{i}"] for i in range(6)}) == 1
    assert len(set(lab.values())) == 5
    # Numbered by smallest member: g0 first.
    assert lab["g0_0"] == 0
    centers = {r.cluster: list(r.center) for r in cents.collect()}
    for r in vecs.collect():
        d = {c: sum((x - y) ** 2 for x, y in zip(r.vec, ctr)) for c, ctr in centers.items()}
        assert d[lab[r.area_id]] <= min(d.values()) + 1e-9


def test_kmeans_needs_k_areas(spark):
    import pytest

    v = _venues(spark)
    vecs = segments.area_vectors(profiles.category_shares(v), profiles.category_vocabulary(v))
    with pytest.raises(ValueError):
        segments.fit_segments(vecs, 5)


def test_fixed_centroids_and_per_city_groups(spark):
    v = _planted(spark)
    vecs = segments.area_vectors(profiles.category_shares(v), profiles.category_vocabulary(v))
    got = {r.area_id: (r.cluster, r.distance) for r in segments.assign_segments(vecs, 5).collect()}
    # The five smallest area ids are g0_0..g0_4; g0_0 and g0_2 share a vector, so ties go to the smaller cluster.
    assert got["g0_0"] == (0, 0.0)
    assert got["g0_2"][0] == 0
    per_city = segments.fit_segments_per_group(segments.group_vectors(v, "city"), "city", 5)
    lab = {r.area_id: r.cluster for r in per_city.collect()}
    for g in range(5):
        assert len({lab[f"g{g}_{i}"] for i in range(6)}) == 1
    small = segments.fit_segments_per_group(segments.group_vectors(_venues(spark), "city"), "city", 5)
    assert all(r.cluster is None for r in small.collect())


def test_markers(spark):
    seg = spark.createDataFrame(
        [("C", "00731", 3, 1.5, 2.5), ("C", "1", 0, None, 2.0), ("C", "2", None, 1.0, 1.0), ("C", "3", 1, 0.0, 0.0)],
        "city STRING, area_id STRING, cluster INT, lat DOUBLE, lon DOUBLE",
    )
    labels = {r.area_id: r.label for r in segments.marker_labels(seg).collect()}
    assert labels == {"00731": "00731 Cluster 3", "1": "1 Cluster 0", "2": None, "3": "3 Cluster 1"}
    colours = {r.area_id: r.colour for r in segments.cluster_colours(seg).collect()}
    assert colours == {"00731": "#80ffb4", "1": "#ff0000", "2": None, "3": "#8000ff"}
    feats = {r.area_id: json.loads(r.feature) for r in segments.marker_features(seg).collect()}
    assert feats["00731"]["geometry"] == {"type": "Point", "coordinates": [2.5, 1.5]}
    assert feats["1"]["geometry"] is None
    assert feats["2"]["properties"]["color"] is None and feats["2"]["properties"]["radius"] == 5
    assert feats["00731"]["properties"]["fill_opacity"] == 0.7


def test_one_hot_vectors_follow_the_sorted_vocabulary(spark):
    v = _venues(spark)
    vocab = {r.category: r.category_index for r in profiles.category_vocabulary(v).collect()}
    rows = profiles.one_hot_vectors(v).collect()
    assert len(rows) == 5
    for r in rows:
        assert r.category_index == vocab[r.category]
        assert r.one_hot.size == len(vocab)
        assert list(r.one_hot.indices) == [vocab[r.category]]


def test_concat_labels_keeps_or_drops_repeats(spark):
    from arealens.operators import pricing

    priced = spark.createDataFrame(
        [(1, "C", "Schw", "1", 1.0), (2, "C", "Max", "1", 2.0), (3, "C", "Schw", "1", 1.0)],
        "entry_id BIGINT, city STRING, district STRING, area_id STRING, price DOUBLE",
    )
    assert [(r.districts, r.n_rows) for r in pricing.concat_labels(priced).collect()] == [("Max//Schw//Schw", 3)]
    assert [(r.districts, r.n_rows) for r in pricing.concat_labels(priced, distinct=True).collect()] == [("Max//Schw", 2)]


def test_emptied_clusters_start_again_from_far_vectors(spark):
    centers = spark.createDataFrame(
        [("C", 0, [1.0], [1.0]), ("C", 1, None, [50.0]), ("C", 2, None, [60.0]), ("D", 0, [4.0], [4.0]), ("D", 1, None, [9.0])],
        "city STRING, cluster INT, new_center ARRAY<DOUBLE>, center ARRAY<DOUBLE>")
    labeled = spark.createDataFrame(
        [("C", "a", [0.0], 0, 1.0), ("C", "b", [5.0], 0, 16.0), ("C", "c", [1.0], 0, 0.0), ("D", "a", [4.0], 0, 0.0)],
        "city STRING, area_id STRING, vec ARRAY<DOUBLE>, cluster INT, distance DOUBLE")
    got = {(r.city, r.cluster): r.new_center[0] for r in segments.refilled(centers, labeled, "city").collect()}
    assert got == {("C", 0): 1.0, ("C", 1): 5.0, ("C", 2): 0.0, ("D", 0): 4.0, ("D", 1): 9.0}
