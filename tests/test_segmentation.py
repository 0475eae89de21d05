"""Clustering, silhouette and PCA laws on planted and real data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchlens.operators import segmentation as seg
from branchlens.plans import peer, scorecard

COLS = ["x", "y"]


def planted(spark, groups=3, per=6, seed=0):
    rng = np.random.default_rng(seed)
    rows, truth = [], {}
    for g in range(groups):
        cx, cy = 10.0 * g, -7.0 * g
        for i in range(per):
            key = f"g{g}_{i}"
            rows.append((key, float(cx + rng.normal(0, 0.3)), float(cy + rng.normal(0, 0.3))))
            truth[key] = g
    return spark.createDataFrame(rows, "id string, x double, y double"), truth


def same_partition(got, truth):
    pairs = {}
    for k, c in got.items():
        pairs.setdefault(c, set()).add(truth[k])
    return all(len(v) == 1 for v in pairs.values()) and len(pairs) == len(set(truth.values()))


def test_kmeans_recovers_planted_groups(spark):
    pts, truth = planted(spark)
    got = {r["id"]: r["cluster"] for r in seg.kmeans_fit(pts, "id", COLS, 3, starts=5).collect()}
    assert same_partition(got, truth)


def test_select_k_prefers_planted_k(spark):
    pts, truth = planted(spark, groups=4, per=5)
    labels, k, scores = seg.select_k(pts, "id", COLS, (3, 4, 5), starts=5)
    assert k == 4 and scores[4] >= max(scores.values())
    assert same_partition({r["id"]: r["cluster"] for r in labels.collect()}, truth)


def test_kmeans_fixed_small_inputs(spark):
    one = spark.createDataFrame([("a", 1.0, 2.0)], "id string, x double, y double")
    assert [r["cluster"] for r in seg.kmeans_fixed(one, "id", COLS).collect()] == [0]
    two = spark.createDataFrame([("a", 1.0, 2.0), ("b", 5.0, 2.0)], "id string, x double, y double")
    assert sorted(r["cluster"] for r in seg.kmeans_fixed(two, "id", COLS).collect()) == [0, 1]


def _nearest_centroid_law(rows, cols):
    pts = np.array([[r[c] for c in cols] for r in rows])
    lab = np.array([r["cluster"] for r in rows])
    cents = {c: pts[lab == c].mean(axis=0) for c in set(lab)}
    for p, c in zip(pts, lab):
        own = np.linalg.norm(p - cents[c])
        assert all(own <= np.linalg.norm(p - o) + 1e-9 for o in cents.values())


def test_peer_clusters_obey_laws(spark, sf01):
    feats, z, k = peer.assign_peer_groups(peer.branch_features(spark, sf01))
    rows = z.collect()
    assert k in (3, 4, 5)
    assert len({r["cluster"] for r in rows}) == k
    _nearest_centroid_law(rows, list(seg.PEER_FEATURES))


def test_scorecard_clusters_and_pca(spark, sf01):
    z = scorecard.standardize_features(spark, sf01).cache()
    rows = z.collect()
    for c in seg.SCORECARD_FEATURES:
        vals = np.array([r[c] for r in rows])
        assert abs(vals.mean()) < 1e-9
        assert vals.std() == pytest.approx(1.0) or np.allclose(vals, 0)
    clusters = seg.kmeans_fixed(z, "branch_key", seg.SCORECARD_FEATURES)
    joined = clusters.join(z, "branch_key").collect()
    assert len({r["cluster"] for r in joined}) == min(3, len(rows))
    _nearest_centroid_law(joined, list(seg.SCORECARD_FEATURES))
    pca = seg.pca_2d(z, "branch_key", seg.SCORECARD_FEATURES).collect()
    p1 = np.array([r["pca_1"] for r in pca])
    p2 = np.array([r["pca_2"] for r in pca])
    assert abs(p1.mean()) < 1e-9 and abs(p2.mean()) < 1e-9
    assert abs(np.dot(p1, p2)) < 1e-6 * len(p1)
    assert p1.var() >= p2.var() - 1e-12
    x = np.array([[r[c] for c in seg.SCORECARD_FEATURES] for r in rows])
    eig = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    assert p1.var() == pytest.approx(eig[0]) and p2.var() == pytest.approx(eig[1])


def test_health_in_range_and_benchmark_gap_zero(spark, sf01):
    final = peer.peer_analysis(spark, sf01).collect()
    assert all(0.0 <= r["health_score"] <= 1.0 for r in final)
    assert all(r["opportunity_gap"] >= 0 for r in final)
    bench = {r["cluster"]: r["cluster_benchmark"] for r in peer.cluster_benchmark(spark, sf01).collect()}
    by_id = {r["branch_id"]: r for r in final}
    for cl, b in bench.items():
        assert by_id[b]["opportunity_gap"] == pytest.approx(0.0, abs=1e-6)


def test_sampled_silhouette_equals_exact_when_sample_covers_all(spark):
    pts, _ = planted(spark)
    clustered = pts.withColumn("cluster", (F.split("id", "_")[0].substr(2, 1)).cast("int"))
    exact = seg.mean_silhouette(seg.silhouette(clustered, "id", COLS))
    sampled = seg.mean_silhouette(seg.silhouette_sampled(clustered, "id", COLS, fraction=1.0))
    assert sampled == pytest.approx(exact)


def test_sampled_silhouette_is_near_the_exact_mean(spark):
    pts, _ = planted(spark, per=200)
    clustered = pts.withColumn("cluster", F.substring("id", 2, 1).cast("int"))
    exact = seg.mean_silhouette(seg.silhouette(clustered, "id", COLS))
    sample = seg.silhouette_sampled(clustered, "id", COLS, fraction=0.3)
    assert 100 < sample.count() < 260
    assert seg.mean_silhouette(sample) == pytest.approx(exact, abs=0.01)


def test_kmeans_settles_on_points_without_groups(spark):
    values = np.random.default_rng(5).random((300, 2))
    pts = spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(values)], "id string, x double, y double")
    rows = seg.kmeans_fit(pts, "id", COLS, 5, starts=2).join(pts, "id").collect()
    assert len({r["cluster"] for r in rows}) == 5
    _nearest_centroid_law(rows, COLS)


def test_every_start_is_usable_when_most_points_coincide(spark):
    rows = [(f"p{i:02d}", 0.0, 0.0) for i in range(40)] + [("x", 1.0, 0.0), ("y", 0.0, 9.0)]
    pts = spark.createDataFrame(rows, "id string, x double, y double")
    _, info = seg.kmeans_runs(pts, "id", COLS, [(3, s) for s in range(10)])
    assert all(i["valid"] for i in info)


def test_median_fill_ignores_nulls(spark):
    rows = [("a", 1.0, None), ("b", 3.0, None), ("c", None, None), ("d", 8.0, None)]
    filled = seg.impute_median(spark.createDataFrame(rows, "id string, x double, y double"), COLS)
    assert {r["id"]: (r["x"], r["y"]) for r in filled.collect()} == {"a": (1, 0), "b": (3, 0), "c": (3, 0), "d": (8, 0)}


def test_constant_column_and_single_row(spark):
    pts = spark.createDataFrame([("a", 2.0, 1.0), ("b", 2.0, 3.0)], "id string, x double, y double")
    assert [(r["x"], r["y"]) for r in seg.standardize(pts, COLS).orderBy("id").collect()] == [(0, -1), (0, 1)]
    assert [(r["pca_1"], r["pca_2"]) for r in seg.pca_2d(pts.limit(1), "id", COLS).collect()] == [(0, 0)]


def test_fewer_positions_than_clusters(spark):
    rows = [("a", 0.0, 1.0), ("b", 0.0, 1.0), ("c", 5.0, 5.0), ("d", 5.0, 5.0)]
    points = spark.createDataFrame(rows, "name string, x double, y double")
    found = {r["name"]: r["cluster"] for r in seg.kmeans_fixed(points, "name", ["x", "y"], k=3).collect()}
    assert set(found.values()) == {0, 1, 2}
    assert found["a"] != found["c"] and found["c"] == found["d"]
