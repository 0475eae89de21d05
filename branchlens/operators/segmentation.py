"""Peer grouping of branches: scaling, k-means, silhouette and PCA.

The feature tables have one row per branch. Fitted parameters (means,
standard deviations, medians, centroids, principal axes) are small and are
brought to the driver as model parameters; the data itself stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.operators.quantiles import exact_quantiles
from branchlens.sources.storage import checkpoint_base

# Rows per partition of the per-run copies of the points in k-means.
ROWS_PER_PARTITION = 50_000
# Points that meet all others in one task of a silhouette.
POINTS_PER_TILE = 512

PEER_FEATURES = ("margin", "growth", "volatility", "food_share", "avg_revenue")
SCORECARD_FEATURES = ("overall_margin", "growth_rate", "volatility", "beverage_share", "top5_profit_share")

def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Nulls become the column median of non-null values (0 if none)."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols])))
    medians = {r["column"]: r["quantiles"] for r in exact_quantiles(long, ["column"], "x", [0.5]).collect()}
    fills = {c: medians[c][0] if medians.get(c) else 0.0 for c in cols}
    return df.fillna(fills, subset=list(cols))


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population z-scores of ``cols`` in place; a constant column gives 0."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = df
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        if m is None or s is None or s == 0:
            out = out.withColumn(c, F.lit(0.0))
        else:
            out = out.withColumn(c, (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def _centers_table(spark, centers: list[list[list[float]]], wanted: list[bool] | None = None) -> DataFrame:
    """Per-run centroid lists as a small table (model parameters), of all runs or
    of those that ``wanted`` marks.

    Its size is bounded by runs x k rows, so it is broadcast; passing it as
    data keeps the generated code identical from one iteration to the next.
    """
    rows = [(r, [[float(x) for x in c] for c in run]) for r, run in enumerate(centers) if wanted is None or wanted[r]]
    return F.broadcast(spark.createDataFrame(rows, "run int, cs array<array<double>>"))


def _sq_dist(v, c):
    return F.aggregate(F.zip_with(v, c, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b)


def _nearest(v, cs):
    """(squared distance, index) of the nearest centroid; ties to the lower index."""
    return F.array_min(
        F.transform(cs, lambda c, i: F.struct(_sq_dist(v, c).alias("d"), i.alias("i")))
    )


def kmeans_runs(
    points: DataFrame,
    key: str,
    cols: Sequence[str],
    runs: Sequence[tuple[int, int]],
) -> tuple[DataFrame, list[dict]]:
    """Lloyd's k-means for many (k, seed) runs at once.

    Every run reads the same points, so the points are replicated once per
    run and each iteration is a single aggregation over (run, cluster) for all
    runs together; only the centroids (runs x k x features numbers) travel to
    the driver between iterations. Each run is seeded with k distinct positions
    chosen by a seeded hash (a Forgy start). A cluster that loses all its points
    starts again at the point farthest from its centroid. Runs over fewer than k
    positions are marked invalid.

    Returns (key, run, cluster) assignments for the final centroids and one
    dict per run with k, seed, cost, cluster sizes and whether it is valid
    (k distinct centres, no empty cluster).
    """
    spark = points.sparkSession
    r_count = len(runs)
    ks = [k for k, _ in runs]
    seeds = [s for _, s in runs]
    n = points.count()
    base = points.select(F.col(key).alias("pid"), F.array(*[F.col(c).cast("double") for c in cols]).alias("v"))
    # Every iteration scans the replicated points, so their partitions are
    # sized by rows (about ROWS_PER_PARTITION each) rather than inherited.
    parts = max(1, min(base.rdd.getNumPartitions(), -(-n * r_count // ROWS_PER_PARTITION)))
    rep = base.coalesce(parts).select(
        "pid", "v", F.explode(F.sequence(F.lit(0), F.lit(r_count - 1))).alias("run")
    ).withColumn("seed", F.element_at(F.array(*[F.lit(s) for s in seeds]), F.col("run") + 1))
    # Written to the shared checkpoint folder: every iteration then plans
    # against a plain scan instead of the points' whole lineage, and the
    # copies survive the loss of an executor.
    checkpoint_base(points.sparkSession)
    rep = rep.checkpoint(eager=True)
    dim = len(cols)
    # One pass seeds every run. The per-run ranking keeps only the k smallest
    # hashes per task before its shuffle.
    k_of_run = F.element_at(F.array(*[F.lit(k) for k in ks]), F.col("run") + 1)
    order = Window.partitionBy("run").orderBy(F.xxhash64("first", "seed"), "first")
    firsts = (
        rep.groupBy("run", "seed", "v").agg(F.min(F.col("pid").cast("string")).alias("first"))
        .withColumn("rn", F.row_number().over(order))
        .filter(F.col("rn") <= max(ks))
        .filter(F.col("rn") <= k_of_run)
        .groupBy("run")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "v"))).alias("cs"))
        .collect()
    )
    centers: list[list[list[float]]] = [[[0.0] * dim for _ in range(k)] for k in ks]
    valid = [False] * r_count
    for row in firsts:
        cs = [[float(x) for x in c["v"]] for c in row["cs"]]
        r = row["run"]
        if len(cs) == ks[r] and len({tuple(c) for c in cs}) == ks[r]:
            centers[r] = cs
            valid[r] = True
    # Lloyd iterations until every run's centroids settle. A run that comes back
    # to earlier centroids only moves between equally good partitions.
    active = [valid[r] for r in range(r_count)]
    seen: list[set] = [set() for _ in range(r_count)]
    while any(active):
        # Settled runs drop out of the join, so passes get cheaper as runs settle.
        assigned = rep.join(_centers_table(spark, centers, active), "run").select(
            "run", "v", _nearest(F.col("v"), F.col("cs")).alias("near")
        )
        means = (
            assigned.groupBy("run", F.col("near.i").alias("cl"))
            .agg(
                F.max(F.struct(F.col("near.d").alias("d"), "v")).alias("far"),
                *[F.avg(F.element_at("v", j + 1)).alias(f"m{j}") for j in range(dim)],
            )
            .collect()
        )
        new = [[list(c) for c in run] for run in centers]
        for row in means:
            new[row["run"]][row["cl"]] = [float(row[f"m{j}"]) for j in range(dim)]
        for r in range(r_count):
            held = [row for row in means if row["run"] == r]
            empty = sorted(set(range(ks[r])) - {row["cl"] for row in held}) if active[r] else []
            for cl, row in zip(empty, sorted(held, key=lambda row: row["far"], reverse=True)):
                new[r][cl] = [float(x) for x in row["far"]["v"]]
        for r in range(r_count):
            # Rounded, since the order of a sum can change its last digits.
            state = tuple(float(f"{x:.9g}") for c in new[r] for x in c)
            if active[r] and (state in seen[r] or _same_centers(new[r], centers[r])):
                active[r] = False
            seen[r].add(state)
        centers = new
    near = _nearest(F.col("v"), F.col("cs"))
    final = rep.join(_centers_table(spark, centers), "run").select(
        "pid", "run", near["i"].alias("cluster"), near["d"].alias("d")
    ).cache()
    stats = final.groupBy("run", "cluster").agg(F.count("*").alias("n"), F.sum("d").alias("cost")).collect()
    info = [{"k": ks[r], "seed": seeds[r], "cost": 0.0, "sizes": [0] * ks[r], "valid": valid[r]} for r in range(r_count)]
    for row in stats:
        i = info[row["run"]]
        i["cost"] += float(row["cost"])
        i["sizes"][row["cluster"]] = int(row["n"])
    for i in info:
        i["valid"] = i["valid"] and min(i["sizes"]) > 0
    # The final assignment is kept (the statistics above computed it).
    assignments = final.select(F.col("pid").alias(key), "run", F.col("cluster").cast("int").alias("cluster"))
    return assignments, info


def _same_centers(a: list[list[float]], b: list[list[float]], rel: float = 1e-12) -> bool:
    """Centroids equal up to floating-point noise from summation order."""
    return all(abs(x - y) <= rel * (1.0 + abs(y)) for ca, cb in zip(a, b) for x, y in zip(ca, cb))


def _best_runs(info: list[dict]) -> dict[int, int]:
    """Per k, the index of the valid run with the lowest cost (ties: first)."""
    best: dict[int, int] = {}
    for r, i in enumerate(info):
        if not i["valid"]:
            continue
        b = best.get(i["k"])
        if b is None or i["cost"] < info[b]["cost"] - 1e-9 * max(1.0, abs(info[b]["cost"])):
            best[i["k"]] = r
    return best


def kmeans_fit(
    points: DataFrame, key: str, cols: Sequence[str], k: int, starts: int = 10, seed: int = 42
) -> DataFrame:
    """(key, cluster) of the lowest-cost partition over ``starts`` seeded runs."""
    assignments, info = kmeans_runs(points, key, cols, [(k, seed + i) for i in range(starts)])
    best = _best_runs(info)
    if k not in best:
        return _split_equal_points(points, key, cols, k)
    return assignments.filter(F.col("run") == best[k]).select(key, "cluster")


def _split_equal_points(points: DataFrame, key: str, cols: Sequence[str], k: int) -> DataFrame:
    """k non-empty clusters of points with fewer than k distinct positions.

    Each position is a cluster; the points with the smallest keys that are not
    the first of their position make up the missing clusters, one each.
    """
    places = points.groupBy(*cols).agg(F.min(key).alias("first")).orderBy("first").limit(k).collect()
    if len(places) == k:
        raise ValueError(f"k-means found no partition with {k} non-empty clusters")
    firsts = [p["first"] for p in places]
    moved = [r[key] for r in points.filter(~F.col(key).isin(firsts)).orderBy(key).limit(k - len(places)).collect()]
    cluster = F.lit(0)
    for i, p in enumerate(places):
        here = F.lit(True)
        for c in cols:
            here = here & F.col(c).eqNullSafe(F.lit(p[c]))
        cluster = F.when(here, i).otherwise(cluster)
    for i, m in enumerate(moved):
        cluster = F.when(F.col(key) == m, len(places) + i).otherwise(cluster)
    return points.select(key, cluster.cast("int").alias("cluster"))


def kmeans_fixed(points: DataFrame, key: str, cols: Sequence[str], k: int = 3, starts: int = 20,
                 seed: int = 42) -> DataFrame:
    """k = min(k, n) clusters; one point or none gives cluster 0."""
    n = points.count()
    if n <= 1:
        return points.select(key, F.lit(0).cast("int").alias("cluster"))
    return kmeans_fit(points, key, cols, min(k, n), starts=starts, seed=seed)


def silhouettes(
    points: DataFrame, key: str, cols: Sequence[str], label_cols: Sequence[str], tiles: int | None = None
) -> DataFrame:
    """Euclidean silhouette of every point under several labelings at once:
    (key, labeling, cluster, silhouette), ``labeling`` indexing ``label_cols``.

    All point pairs are needed. They are formed by an equi-join on a tile
    number: each point is sent to every tile on one side and to one hashed
    tile on the other, so every ordered pair meets in exactly one task and the
    work spreads over ``tiles`` tasks. A pair's distance is computed once and
    shared by all labelings; distances are averaged per (point, labeling,
    other cluster) right away, so no pair table is kept. A point alone in its
    cluster scores 0.
    """
    if tiles is None:
        tiles = max(1, -(-points.count() // POINTS_PER_TILE))
    p = points.select(
        F.col(key).alias("pid"),
        F.array(*[F.col(c).cast("int") for c in label_cols]).alias("ls"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("v"),
    )
    left = p.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    right = p.select(
        F.col("pid").alias("pid2"),
        F.col("ls").alias("ls2"),
        F.col("v").alias("v2"),
        F.pmod(F.xxhash64("pid"), F.lit(tiles)).cast("int").alias("tile"),
    )
    dist = F.sqrt(
        F.aggregate(F.zip_with("v", "v2", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b)
    )
    pairs = left.join(right, "tile").filter(F.col("pid") != F.col("pid2")).select(
        "pid", dist.alias("d"), F.posexplode(F.arrays_zip("ls", "ls2")).alias("li", "cc")
    )
    per = pairs.groupBy("pid", "li", F.col("cc.ls").alias("c"), F.col("cc.ls2").alias("c2")).agg(
        F.avg("d").alias("md")
    )
    ab = per.groupBy("pid", "li", "c").agg(
        F.max(F.when(F.col("c2") == F.col("c"), F.col("md"))).alias("a"),
        F.min(F.when(F.col("c2") != F.col("c"), F.col("md"))).alias("b"),
    )
    s = F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    )
    scored = ab.select("pid", "li", "c", s.alias("silhouette"))
    every = p.select("pid", F.posexplode("ls").alias("li", "c"))
    return every.join(scored, ["pid", "li", "c"], "left").select(
        F.col("pid").alias(key),
        F.col("li").cast("int").alias("labeling"),
        F.col("c").alias("cluster"),
        F.coalesce(F.col("silhouette"), F.lit(0.0)).alias("silhouette"),
    )


def silhouette(clustered: DataFrame, key: str, cols: Sequence[str], tiles: int | None = None) -> DataFrame:
    """Per-point Euclidean silhouette of one labeling: (key, cluster, silhouette)."""
    return silhouettes(clustered, key, cols, ["cluster"], tiles).drop("labeling")


def mean_silhouette(per_point: DataFrame) -> float:
    v = per_point.agg(F.avg("silhouette")).first()[0]
    return float(v) if v is not None else 0.0


def hash_sample(df: DataFrame, key: str, fraction: float, salt: int = 17) -> DataFrame:
    """The hash-chosen ``fraction`` of the rows, the same ones every time."""
    if fraction >= 1:
        return df
    buckets = 1 << 20
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(salt)), F.lit(buckets))
    return df.filter(place < F.lit(int(buckets * fraction)))


def silhouette_sampled(clustered: DataFrame, key: str, cols: Sequence[str], fraction: float, salt: int = 17) -> DataFrame:
    """Silhouette of a hash-chosen ``fraction`` of the points, scored among themselves."""
    return silhouette(hash_sample(clustered, key, fraction, salt), key, cols)


def select_k(
    points: DataFrame,
    key: str,
    cols: Sequence[str],
    ks: Sequence[int] = (3, 4, 5),
    starts: int = 10,
    seed: int = 42,
    fraction: float = 1.0,
) -> tuple[DataFrame, int, dict[int, float]]:
    """k-means for each feasible k (k < n), keeping the highest mean silhouette;
    a tie keeps the smaller k. Returns (key, cluster) rows, k and the scores.

    All (k, start) runs share one batched fit, and the silhouettes of all
    candidate k share one pass over the point pairs: of all points, or of the
    hash-chosen ``fraction`` of them.
    """
    n = points.count()
    feasible = [k for k in sorted(ks) if k < n]
    if not feasible:
        raise ValueError(f"need more than {min(ks)} points to choose k, got {n}")
    runs = [(k, seed + i) for k in feasible for i in range(starts)]
    assignments, info = kmeans_runs(points, key, cols, runs)
    best_run = _best_runs(info)
    cand = [k for k in feasible if k in best_run]
    if not cand:
        raise ValueError("k-means found no valid partition for any k")
    run_ids = [best_run[k] for k in cand]
    labels = (
        assignments.filter(F.col("run").isin(run_ids))
        .groupBy(key)
        .pivot("run", run_ids)
        .agg(F.first("cluster"))
        .select(key, *[F.col(str(r)).alias(f"k{k}") for k, r in zip(cand, run_ids)])
        .cache()
    )
    scored_pts = hash_sample(labels.join(points.select(key, *cols), key), key, fraction)
    means = (
        silhouettes(scored_pts, key, cols, [f"k{k}" for k in cand])
        .groupBy("labeling")
        .agg(F.avg("silhouette").alias("s"))
        .collect()
    )
    scores = {cand[row["labeling"]]: float(row["s"]) for row in means}
    chosen = None
    for k in cand:
        if chosen is None or scores[k] > scores[chosen] + 1e-12:
            chosen = k
    return labels.select(key, F.col(f"k{chosen}").cast("int").alias("cluster")), chosen, scores


def pca_2d(points: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Scores on the first two principal axes of the centred features.

    The covariance matrix (features x features) comes from one aggregate
    over the points; its eigenvectors are model parameters computed on the
    driver, and the scores are column expressions. Each axis's sign is fixed
    so that its largest loading is positive. Fewer than two points give 0 and 0.
    """
    import numpy as np

    d = len(cols)
    aggs = [F.count("*").alias("n")] + [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [
        F.sum(F.col(cols[i]).cast("double") * F.col(cols[j]).cast("double")).alias(f"p{i}_{j}")
        for i in range(d)
        for j in range(i, d)
    ]
    row = points.agg(*aggs).first()
    n = int(row["n"])
    if n < 2:
        return points.select(key, F.lit(0.0).alias("pca_1"), F.lit(0.0).alias("pca_2"))
    mean = np.array([row[f"s{i}"] / n for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:2]
    axes = []
    for j in order:
        v = vecs[:, j]
        if v[int(np.abs(v).argmax())] < 0:
            v = -v
        axes.append(v)
    centred = [F.col(c).cast("double") - F.lit(float(mean[i])) for i, c in enumerate(cols)]

    def score(v):
        return sum((cc * F.lit(float(w)) for cc, w in zip(centred, v)), F.lit(0.0))

    return points.select(key, score(axes[0]).alias("pca_1"), score(axes[1]).alias("pca_2"))
