"""Peer study: allocate monthly revenue with category ratios, featurize,
choose the number of peer groups by silhouette, score health relative to the
peer group and size each branch's gap to its group's benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.operators import monthly as mo
from branchlens.operators import peer as pe
from branchlens.operators import segmentation as seg
from branchlens.sources import read_table, write_table_csv
from branchlens.sources.storage import persist_shared, shared_work_dir

FEATURES = seg.PEER_FEATURES
PEER_STARTS = 10


def _exports(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "monthly_export"), read_table(spark, tables_dir, "category_export")


def monthly_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long branch-month revenue from the wide monthly export under the peer key; zero months kept."""
    return mo.monthly_unpivot(read_table(spark, tables_dir, "monthly_export"))


def branch_profit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's profit over cost plus profit, used to allocate monthly profit."""
    return mo.branch_profit_ratio(read_table(spark, tables_dir, "category_export"))


def category_share_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's exact food and beverages revenue shares."""
    return mo.category_share_pivot(read_table(spark, tables_dir, "category_export"))


def branch_monthly_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The branch x month panel with profit and food / beverage revenue allocated by
    category ratios, also written as CSV (by default to the shared checkpoint folder)."""
    panel = persist_shared(mo.branch_monthly_panel(*_exports(spark, tables_dir)))
    write_table_csv(panel, os.path.join(out_dir or shared_work_dir(spark, "panel"), "branch_monthly_panel"))
    return panel


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.branch_features(mo.branch_monthly_panel(*_exports(spark, tables_dir)))


def branch_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Peer features per branch from the allocated panel, also written as CSV (by
    default to the shared checkpoint folder)."""
    feats = persist_shared(_features(spark, tables_dir))
    write_table_csv(feats, os.path.join(out_dir or shared_work_dir(spark, "features"), "branch_features"))
    return feats


def panel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many branches the panel holds and the fewest and most months per branch."""
    return mo.panel_coverage(mo.branch_monthly_panel(*_exports(spark, tables_dir)))


def feature_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, spread and quartiles of every peer feature, and distinct / mode of the branch id."""
    return pe.feature_describe(_features(spark, tables_dir))


# ------------------------------------------------------------- clustering


def assign_peer_groups(
    features: DataFrame, starts: int = PEER_STARTS, fraction: float = 1.0
) -> tuple[DataFrame, DataFrame, int]:
    """(features with ``cluster``, z-scored points with ``cluster``, chosen k).

    The features are persisted before clustering (a checkpoint in the shared
    folder: one row per branch), since every fitting step reads them and
    should not re-plan their lineage. k is chosen on ``fraction`` of them.
    """
    feats = persist_shared(features)
    z = seg.standardize(feats.select("branch_id", *FEATURES), FEATURES)
    clusters, k, _ = seg.select_k(z, "branch_id", FEATURES, (3, 4, 5), starts=starts, fraction=fraction)
    clusters = clusters.cache()
    return feats.join(clusters, "branch_id"), z.join(clusters, "branch_id"), k


def _clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_peer_groups(_features(spark, tables_dir))[0]


def kmeans_select_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peer clusters with k among 3, 4 and 5 chosen by mean silhouette."""
    feats, _, k = assign_peer_groups(_features(spark, tables_dir))
    return feats.select("branch_id", "cluster", F.lit(k).cast("int").alias("k"))


def _silhouette_table(per_point: DataFrame) -> DataFrame:
    mean = seg.mean_silhouette(per_point)
    return per_point.withColumn("mean_silhouette", F.lit(mean))


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-branch silhouette of the chosen peer groups and their mean (exact,
    over all branch pairs)."""
    _, z, _ = assign_peer_groups(_features(spark, tables_dir))
    return _silhouette_table(seg.silhouette(z, "branch_id", FEATURES))


def silhouette_sampled(spark: SparkSession, tables_dir: str, fraction: float = 0.5) -> DataFrame:
    """Mean silhouette estimated from a hash-chosen fraction of the branches.

    The number of groups is chosen on the same sample, so no step compares all
    branches; the work falls with the square of ``fraction``.
    """
    _, z, _ = assign_peer_groups(_features(spark, tables_dir), fraction=fraction)
    per = seg.silhouette_sampled(z, "branch_id", FEATURES, fraction)
    return _silhouette_table(per)


def cluster_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, growth, volatility and average revenue rescaled to 0-1 within each peer cluster."""
    return pe.cluster_minmax(_clustered(spark, tables_dir)).select(
        "branch_id", "cluster", "margin_scaled", "growth_scaled", "volatility_scaled", "avg_revenue_scaled"
    )


def health_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-1 health of each branch relative to its peer cluster."""
    return pe.health_relative(_clustered(spark, tables_dir)).select("branch_id", "cluster", "health_score")


def cluster_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each peer cluster's healthiest branch and its margin."""
    return pe.cluster_benchmark(pe.health_relative(_clustered(spark, tables_dir)))


def opportunity_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit each branch would add at its cluster benchmark's margin, floored at zero."""
    return pe.opportunity_gap(pe.health_relative(_clustered(spark, tables_dir))).select(
        "branch_id", "cluster", "cluster_benchmark", "benchmark_margin", "potential_profit", "opportunity_gap"
    )


def top_opportunities(spark: SparkSession, tables_dir: str, k: int | None = 5) -> DataFrame:
    """Branches ranked by opportunity gap; the top k (all when k is None)."""
    gaps = pe.opportunity_gap(pe.health_relative(_clustered(spark, tables_dir)))
    return pe.top_opportunities(gaps, k)


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean clustering features of each peer cluster."""
    return pe.cluster_profile(_clustered(spark, tables_dir))


def cluster_health_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean health and box-plot figures per peer cluster."""
    return pe.cluster_health_distribution(pe.health_relative(_clustered(spark, tables_dir)))


FINAL_COLUMNS = (
    "branch_id", "avg_revenue", "total_revenue", "total_profit", "margin", "growth", "volatility",
    "food_share", "beverage_share", "cluster", "health_score", "benchmark_margin", "potential_profit",
    "opportunity_gap",
)


def score_peers(features: DataFrame, out_dir: str | None = None, starts: int = PEER_STARTS) -> DataFrame:
    """Features > peer groups > relative health > benchmark > gap."""
    clustered, _, _ = assign_peer_groups(features, starts)
    scored = pe.health_relative(clustered)
    final = pe.opportunity_gap(scored).select(*FINAL_COLUMNS)
    if out_dir:
        write_table_csv(features, os.path.join(out_dir, "branch_features"))
        write_table_csv(clustered.select("branch_id", *FEATURES, "cluster"), os.path.join(out_dir, "branch_clusters"))
        write_table_csv(final, os.path.join(out_dir, "branch_final_analysis"))
        write_table_csv(pe.cluster_benchmark(scored), os.path.join(out_dir, "cluster_benchmarks"))
        write_table_csv(pe.cluster_profile(clustered), os.path.join(out_dir, "cluster_profile"))
    return final


def peer_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole peer study from the wide monthly and category exports."""
    panel = mo.branch_monthly_panel(*_exports(spark, tables_dir))
    if out_dir:
        write_table_csv(panel, os.path.join(out_dir, "branch_monthly_panel"))
    return score_peers(mo.branch_features(panel), out_dir)
