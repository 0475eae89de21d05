"""Served scorecard: trend, mix and product features from the three tidy
exports, three-means clusters, PCA, absolute health and the signed profit
gap, plus the views the dashboard reads.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.functions import (
    display_name,
    lenient_number,
    peer_key,
    peer_key_valid,
    plain_number_or_zero,
    scorecard_key,
    scorecard_key_valid,
    strict_number,
)
from branchlens.functions.text import SCORECARD_ALIASES
from branchlens.operators import mix as mx
from branchlens.operators import monthly as mo
from branchlens.operators import scorecard as sc
from branchlens.operators import segmentation as seg
from branchlens.sources import conform, loaders, read_table, write_table_csv
from branchlens.sources.storage import persist_shared

FEATURES = seg.SCORECARD_FEATURES
EXPORTS = ("monthly_export", "category_export", "product_export")
LABEL_COLUMNS = ("branch", "category", "department", "division", "item")
SCORECARD_STARTS = 20
# Keys that the published monthly table also corrects.
MONTHLY_ALIASES = SCORECARD_ALIASES | {"alay": "aley"}


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------- loaders


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source column chosen for each canonical column of each export."""
    return conform.conform_columns(spark, {n: _t(spark, tables_dir, n) for n in EXPORTS})


def load_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide monthly export with scorecard keys and months parsed leniently."""
    return loaders.load_monthly_sales(_t(spark, tables_dir, "monthly_export"), MONTHLY_ALIASES)


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.load_monthly_sales(_t(spark, tables_dir, "monthly_export"))


def load_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category export in canonical columns, revenue as cost plus profit."""
    return loaders.load_category_summary(_t(spark, tables_dir, "category_export"))


def load_product_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product export in canonical columns, revenue as cost plus profit."""
    return loaders.load_product_profitability(_t(spark, tables_dir, "product_export"))


def _raw_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for n in EXPORTS:
        df = _t(spark, tables_dir, n)
        src = conform.find_column(df.columns, conform.ALIASES["branch"])
        if src is None:
            raise ValueError(f"{n}: no branch column")
        parts.append(df.select(F.col(src).alias("raw")))
    return reduce(DataFrame.union, parts).filter(F.col("raw").isNotNull()).distinct()


def branch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard key and display name of every raw branch label in the exports."""
    raw = _raw_branches(spark, tables_dir)
    k = scorecard_key(F.col("raw"))
    return raw.select("raw", k.alias("branch_key"), display_name(k).alias("branch"))


def branch_filter_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw branch label names a branch under the peer and the scorecard rules."""
    raw = _raw_branches(spark, tables_dir)
    return raw.select(
        "raw",
        peer_key_valid(peer_key(F.col("raw"))).alias("peer_valid"),
        scorecard_key_valid(scorecard_key(F.col("raw"))).alias("scorecard_valid"),
    )


def _measure_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for n in EXPORTS:
        df = _t(spark, tables_dir, n)
        cols = [c for c in df.columns if c.lower() not in LABEL_COLUMNS]
        if cols:
            parts.append(df.select(F.explode(F.array(*[F.col(c).cast("string") for c in cols])).alias("raw")))
    return reduce(DataFrame.union, parts).filter(F.col("raw").isNotNull()).distinct()


def measures_clean_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every printed measure text with its lenient number."""
    return _measure_texts(spark, tables_dir).select("raw", lenient_number(F.col("raw")).alias("value"))


def measures_clean_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every printed measure text with its strict number (null when not a plain number)."""
    return _measure_texts(spark, tables_dir).select("raw", strict_number(F.col("raw")).alias("value"))


def keyword_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beverage, food and modifier tags of every category and item text."""
    cat = _t(spark, tables_dir, "category_export")
    prod = _t(spark, tables_dir, "product_export")
    c = conform.require_columns(cat.columns, "category_export", ("category",))["category"]
    i = conform.require_columns(prod.columns, "product_export", ("item",))["item"]
    return mx.keyword_flags(cat.select(F.col(c).alias("category")), prod.select(F.col(i).alias("item")))


def panel_sanitize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category export with every measure coerced to a finite double (else 0)."""
    df = _t(spark, tables_dir, "category_export")
    keep = ("branch", "category")
    return df.select(
        *[F.col(c) if c in keep else plain_number_or_zero(F.col(c)).alias(c) for c in df.columns]
    )


# ------------------------------------------------------------ features


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.scorecard_month_points(_monthly(spark, tables_dir))


def branch_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's non-zero monthly revenue points under the scorecard key."""
    return mo.branch_monthly_series(_points(spark, tables_dir))


def branch_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard trend features: mean, total, clipped growth and clipped volatility."""
    return mo.branch_trend_features(_points(spark, tables_dir))


def branch_period_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's April-to-June 2025 revenue drop."""
    return mo.branch_period_drop(_monthly(spark, tables_dir))


def category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's category revenue and profit totals, beverage and food parts, shares and margin."""
    return mx.category_mix(load_category_summary(spark, tables_dir))


def product_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, revenue, profit and margin per branch and item."""
    return mx.product_rollup(load_product_profitability(spark, tables_dir))


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's product profit, revenue, distinct items and modifier share."""
    return mx.product_summary(load_product_profitability(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's ten most profitable items."""
    return mx.top_products(product_rollup(spark, tables_dir))


def top5_profit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each branch's item profit earned by its five most profitable items."""
    return mx.top5_profit_share(product_rollup(spark, tables_dir))


def dataset_from(monthly: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    """The scorecard feature table from the three tidy exports given as DataFrames."""
    return sc.branch_dataset(
        loaders.load_monthly_sales(monthly),
        loaders.load_category_summary(categories),
        loaders.load_product_profitability(products),
    )


def branch_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard's one-row-per-branch feature table."""
    return dataset_from(*[_t(spark, tables_dir, n) for n in EXPORTS])


def health_absolute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-100 health of each branch against fixed thresholds."""
    return sc.health_absolute(branch_dataset(spark, tables_dir)).select("branch_key", "health_score")


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five structural features with nulls filled by column medians."""
    return seg.impute_median(branch_dataset(spark, tables_dir).select("branch_key", *FEATURES), FEATURES)


def _zscores(dataset: DataFrame) -> DataFrame:
    feats = seg.impute_median(dataset.select("branch_key", *FEATURES), FEATURES)
    return seg.standardize(feats, FEATURES)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population z-scores of the five structural features."""
    return _zscores(branch_dataset(spark, tables_dir))


def kmeans_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-means clusters of the structural z-scores."""
    z = _zscores(persist_shared(branch_dataset(spark, tables_dir))).cache()
    return seg.kmeans_fixed(z, "branch_key", FEATURES, 3, starts=SCORECARD_STARTS)


def pca_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's scores on the first two principal components of the structural z-scores."""
    z = _zscores(persist_shared(branch_dataset(spark, tables_dir))).cache()
    return seg.pca_2d(z, "branch_key", FEATURES)


# -------------------------------------------------------------- scoring


def score_dataset(dataset: DataFrame, k: int = 3, starts: int = SCORECARD_STARTS) -> DataFrame:
    """Dataset > median fill > z-scores > k-means and PCA > absolute health >
    benchmark > signed gap, with display names. The dataset (one row per
    branch) is persisted before the fits, since every fitting step reads it."""
    ds = persist_shared(dataset)
    z = _zscores(ds).cache()
    clusters = seg.kmeans_fixed(z, "branch_key", FEATURES, k, starts=starts)
    pca = seg.pca_2d(z, "branch_key", FEATURES)
    scored = sc.health_absolute(ds).join(clusters, "branch_key").join(pca, "branch_key")
    return sc.gap_profit(scored).withColumn("branch", display_name(F.col("branch_key")))


def scored_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full scored scorecard table (features, health, cluster, PCA, gap, display name)."""
    return score_dataset(branch_dataset(spark, tables_dir))


def gap_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's signed profit gap against its scorecard cluster's benchmark margin."""
    return scored_branches(spark, tables_dir).select(
        "branch_key", "cluster", "benchmark_branch", "benchmark_margin", "gap_profit"
    )


def gap_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each branch loses against its benchmark by item: mix and margin."""
    return sc.gap_drivers(persist_shared(scored_branches(spark, tables_dir)), persist_shared(product_rollup(spark, tables_dir)))


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean features and benchmark branch of each scorecard cluster."""
    return sc.cluster_summary(scored_branches(spark, tables_dir))


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row portfolio overview."""
    return sc.portfolio_kpis(scored_branches(spark, tables_dir))


def branch_search_sort(
    spark: SparkSession, tables_dir: str, term: str = "park", sort_col: str = "health_score",
    descending: bool = True,
) -> DataFrame:
    """Branches whose name contains a term, ordered by a chosen column."""
    return sc.branch_search_sort(scored_branches(spark, tables_dir), term, sort_col, descending)


def branch_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen-column published branch listing."""
    return sc.branch_listing(scored_branches(spark, tables_dir))


def branch_detail(spark: SparkSession, tables_dir: str, name: str = "Quillo - Airport Concourse") -> DataFrame:
    """One branch's drill-down: scores, monthly revenue with profit, top products."""
    scored = scored_branches(spark, tables_dir)
    return sc.branch_detail(scored, _points(spark, tables_dir), top_products(spark, tables_dir), name)


def branch_scorecard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full scored table: every dataset feature, health, cluster, PCA,
    benchmark and signed gap per branch."""
    scored = scored_branches(spark, tables_dir)
    if out_dir:
        write_table_csv(scored, os.path.join(out_dir, "branch_scorecard"))
        write_table_csv(sc.cluster_summary(scored), os.path.join(out_dir, "cluster_summary"))
    return scored


def branch_scorecard_from_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scorecard built straight from the printed monthly, category and
    item-profit reports through their cleaners and the scorecard loaders."""
    from branchlens.plans.reports import cleaned_exports

    monthly, categories, products = cleaned_exports(spark, tables_dir, out_dir)
    scored = score_dataset(dataset_from(monthly, categories, products))
    if out_dir:
        write_table_csv(scored, os.path.join(out_dir, "branch_scorecard"))
    return scored
