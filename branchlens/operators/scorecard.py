"""Scorecard family: one feature row per branch from the three exports,
absolute 0-100 health, the signed profit gap to the cluster's healthiest
branch, and the published views built on the scored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions import clip, display_name, scorecard_key
from branchlens.operators.ranking import global_rank
from branchlens.operators.mix import category_mix, product_rollup, top5_profit_share
from branchlens.operators.monthly import (
    branch_period_drop,
    branch_trend_features,
    scorecard_month_points,
)

DATASET_COLUMNS = (
    "branch_key", "avg_monthly_revenue", "monthly_revenue_total", "growth_rate", "volatility",
    "may_june_drop", "overall_margin", "beverage_share", "food_share", "top5_profit_share",
    "sku_count", "branch_revenue_est", "branch_profit_est",
)


def branch_dataset(monthly_loaded: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    """Full outer join on key of the monthly trend, category mix and product
    features; missing features are 0. Revenue estimate: category revenue, else
    the monthly total, else 0; profit estimate: category profit, else 0."""
    monthly = branch_trend_features(scorecard_month_points(monthly_loaded)).join(
        branch_period_drop(monthly_loaded), "branch_key", "full"
    )
    mix = category_mix(categories).select(
        "branch_key",
        F.col("total_revenue").alias("cat_revenue"),
        F.col("total_profit").alias("cat_profit"),
        "overall_margin",
        "beverage_share",
        "food_share",
    )
    rollup = product_rollup(products)
    prod = top5_profit_share(rollup).join(
        rollup.groupBy("branch_key").agg(F.count("*").cast("long").alias("sku_count")), "branch_key"
    )
    j = monthly.join(mix, "branch_key", "full").join(prod, "branch_key", "full")
    z = F.lit(0.0)
    return j.select(
        "branch_key",
        F.coalesce("avg_monthly_revenue", z).alias("avg_monthly_revenue"),
        F.coalesce("monthly_revenue_total", z).alias("monthly_revenue_total"),
        F.coalesce("growth_rate", z).alias("growth_rate"),
        F.coalesce("volatility", z).alias("volatility"),
        F.coalesce("may_june_drop", z).alias("may_june_drop"),
        F.coalesce("overall_margin", z).alias("overall_margin"),
        F.coalesce("beverage_share", z).alias("beverage_share"),
        F.coalesce("food_share", z).alias("food_share"),
        F.coalesce("top5_profit_share", z).alias("top5_profit_share"),
        F.coalesce("sku_count", F.lit(0).cast("long")).alias("sku_count"),
        F.coalesce("cat_revenue", "monthly_revenue_total", z).alias("branch_revenue_est"),
        F.coalesce("cat_profit", z).alias("branch_profit_est"),
    )


def health_absolute(dataset: DataFrame) -> DataFrame:
    """0-100 health against fixed thresholds (adds ``health_score``)."""
    def c(x):
        return clip(x, 0.0, 1.0)

    m, g, v = F.col("overall_margin"), F.col("growth_rate"), F.col("volatility")
    b, t = F.col("beverage_share"), F.col("top5_profit_share")
    score = 100 * (
        0.35 * c(m / 0.40)
        + 0.25 * c((g + 0.20) / 0.40)
        + 0.20 * c(1 - v / 0.40)
        + 0.10 * c(1 - F.abs(b - 0.5) / 0.5)
        + 0.10 * c(1 - t)
    )
    return dataset.withColumn("health_score", clip(score, 0.0, 100.0))


def scorecard_benchmarks(scored: DataFrame) -> DataFrame:
    """Per cluster: the healthiest branch (ties to the smaller key) and its margin."""
    best = F.min_by(
        F.struct(F.col("branch_key").alias("k"), F.col("overall_margin").alias("m")),
        F.struct(-F.col("health_score"), F.col("branch_key")),
    )
    return scored.groupBy("cluster").agg(best.alias("x")).select(
        "cluster", F.col("x.k").alias("benchmark_branch"), F.col("x.m").alias("benchmark_margin")
    )


def gap_profit(scored: DataFrame) -> DataFrame:
    """Adds benchmark branch and margin and the signed gap
    benchmark_margin x revenue estimate - profit estimate (nulls as 0)."""
    j = scored.join(scorecard_benchmarks(scored), "cluster", "left")
    z = F.lit(0.0)
    gap = F.coalesce("benchmark_margin", z) * F.coalesce("branch_revenue_est", z) - F.coalesce(
        "branch_profit_est", z
    )
    return j.withColumn("gap_profit", gap)


def gap_drivers(scored: DataFrame, rollup: DataFrame) -> DataFrame:
    """Item by item, what a branch earns less than its benchmark would on the same
    revenue: by selling another mix (``mix_gap``) and by earning less on the same
    items (``margin_gap``).

    Over all items both add up to the benchmark's margin times the branch's revenue
    minus its profit. Branches without revenue, or with a benchmark without any,
    give no rows. ``rollup`` should be stored, since it is read several times.
    """
    sold = rollup.filter(F.col("revenue") != 0).select("branch_key", "item", "revenue", "profit")
    totals = sold.groupBy("branch_key").agg(F.sum("revenue").alias("r"), F.sum("profit").alias("p")).filter(F.col("r") != 0)
    pairs = scored.select("branch_key", "benchmark_branch").join(totals.select("branch_key", "r"), "branch_key")
    pairs = pairs.join(totals.select(F.col("branch_key").alias("benchmark_branch"), F.col("r").alias("b"), (F.col("p") / F.col("r")).alias("m_all")), "benchmark_branch")
    # A benchmark's items meet every branch that is measured by it: as many rows as
    # the branches' own items, made from a few menus.
    theirs = sold.select(F.col("branch_key").alias("benchmark_branch"), "item", F.col("revenue").alias("b_revenue"), F.col("profit").alias("b_profit"))
    theirs = pairs.join(theirs, "benchmark_branch").select("branch_key", "item", "b_revenue", "b_profit")
    both = sold.join(theirs, ["branch_key", "item"], "full").join(pairs, "branch_key")
    z = F.lit(0.0)
    revenue, profit = F.coalesce("revenue", z), F.coalesce("profit", z)
    margin = F.when(F.col("b_revenue").isNotNull(), F.col("b_profit") / F.col("b_revenue")).otherwise(F.col("profit") / F.col("revenue"))
    share = F.coalesce("b_revenue", z) / F.col("b")
    return both.select(
        "branch_key", "item", "benchmark_branch", revenue.alias("revenue"), profit.alias("profit"),
        ((F.col("r") * share - revenue) * (margin - F.col("m_all"))).alias("mix_gap"), (revenue * margin - profit).alias("margin_gap"),
    )


def cluster_summary(scored: DataFrame) -> DataFrame:
    """Size, mean features, mean health, revenue and dip, and benchmark name per cluster."""
    a = scored.groupBy("cluster").agg(
        F.count("*").alias("count"),
        F.avg("overall_margin").alias("avg_margin"),
        F.avg("growth_rate").alias("avg_growth"),
        F.avg("volatility").alias("avg_volatility"),
        F.avg("beverage_share").alias("avg_bev_share"),
        F.avg("food_share").alias("avg_food_share"),
        F.avg("top5_profit_share").alias("avg_top5_profit_share"),
        F.avg("health_score").alias("avg_health_score"),
        F.avg("avg_monthly_revenue").alias("avg_revenue"),
        F.avg("may_june_drop").alias("avg_may_june_drop"),
        F.min_by(F.col("branch_key"), F.struct(-F.col("health_score"), F.col("branch_key"))).alias("bk"),
    )
    return a.withColumn("best_branch_name", display_name(F.col("bk"))).drop("bk")


def portfolio_kpis(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count("*").alias("branches"),
        F.sum("branch_revenue_est").alias("total_revenue"),
        F.avg("health_score").alias("avg_health_score"),
        F.sum("gap_profit").alias("total_gap_profit"),
        F.min_by(F.col("branch"), F.struct(F.col("health_score"), F.col("branch_key"))).alias(
            "least_healthy_branch"
        ),
    )


def branch_listing(scored: DataFrame) -> DataFrame:
    """The fifteen-column published listing with renamed, rounded metrics."""
    r = F.round
    return scored.select(
        "branch",
        "cluster",
        r("health_score", 2).alias("health_score"),
        r("gap_profit", 2).alias("gap_profit"),
        r("avg_monthly_revenue", 2).alias("avg_revenue"),
        r("overall_margin", 4).alias("margin"),
        r("growth_rate", 4).alias("growth"),
        r("volatility", 4).alias("volatility"),
        r("beverage_share", 4).alias("bev_share"),
        r("food_share", 4).alias("food_share"),
        r("top5_profit_share", 4).alias("top5_profit_share"),
        "sku_count",
        r("may_june_drop", 4).alias("may_june_drop"),
        r("pca_1", 4).alias("pca_1"),
        r("pca_2", 4).alias("pca_2"),
    )


def branch_search_sort(
    scored: DataFrame, term: str = "park", sort_col: str = "health_score", descending: bool = True
) -> DataFrame:
    """Branches whose display name contains ``term`` (any case), ordered by
    ``sort_col`` then name, ranked from 1."""
    kept = scored if not term else scored.filter(F.lower("branch").contains(term.lower()))
    ranked = global_rank(kept, sort_col, descending, [F.col("branch").asc()])
    return ranked.select("rank", "branch", "health_score", "cluster", "gap_profit")


def branch_detail(
    scored: DataFrame,
    points: DataFrame,
    top_items: DataFrame,
    name: str = "Quillo - Airport Concourse",
) -> DataFrame:
    """One branch's drill-down: scores, non-zero months with estimated profit,
    and its top products in rank order."""
    spark = scored.sparkSession
    key = spark.range(1).select(scorecard_key(F.lit(name), aliases={}).alias("k")).first()["k"]
    one = scored.filter(F.col("branch_key") == F.lit(key))
    months = (
        points.filter((F.col("branch_key") == F.lit(key)) & (F.col("revenue") != 0))
        .join(one.select("branch_key", "overall_margin"), "branch_key")
        .groupBy("branch_key")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.date_format("date", "yyyy-MM").alias("month"),
                        F.round("revenue", 2).alias("revenue"),
                        F.round(F.col("revenue") * F.col("overall_margin"), 2).alias("profit"),
                    )
                )
            ).alias("monthly")
        )
    )
    tops = (
        top_items.filter(F.col("branch_key") == F.lit(key))
        .groupBy("branch_key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", F.col("item").alias("product"), "qty", "profit", "margin"))
            ).alias("t")
        )
        .select(
            "branch_key",
            F.transform(
                "t",
                lambda s: F.struct(
                    s["product"].alias("product"), s["qty"].alias("qty"), s["profit"].alias("profit"),
                    s["margin"].alias("margin"),
                ),
            ).alias("top_products"),
        )
    )
    empty_m = F.array().cast("array<struct<month:string,revenue:double,profit:double>>")
    empty_t = F.array().cast("array<struct<product:string,qty:double,profit:double,margin:double>>")
    return (
        one.join(months, "branch_key", "left")
        .join(tops, "branch_key", "left")
        .select(
            "branch",
            "cluster",
            F.round("health_score", 2).alias("health_score"),
            F.round("gap_profit", 2).alias("gap_profit"),
            F.coalesce("monthly", empty_m).alias("monthly"),
            F.coalesce("top_products", empty_t).alias("top_products"),
        )
    )
