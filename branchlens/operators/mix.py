"""Category and product mix of each branch (scorecard family).

Inputs are the loaded exports (``load_category_summary`` /
``load_product_profitability``), already keyed and parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions import beverage_flag, food_flag, modifier_flag, sdiv


def category_mix(categories: DataFrame) -> DataFrame:
    """Totals, beverage and food parts, shares and margin per branch key."""
    rev = F.col("revenue_true")
    prof = F.col("total_profit")
    bev = beverage_flag(F.col("category"))
    food = food_flag(F.col("category"))
    a = categories.groupBy("branch_key").agg(
        F.sum(rev).alias("total_revenue"),
        F.sum(prof).alias("total_profit"),
        F.sum(F.when(bev, rev).otherwise(0.0)).alias("beverage_revenue"),
        F.sum(F.when(food, rev).otherwise(0.0)).alias("food_revenue"),
        F.sum(F.when(bev, prof).otherwise(0.0)).alias("beverage_profit"),
        F.sum(F.when(food, prof).otherwise(0.0)).alias("food_profit"),
    )
    tr = F.col("total_revenue")
    return a.select(
        "*",
        sdiv(F.col("beverage_revenue"), tr).alias("beverage_share"),
        sdiv(F.col("food_revenue"), tr).alias("food_share"),
        sdiv(F.col("total_profit"), tr).alias("overall_margin"),
    )


def product_rollup(products: DataFrame) -> DataFrame:
    """Quantity, revenue, profit and margin per (branch key, case-sensitive item)."""
    a = products.groupBy("branch_key", "item").agg(
        F.sum("qty").alias("qty"),
        F.sum("revenue_true").alias("revenue"),
        F.sum("total_profit").alias("profit"),
    )
    return a.withColumn("margin", sdiv(F.col("profit"), F.col("revenue")))


def product_summary(products: DataFrame) -> DataFrame:
    """Profit, revenue, distinct items and modifier share of quantity per key."""
    mod = modifier_flag(F.col("item"))
    a = products.groupBy("branch_key").agg(
        F.sum("total_profit").alias("total_profit"),
        F.sum("revenue_true").alias("total_revenue"),
        F.countDistinct("item").cast("long").alias("sku_count"),
        F.sum(F.when(mod, F.col("qty")).otherwise(0.0)).alias("mod_qty"),
        F.sum("qty").alias("all_qty"),
    )
    return a.select(
        "branch_key",
        "total_profit",
        "total_revenue",
        "sku_count",
        sdiv(F.col("mod_qty"), F.col("all_qty")).alias("modifier_rate"),
    )


def _ranked_items(rollup: DataFrame) -> DataFrame:
    # One branch's menu is bounded; ranking is per branch, and Spark pushes the
    # rank limit below the shuffle (WindowGroupLimit) when a cut follows.
    w = Window.partitionBy("branch_key").orderBy(F.col("profit").desc(), F.col("item").asc())
    return rollup.withColumn("rank", F.row_number().over(w))


def top_products(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The k most profitable items per branch, ties to the smaller item text."""
    return (
        _ranked_items(rollup)
        .filter(F.col("rank") <= k)
        .select("branch_key", "rank", "item", "qty", "profit", "margin")
    )


def top5_profit_share(rollup: DataFrame, k: int = 5) -> DataFrame:
    """Share of item profit earned by the k most profitable items (unclipped)."""
    total = rollup.groupBy("branch_key").agg(F.sum("profit").alias("all_profit"))
    top = (
        _ranked_items(rollup)
        .filter(F.col("rank") <= k)
        .groupBy("branch_key")
        .agg(F.sum("profit").alias("top_profit"))
    )
    return total.join(top, "branch_key", "left").select(
        "branch_key",
        sdiv(F.coalesce(F.col("top_profit"), F.lit(0.0)), F.col("all_profit")).alias(
            "top5_profit_share"
        ),
    )


def keyword_flags(categories: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (kind, text) with beverage, food and modifier flags."""
    texts = categories.select(F.lit("category").alias("kind"), F.col("category").alias("text")).union(
        items.select(F.lit("item").alias("kind"), F.col("item").alias("text"))
    )
    t = F.col("text")
    return texts.distinct().select(
        "kind",
        "text",
        beverage_flag(t).alias("beverage"),
        food_flag(t).alias("food"),
        modifier_flag(t).alias("modifier"),
    )
