"""Bundle suggestions from monthly item sales and till receipts."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.operators import baskets as bk
from branchlens.operators import bundles as bu
from branchlens.sources import read_table, write_table_csv
from branchlens.sources.storage import persist_shared, shared_work_dir


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_sales")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_lines")


def _rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bu.item_rollup(bu.item_sales_current(_sales(spark, tables_dir)))


def item_sales_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current item sales: the latest restatement per branch, item and month."""
    return bu.item_sales_current(_sales(spark, tables_dir))


def item_unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item-sales row with unit price, unit cost, unit profit and unit margin (undefined as 0)."""
    return bu.item_unit_economics(_sales(spark, tables_dir))


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each receipt's basket: sorted distinct item ids per branch and receipt."""
    return bk.basket_table(_lines(spark, tables_dir))


def baskets_without_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets by customer and day, and by day alone, for sales without receipt numbers."""
    return bk.baskets_without_receipts(_lines(spark, tables_dir))


def pair_support_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support and lift of every item pair bought together at a branch."""
    return bk.pair_support_lift(_lines(spark, tables_dir))


def item_comovement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-movement of every item pair's monthly units within a branch, the affinity used without receipts."""
    return bk.comovement(bk.item_month_units(bu.item_sales_current(_sales(spark, tables_dir))))


def slow_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items at or below their branch's 30th percentile of units."""
    return bu.slow_sellers(_rollup(spark, tables_dir)).select("branch_id", "item_id", "units", "threshold")


def anchor_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's top-30 anchors: strong sellers (70th percentile of units) with unit margin of at least 10%."""
    return bu.anchor_items(_rollup(spark, tables_dir)).select(
        "branch_id", "item_id", "units", "unit_margin", "strength", F.col("rank").cast("int").alias("rank")
    )


def bundle_thresholds_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 30th and 70th unit percentiles per branch, for branches too large for exact ones."""
    return bu.bundle_thresholds_approx(_rollup(spark, tables_dir))


def _scored(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rollup = _rollup(spark, tables_dir)
    cands = bu.candidate_pairs(rollup)
    return bu.score_candidates(bu.basket_affinity(cands, _lines(spark, tables_dir))), rollup


def bundle_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slow seller with every other anchor of its branch, with basket support, lift and score."""
    scored, _ = _scored(spark, tables_dir)
    return scored.select("branch_id", "slow_id", "anchor_id", "support", "lift", "score")


def best_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-scoring anchor for each slow seller."""
    scored, _ = _scored(spark, tables_dir)
    return bu.best_anchor(scored).select("branch_id", "slow_id", "anchor_id", "score", "support", "lift")


def bundle_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slow seller's best bundle priced under the target margin and discount cap; profitable ones only."""
    scored, _ = _scored(spark, tables_dir)
    return bu.bundle_pricing(bu.best_anchor(scored)).select(
        "branch_id", "slow_id", "anchor_id", "full_price", "full_cost", "discount", "bundle_price",
        "expected_profit", "loss_maker",
    )


def bundle_suggestions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to ten profitable bundles per branch from item sales and till receipts, also
    written as CSV (by default to the shared checkpoint folder)."""
    out = persist_shared(bu.bundle_suggestions(_sales(spark, tables_dir), _lines(spark, tables_dir)))
    write_table_csv(out, os.path.join(out_dir or shared_work_dir(spark, "bundles"), "bundle_suggestions"))
    return out


def bundle_backtest(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Bundles made from what was known at a past date, held against later receipts."""
    return bu.bundle_backtest(_sales(spark, tables_dir), _lines(spark, tables_dir), cutoff)


def bundle_suggestions_time_affinity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bundle suggestions when no receipts exist, with monthly co-movement as the affinity."""
    out = bu.bundle_suggestions(_sales(spark, tables_dir), None)
    if out_dir:
        write_table_csv(out, os.path.join(out_dir, "bundle_suggestions"))
    return out


def _one_branch(df: DataFrame, branch_id: str) -> DataFrame:
    """Rows whose branch id reads exactly as ``branch_id``. A canonical integer
    text also becomes an integer predicate that the Parquet scan can use."""
    cond = F.col("branch_id").cast("string") == F.lit(branch_id)
    if re.fullmatch(r"-?[1-9][0-9]{0,17}|0", branch_id):
        cond = (F.col("branch_id") == F.lit(int(branch_id))) & cond
    return df.filter(cond)


def bundles_for_branch(spark: SparkSession, tables_dir: str, branch_id: str = "7") -> DataFrame:
    """One branch's suggestions. Every bundle step works within a branch, so
    both inputs are cut to that branch before any work."""
    out = bu.bundle_suggestions(
        _one_branch(_sales(spark, tables_dir), branch_id), _one_branch(_lines(spark, tables_dir), branch_id)
    )
    return bu.bundles_for_branch(out, branch_id)
