"""Printed report exports to tidy tables, and the studies run straight from
the printed reports."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.functions import scorecard_key
from branchlens.operators import monthly as mo
from branchlens.operators import reports as rp
from branchlens.sources import read_table, write_table_csv

REPORTS = ("category_report", "item_report", "group_report")
WINDOW_START = dt.date(2025, 1, 1)
WINDOW_END = dt.date(2026, 1, 1)


def report_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names declared on the header line of every category, item and group report file."""
    parts = [rp.report_headers(read_table(spark, tables_dir, n)) for n in REPORTS]
    return reduce(DataFrame.unionByName, parts)


def category_report_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category report data lines without preamble, headers, page, date and footer lines or spacer cells."""
    return rp.category_report_body(read_table(spark, tables_dir, "category_report"))


def item_report_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of each item report file hold numbers."""
    return rp.item_report_numeric_columns(read_table(spark, tables_dir, "item_report"))


def monthly_report_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value row per branch cell, year and month of the stacked monthly report."""
    return rp.monthly_report_long(read_table(spark, tables_dir, "monthly_report")).select(
        "branch", "year", "month", "value"
    )


def monthly_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report revenue per cleaned branch and month inside the reporting window."""
    long = rp.monthly_report_long(read_table(spark, tables_dir, "monthly_report"))
    return rp.monthly_window_sum(long, WINDOW_START, WINDOW_END)


def monthly_report_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide monthly table (month columns, totals, total row) cleaned from the printed report."""
    return rp.monthly_report_to_wide(monthly_window_sum(spark, tables_dir), WINDOW_START, WINDOW_END)


def category_report_to_tidy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per branch and category from the printed category report."""
    return rp.category_report_to_tidy(read_table(spark, tables_dir, "category_report"))


def item_report_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item report lines flattened into branch, department, division and item."""
    return rp.item_report_hierarchy(read_table(spark, tables_dir, "item_report")).select(
        "Branch", "Department", "Division", "Item", "values"
    )


def item_report_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item report lines flattened into four generic levels and item."""
    return rp.item_report_levels(read_table(spark, tables_dir, "item_report")).select(
        "L1", "L2", "L3", "L4", "Item", "values"
    )


def load_group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales-by-group subtotals with scorecard branch keys and display names."""
    from branchlens.sources import load_group_totals as load

    return load(rp.group_report_totals(read_table(spark, tables_dir, "group_report")))


def group_report_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales-by-group item lines with their branch, division and group."""
    return rp.group_report_items(read_table(spark, tables_dir, "group_report"))


def group_report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales-by-group subtotal lines with their level and name."""
    return rp.group_report_totals(read_table(spark, tables_dir, "group_report"))


def _as_text(df: DataFrame) -> DataFrame:
    """Numbers printed as plain decimal text, as a CSV round trip gives them."""
    return df.select(
        *[
            F.format_string("%.2f", F.col(f.name)).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def cleaned_exports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(wide monthly, tidy category, product) tables cleaned from the printed
    reports, all as text like the tidy exports.

    Months are summed by the scorecard's branch key, which takes a brand and any
    dash off a label, so that a branch printed in two ways is one row.
    """
    long = rp.monthly_report_long(read_table(spark, tables_dir, "monthly_report"))
    sums = rp.monthly_window_sum(long, WINDOW_START, WINDOW_END, scorecard_key)
    wide = _as_text(rp.monthly_report_to_wide(sums, WINDOW_START, WINDOW_END))
    cats = category_report_to_tidy(spark, tables_dir)
    prods = rp.item_report_to_product_export(read_table(spark, tables_dir, "item_report"))
    if out_dir:
        write_table_csv(wide, os.path.join(out_dir, "monthly_sales_clean"))
        write_table_csv(cats, os.path.join(out_dir, "category_summary_clean"))
        write_table_csv(prods, os.path.join(out_dir, "product_profitability_clean"))
    return wide, cats, prods


def peer_analysis_from_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole peer study from the printed monthly and category reports."""
    from branchlens.plans.peer import score_peers

    wide = _as_text(monthly_report_to_wide(spark, tables_dir))
    cats = category_report_to_tidy(spark, tables_dir)
    if out_dir:
        write_table_csv(wide, os.path.join(out_dir, "monthly_sales_clean"))
        write_table_csv(cats, os.path.join(out_dir, "category_summary_clean"))
    panel = mo.branch_monthly_panel(wide, cats)
    if out_dir:
        write_table_csv(panel, os.path.join(out_dir, "branch_monthly_panel"))
    return score_peers(mo.branch_features(panel), out_dir)
