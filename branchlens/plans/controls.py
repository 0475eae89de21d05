"""Checks of the inputs against each other, run before anyone relies on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators import controls as co
from branchlens.sources import read_table


def item_sales_till_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported monthly item sales beside what the tills recorded."""
    return co.item_sales_till_check(read_table(spark, tables_dir, "receipt_lines"), read_table(spark, tables_dir, "item_sales"))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's revenue by every printed report, recomputed and as printed."""
    names = ("monthly_report", "category_report", "item_report", "group_report")
    return co.report_reconciliation(*[read_table(spark, tables_dir, n) for n in names])


def scorecard_input_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, misread and repeated inputs of the scorecard by branch and column."""
    names = ("monthly_export", "category_export", "product_export")
    return co.scorecard_input_faults(*[read_table(spark, tables_dir, n) for n in names])
