"""One run that rebuilds everything the dashboard serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.operators import scorecard as sc
from branchlens.plans.bundles import bundle_suggestions
from branchlens.plans.scorecard import branch_monthly_series, scored_branches
from branchlens.sources.published import publish_tables
from branchlens.sources.storage import persist_shared, shared_work_dir


def monthly_with_profit(series: DataFrame, scored: DataFrame) -> DataFrame:
    """Monthly revenue with profit at each branch's overall margin (0 if unknown)."""
    margins = scored.select("branch_key", "overall_margin")
    profit = F.col("revenue") * F.coalesce("overall_margin", F.lit(0.0))
    return series.join(margins, "branch_key", "left").select("branch_key", "month", "revenue", profit.alias("profit"))


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild scored branches, monthly series and bundles, publish them together
    and return the rows of each table.

    The tables are CSV files with headers below ``out_dir``, by default a new folder
    in the shared checkpoint folder; see ``branchlens.sources.published``. A run
    replaces the tables of the run before and appends nothing.
    """
    # Clusters depend on the fit, so both tables must come from the same one.
    scored = persist_shared(scored_branches(spark, tables_dir))
    tables = {
        "branches_scored": sc.branch_listing(scored),
        "branch_monthly": monthly_with_profit(branch_monthly_series(spark, tables_dir), scored),
        "bundles": bundle_suggestions(spark, tables_dir),
    }
    rows = publish_tables(spark, tables, out_dir or shared_work_dir(spark, "dashboard"))
    return spark.createDataFrame(list(rows.items()), "output string, rows long")
