"""Scorecard loaders for the three tidy exports.

Each loader cleans branch labels to the scorecard key, removes non-branch
rows, and parses printed measures leniently. Revenue is taken as cost plus
profit because the printed price column is unreliable for large totals.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions import (
    display_name,
    lenient_number,
    scorecard_key,
    scorecard_key_valid,
    strip_ws,
)
from branchlens.functions.text import SCORECARD_ALIASES
from branchlens.sources.conform import find_column, aliases_for, require_columns

MONTH_ABBRS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _keyed(df: DataFrame, branch_col: str, aliases: Mapping[str, str] = SCORECARD_ALIASES) -> DataFrame:
    key = scorecard_key(F.col(branch_col), aliases=aliases)
    return (
        df.withColumn("branch_key", key)
        .filter(scorecard_key_valid(F.col("branch_key")))
        .withColumn("branch", display_name(F.col("branch_key")))
    )


def load_monthly_sales(df: DataFrame, aliases: Mapping[str, str] = SCORECARD_ALIASES) -> DataFrame:
    """Wide monthly export with scorecard keys and month columns parsed leniently.
    ``aliases`` replaces whole keys, such as known misspellings."""
    src = find_column(df.columns, aliases_for("monthly_export", "branch"))
    if src is None:
        raise ValueError("monthly_export: no branch column")
    month_cols = [c for c in df.columns if c != src and any(m in c.lower() for m in MONTH_ABBRS)]
    cols = []
    for c in df.columns:
        if c == src:
            cols.append(F.col(c).alias("branch_raw"))
        elif c in month_cols:
            cols.append(lenient_number(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    base = df.select(*cols, F.col(src).alias("__branch_src"))
    return _keyed(base, "__branch_src", aliases).drop("__branch_src")


def _load_facts(df: DataFrame, table: str, label: str) -> DataFrame:
    found = require_columns(df.columns, table, ("branch", label, "total_cost", "total_profit"))
    qty = find_column(df.columns, aliases_for(table, "qty"))
    price = find_column(df.columns, aliases_for(table, "total_price"))
    label_expr = strip_ws(F.col(found[label]))
    if label == "category":
        label_expr = F.lower(label_expr)
    cost = lenient_number(F.col(found["total_cost"]))
    profit = lenient_number(F.col(found["total_profit"]))
    out = df.select(
        F.col(found["branch"]).alias("__branch_src"),
        label_expr.alias(label),
        (lenient_number(F.col(qty)) if qty else F.lit(0.0)).alias("qty"),
        cost.alias("total_cost"),
        profit.alias("total_profit"),
        (lenient_number(F.col(price)) if price else F.lit(0.0)).alias("total_price_raw"),
    )
    return _keyed(out, "__branch_src").select(
        "branch_key",
        "branch",
        label,
        "qty",
        "total_cost",
        "total_profit",
        "total_price_raw",
        (F.col("total_cost") + F.col("total_profit")).alias("revenue_true"),
    )


def load_category_summary(df: DataFrame) -> DataFrame:
    """Category export in canonical columns; category trimmed and lower-cased."""
    return _load_facts(df, "category_export", "category")


def load_product_profitability(df: DataFrame) -> DataFrame:
    """Product export in canonical columns; item trimmed with its case kept."""
    return _load_facts(df, "product_export", "item")


def load_group_totals(df: DataFrame | None) -> DataFrame | None:
    """Optional subtotal table with scorecard branch keys; ``None`` stays
    ``None`` and a table without a branch column gives no rows."""
    if df is None:
        return None
    src = find_column(df.columns, aliases_for("monthly_export", "branch"))
    if src is None:
        return df.limit(0).withColumn("branch_key", F.lit(None).cast("string")).withColumn(
            "branch", F.lit(None).cast("string")
        )
    return _keyed(df.withColumnRenamed(src, "branch_raw"), "branch_raw")


def month_of_column(name: str) -> tuple[int, int] | None:
    """(year, month) for column names like ``jan_2025`` or ``Jan 2025``."""
    m = re.fullmatch(r"([A-Za-z]{3})[_\s]+(\d{4})", name.strip())
    if not m or m.group(1).lower() not in MONTH_ABBRS:
        return None
    return int(m.group(2)), MONTH_ABBRS.index(m.group(1).lower()) + 1
