"""Monthly revenue: wide-to-long melt, the allocated peer panel, and the
scorecard's trend and seasonal-dip features.

The wide exports have one column per month. Month columns are recognised from
the schema (a plan-time fact), and melted with one ``inline`` over an array of
(date, cell) structs, so the melt is a narrow projection with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.functions import (
    clip,
    peer_key,
    peer_key_valid,
    peer_number,
    sdiv,
    strip_ws,
)
from branchlens.functions.mathx import finite_or_zero
from branchlens.sources.conform import aliases_for, find_column, require_columns
from branchlens.sources.loaders import month_of_column


def month_columns(columns) -> list[tuple[str, dt.date]]:
    """(column, first day of month) for month-named columns, in calendar order."""
    found = []
    for c in columns:
        ym = month_of_column(c)
        if ym is not None:
            found.append((c, dt.date(ym[0], ym[1], 1)))
    return sorted(found, key=lambda t: t[1])


def melt_months(df: DataFrame, id_cols: list[Column], parse) -> DataFrame:
    """Long (ids..., date, value) rows from a wide table, one per month column."""
    months = month_columns(df.columns)
    if not months:
        raise ValueError("no month columns found")
    # Melt the raw cells first and parse the single value column afterwards,
    # so the parsing expression is generated once rather than per month.
    cells = F.array(
        *[F.struct(F.lit(d).alias("date"), F.col(c).cast("string").alias("cell")) for c, d in months]
    )
    melted = df.select(*id_cols, F.inline(cells))
    keep = [c for c in melted.columns if c != "cell"]
    return melted.select(*keep, parse(F.col("cell")).alias("value"))


# ---------------------------------------------------------------- peer panel


def monthly_unpivot(monthly_export: DataFrame) -> DataFrame:
    """Long branch-month revenue under the peer key; zero months kept."""
    src = find_column(monthly_export.columns, aliases_for("monthly_export", "branch"))
    if src is None:
        raise ValueError("monthly_export: no branch column")
    keyed = monthly_export.withColumn("__key", peer_key(F.col(src))).filter(
        peer_key_valid(F.col("__key"))
    )
    long = melt_months(keyed, [F.col("__key").alias("branch_id")], peer_number)
    return long.groupBy("branch_id", "date").agg(F.sum("value").alias("revenue"))


def branch_ratio_parts(category_export: DataFrame) -> DataFrame:
    """Per peer key: summed cost, profit, revenue and exact food / beverage revenue."""
    f = require_columns(
        category_export.columns, "category_export", ("branch", "category", "total_cost", "total_profit")
    )
    rows = category_export.select(
        peer_key(F.col(f["branch"])).alias("branch_id"),
        F.lower(strip_ws(F.col(f["category"]))).alias("category"),
        peer_number(F.col(f["total_cost"])).alias("cost"),
        peer_number(F.col(f["total_profit"])).alias("profit"),
    ).withColumn("revenue", F.col("cost") + F.col("profit"))
    return rows.groupBy("branch_id").agg(
        F.sum("cost").alias("cost"),
        F.sum("profit").alias("profit"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(F.col("category") == "food", F.col("revenue")).otherwise(0.0)).alias("food_revenue"),
        F.sum(F.when(F.col("category") == "beverages", F.col("revenue")).otherwise(0.0)).alias(
            "beverage_revenue"
        ),
    )


def branch_ratios(category_export: DataFrame) -> DataFrame:
    """Per peer key: profit ratio and exact food / beverage revenue shares."""
    p = branch_ratio_parts(category_export)
    pos = F.col("revenue") > 0
    return p.select(
        "branch_id",
        F.when(pos, F.col("profit") / F.col("revenue")).otherwise(0.0).alias("profit_ratio"),
        F.when(pos, F.col("food_revenue") / F.col("revenue")).otherwise(0.0).alias("food_share"),
        F.when(pos, F.col("beverage_revenue") / F.col("revenue")).otherwise(0.0).alias("beverage_share"),
    )


def branch_profit_ratio(category_export: DataFrame) -> DataFrame:
    return branch_ratios(category_export).select("branch_id", "profit_ratio")


def category_share_pivot(category_export: DataFrame) -> DataFrame:
    return branch_ratios(category_export).select("branch_id", "food_share", "beverage_share")


def allocate_panel(monthly_long: DataFrame, ratios: DataFrame) -> DataFrame:
    """Monthly revenue with profit and food / beverage revenue allocated by the
    branch's constant category ratios (0 for branches absent from the ratios).

    ``ratios`` has one row per branch; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    j = monthly_long.join(ratios, "branch_id", "left")
    r = F.col("revenue")
    return j.select(
        "branch_id",
        "date",
        "revenue",
        (r * F.coalesce(F.col("profit_ratio"), F.lit(0.0))).alias("profit"),
        (r * F.coalesce(F.col("food_share"), F.lit(0.0))).alias("food_revenue"),
        (r * F.coalesce(F.col("beverage_share"), F.lit(0.0))).alias("beverage_revenue"),
    )


def branch_monthly_panel(monthly_export: DataFrame, category_export: DataFrame) -> DataFrame:
    return allocate_panel(monthly_unpivot(monthly_export), branch_ratios(category_export))


PANEL_COLUMNS = ("branch_id", "date", "revenue", "profit", "food_revenue", "beverage_revenue")


def branch_features(panel: DataFrame) -> DataFrame:
    """Peer features per branch from the allocated panel (zero months kept).

    growth = (last - first) / first over months in date order (0 if first is
    0); volatility = sample std / mean; non-finite results become 0.
    """
    missing = [c for c in PANEL_COLUMNS if c not in panel.columns]
    if missing:
        raise ValueError(f"panel: missing required columns {missing}")
    a = panel.groupBy("branch_id").agg(
        F.avg("revenue").alias("avg_revenue"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.sum("food_revenue").alias("food_total"),
        F.sum("beverage_revenue").alias("beverage_total"),
        F.stddev_samp("revenue").alias("std_revenue"),
        F.min_by("revenue", "date").alias("first_rev"),
        F.max_by("revenue", "date").alias("last_rev"),
    )
    tr = F.col("total_revenue")
    return a.select(
        "branch_id",
        finite_or_zero(F.col("avg_revenue")).alias("avg_revenue"),
        finite_or_zero(tr).alias("total_revenue"),
        finite_or_zero(F.col("total_profit")).alias("total_profit"),
        finite_or_zero(sdiv(F.col("total_profit"), tr)).alias("margin"),
        finite_or_zero(sdiv(F.col("last_rev") - F.col("first_rev"), F.col("first_rev"))).alias("growth"),
        finite_or_zero(sdiv(F.col("std_revenue"), F.col("avg_revenue"))).alias("volatility"),
        finite_or_zero(sdiv(F.col("food_total"), tr)).alias("food_share"),
        finite_or_zero(sdiv(F.col("beverage_total"), tr)).alias("beverage_share"),
    )


def panel_coverage(panel: DataFrame) -> DataFrame:
    per = panel.groupBy("branch_id").agg(F.countDistinct("date").alias("n"))
    return per.agg(
        F.count("*").alias("branches"),
        F.min("n").cast("long").alias("min_months"),
        F.max("n").cast("long").alias("max_months"),
    )


# ------------------------------------------------------- scorecard features


def scorecard_month_points(monthly_loaded: DataFrame) -> DataFrame:
    """Every (branch_key, date, revenue) of the loaded wide export, month
    columns summed over rows that share a key; zero months included."""
    months = month_columns(monthly_loaded.columns)
    if not months:
        return monthly_loaded.sparkSession.createDataFrame(
            [], "branch_key string, date date, revenue double"
        )
    long = melt_months(monthly_loaded, [F.col("branch_key")], lambda c: c.cast("double"))
    return long.groupBy("branch_key", "date").agg(F.sum("value").alias("revenue"))


def branch_monthly_series(points: DataFrame) -> DataFrame:
    """Non-zero monthly revenue points as (branch_key, ``YYYY-MM``, revenue)."""
    return points.filter(F.col("revenue") != 0).select(
        "branch_key", F.date_format("date", "yyyy-MM").alias("month"), "revenue"
    )


def branch_trend_features(points: DataFrame) -> DataFrame:
    """Scorecard trend features over the non-zero months of each key.

    Keys whose months are all zero keep a row of zeros.
    """
    nz = F.col("revenue") != 0
    v = F.when(nz, F.col("revenue"))
    a = points.groupBy("branch_key").agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.sum(v).alias("total"),
        F.stddev_pop(v).alias("std"),
        F.min_by(F.col("revenue"), F.when(nz, F.col("date"))).alias("first"),
        F.max_by(F.col("revenue"), F.when(nz, F.col("date"))).alias("last"),
    )
    growth = F.when(F.col("n") < 2, F.lit(0.0)).otherwise(
        clip(sdiv(F.col("last") - F.col("first"), F.abs(F.col("first"))), -1.0, 2.0)
    )
    vol = F.when(F.coalesce(F.col("mean"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        clip(sdiv(F.col("std"), F.col("mean")), 0.0, 1.5)
    )
    return a.select(
        "branch_key",
        F.coalesce(F.col("mean"), F.lit(0.0)).alias("avg_monthly_revenue"),
        F.coalesce(F.col("total"), F.lit(0.0)).alias("monthly_revenue_total"),
        growth.alias("growth_rate"),
        vol.alias("volatility"),
    )


def branch_period_drop(
    monthly_loaded: DataFrame, base: dt.date = dt.date(2025, 4, 1), later: dt.date = dt.date(2025, 6, 1)
) -> DataFrame:
    """(base - later) / base revenue per key, clipped to [-1, 1]; 0 when
    either month is zero or absent. Defaults compare April with June 2025."""
    cols = dict((d, c) for c, d in month_columns(monthly_loaded.columns))
    b = F.col(cols[base]).cast("double") if base in cols else F.lit(0.0)
    l = F.col(cols[later]).cast("double") if later in cols else F.lit(0.0)
    a = monthly_loaded.groupBy("branch_key").agg(F.sum(b).alias("b"), F.sum(l).alias("l"))
    drop = F.when((F.col("b") == 0) | (F.col("l") == 0), F.lit(0.0)).otherwise(
        clip((F.col("b") - F.col("l")) / F.col("b"), -1.0, 1.0)
    )
    return a.select("branch_key", drop.alias("may_june_drop"))
