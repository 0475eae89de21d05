"""Control totals and input checks: where two sources that should agree differ,
and where inputs are read as something they do not say.

Nothing here corrects a value. Each check returns both sides, or the faults by
place and kind, so that a person can decide what to mend.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.functions import lenient_number, scorecard_key, scorecard_key_valid, strip_ws
from branchlens.operators import reports as rp
from branchlens.operators.bundles import item_sales_current
from branchlens.sources.conform import aliases_for, find_column, require_columns
from branchlens.sources.loaders import MONTH_ABBRS

# ------------------------------------------------------- sales against tills


def till_sales(lines: DataFrame) -> DataFrame:
    """(branch_id, item_id, month, till_units, till_revenue) from till lines.

    Copies of a line, known by its receipt and line number, count once; voids
    count negative and unknown amounts as 0. The month is that of the trading day.
    """
    once = lines.filter(F.col("item_id").isNotNull()).select(
        "receipt_id", "line_no", "branch_id", F.col("item_id").cast("string").alias("item_id"),
        F.trunc("business_date", "month").alias("month"), "qty", "line_amount",
    ).dropDuplicates(["receipt_id", "line_no"])
    return once.groupBy("branch_id", "item_id", "month").agg(
        F.sum("qty").alias("till_units"), F.sum(F.coalesce("line_amount", F.lit(0.0))).alias("till_revenue")
    )


def item_sales_till_check(lines: DataFrame, item_sales: DataFrame) -> DataFrame:
    """Reported monthly sales beside what the tills recorded, one row per branch,
    item and month known to either; ``found_in`` says which."""
    keys = ["branch_id", "item_id", "month"]
    tills = till_sales(lines).withColumn("in_tills", F.lit(True))
    reports = item_sales_current(item_sales).select(
        "branch_id", F.col("item_id").cast("string").alias("item_id"), "month",
        F.col("units_sold").alias("reported_units"), F.col("revenue").alias("reported_revenue"), F.lit(True).alias("in_reports"),
    )
    found_in = F.when(F.col("in_reports").isNull(), "tills").when(F.col("in_tills").isNull(), "reports").otherwise("both")
    return tills.join(reports, keys, "full").select(
        *keys, found_in.alias("found_in"), "till_units", "till_revenue", "reported_units", "reported_revenue"
    )


# ---------------------------------------------------- reports against reports


def category_printed_totals(report: DataFrame) -> DataFrame:
    """(label, cost, profit) of each branch's printed total lines, with the branch
    label carried down to them."""
    label = F.lower(rp.first_cell())
    named = F.when(label.contains(rp.BRAND), rp.first_cell())
    lines = rp.carry_down(rp.category_report_body(report), {"label": named})
    cell = lambda i: lenient_number(F.get("cells", F.lit(i)))
    return lines.filter(strip_ws(label).startswith("total by branch")).select("label", cell(3).alias("cost"), cell(5).alias("profit"))


def report_items(report: DataFrame) -> DataFrame:
    """(label, cost, profit) of the item report's items. A line that is named
    ``Total`` and its own division, department or branch is a subtotal."""
    rows = rp.item_report_hierarchy(report)
    name = F.lower(F.regexp_replace("Item", r"(?i)^total\s+(by\s+\w+:?\s*)?", ""))
    levels = [F.lower(F.coalesce(F.col(c), F.lit(""))) for c in ("Division", "Department", "Branch")]
    subtotal = F.col("Item").rlike(r"(?i)^total\s") & (name.isin(*levels) | F.col("Division").isNull())
    value = lambda c: F.coalesce(F.try_element_at("values", F.lit(c)), F.lit(0.0))
    return rows.filter(~subtotal).select(F.col("Branch").alias("label"), value("Total Cost").alias("cost"), value("Total Profit").alias("profit"))


def group_printed_totals(report: DataFrame) -> DataFrame:
    """(label, amount) of each branch's printed total lines in a sales-by-group report."""
    lines = rp.group_report_lines(report).filter(F.col("label").startswith("Total by Branch"))
    return lines.select(F.col("Branch").alias("label"), lenient_number(F.element_at("cells", -1)).alias("amount"))


def report_reconciliation(monthly: DataFrame, category: DataFrame, item: DataFrame, group: DataFrame, year: int = 2025) -> DataFrame:
    """Each branch's revenue as every printed report gives it: recomputed from its
    lines and, where the report prints branch totals, as printed.

    A column is null where its report has no such line for the branch; a line
    without a readable number counts as 0. Lines above a file's first branch belong
    to none.
    """
    months = rp.monthly_report_long(monthly).filter(F.col("year") == year)
    tidy = rp.category_report_to_tidy(category)
    both = F.col("cost") + F.col("profit")
    parts = {
        "monthly_revenue": months.select(F.col("branch").alias("label"), F.col("value").alias("amount")),
        "category_revenue": tidy.select(
            F.col("Branch").alias("label"), (lenient_number(F.col("Total Cost")) + lenient_number(F.col("Total Profit"))).alias("amount")
        ),
        "category_printed": category_printed_totals(category).select("label", both.alias("amount")),
        "item_revenue": report_items(item).select("label", both.alias("amount")),
        "group_revenue": rp.group_report_items(group).select(F.col("Branch").alias("label"), F.col("Total Amount").alias("amount")),
        "group_printed": group_printed_totals(group),
    }
    # Summed per report before the reports meet, so that only one row per branch
    # and report takes part in the last step.
    sums = [
        df.filter(F.col("label").isNotNull())
        .groupBy(scorecard_key(F.col("label")).alias("branch_key"))
        .agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount"))
        .select("branch_key", F.lit(name).alias("source"), "amount")
        for name, df in parts.items()
    ]
    own = lambda name: F.sum(F.when(F.col("source") == name, F.col("amount"))).alias(name)
    return reduce(DataFrame.unionByName, sums).groupBy("branch_key").agg(*[own(name) for name in parts])


# ------------------------------------------------------------- input faults

# A dash or a plain printed number, with any commas and an optional percent sign.
READABLE = r"^(-|-?(?=[^0-9]*[0-9])[0-9,]*\.?[0-9,]*%?)$"


def cell_fault(cell: Column) -> Column:
    """``missing``, ``misread``, or null for a cell that reads as what it says."""
    text = strip_ws(cell.cast("string"))
    return F.when(F.coalesce(text, F.lit("")) == "", "missing").when(~text.rlike(READABLE), "misread")


def input_faults(export: DataFrame, name: str, branch: str, measures: list[str]) -> DataFrame:
    """(export, branch_key, column_name, fault, occurrences) of one export.

    ``repeated`` counts the copies of a row beyond the first, under column ``*``.
    Equal rows are counted first, so each different row is examined once.
    """
    rows = export.withColumn("__key", scorecard_key(F.col(branch))).filter(scorecard_key_valid(F.col("__key")))
    rows = rows.groupBy("__key", *export.columns).agg(F.count("*").alias("__n"))
    entry = lambda column, fault, n: F.struct(F.lit(column).alias("column_name"), fault.alias("fault"), n.alias("n"))
    cells = [entry(c, cell_fault(F.col(c)), F.col("__n")) for c in measures]
    copies = entry("*", F.when(F.col("__n") > 1, "repeated"), F.col("__n") - 1)
    found = rows.select(F.col("__key").alias("branch_key"), F.inline(F.array(*cells, copies))).filter(F.col("fault").isNotNull())
    return found.groupBy(F.lit(name).alias("export"), "branch_key", "column_name", "fault").agg(F.sum("n").alias("occurrences"))


def scorecard_input_faults(monthly: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    """Faults of every cell that the scorecard reads from the three exports."""
    branch = find_column(monthly.columns, aliases_for("monthly_export", "branch"))
    if branch is None:
        raise ValueError("monthly_export: no branch column")
    months = [c for c in monthly.columns if c != branch and any(m in c.lower() for m in MONTH_ABBRS)]
    parts = [input_faults(monthly, "monthly_export", branch, months)]
    for name, df in (("category_export", categories), ("product_export", products)):
        found = require_columns(df.columns, name, ("branch", "total_cost", "total_profit"))
        qty = find_column(df.columns, aliases_for(name, "qty"))
        measures = [*([qty] if qty else []), found["total_cost"], found["total_profit"]]
        parts.append(input_faults(df, name, found["branch"], measures))
    return reduce(DataFrame.unionByName, parts)
