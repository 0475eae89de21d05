"""Loading saved branch-month tables from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.functions import plain_number_or_zero, strip_ws
from branchlens.sources.loaders import MONTH_ABBRS

PANEL_KEYS = ("branch_id", "date")


def month_start(text: Column) -> Column:
    """First day of a month printed as ``Jan 2025`` (any case), or a date printed
    as ``2025-01-31``; null for anything else."""
    text = F.lower(strip_ws(text))
    month = F.array_position(F.array(*map(F.lit, MONTH_ABBRS)), F.substring(text, 1, 3)).cast("int")
    year = F.substring(text, -4, 4)
    named = text.rlike(r"^[a-z]{3}\s+[0-9]{4}$") & (month > 0)
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    return F.when(named, F.make_date(F.when(named, year).cast("int"), F.when(named, month), F.lit(1))).otherwise(iso)


def load_panel(saved: DataFrame) -> DataFrame:
    """A saved branch-month table (branch_id, date and measures, all text) in types.

    Every row stays, and each cell fails on its own: a date that cannot be read is
    null, a measure that is no plain or exponent number is 0.
    """
    missing = [c for c in PANEL_KEYS if c not in saved.columns]
    if missing:
        raise ValueError(f"panel: missing required columns {missing}")
    measures = [plain_number_or_zero(F.col(c)).alias(c) for c in saved.columns if c not in PANEL_KEYS]
    return saved.select(F.col("branch_id").cast("string").alias("branch_id"), month_start(F.col("date").cast("string")).alias("date"), *measures)
