"""Upserting item-sales batches into a current table keyed by branch, item and
month.

Each batch rewrites the months it touches: their rows so far merged with its own,
keeping the latest ``reported_at`` per key. The same rows in any order, split into
any batches, give the same table, and a batch run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.operators.bundles import item_sales_current
from branchlens.streaming.parts import NO_PART, PartTable


def current_item_sales(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current table, or None while it has no rows."""
    return PartTable(spark, table_dir).read()


def upsert_item_sales(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: int | None = None) -> int:
    """Merge ``batch`` into the table at ``table_dir``; returns the batch's id.

    A stream passes its own ``batch_id``, so that a replay replaces the batch.
    """
    table = PartTable(spark, table_dir)
    if batch_id is None:
        batch_id = max(table.batches(), default=-1) + 1
    month = F.date_format("month", "yyyy-MM-dd")
    earlier = None
    if table.live(batch_id):
        touched = batch.select(F.coalesce(month, F.lit(NO_PART)).alias("part")).distinct().collect()
        earlier = table.read([r["part"] for r in touched], batch_id)
    merged = earlier.select(*batch.columns).unionByName(batch) if earlier is not None else batch
    table.write(item_sales_current(merged).select(*batch.columns), batch_id, month)
    return batch_id
