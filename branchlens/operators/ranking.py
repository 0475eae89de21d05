"""Global ranking without ordering every row in one task.

Rows are dealt to tasks by ranges of all sort columns, so rows that share one
value are split by the tie-breakers, and each task sorts its own range. A row's
rank is its place in its task after the rows of all earlier tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.sources.storage import persist_shared

# monotonically_increasing_id holds the task above this bit, the row below it.
ROW_BITS = 33


def global_rank(
    df: DataFrame,
    value: str,
    descending: bool,
    tie_breakers: list[Column],
    name: str = "rank",
    ranges: int | None = None,
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row ordered by ``value``
    (descending or ascending, nulls last) and then ``tie_breakers``.

    Without ``ranges`` Spark sizes the tasks by the data.
    """
    primary = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [primary, *tie_breakers]
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order)
    # Written once: the places must not change between counting and ranking.
    placed = persist_shared(dealt.withColumn("__at", F.monotonically_increasing_id()))
    placed = placed.withColumn("__task", F.shiftright("__at", ROW_BITS))
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task is ordered here.
    sizes = placed.groupBy("__task").agg(F.count("*").alias("__n"))
    offsets = sizes.select("__task", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    row = F.col("__at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.join(offsets, "__task").withColumn(name, (F.col("__off") + row + 1).cast("int")).drop("__at", "__task", "__off")
