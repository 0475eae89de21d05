"""Incremental jobs run over a whole table as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.sources import read_table
from branchlens.streaming.receipt_pairs import published_pairs, run_receipt_pairs_stream
from branchlens.sources.storage import shared_work_dir


def receipt_pairs_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream ``receipt_lines`` through the incremental pair job until every
    file has arrived, then return the published pair table."""
    work = work_dir or shared_work_dir(spark, "receipt_pairs_stream")
    schema = read_table(spark, tables_dir, "receipt_lines").schema
    # A glob lets the file source take a single-file table as well as a folder.
    source = f"{tables_dir.rstrip('/')}/receipt_lines.parque[t]"
    q = run_receipt_pairs_stream(spark, source, schema, f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return published_pairs(spark, f"{work}/state")


def item_sales_current(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream ``item_sales`` reports into the current table, upserting each
    micro-batch (newest ``reported_at`` per branch, item and month wins), and
    return the table once every file has arrived."""
    from branchlens.streaming.item_sales import current_item_sales, upsert_item_sales

    work = work_dir or shared_work_dir(spark, "item_sales_current")
    schema = read_table(spark, tables_dir, "item_sales").schema
    source = f"{tables_dir.rstrip('/')}/item_sales.parque[t]"
    table = f"{work}/table"
    q = (
        spark.readStream.schema(schema)
        .parquet(source)
        .writeStream.foreachBatch(lambda df, bid: upsert_item_sales(df.sparkSession, df, table, bid))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    current = current_item_sales(spark, table)
    if current is None:
        return spark.createDataFrame([], schema)
    return current
