"""Reading printed report exports (headerless CSV files) as line grids.

Every cell is read as text, and each file's lines are numbered in file
order. A DataFrame has no row order, so the order is rebuilt from where each
row was read: rows of one file split keep their scan order, and splits are
ordered by their start offset. Line numbers are the rows of earlier splits
plus the row's position in its split, so no file is ever numbered in a
single task, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def scan_report_lines(
    spark: SparkSession,
    paths: str | list[str],
    width: int,
    encoding: str = "utf-8",
    sep: str = ",",
) -> DataFrame:
    """(file_name, line_no, cells) for every non-blank line of the files."""
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(width)])
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("encoding", encoding)
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"),
        F.array(*[F.col(f"c{i}") for i in range(width)]).alias("cells"),
    )
    in_split = Window.partitionBy("file_name", "split").orderBy("seq")
    rows = rows.withColumn("pos", F.row_number().over(in_split))
    sizes = rows.groupBy("file_name", "split").agg(F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return rows.join(offsets, ["file_name", "split"]).select(
        "file_name", (F.col("offset") + F.col("pos")).cast("int").alias("line_no"), "cells"
    )
