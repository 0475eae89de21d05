"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from branchlens.sources.storage import shared_work_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later steps start from plain files that survive the loss of an executor.
    Spark deletes the shuffle files of a finished step when its driver collects
    garbage, so that is asked for here: jobs of many steps need the disk of the
    largest one, not of all.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark, 'llm')}/{name}"
    _free_shuffles(spark)
    df.write.option("compression", "zstd").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    del df
    _free_shuffles(spark)
    return out


def _free_shuffles(spark: SparkSession) -> None:
    gc.collect()
    spark.sparkContext._jvm.System.gc()
