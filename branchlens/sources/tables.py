"""Reading the Parquet tables a job works on, and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table_csv(
    spark: SparkSession, path: str, schema=None, required: bool = True
) -> DataFrame:
    """Read a CSV table with a header row.

    Without ``schema`` every column is text. A missing required file fails;
    a missing optional one gives an empty table of ``schema``.
    """
    from branchlens.sources.storage import path_exists

    if not path_exists(spark, path):
        if required:
            raise FileNotFoundError(path)
        if schema is None:
            raise ValueError("an optional table needs a schema")
        return spark.createDataFrame([], schema)
    reader = spark.read.option("header", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", False)
    return reader.csv(path)


def write_table_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV part files with a header row.

    Quotes inside values are doubled, as most CSV readers expect.

    Nested columns are written as JSON text so that any result table can be
    published this way.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import ArrayType, MapType, StructType

    cols = [
        F.to_json(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
