"""Tables that are published together, as complete versions.

A version is a folder of its own, ``version=<n>``, and counts once the file
``_COMPLETE`` is in it. Readers take the newest complete version, so they see all
tables of one run or all of the run before, never a mixture and never a gap.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from branchlens.sources.storage import list_dir_names, path_exists, write_text
from branchlens.sources.tables import read_table_csv, write_table_csv

COMPLETE = "_COMPLETE"


def versions(spark: SparkSession, base: str) -> list[int]:
    """Numbers of all versions begun under ``base``, in order."""
    return sorted(int(n.split("=", 1)[1]) for n in list_dir_names(spark, base) if n.startswith("version="))


def current_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest complete version."""
    for n in reversed(versions(spark, base)):
        if path_exists(spark, f"{base}/version={n}/{COMPLETE}"):
            return f"{base}/version={n}"
    return None


def complete_version(spark: SparkSession, path: str) -> None:
    """Make a version visible to readers, in one step."""
    write_text(spark, f"{path}/{COMPLETE}")


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], base: str) -> dict[str, int]:
    """Write all ``tables`` as CSV with headers and replace the version that readers
    see; returns the rows of each, counted while they are written.

    One run at a time may publish under ``base``.
    """
    path = f"{base}/version={max(versions(spark, base), default=0) + 1}"
    rows = {}
    for name, df in tables.items():
        seen = Observation()
        write_table_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{path}/{name}")
        rows[name] = seen.get["rows"]
    complete_version(spark, path)
    return rows


def read_published(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    """Table ``name`` of the newest complete version."""
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"nothing published under {base}")
    return read_table_csv(spark, f"{path}/{name}", schema)
