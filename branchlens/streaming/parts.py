"""Tables of parts that batches replace or extend, complete at all times.

Batch ``n`` writes the parts it touches below ``batch=<n>/part=<name>``. Its
manifest ``live=<n>`` then lists, for every part of the table, the batches that
hold its rows. Readers use the newest manifest alone, so they see a batch whole or
not at all, and old batches need no listing. A batch run again after a failure
starts from the manifests before it and writes its own folder anew. Folders that
no newer manifest names can be expired once no reader uses them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession

from branchlens.sources.storage import list_dir_names, read_text, write_text

NO_PART = "none"


class PartTable:
    """A table at ``path`` whose rows are dealt to parts by a column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def batches(self) -> list[int]:
        """Numbers of all finished batches, in order."""
        return sorted(int(n.split("=", 1)[1]) for n in list_dir_names(self.spark, self.path) if n.startswith("live="))

    def live(self, before: int | None = None) -> dict[str, list[int]]:
        """For each part the batches that hold its rows, after all batches or after
        those before one."""
        done = [n for n in self.batches() if before is None or n < before]
        return json.loads(read_text(self.spark, f"{self.path}/live={done[-1]}")) if done else {}

    def read(self, parts: list[str] | None = None, before: int | None = None) -> DataFrame | None:
        """Rows of the given parts, or of all; None if there are none."""
        live = self.live(before)
        names = live if parts is None else [p for p in parts if p in live]
        paths = [f"{self.path}/batch={n}/part={p}" for p in names for n in live[p]]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, rows: DataFrame, batch: int, part: Column, extend: bool = False) -> list[str]:
        """Write the parts that ``rows`` have and return their names. They replace
        earlier rows of the same parts, or with ``extend`` add to them.

        Spark sizes the files: rows of one part meet in a task, and large parts are
        split.
        """
        named = rows.withColumn("part", part.cast("string")).fillna(NO_PART, subset=["part"])
        folder = f"{self.path}/batch={batch}"
        named.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(folder)
        written = [n.split("=", 1)[1] for n in list_dir_names(self.spark, folder) if n.startswith("part=")]
        live = self.live(batch)
        live |= {p: (live.get(p, []) if extend else []) + [batch] for p in written}
        write_text(self.spark, f"{self.path}/live={batch}", json.dumps(live))
        return written
