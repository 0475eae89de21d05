"""Exact duplicates by an extendible-hash index of all texts on shared files.

A text's key is the start of its SHA-256 digest. The directory doubles, one more
key bit at a time, and splits every bucket that holds too much text; buckets are
ranges of keys. One task owns each bucket: it compares the texts' bytes, chains
different texts with one key, and writes the bucket's file. Copies meet in the
task that reads them first, so a text found everywhere reaches its owner once per
batch rather than once per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.batches import tidy
from branchlens.llm.storage import settle
from branchlens.sources.storage import shared_work_dir

KEY_BITS = 60
BUCKET_BYTES = 32 << 20
MOST_BUCKETS = 1 << 17
# Texts with over a thousandth of all rows; there are at most a thousand.
FREQUENT = 1000
NO_ID = -(2**63)


def one_space(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def bucket_starts(keys: DataFrame, capacity: int) -> np.ndarray:
    """The first key of every bucket, from the (key, bytes) of different texts.

    Begins with the directory that would just hold all texts in equal buckets and
    doubles it while a bucket with more than one key is overfull.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    depth = min(KEY_BITS, max(0, (total // capacity).bit_length()))
    starts = [0]
    while True:
        prefix = F.shiftright("key", KEY_BITS - depth).alias("prefix")
        sizes = settle(keys.groupBy(prefix).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")), "directory")
        starts += [r["prefix"] << (KEY_BITS - depth) for r in sizes.select("prefix").collect()]
        full = sizes.filter((F.col("bytes") > capacity) & (F.col("n") > 1))
        if depth == KEY_BITS or full.isEmpty():
            return np.unique(np.array(starts, np.int64))
        keys = keys.withColumn("prefix", prefix).join(full.select("prefix"), "prefix", "left_semi").drop("prefix")
        depth += 1


def _meet(rows: DataFrame, starts: np.ndarray) -> DataFrame:
    """(bucket, key, digest, text, keep_id, n): equal texts of a batch as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].dictionary_encode()
            code = texts.indices.to_numpy()
            first = pa.array(np.unique(code, return_index=True)[1])
            least, n = np.full(len(first), np.iinfo(np.int64).max), np.zeros(len(first), np.int64)
            np.minimum.at(least, code, batch["doc_id"].to_numpy())
            np.add.at(n, code, batch["n"].to_numpy())
            key = batch["key"].take(first)
            bucket = np.searchsorted(starts, key.to_numpy(), side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.astype(np.int32)), key, batch["digest"].take(first), texts.dictionary, pa.array(least), pa.array(n)],
                names=["bucket", "key", "digest", "text", "keep_id", "n"],
            )

    return rows.mapInArrow(tidy(run), "bucket int, key long, digest binary, text string, keep_id long, n long")


def index_texts(rows: DataFrame, path: str, capacity: int | None = None) -> DataFrame:
    """Write the index of ``rows`` (doc_id, key, digest, text, n) to ``path``.

    Returns its entries (bucket, key, digest, text, keep_id, n): the smallest id
    and the number of rows of each text.
    """
    sizes = rows.groupBy("key").agg(F.max(F.octet_length("text")).cast("long").alias("bytes"))
    keys = settle(sizes, "keys")
    if capacity is None:
        capacity = max(BUCKET_BYTES, (keys.agg(F.sum("bytes")).first()[0] or 0) // MOST_BUCKETS)
    starts = bucket_starts(keys, capacity)
    # Each bucket is a task of its own, so grouping its rows shuffles nothing.
    owned = _meet(rows, starts).repartitionById(len(starts), F.col("bucket")).groupBy("bucket", "key", "digest", "text")
    entries = owned.agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    entries.sortWithinPartitions("bucket", "key").write.option("compression", "zstd").partitionBy("bucket").parquet(path)
    return rows.sparkSession.read.schema(entries.schema).parquet(path)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None,
    earlier: DataFrame | None = None, capacity: int | None = None,
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row.

    Texts are equal if they have the same bytes once runs of ASCII white space are
    one space; null counts as empty. The row with the smallest id of its group
    stays. Null ids come first; rows that repeat an id and its text are marked
    alike. Fails, rather than merge them, if two different texts have one digest.
    The index goes to ``path``, by default in the shared checkpoint folder.
    ``earlier``, the entries of an older index, count as rows that came before.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), one_space(F.col(text_col)).alias("text"))
    sha = F.sha2("text", 256)
    key = F.conv(F.substring(sha, 1, KEY_BITS // 4), 16, 10).cast("long")
    rows = rows.select("doc_id", key.alias("key"), F.unhex(sha).alias("digest"), "text", F.lit(1).cast("long").alias("n"))
    prints = settle(rows.select("doc_id", "digest"), "prints")
    if earlier is not None:
        rows = rows.union(earlier.select("keep_id", "key", "digest", "text", "n"))
    entries = index_texts(rows, path or f"{shared_work_dir(docs.sparkSession, 'llm')}/text-index", capacity)

    keep = F.when(F.count("*") == 1, F.min("keep_id")).otherwise(F.raise_error(F.lit("two texts have one digest")))
    groups = settle(entries.groupBy("digest").agg(keep.alias("keep_id"), F.sum("n").alias("group_size")), "groups")
    # Groups of many rows are few and go to the rows, so that no task gathers them.
    many = F.col("group_size") * FREQUENT > groups.agg(F.sum("group_size")).first()[0]
    frequent = F.broadcast(groups.filter(many))
    rare = prints.join(frequent, "digest", "left_anti").join(groups.filter(~many), "digest")
    found = prints.join(frequent, "digest").unionByName(rare)
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c)).alias(c)
    kept = F.col("doc_id") == F.col("keep_id")
    return found.select(known("doc_id"), known("keep_id"), "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
