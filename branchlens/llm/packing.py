"""Packing documents into training sequences by cutting-stock patterns.

Documents longer than a sequence are cut into full sequences and a rest. The
rests' length histogram is the demand of a cutting-stock problem: a linear
program over patterns of lengths, whose columns are priced by a knapsack
dynamic program. Whole multiples of the patterns are then dealt out to the
pieces of each length class by their rank; only the histogram and the patterns
pass through Spark's driver, and their size does not depend on the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.batches import tidy
from branchlens.llm.storage import settle
from branchlens.llm.textarrays import pieces
from branchlens.llm.tokens import encoder

CLASSES = 256
# Pieces of up to a sixteenth of a sequence are joined until they fill an eighth.
SHORT, JOINED = 16, 8
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, part int, place long, within int"


def best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1..n that fits ``room`` (unbounded
    knapsack); ``prices[i]`` belongs to size i + 1."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, dtype=int)
    for c in range(1, room + 1):
        n = min(c, len(prices))
        worth = prices[:n] + best[c - n : c][::-1]
        i = int(worth.argmax())
        best[c], last[c] = (worth[i], i + 1) if worth[i] > best[c - 1] else (best[c - 1], 0)
    pattern, c = np.zeros(len(prices), dtype=np.int64), room
    while c:
        if last[c]:
            pattern[last[c] - 1] += 1
        c -= last[c] or 1
    return float(best[room]), pattern


def cutting_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """(pattern, times) pairs that use up ``demand[i]`` pieces of size i + 1 in
    bins of ``len(demand)``, close to the fewest bins.

    Column generation runs until no pattern improves the linear program, or
    until 500 exchanges in a row leave it the same. What rounding down leaves
    over, less than one bin per pattern, is packed first-fit by size.
    """
    room = len(demand)
    needed = np.flatnonzero(demand)
    left, out = demand.astype(np.int64).copy(), []
    if len(needed):
        columns = np.diag(room // (needed + 1)).astype(float)
        inverse = np.linalg.inv(columns)
        stuck, total = 0, np.inf
        while stuck < 500:
            prices = np.zeros(room)
            prices[needed] = inverse.sum(axis=0)
            value, pattern = best_pattern(prices, room)
            if value <= 1 + 1e-9:
                break
            times, enter = np.maximum(inverse @ demand[needed], 0), inverse @ pattern[needed]
            ratio = np.where(enter > 1e-9, times / np.where(enter > 1e-9, enter, 1), np.inf)
            leave = int(ratio.argmin())
            columns[:, leave] = pattern[needed]
            inverse = np.linalg.inv(columns)
            now = float(np.maximum(inverse @ demand[needed], 0).sum())
            stuck, total = (0, now) if now < total - 1e-9 else (stuck + 1, total)
        for column, times in zip(columns.T, np.floor(np.maximum(inverse @ demand[needed], 0) + 1e-9)):
            pattern = np.zeros(room, dtype=np.int64)
            pattern[needed] = np.rint(column).astype(np.int64)
            times = min(int(times), *(left[pattern > 0] // pattern[pattern > 0]))
            if times:
                out.append((pattern, times))
                left -= pattern * times
    while left.any():
        pattern, free = np.zeros(room, dtype=np.int64), room
        while (fits := np.flatnonzero(left[:free] > pattern[:free])).size:
            pattern[fits[-1]] += 1
            free -= fits[-1] + 1
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        out.append((pattern, times))
        left -= pattern * times
    return out


def join_short(length: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(unit, place within it) of every piece: short pieces that follow each other
    share a unit, others are units of their own."""
    short = length <= room // SHORT
    filled = (np.cumsum(np.where(short, length, 0)) - 1) // max(room // JOINED, 1)
    new = np.ones(len(length), dtype=bool)
    new[1:] = ~short[1:] | ~short[:-1] | (filled[1:] != filled[:-1])
    begins = np.flatnonzero(new)
    unit = np.cumsum(new) - 1
    return unit, np.arange(len(length)) - begins[unit]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece with the size class of its unit, that unit's place among
    those of its class in the same part of the data, and its own place within."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(CLASSES + 1, dtype=np.int64)
        for batch in batches:
            for first, end, _, _ in pieces(batch["text"]):
                ids, bounds = encoder(tokenizer).encode(batch["text"].slice(first, end - first), end_id)
                total = np.diff(bounds)
                each = -(-total // room)
                doc = np.repeat(np.arange(end - first), each)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)) * room
                length = np.minimum(total[doc] - start, room)
                data, at = memoryview(ids.astype("<u4").view(np.uint8)), (bounds[doc] + start) * 4
                crc = [zlib.crc32(data[a : a + n]) for a, n in zip(at.tolist(), (length * 4).tolist())]
                unit, within = join_short(length, room)
                size = -(-np.bincount(unit, weights=length).astype(np.int64) * CLASSES // room)
                order = np.argsort(size, kind="stable")
                place = np.empty(len(size), dtype=np.int64)
                place[order] = np.arange(len(size)) - np.searchsorted(size[order], size[order])
                place += seen[size]
                seen += np.bincount(size, minlength=CLASSES + 1)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, end - first).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                    pa.array(total[doc]), pa.array(size[unit].astype(np.int32)), pa.array(np.full(len(doc), part, np.int32)), pa.array(place[unit]),
                    pa.array(within.astype(np.int32)),
                ], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "part", "place", "within"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(tidy(cut), PIECE)


def pack_sequences(
    docs: DataFrame, tokenizer: str, end_id: int = 2, room: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) of
    every piece of every document, in sequences of at most ``room`` tokens.

    A null or empty text is its end id alone. Repeated ids are documents of
    their own. An empty table gives no pieces. Short documents are joined first;
    lengths are then rounded up to 1/256 of a sequence for the patterns, which is
    all the padding they plan.
    """
    spark = docs.sparkSession
    cut = settle(cut_documents(docs, tokenizer, end_id, room, id_col, text_col), "pieces")
    counts = cut.filter("within = 0").groupBy("size", "part").agg(F.count("*").alias("n"))
    demand = np.zeros(CLASSES, dtype=np.int64)
    for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect():
        demand[row["size"] - 1] = row["n"]
    runs, sequence, used = [], 0, np.zeros(CLASSES, dtype=np.int64)
    for pattern, times in cutting_patterns(demand):
        for i in np.flatnonzero(pattern):
            taken = int(pattern[i]) * times
            runs.append((int(i) + 1, int(used[i]), int(used[i]) + taken, int(pattern[i]), sequence))
            used[i] += taken
        sequence += times
    plan = spark.createDataFrame(runs, "size int, low long, high long, each long, first long")
    earlier = counts.select("size", "part", (F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")).alias("earlier"))
    ranked = cut.join(earlier, ["size", "part"]).withColumn("rank", F.col("place") + F.col("earlier"))
    # The plan has at most 256 sizes for each of a few hundred patterns.
    dealt = ranked.join(F.broadcast(plan), "size").filter((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    dealt = dealt.withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank", "within").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    return dealt.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset.alias("offset"))
