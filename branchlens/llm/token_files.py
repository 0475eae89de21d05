"""Token ids of whole documents in packed binary files.

Ids are written in ascending document order as patched frame-of-reference
blocks of 128: each block subtracts its smallest id and packs the rest at the
width that holds 90% of them; larger ids leave their high bits in an exception
list. Every segment row carries its documents, block minima, widths, block
starts and exceptions, so any block can be decoded by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchlens.llm.batches import tidy
from branchlens.llm.textarrays import pieces
from branchlens.llm.tokens import encoder

BLOCK = 128
SEGMENT_BYTES = 8 << 20
SEGMENT = (
    "part int, before long, n_ids long, doc_ids array<bigint>, doc_tokens array<bigint>, minima binary, widths binary,"
    " block_starts binary, packed binary, exception_at binary, exception_high binary"
)
ARROW = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    *((n, pa.binary()) for n in ("minima", "widths", "block_starts", "packed", "exception_at", "exception_high")),
])
DOCUMENT = "part int, doc_id long, start long, n_tokens long, ids binary"


def pack(ids: np.ndarray, share: float = 0.9) -> dict[str, bytes]:
    """Blocks of non-negative ids below 2**32 as packed bytes with their index."""
    count = -(-len(ids) // BLOCK)
    padded = np.concatenate((ids, np.repeat(ids[-1:], count * BLOCK - len(ids)))).astype(np.uint32).reshape(count, BLOCK)
    minima = padded.min(axis=1) if count else np.zeros(0, np.uint32)
    rest = padded - minima[:, None]
    at = int(share * BLOCK) - 1
    held = np.partition(rest, at, axis=1)[:, at] if count else minima
    widths = np.ceil(np.log2(held.astype(np.float64) + 1)).astype(np.uint8)
    block_starts = np.concatenate(([0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))))
    packed = np.zeros(block_starts[-1], dtype=np.uint8)
    for width in np.unique(widths[widths > 0]):
        mine = np.flatnonzero(widths == width)
        bits = (rest[mine][:, :, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
        bytes_ = np.packbits(bits.reshape(len(mine), -1), axis=1)
        packed[block_starts[mine][:, None] + np.arange(bytes_.shape[1])] = bytes_
    high = (rest.astype(np.uint64) >> widths.astype(np.uint64)[:, None]).ravel()
    exceptions = np.flatnonzero(high)
    return {
        "minima": minima.astype("<u4").tobytes(), "widths": widths.tobytes(),
        "block_starts": block_starts[:-1].astype("<u4").tobytes(), "packed": packed.tobytes(),
        "exception_at": exceptions.astype("<u4").tobytes(), "exception_high": high[exceptions].astype("<u4").tobytes(),
    }


def unpack(blocks: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    read = lambda name, kind: np.frombuffer(blocks[name], kind)
    minima, widths, starts, packed = read("minima", "<u4"), read("widths", "u1"), read("block_starts", "<u4"), read("packed", "u1")
    rest = np.zeros((len(widths), BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]):
        mine = np.flatnonzero(widths == width)
        bytes_ = packed[starts[mine].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.unpackbits(bytes_, axis=1).reshape(len(mine), BLOCK, width)
        value = np.zeros((len(mine), BLOCK), dtype=np.uint32)
        for k in range(width):
            value |= bits[:, :, k].astype(np.uint32) << np.uint32(k)
        rest[mine] = value
    at = read("exception_at", "<u4")
    rest.ravel()[at] |= read("exception_high", "<u4") << widths[at // BLOCK].astype(np.uint32)
    return (rest + minima[:, None]).ravel()[:n_ids]


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of every text, each followed by ``end_id``, to ``path``.

    Documents are written in ascending id order (null ids first, repeated ids
    side by side). A null or empty text has the end id alone; an empty table
    writes no segments.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, _, _ in pieces(batch["text"], SEGMENT_BYTES):
                ids, bounds = encoder(tokenizer).encode(batch["text"].slice(first, end - first), end_id)
                row = {
                    "part": part, "before": before, "n_ids": len(ids), "doc_ids": batch["doc_id"].slice(first, end - first).to_pylist(),
                    "doc_tokens": np.diff(bounds), **pack(ids),
                }
                before += len(ids)
                yield pa.RecordBatch.from_pylist([row], schema=ARROW)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(tidy(encode), SEGMENT).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): each document's ids as little-endian
    unsigned 32-bit integers, and the number of ids before it."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch[n][i].as_py() for n in batch.schema.names if n not in ("doc_ids", "doc_tokens")}
                ids = unpack(row, row["n_ids"]).astype("<u4")
                counts = batch["doc_tokens"][i].values.to_numpy()
                ends = np.cumsum(counts)
                offsets = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(counts), row["part"], np.int32)), batch["doc_ids"][i].values,
                    pa.array(row["before"] + ends - counts), pa.array(counts),
                    pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids)]),
                ], names=["part", "doc_id", "start", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row per written file, so few that they go to the ids: the ids in the
    # files before it.
    files = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    found = segments.mapInArrow(tidy(decode), DOCUMENT).join(F.broadcast(before), "part")
    return found.select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids")
