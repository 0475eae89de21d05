"""Benchmark passages inside documents, as a prefix-filtered set join.

An item's windows are runs of 13 words. Each window's three-word shingles are
ordered by how rare they are in the corpus. A document that holds the whole
window holds its rarest shingle, so that one shingle is the necessary prefix:
it is looked up at every document position, the window's place follows from
the shingle's offset, places outside the text are dropped, and all of the
window's words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.batches import add_columns, tidy
from branchlens.llm.storage import settle
from branchlens.llm.textarrays import ALNUM_WORD, Words, pieces, run_hashes

WINDOW = 13
SHINGLE = 3
BLOCK_BYTES = 16 << 20
PAIRS = 1 << 20
FOUND = "n_words long, n_hit long, items array<string>, hit_spans array<array<bigint>>"
EARLIER = ("__items", "__hit_spans")


class Items:
    """The windows of one block of benchmark items, without an order yet."""

    def __init__(self, ids: list, texts: pa.Array, window: int):
        self.ids, self.window = ids, window
        none = (0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, _, data, offsets = next(pieces(texts, limit=1 << 60), none)
        words = Words(data, offsets, ALNUM_WORD)
        self.words = words.hashes
        first, n = words.bounds[:-1], np.diff(words.bounds)
        count = np.where(n == 0, 0, np.maximum(n - window + 1, 1))
        self.item = np.repeat(np.arange(len(ids)), count)
        self.start = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        self.length = np.minimum(n, window)[self.item]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(windows, offsets, hashes) of the ``size``-word shingles of the
        windows that are looked up by that size."""
        mine = np.flatnonzero(np.minimum(self.length, SHINGLE) == size)
        each = self.length[mine] - size + 1
        window = np.repeat(mine, each)
        offset = np.arange(len(window)) - np.repeat(np.cumsum(each) - each, each)
        return window, offset, run_hashes(self.words, size)[self.start[window] + offset] if len(window) else np.zeros(0, np.uint64)


def lookup(table: np.ndarray, keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions in ``asked``, positions in the sorted ``keys``) of equal
    hashes; ``table`` marks the leading 16 bits that occur in ``keys``."""
    at = np.flatnonzero(table[(asked >> np.uint64(48)).astype(np.int64)])
    place = np.minimum(np.searchsorted(keys, asked[at]), len(keys) - 1)
    same = keys[place] == asked[at]
    return at[same], place[same]


def leading_bits(keys: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 16, dtype=bool)
    table[(keys >> np.uint64(48)).astype(np.int64)] = True
    return table


def shingle_counts(docs: DataFrame, items: Items) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By size: the items' shingles and how often all documents have them."""
    keys = {size: np.unique(items.shingles(size)[2]) for size in range(1, SHINGLE + 1)}
    keys = {size: k for size, k in keys.items() if len(k)}
    sent = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(k), np.int64) for size, k in sent.value.items()}
        tables = {size: leading_bits(k) for size, k in sent.value.items()}
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0)):
                words = Words(data, offsets, ALNUM_WORD)
                for size, k in sent.value.items():
                    _, place = lookup(tables[size], k, run_hashes(words.hashes, size))
                    totals[size] += np.bincount(place, minlength=len(k))
        for size, n in totals.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"size": np.full(len(some), size, np.int32), "at": some, "n": n[some]})

    parts = docs.mapInArrow(tidy(count), "size int, at long, n long").groupBy("size", "at").agg(F.sum("n").alias("n")).toPandas()
    counts = {size: np.zeros(len(k), np.int64) for size, k in keys.items()}
    for size, rows in parts.groupby("size"):
        counts[size][rows["at"].to_numpy()] = rows["n"].to_numpy()
    return {size: (keys[size], counts[size]) for size in keys}


def prefix_index(items: Items, counts: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
    """By size: sorted hashes of each window's rarest shingle, with the window
    and the shingle's offset in it."""
    index = []
    for size, (keys, n) in counts.items():
        window, offset, hashes = items.shingles(size)
        order = np.lexsort((offset, hashes, n[np.searchsorted(keys, hashes)], window))
        rarest = order[np.unique(window[order], return_index=True)[1]]
        rarest = rarest[np.argsort(hashes[rarest], kind="stable")]
        index.append((size, hashes[rarest], window[rarest], offset[rarest], leading_bits(hashes[rarest])))
    return index


def occurrences(words: Words, items: Items, index: list[tuple]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, first word, window) of every whole window in the texts."""
    for size, keys, window, offset, table in index:
        at, low = lookup(table, keys, run_hashes(words.hashes, size))
        low = np.searchsorted(keys, keys[low])
        each = np.searchsorted(keys, keys[low], side="right") - low
        share = np.cumsum(each) // PAIRS
        for k in np.unique(share):
            a, b, e = at[share == k], low[share == k], each[share == k]
            hit = np.repeat(b - (np.cumsum(e) - e), e) + np.arange(e.sum())
            start, w = np.repeat(a, e) - offset[hit], window[hit]
            text = np.searchsorted(words.bounds, np.repeat(a, e), side="right") - 1
            inside = (start >= words.bounds[text]) & (start + items.length[w] <= words.bounds[text + 1])
            text, start, w = text[inside], start[inside], w[inside]
            for j in range(items.window):
                more = j < items.length[w]
                same = ~more
                same[more] = words.hashes[start[more] + j] == items.words[items.start[w[more]] + j]
                text, start, w = text[same], start[same], w[same]
            yield text, start, w


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with n_words, n_hit (words inside any occurrence of a window)
    and items (ids, as text and in text order, of items with a window there).

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, with A-Z in lower case. An item of fewer than ``window`` words
    is one window; an item or document that is null or has no word matches
    nothing. Items without an id count as hits but are not listed. The
    benchmark is read in blocks of about 16 MB, each checked against all rows.
    Words are compared by 64-bit hashes.
    """
    rows = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).filter(F.length("text") > 0)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    out = docs
    for k in range(blocks):
        block = rows.filter(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == k).toPandas()
        items = Items(block["id"].tolist(), pa.array(block["text"].tolist(), pa.string()), window)
        if k:
            out = settle(out, f"block{k}").withColumnsRenamed({"items": EARLIER[0], "hit_spans": EARLIER[1]})
        out = _mark(out, docs.select(text_col), text_col, items, more=k > 0).drop(*EARLIER)
    return out.drop("hit_spans")


def _mark(docs: DataFrame, texts: DataFrame, text_col: str, items: Items, more: bool) -> DataFrame:
    """Add one block's findings to those of the blocks before it."""
    sent = docs.sparkSession.sparkContext.broadcast((items, prefix_index(items, shingle_counts(texts, items))))

    def mark(batch: pa.RecordBatch) -> list:
        items, index = sent.value
        n_words, n_hit, names, spans = [], [], [], []
        for begin, end, data, offsets in pieces(batch[text_col]):
            words = Words(data, offsets, ALNUM_WORD)
            edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            here = [set() for _ in range(end - begin)]
            for text, start, w in occurrences(words, items, index):
                np.add.at(edge, start, 1)
                np.add.at(edge, start + items.length[w], -1)
                for pair in np.unique(text * len(items.ids) + items.item[w]).tolist():
                    here[pair // len(items.ids)].add(items.ids[pair % len(items.ids)])
            if more:
                for i in range(end - begin):
                    here[i].update(batch[EARLIER[0]][begin + i].as_py())
                    for a, b in batch[EARLIER[1]][begin + i].as_py():
                        edge[words.bounds[i] + a] += 1
                        edge[words.bounds[i] + b] -= 1
            inside = np.cumsum(edge[:-1]) > 0
            hits = np.diff(np.concatenate(([0], np.cumsum(inside)))[words.bounds])
            n_words.append(np.diff(words.bounds))
            n_hit.append(hits)
            names += [sorted(x - {None}) for x in here]
            for a, b, n in zip(words.bounds[:-1], words.bounds[1:], hits):
                turns = np.flatnonzero(np.diff(np.concatenate(([0], inside[a:b], [0])))) if n else np.zeros(0, int)
                spans.append(turns.reshape(-1, 2).tolist())
        join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
        return [join(n_words), join(n_hit), pa.array(names, pa.list_(pa.string())), pa.array(spans, pa.list_(pa.list_(pa.int64())))]

    return add_columns(docs, mark, FOUND)
