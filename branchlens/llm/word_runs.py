"""Runs of periodically repeated words, found while texts are read once.

A run of period q holds every word again q words later. Texts are cut into blocks
of every power-of-two size. Each completed block has a catcher: the words that
follow are compared, suffix by suffix, with the block, and where it comes again at
a distance between one and two block sizes, and once more at the same distance, a
square is caught. Squares grow word by word to both sides and merge into a run.
Catchers of one size advance together over thousands of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.batches import tidy
from branchlens.llm.textarrays import SPACED_WORD, mix, pieces, word_hashes, word_spans

REPEATS = 4
SHORTEST = 6
U = np.uint64
_STEP = U(0x9E3779B97F4A7C15)
_ENDS = U(1) << U(63)


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their start."""
    done, step = 0, 64
    while done < len(a):
        other = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if len(other):
            return done + int(other[0])
        done, step = done + step, step * 2
    return len(a)


def find_runs(words: np.ndarray, longest: int, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """(start, end, period) of every maximal run by start and period.

    ``words`` are word codes of texts in a row, each followed by a code of its own;
    the longest text has ``longest`` words. Runs have at least ``shortest`` words
    and ``repeats`` periods (four or more: the first block within such a run comes
    again twice).
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four periods are not supported")
    runs: dict[tuple[int, int], int] = {}
    known = np.zeros(len(words), np.int64)  # end of the furthest run of a shorter period here
    size, blocks = 1, words
    while size * repeats <= longest:
        same = blocks[size:] == np.repeat(blocks[::size], size)[: len(blocks) - size]
        again = np.flatnonzero(same) + size
        block = (again // size - 1) * size
        third = 2 * again - block
        fits = third < len(blocks)
        again, block, third = again[fits], block[fits], third[fits]
        caught = (blocks[third] == blocks[again]) & (known[block] < again + size)
        # One catcher speaks for a run: that of the first block inside.
        caught &= (block == 0) | (blocks[again - size] != blocks[block - size])
        grown = []
        for begin, place in zip(block[caught].tolist(), again[caught].tolist()):
            period = place - begin
            end = place + agreement(words[begin : len(words) - period], words[place:])
            start = begin - agreement(words[:begin][::-1], words[period:place][::-1])
            grown.append((start, end))
            if end - start >= max(shortest, repeats * period):
                runs.setdefault((start, end), period)
        for start, end in grown:
            np.maximum(known[start:end], end, out=known[start:end])
        blocks = mix(blocks[: len(blocks) - size] * _STEP + blocks[size:])
        size *= 2
    found = sorted((start, period, end) for (start, end), period in runs.items())
    return np.array([(s, e, p) for s, p, e in found], np.int64).reshape(-1, 3)


def _runs_of_piece(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """(number of words, runs, text without repeats) of each text of a piece."""
    starts, ends = word_spans(data, offsets, SPACED_WORD)
    bounds = np.searchsorted(starts, offsets)
    texts = np.arange(len(offsets) - 1)
    codes = np.insert(word_hashes(data, starts, ends), bounds[1:], mix(texts.astype(U) | _ENDS))
    runs = find_runs(codes, int(np.diff(bounds).max()))
    owner = np.searchsorted(bounds[1:] + texts, runs[:, 0])
    runs[:, :2] -= owner[:, None]

    keep = np.ones(len(starts), bool)
    for start, end, period in runs:
        keep[start + period : end] = False
    # Kept words, each with a space behind it; the last space of a text goes.
    length = (ends - starts + 1)[keep]
    to = np.concatenate(([0], np.cumsum(length)))
    joined = np.append(data, np.uint8(32))[np.repeat(starts[keep] - to[:-1], length) + np.arange(to[-1])]
    joined[to[1:] - 1] = 32
    cuts = to[np.concatenate(([0], np.cumsum(keep)))[bounds]]
    parts = np.searchsorted(owner, np.arange(len(offsets)))
    for i in texts:
        mine = runs[parts[i] : parts[i + 1]] - np.array([bounds[i], bounds[i], 0])
        yield int(bounds[i + 1] - bounds[i]), mine, joined[cuts[i] : max(cuts[i], cuts[i + 1] - 1)].tobytes()


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed): every row's runs and what remains.

    Words are stretches without ASCII white space. ``runs`` lists (start, length,
    period) in words from 0, by start and period: maximal stretches of at least six
    words and four times their smallest period. ``collapsed`` is the text with one
    space between words and only the first period of each run. Null and empty texts
    have no words and no runs; repeated rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch["text"]):
                sizes, runs, kept = zip(*_runs_of_piece(data, offsets))
                columns = np.concatenate(runs)
                values = pa.StructArray.from_arrays(
                    [pa.array(columns[:, 0]), pa.array(columns[:, 1] - columns[:, 0]), pa.array(columns[:, 2])], fields=list(RUN)
                )
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum([len(r) for r in runs]))), pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][begin:end], pa.array(sizes, pa.int64()), lists, pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(tidy(run), f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
