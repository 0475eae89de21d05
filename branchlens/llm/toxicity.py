"""Toxicity by the nearest labelled examples.

Labelled examples form a TF-IDF index with a list of examples for every term.
Short lists are added up at once. Long ones are cut into blocks and keep each
block's largest weight, which bounds the cosine of any example in it; a text visits
blocks in turn and skips those whose bound is below its k-th best cosine, so
the neighbours are exact. Their votes, weighted by cosine, are turned into
probabilities by a curve fitted on the examples' own neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.batches import add_columns, tidy
from branchlens.llm.textarrays import ALNUM_WORD, Words, mix, pieces

BLOCK = 64
NEIGHBOURS = 15
# Examples of a term from which its list is a long one.
LONG_LIST = 64
STEM = 6
QUERIES = 512


def text_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(texts, hashes) of all terms: every word, and the first bytes of longer
    words, which join inflected and compound forms. A text's terms stay together."""
    padded = np.concatenate((words.data, np.zeros(8, np.uint8)))
    eights = np.ndarray((len(words.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    stems = mix((eights[words.starts] << np.uint64(64 - 8 * STEM)) + np.uint64(1))
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    long = words.ends - words.starts > STEM
    where = np.concatenate((text, text[long]))
    order = np.argsort(where, kind="stable")
    return where[order], np.concatenate((words.hashes, stems[long]))[order]


@dataclass
class Examples:
    ids: np.ndarray
    labels: np.ndarray
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # of the terms
    starts: np.ndarray  # of each term's short list; long ones have none
    members: np.ndarray  # examples of the short lists
    shares: np.ndarray  # their weights, in unit examples
    row: np.ndarray  # of each term in ``blocks``, -1 for short lists
    blocks: list[np.ndarray]  # long lists x examples
    bounds: np.ndarray  # long lists x blocks, largest weight
    steps: np.ndarray  # votes where the calibration curve rises
    curve: np.ndarray

    def weigh(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """``meet`` for texts; unknown terms don't count."""
        n, size = len(words.bounds) - 1, len(self.terms)
        if not size:
            return np.zeros((n, 0), dtype=np.float32), np.zeros((n, len(self.ids)), dtype=np.float32)
        text, hashes = text_terms(words)
        place = np.minimum(np.searchsorted(self.terms, hashes), size - 1)
        known = self.terms[place] == hashes
        pair, counts = np.unique(text[known] * size + place[known], return_counts=True)
        text, term = np.divmod(pair, size)
        return self.meet(text, term, unit(text, np.log1p(counts) * self.weights[term], n), n)

    def meet(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(weights in the long lists, cosines from the short ones) of ``n`` texts."""
        long = self.row[term] >= 0
        rows = np.zeros((n, len(self.bounds)), dtype=np.float32)
        rows[text[long], self.row[term[long]]] = weight[long]
        text, term, weight = text[~long], term[~long], weight[~long]
        sizes = self.starts[term + 1] - self.starts[term]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[term] - np.cumsum(sizes) + sizes, sizes)
        cell = np.repeat(text * len(self.ids), sizes) + self.members[at]
        sums = np.bincount(cell, np.repeat(weight, sizes) * self.shares[at], minlength=n * len(self.ids))
        return rows, sums.reshape(n, len(self.ids)).astype(np.float32)

    def nearest(self, texts: np.ndarray, sums: np.ndarray, k: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the k nearest of each text from ``meet``; -1 where there are
        fewer. ``own`` names an example that each row must not find."""
        best = np.full((len(texts), k), -1.0, dtype=np.float32)
        who = np.full((len(texts), k), -1, dtype=np.int64)
        if not len(self.ids):
            return who, np.maximum(best, 0)
        bound = texts @ self.bounds + np.maximum.reduceat(sums, np.arange(0, len(self.ids), BLOCK), axis=1)
        for b in np.argsort(-bound.sum(axis=0), kind="stable"):
            ask = np.flatnonzero((bound[:, b] > 0) & (bound[:, b] * 1.00001 >= best[:, -1]))
            if not len(ask):
                continue
            near = texts[ask] @ self.blocks[b] + sums[ask, b * BLOCK : (b + 1) * BLOCK]
            ids = np.broadcast_to(b * BLOCK + np.arange(near.shape[1]), near.shape)
            near = np.where(near > 0, near, -1)
            if own is not None:
                near = np.where(ids == own[ask, None], -1, near)
            near, ids = np.hstack((best[ask], near)), np.hstack((who[ask], ids))
            order = np.lexsort((ids, -near), axis=1)[:, :k]
            best[ask], who[ask] = np.take_along_axis(near, order, 1), np.take_along_axis(ids, order, 1)
        return np.where(best > 0, who, -1), np.maximum(best, 0)

    def votes(self, who: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Share of toxic neighbours by cosine, drawn to 0 by weak evidence."""
        return (near * (self.labels[who] == 1)).sum(axis=1) / (near.sum(axis=1) + 0.1)


def unit(text: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """``weight`` of the terms of ``n`` texts, each text scaled to length 1."""
    return weight / np.maximum(np.sqrt(np.bincount(text, weight**2, minlength=n)), 1e-12)[text]


def rising_curve(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing step function from votes to labels."""
    steps, where = np.unique(votes, return_inverse=True)
    groups: list[list[float]] = []
    for step, hit, weight in zip(steps, np.bincount(where, weights * labels), np.bincount(where, weights)):
        groups.append([step, hit, weight])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            _, hit, weight = groups.pop()
            groups[-1][1] += hit
            groups[-1][2] += weight
    # One text's worth of doubt keeps scores off 0 and 1.
    return np.array([g[0] for g in groups]), np.array([(g[1] + 0.5) / (g[2] + 1) for g in groups])


def learn_examples(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_label: int = 1024
) -> Examples:
    """Index a hash-chosen sample of about ``per_label`` texts of each label.

    Terms are all words and stems of the examples. Beside its inverse document
    frequency, a term weighs more the further its shares in the two labels are
    apart, in standard errors beyond the first. Rows with a null text or label teach nothing.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.filter("text is not null and label in (0, 1)")
    totals = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chance = F.pmod(F.xxhash64("id", "label"), F.lit(1_000_000))
    keep = F.lit(False)
    for label, n in totals.items():
        keep = keep | ((F.col("label") == label) & (chance < int(1e6 * min(1.0, per_label / n))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch["text"]):
                words = Words(data, offsets, ALNUM_WORD)
                text, hashes = text_terms(words)
                found = [np.unique(part, return_counts=True) for part in np.split(hashes, np.searchsorted(text, np.arange(1, end - begin)))]
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"], "label": part["label"],
                    "terms": [t.view(np.int64) for t, _ in found], "counts": [n for _, n in found],
                })

    schema = f"id {rows.schema['id'].dataType.simpleString()}, label int, terms array<bigint>, counts array<bigint>"
    sample = rows.filter(keep).mapInArrow(tidy(count), schema).toPandas().sort_values(["label", "id"], ignore_index=True)
    labels = sample["label"].to_numpy(dtype=np.int64)
    each = sample["terms"].map(len).to_numpy(dtype=np.int64)
    join = lambda name: np.concatenate([np.zeros(0, np.int64), *sample[name]]).astype(np.int64)
    hashes, counts, example = join("terms").view(np.uint64), join("counts"), np.repeat(np.arange(len(sample)), each)
    terms, place = np.unique(hashes, return_inverse=True)
    n1, n0 = max(int((labels == 1).sum()), 1), max(int((labels == 0).sum()), 1)
    in1 = np.bincount(place, labels[example], minlength=len(terms))
    both = np.bincount(place, minlength=len(terms))
    rate = both / (n0 + n1)
    clear = np.abs(in1 / n1 - (both - in1) / n0) / np.sqrt(np.maximum(rate * (1 - rate), 1e-9) * (1 / n0 + 1 / n1))
    idf = np.log((1 + len(sample)) / (1 + both)) + 1
    weights = idf * (np.maximum(clear - 1, 0) + 0.1)
    shares = unit(example, np.log1p(counts) * weights[place], len(sample))

    frequent = np.flatnonzero(both >= LONG_LIST)
    row = np.full(len(terms), -1)
    row[frequent] = np.arange(len(frequent))
    long = row[place] >= 0
    matrix = np.zeros((len(frequent), len(sample)), dtype=np.float32)
    matrix[row[place[long]], example[long]] = shares[long]
    blocks = [np.ascontiguousarray(matrix[:, i : i + BLOCK]) for i in range(0, len(sample), BLOCK)]
    bounds = np.stack([b.max(axis=1) for b in blocks], axis=1) if blocks else np.zeros((0, 0), np.float32)
    short = np.flatnonzero(~long)
    short = short[np.argsort(place[short], kind="stable")]
    starts = np.searchsorted(place[short], np.arange(len(terms) + 1))
    examples = Examples(
        sample["id"].to_numpy(), labels, terms, weights, starts, example[short], shares[short], row, blocks, bounds, np.zeros(1), np.zeros(1)
    )
    if len(sample):
        met = examples.meet(example, place, shares, len(sample))
        votes = examples.votes(*examples.nearest(*met, NEIGHBOURS, own=np.arange(len(sample))))
        true = np.array([totals.get(0, 0) / n0, totals.get(1, 0) / n1])[labels]
        examples.steps, examples.curve = rising_curve(votes, labels, true * len(sample) / true.sum())
    return examples


def score_toxicity(docs: DataFrame, examples: Examples, text_col: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1), predicted (1 from 0.5 on) and evidence (the
    nearest examples' ids as text with their cosines, nearest first).

    A text without a known term, null and empty ones too, has no neighbours and
    gets the score of the lowest vote.
    """
    sent = docs.sparkSession.sparkContext.broadcast(examples)

    def score(batch: pa.RecordBatch) -> list:
        index, scores, evidence = sent.value, [], []
        names = [str(i) for i in index.ids]
        for begin in range(0, len(batch), QUERIES):
            for _, _, data, offsets in pieces(batch[text_col].slice(begin, QUERIES)):
                who, near = index.nearest(*index.weigh(Words(data, offsets, ALNUM_WORD)), NEIGHBOURS)
                step = np.searchsorted(index.steps, index.votes(who, near) + 1e-9, side="right") - 1
                scores.append(index.curve[np.maximum(step, 0)])
                evidence += [[{"id": names[w], "cosine": float(c)} for w, c in zip(a[:3], b[:3]) if w >= 0] for a, b in zip(who, near)]
        found = np.concatenate(scores) if scores else np.zeros(0)
        kind = pa.list_(pa.struct([("id", pa.string()), ("cosine", pa.float64())]))
        return [found, (found >= 0.5).astype(np.int32), pa.array(evidence, kind)]

    return add_columns(docs, score, "score double, predicted int, evidence array<struct<id: string, cosine: double>>")
