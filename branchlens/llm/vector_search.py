"""Exact nearest neighbours by inner product, as a block matrix join.

Candidates are dealt to a fixed number of shares and queries to groups; every group
meets every share in one task, which holds the group and reads the share tile by
tile. A product of int8-quantised tiles gives each inner product with a proven error
bound. Only pairs whose upper bound reaches the query's k-th best so far are computed
again in double precision. A task keeps the k best of each query, and those of all
shares are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.batches import tidy
from branchlens.llm.storage import settle

TILE_ROWS = 4096
QUERY_ROWS = 512
SHARES = 16
GROUP_QUERIES = 1 << 15


def usable(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """(id, v) of vectors that can be ranked: present, not zero, all finite."""
    v = F.col(vec_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
        .filter(F.col("id").isNotNull() & F.col("v").isNotNull())
        .filter(~F.coalesce(bad, F.lit(True)) & F.exists("v", lambda x: x != 0))
    )


def quantise(m: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, a scale per row and each row's largest rounding error."""
    scale = np.abs(m).max(axis=1) / 127.0
    scale[scale == 0] = np.finfo(float).tiny
    codes = np.rint(m / scale[:, None])
    error = np.sqrt(((m - codes * scale[:, None]) ** 2).sum(axis=1))
    return codes.astype(np.int8), scale, error


def tile_top(query_ids, queries, ids, vectors, k: int, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the k best candidates of one tile for each query, by its
    place: exact scores, ties to the smaller id, a query's own row left out.
    Candidates that score less than what a query has ``reached`` may be missing."""
    qc, qs, qe = quantise(queries)
    vc, vs, ve = quantise(vectors)
    # float32 products of int8 codes are exact below 2**24, float64 beyond that.
    kind = np.float32 if queries.shape[1] * 127 * 127 < 2**24 else np.float64
    near = (qc.astype(kind) @ vc.astype(kind).T).astype(np.float64) * qs[:, None] * vs[None, :]
    # |q.v - q'.v'| <= |q| * |v - v'| + |q - q'| * |v'|
    q_norm, v_norm = np.sqrt((queries**2).sum(axis=1)), np.sqrt((vectors**2).sum(axis=1)) + ve
    slack = (q_norm[:, None] * ve[None, :] + qe[:, None] * v_norm[None, :]) * (1 + 1e-9) + 1e-12 * q_norm[:, None] * v_norm[None, :]
    own = query_ids[:, None] == ids[None, :]
    low = np.where(own, -np.inf, near - slack)
    if len(ids) > k:
        floor = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k]
    else:
        floor = np.full(len(query_ids), -np.inf)
    qi, vi = np.nonzero((near + slack >= np.maximum(floor, reached)[:, None]) & ~own)
    exact = (queries[qi] * vectors[vi]).sum(axis=1)
    return best_of(qi, ids[vi], exact, k)


def best_of(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k entries of each query with the highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], ids[best], score[best]


class Queries:
    """Queries of one length with the best candidates seen so far."""

    def __init__(self, k: int):
        self.k, self.ids, self.vectors, self.best = k, [], [], None

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for i in range(0, len(ids), QUERY_ROWS):
            self.ids.append(ids[i : i + QUERY_ROWS])
            self.vectors.append(vectors[i : i + QUERY_ROWS])

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        if self.best is None:
            self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)) for _ in self.ids]
        for i, (own, queries) in enumerate(zip(self.ids, self.vectors)):
            for j in range(0, len(ids), TILE_ROWS):
                held = self.best[i]
                last = np.flatnonzero(np.bincount(held[0], minlength=len(own)) == self.k)
                reached = np.full(len(own), -np.inf)
                reached[last] = held[2][np.searchsorted(held[0], last, side="right") - 1]
                found = tile_top(own, queries, ids[j : j + TILE_ROWS], vectors[j : j + TILE_ROWS], self.k, reached)
                self.best[i] = best_of(*(np.concatenate(x) for x in zip(held, found)), self.k)

    def results(self) -> Iterator[pa.RecordBatch]:
        for own, (query, ids, score) in zip(self.ids, self.best or []):
            yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(ids), pa.array(score)], names=["query_id", "vec_id", "score"])


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", k: int = 20
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products per query.

    Every other vector of the same length is a candidate. Null, zero or
    non-finite vectors take no part; a query with fewer candidates returns all
    of them; an empty table gives an empty result. Ids should be unique:
    repeated ids are searched as rows of their own but never match themselves.
    """
    found = settle(usable(vectors, id_col, vec_col), "vectors")
    asked = usable(queries, id_col, vec_col)
    groups = max(1, -(-asked.count() // GROUP_QUERIES))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A task is a group of queries with a share of the candidates.
    left = asked.select("id", "v", F.lit(0).alias("side"), dealt(groups).alias("group"), every(SHARES).alias("share"))
    right = found.select("id", "v", F.lit(1).alias("side"), every(groups).alias("group"), dealt(SHARES).alias("share"))
    rows = left.unionByName(right).select((F.col("group") * SHARES + F.col("share")).cast("int").alias("task"), F.size("v").alias("dim"), "side", "id", "v")
    rows = rows.repartitionById(groups * SHARES, F.col("task")).sortWithinPartitions("task", "dim", "side")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, Queries(k)
        for batch in batches:
            task, dim, side, ids = (batch[n].to_numpy() for n in ("task", "dim", "side", "id"))
            turns = np.flatnonzero((np.diff(task) != 0) | (np.diff(dim) != 0) | (np.diff(side) != 0)) + 1
            for a, b in zip([0, *turns], [*turns, len(ids)]):
                if a == b:
                    continue
                if current != (task[a], dim[a]):
                    yield from held.results()
                    current, held = (task[a], dim[a]), Queries(k)
                vectors = batch["v"].slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                (held.meet if side[a] else held.add)(ids[a:b], vectors)
        yield from held.results()

    entry = F.struct((-F.col("score")).alias("s"), F.col("vec_id").alias("v"))
    part = rows.mapInArrow(tidy(search), "query_id long, vec_id long, score double")
    merged = part.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("top"))
    return merged.select("query_id", F.posexplode("top").alias("p", "t")).select(
        "query_id", (F.col("p") + 1).cast("int").alias("rank"), F.col("t.v").alias("vec_id"),
        (-F.col("t.s")).alias("score"),
    )
