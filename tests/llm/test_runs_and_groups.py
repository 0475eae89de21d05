"""Exact duplicates, repeated words and centroids against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from branchlens.llm.centroids import Centroids, cluster_vectors
from branchlens.llm.jobs import repeated_words
from branchlens.llm.text_index import exact_duplicates
from branchlens.llm.word_runs import find_runs, word_runs

SPACE = re.compile("[\x20\x09-\x0D]+")


@pytest.mark.parametrize("capacity", [None, 40])
def test_equal_texts_form_groups(spark, capacity):
    r = random.Random(3)
    texts = ["a b", "a \n\tb", " a b", "a b", "", None, " ", "é" * 5000, "A b"] + [str(r.random()) for _ in range(60)]
    rows = [(i, r.choice(texts), "x") for i in range(300)] + [(i, "a  b", "x") for i in range(300, 500)] + [(None, "zz", "x"), (7, "zz", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    norm = lambda t: SPACE.sub(" ", t or "")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[norm(t)].append(i)
    least = lambda ids: None if None in ids else min(ids)
    want = [(i, least(groups[norm(t)]), len(groups[norm(t)]), hashlib.sha256(norm(t).encode()).hexdigest()) for i, t, _ in rows]
    found = exact_duplicates(docs, capacity=capacity).collect()
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=key) == sorted(want, key=key)
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found if r["keep_id"] is not None)


def test_an_index_can_be_extended(spark, out_dir):
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    exact_duplicates(docs([(1, "old"), (2, "old"), (3, "other")]), path=f"{out_dir}/first").collect()
    earlier = spark.read.parquet(f"{out_dir}/first")
    found = exact_duplicates(docs([(4, "old"), (5, "new")]), path=f"{out_dir}/second", earlier=earlier).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == [(4, 1, 3), (5, 5, 1)]
    assert spark.read.parquet(f"{out_dir}/second").count() == 3


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 0
    assert repeated_words(docs).count() == 0
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))[0].count() == 0


def plain_runs(words):
    """Maximal runs by trying every period at every place."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def periodic_text(r):
    words = []
    for _ in range(r.randint(0, 5)):
        part = r.choices("abc", k=r.randint(1, 12))
        words += part * r.randint(1, 7) + part[: r.randint(0, len(part))]
    return words


def test_runs_equal_brute_force(spark):
    r = random.Random(1)
    texts = [periodic_text(r) for _ in range(400)] + [["a"] * 700, list("ab") * 300 + ["a"] * 50, list(("a" * 9 + "x") * 40)]
    rows = [(i, r.choice(["", " "]) + "\n ".join(t), "x") for i, t in enumerate(texts)] + [(-1, None, "x"), (-2, " ", "x"), (0, "b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    for row in word_runs(docs.filter("runs = 'x'")).collect():
        words = texts[row["doc_id"]] if row["doc_id"] >= 0 else []
        runs = plain_runs(words)
        assert [tuple(x) for x in row["runs"]] == runs, words
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert (row["n_words"], row["collapsed"]) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert word_runs(docs).count() == len(rows)


def test_strongest_run_is_described(spark):
    rows = [(1, "x " + "a b " * 4 + "y " + "c " * 7), (2, "one two")]
    found = {r["doc_id"]: r.asDict() for r in repeated_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == {
        "doc_id": 1, "n_runs": 2, "start": 10, "length": 7, "period": 1, "exponent_milli": 7000,
        "runs_sha256": digest("1,8,2\n10,7,1\n"), "collapsed_sha256": digest("x a b y c"),
    }
    assert found[2]["start"] is None and found[2]["runs_sha256"] == digest("") and found[2]["collapsed_sha256"] == digest("one two")


def test_long_periodic_texts_take_no_long_time():
    words = np.tile(np.arange(1, 1001, dtype=np.uint64), 200)
    words[:100_000] = 5
    assert find_runs(words, len(words)).tolist() == [[0, 100_000, 1], [100_000, 200_000, 1000]]


def test_nearest_centroids_and_ties():
    r = np.random.default_rng(4)
    places = np.concatenate([r.integers(-4, 5, (30, 3)), [[0, 0, 0], [0, 0, 0]]])
    points = r.integers(-6, 7, (2000, 3))
    apart = ((points[:, None] - places[None]) ** 2).sum(axis=2)
    best, distance = Centroids(places).nearest(points)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def plain_clusters(rows, k, rounds):
    kept = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in rows if v and len(v) == 3 and None not in v and np.isfinite(v).all()]
    centroids = [v for i, v in sorted(kept, key=lambda x: (hashlib.sha256(f"3:{x[0]}".encode()).hexdigest(), x[1].tolist()))[:k]]
    place = lambda v: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        near = [place(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            mine = [v for (_, v), c in zip(kept, near) if c == n]
            if mine:
                centroids[n] = np.array([int(s) // len(mine) for s in np.sum(mine, axis=0)])
    return sorted((i, place(v)[1], place(v)[0]) for i, v in kept), np.array(centroids)


def test_clusters_equal_plain_k_means(spark):
    r = np.random.default_rng(8)
    rows = [(i, r.normal(size=3).round(2).tolist()) for i in range(200)]
    rows += [(200, None), (201, [1.0]), (202, [None] * 3), (203, [float("nan")] * 3), (5, rows[5][1]), (204, rows[6][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found, centroids = cluster_vectors(table, k=5, rounds=4, dim=3)
    want, places = plain_clusters(rows, 5, 4)
    assert sorted(tuple(x) for x in found.collect()) == want
    assert (centroids == places).all()
