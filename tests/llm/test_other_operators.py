"""Conversations, web pages and vectors against brute force, on made-up rows."""

import datetime as dt
import hashlib

import numpy as np
from pyspark.sql import functions as F

from branchlens.llm import web_archive
from branchlens.llm.chat_trees import conversation_digests, format_threads, read_threads
from branchlens.llm.vector_search import nearest_neighbours
from branchlens.llm.web_archive import describe_archive, read_records, write_archive


def test_conversations_survive_control_strings(spark):
    # Made-up turns that imitate the template.
    rows = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|>\n"), (2, 0, None, None)]
    found = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for key in (1, 2):
        turns = [(r or "", t or "") for k, _, r, t in rows if k == key]
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        learned = "".join(t for r, t in turns if r == "assistant")
        assert found[key]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (found[key]["loss_chars"], found[key]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_each_branch_of_a_reply_tree_is_a_thread(spark):
    rows = [("t", 1, None, "user", "a", 0.0), ("t", 2, 1, "assistant", "b", 1.0), ("t", 3, 1, "assistant", "c", 5.0), ("t", 4, 2, "user", "d", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    threads = {r["leaf"]: r for r in read_threads(format_threads(messages, best=2)).collect()}
    assert {leaf: [t["text"] for t in r["turns"]] for leaf, r in threads.items()} == {4: ["a", "b", "d"], 3: ["a", "c"]}
    assert threads[3]["branch_rank"] == 1 and threads[3]["learned"] == ["c"]


def test_archive_keeps_payloads_once_and_gives_back_records(spark, out_dir):
    long = "<p>é</p>" * 20
    rows = [(5, "u5", long), (2, None, long), (9, "u9\nx", "short"), (3, "u3", "short"), (4, "u4", None)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{out_dir}/archive")
    found = {r["page_id"]: r for r in describe_archive(spark, f"{out_dir}/archive").collect()}
    for key, _, html in rows:
        data = (html or "").encode()
        assert (found[key]["payload_bytes"], found[key]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items() if r["refers_to"]} == {5: ("revisit", 2)}
    assert spark.read.parquet(f"{out_dir}/archive/payloads").count() == 3
    for r in read_records(spark, f"{out_dir}/archive").collect():
        assert bytes(r["record"]) == r["header"].encode() + bytes(r["payload"]) + b"\r\n\r\n"


def test_a_fault_in_a_record_shows_in_its_description(spark, out_dir, monkeypatch):
    write_archive(spark.createDataFrame([(1, "é", "<p>é</p>")], "page_id long, url string, html string"), f"{out_dir}/archive")
    # A made-up fault: records with one byte too many.
    longer = lambda *where: read_records(*where).withColumn("record", F.concat("record", F.encode(F.lit("x"), "UTF-8")))
    monkeypatch.setattr(web_archive, "read_records", longer)
    assert describe_archive(spark, f"{out_dir}/archive").first()["payload_bytes"] == len("<p>é</p>".encode()) + 1


def test_neighbours_equal_all_inner_products(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-3, 4, 8).astype(float).tolist()) for i in range(300)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=7).collect()
    usable = {i: np.array(v) for i, v in vectors if any(v)}
    want = []
    for q in usable:
        if q % 20 == 0:
            best = sorted((-float(usable[q] @ v), i) for i, v in usable.items() if i != q)[:7]
            want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in found) == sorted(want)


def test_records_carry_the_headers_that_the_format_demands(spark, out_dir):
    text = "<p>long enough to be stored once</p>" * 4
    pages = spark.createDataFrame([(1, "a", text), (2, "b", text), (2, "b", text)], "page_id long, url string, html string")
    write_archive(pages, f"{out_dir}/archive", captured=dt.datetime(2025, 3, 1, 12))
    headers = {r["page_id"]: r["header"] for r in read_records(spark, f"{out_dir}/archive").collect()}
    for name in ("WARC-Type", "WARC-Record-ID", "WARC-Date: 2025-03-01T12:00:00Z", "Content-Length"):
        assert all(f"\r\n{name}" in h for h in headers.values())
    assert "WARC-Profile: http" in headers[2] and "WARC-Profile" not in headers[1]
    # Repeated pages give a record each.
    assert describe_archive(spark, f"{out_dir}/archive").count() == 3


def test_empty_tables_give_no_records_and_no_neighbours(spark, out_dir):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{out_dir}/archive")
    assert describe_archive(spark, f"{out_dir}/archive").count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_neighbours(none, none).count() == 0


def test_vectors_meet_only_those_of_their_length_and_repeat(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (3, [1.0, 1.0, 1.0]), (4, [1.0, 0.0, 5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.filter("vec_id in (1, 3)"), k=5)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 2.0), (1, 2, 2, 2.0), (3, 1, 4, 6.0)]
