"""The incremental pair job equals the batch answer, survives restarts and
replays; item-sales upserts are order- and batch-independent."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from branchlens.streaming.item_sales import current_item_sales, upsert_item_sales
from branchlens.streaming.parts import PartTable
from branchlens.streaming.receipt_pairs import fold_lines, published_pairs, run_receipt_pairs_stream
from tests.compare import rows_of_spark

COLS = ["branch_id", "a", "b", "support", "lift"]


def split_by_arrival(spark, lines, folder, parts=4):
    """Write lines as several files in arrival (posted_at) order."""
    ranked = lines.withColumn("part", F.ntile(parts).over(__import__("pyspark").sql.Window.orderBy("posted_at", "receipt_id", "line_no")))
    for p in range(1, parts + 1):
        ranked.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"part={p:03d}"))


def test_late_and_repeated_lines_count_once(spark):
    schema = "branch_id bigint, receipt_id bigint, line_no int, item_id string"
    work = tempfile.mkdtemp(prefix="run-")
    first = [(1, 1, 1, "A"), (1, 2, 1, "A"), (1, 2, 2, "B"), (1, 4, 1, None)]
    # The second file brings a late line of receipt 1, an exact repeat and a new receipt.
    second = [(1, 1, 2, "B"), (1, 2, 2, "B"), (1, 3, 1, "C"), (1, 3, 2, "C")]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(work, "src", f"part={i}"))
    state = os.path.join(work, "state")
    src_schema = spark.createDataFrame([], schema).schema
    run_receipt_pairs_stream(spark, os.path.join(work, "src", "*"), src_schema, state, os.path.join(work, "ck"),
                             max_files_per_trigger=1).awaitTermination()
    got = rows_of_spark(published_pairs(spark, state), COLS)
    # Baskets {A, B}, {A, B}, {C}: AB in 2 of 3.
    assert got == [(1, "A", "B", 2 / 3, 1.5)]


def test_replayed_fold_is_idempotent(spark):
    state = tempfile.mkdtemp(prefix="run-")
    lines = lambda rows: spark.createDataFrame(rows, "branch_id bigint, receipt_id bigint, item_id string")
    fold_lines(spark, lines([(1, 1, "A"), (1, 2, "A"), (1, 2, "B"), (2, 9, "A")]), 0, state)
    second = lines([(1, 1, "B"), (1, 1, "A"), (1, 1, "C")])
    once = None
    for _ in range(2):  # the second time is a replay after a failure
        fold_lines(spark, second, 1, state)
        found = sorted(rows_of_spark(published_pairs(spark, state), COLS))
        assert once in (None, found)
        once = found
    assert once == [(1, "A", "B", 1.0, 1.0), (1, "A", "C", 0.5, 1.0), (1, "B", "C", 0.5, 1.0)]
    # The late lines add two items to their receipt; the known one is not stored again.
    added = spark.read.parquet(os.path.join(state, "receipts", "batch=1")).collect()
    assert [(sorted(r["items"]), r["earlier"]) for r in added] == [(["B", "C"], ["A"])]


def test_readers_find_whole_tables_while_a_batch_is_written(spark):
    table = PartTable(spark, tempfile.mkdtemp(prefix="run-"))
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "n long")
    table.write(rows(1, 2, 3), 0, F.col("n") % 2)
    # What a batch leaves that was cut off before its manifest.
    rows(9).write.parquet(f"{table.path}/batch=1/part=1")
    assert sorted(r["n"] for r in table.read().collect()) == [1, 2, 3]
    table.write(rows(5), 1, F.col("n") % 2)
    assert sorted(r["n"] for r in table.read().collect()) == [2, 5]
    table.write(rows(7), 2, F.col("n") % 2, extend=True)
    assert sorted(r["n"] for r in table.read().collect()) == [2, 5, 7]
    assert sorted(r["n"] for r in table.read(["1"], before=2).collect()) == [5]


def test_interrupted_item_sales_batch_can_run_again(spark):
    schema = "branch_id bigint, item_id string, month date, units_sold double, reported_at timestamp_ntz"
    day, at = dt.date, dt.datetime
    first = spark.createDataFrame([(1, "A", day(2025, 1, 1), 5.0, at(2025, 2, 1)), (1, "A", day(2025, 2, 1), 6.0, at(2025, 3, 1))], schema)
    second = spark.createDataFrame([(1, "A", day(2025, 2, 1), 7.0, at(2025, 4, 1)), (2, "B", None, 1.0, at(2025, 4, 1))], schema)
    table = tempfile.mkdtemp(prefix="run-")
    upsert_item_sales(spark, first, table, 0)
    before = rows_of_spark(current_item_sales(spark, table), first.columns)
    # What a write leaves that was cut off before its end.
    os.makedirs(os.path.join(table, "batch=1", "part=2025-02-01"))
    assert rows_of_spark(current_item_sales(spark, table), first.columns) == before
    for _ in range(2):
        upsert_item_sales(spark, second, table, 1)
        got = {(r["branch_id"], r["month"]): r["units_sold"] for r in current_item_sales(spark, table).collect()}
        assert got == {(1, day(2025, 1, 1)): 5.0, (1, day(2025, 2, 1)): 7.0, (2, None): 1.0}
    assert sorted(n for n in os.listdir(os.path.join(table, "batch=1")) if n.startswith("part=")) == ["part=2025-02-01", "part=none"]
