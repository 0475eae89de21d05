"""CSV sources: report grids round-trip through files, optional tables."""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from branchlens.sources import read_table_csv, scan_report_lines, write_table_csv
from tests.compare import rows_of_spark, same_rows


def test_report_files_round_trip(spark, data_root):
    grid = spark.read.parquet(os.path.join(data_root, "sf0.01", "monthly_report.parquet"))
    rows = sorted(grid.collect(), key=lambda r: (r["file_name"], r["line_no"]))
    folder = tempfile.mkdtemp(prefix="run-")
    width = max(len(r["cells"]) for r in rows)
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r["cells"])
    for i, (name, lines) in enumerate(by_file.items()):
        with open(os.path.join(folder, f"report_{i}.csv"), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            for cells in lines:
                w.writerow(["" if c is None else c for c in cells])
    # Small splits so that one file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        back = scan_report_lines(spark, folder, width)
        got = rows_of_spark(back.withColumn("f", F.regexp_extract("file_name", r"report_(\d+)", 1)), ["f", "line_no", "cells"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    names = {name: str(i) for i, name in enumerate(by_file)}
    expected, counter = [], {}
    for r in rows:
        cells = list(r["cells"])
        if not any(c not in (None, "") for c in cells):
            continue  # the reader skips blank lines, so numbering counts the others
        f = names[r["file_name"]]
        counter[f] = counter.get(f, 0) + 1
        if counter[f] == 1 and cells[0]:
            cells[0] = cells[0].lstrip("\ufeff")  # a byte-order mark opens some files
        expected.append((f, counter[f], cells))
    ok, why = same_rows(got, expected)
    assert ok, why


def test_optional_table(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="run-"), "absent")
    with pytest.raises(FileNotFoundError):
        read_table_csv(spark, missing)
    empty = read_table_csv(spark, missing, "a string, b double", required=False)
    assert empty.count() == 0 and empty.columns == ["a", "b"]


def test_csv_round_trip(spark):
    df = spark.createDataFrame([("x, y", 1.5), ('say "hi"', None)], "a string, b double")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    write_table_csv(df, path)
    back = read_table_csv(spark, path, "a string, b double")
    ok, why = same_rows(rows_of_spark(back, ["a", "b"]), rows_of_spark(df, ["a", "b"]))
    assert ok, why
