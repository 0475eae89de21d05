"""Checks of sources against each other, over small made-up tables."""

import datetime as dt
import math
import os

import pytest
from branchlens.operators import controls as co
from branchlens.operators import scorecard as sc
from branchlens.plans import dashboard, scorecard
from branchlens.sources.loaders import load_monthly_sales
from branchlens.sources.panels import load_panel
from branchlens.sources.published import current_version, publish_tables, read_published

LINES = "receipt_id long, line_no int, branch_id long, item_id string, business_date date, qty double, line_amount double"
SALES = "branch_id long, item_id string, month date, units_sold double, revenue double, cost double, reported_at timestamp"


def test_tills_and_reports_are_compared(spark):
    day, jan = dt.date(2025, 1, 31), dt.date(2025, 1, 1)
    lines = [
        (1, 1, 7, "a", day, 2.0, 8.0), (1, 1, 7, "a", day, 2.0, 8.0),  # sent twice
        (1, 2, 7, "a", day, -1.0, -4.0), (2, 1, 7, "a", day, 1.0, None),  # a void and an unknown amount
        (2, 2, 7, "b", day, 1.0, 3.0), (2, 3, 7, None, day, 9.0, 9.0),
    ]
    at = dt.datetime
    sales = [
        (7, "a", jan, 9.0, 9.0, 1.0, at(2025, 2, 1)), (7, "a", jan, 2.0, None, 1.0, at(2025, 2, 9)),
        (7, "c", jan, 5.0, 6.0, 1.0, at(2025, 2, 1)), (7, "a ", jan, 1.0, 1.0, 1.0, at(2025, 2, 1)),
    ]
    found = co.item_sales_till_check(spark.createDataFrame(lines, LINES), spark.createDataFrame(sales, SALES))
    assert {r["item_id"]: tuple(r)[3:] for r in found.collect()} == {
        "a": ("both", 2.0, 4.0, 2.0, None), "b": ("tills", 1.0, 3.0, None, None),
        "c": ("reports", None, None, 5.0, 6.0), "a ": ("reports", None, None, 1.0, 1.0),
    }


def report(spark, lines, width):
    rows = [("f.csv", i + 1, [*line, *[None] * (width - len(line))]) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, cells array<string>")


HEAD = [["Quillo"], ["Title"], ["22-Jan-26"]]


def test_input_faults_are_found_by_kind(spark):
    monthly = [("Quillo - Park", "1,000.5", " ", "x"), ("park", "(5.00)", "-", "x"), ("total", None, None, "x"), ("", "1", "1", "x")]
    facts = [("park", "f", "5%", "1e3", "#VALUE!"), ("park", "f", "5%", "1e3", "#VALUE!"), ("quay", "f", None, "-1.5", "1.2.3")]
    found = co.scorecard_input_faults(
        spark.createDataFrame(monthly, "branch string, jan_2025 string, feb_2025 string, total string"),
        spark.createDataFrame(facts, "branch string, category string, qty string, total_cost string, total_profit string"),
        spark.createDataFrame([], "branch string, item string, qty string, total_cost string, total_profit string"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        ("category_export", "park", "*", "repeated", 1), ("category_export", "park", "total_cost", "misread", 2),
        ("category_export", "park", "total_profit", "misread", 2), ("category_export", "quay", "qty", "missing", 1),
        ("category_export", "quay", "total_profit", "misread", 1), ("monthly_export", "park", "feb_2025", "missing", 1),
        ("monthly_export", "park", "jan_2025", "misread", 1),
    ]


def test_saved_panels_load_cell_by_cell(spark):
    rows = [("Quillo A", "jan 2025", "1,5"), ("Quillo A", "FEB 2025", " 1e2 "), ("b", "total", "7"), ("b", "2025-03-01", "NaN"), (None, "jam 2025", None), ("b", "2025-02-31", "-2")]
    found = load_panel(spark.createDataFrame(rows, "branch_id string, date string, revenue string")).collect()
    day = dt.date
    assert [tuple(r) for r in found] == [
        ("Quillo A", day(2025, 1, 1), 0.0), ("Quillo A", day(2025, 2, 1), 100.0), ("b", None, 7.0), ("b", day(2025, 3, 1), 0.0), (None, None, 0.0), ("b", None, -2.0),
    ]
    with pytest.raises(ValueError, match="date"):
        load_panel(spark.createDataFrame([("a", "1")], "branch_id string, revenue string"))


def test_misspelt_branches_are_corrected_in_the_monthly_table(spark):
    rows = spark.createDataFrame([("Quillo - ALAY", "1"), (".", "2"), ("alay 2", "3")], "branch string, jan_2025 string")
    keys = lambda **kw: [r["branch_key"] for r in load_monthly_sales(rows, **kw).collect()]
    assert keys(aliases=scorecard.MONTHLY_ALIASES) == ["aley", "unknown", "alay 2"]
    assert keys() == ["alay", "unknown", "alay 2"]
    with pytest.raises(ValueError, match="branch"):
        load_monthly_sales(rows.drop("branch"))


def test_published_tables_change_together(spark, out_dir):
    full, none = spark.range(5).toDF("n"), spark.createDataFrame([], "item string, price double")
    assert publish_tables(spark, {"a": full, "b": none}, out_dir) == {"a": 5, "b": 0}
    first = current_version(spark, out_dir)
    assert read_published(spark, out_dir, "b").columns == ["item", "price"]
    # Made up: a run that fails at its second table leaves the first version standing.
    broken = full.selectExpr("raise_error('made up')")
    with pytest.raises(Exception, match="made up"):
        publish_tables(spark, {"a": full.limit(1), "b": broken}, out_dir)
    assert current_version(spark, out_dir) == first
    assert publish_tables(spark, {"a": full.limit(1)}, out_dir) == {"a": 1}
    assert read_published(spark, out_dir, "a").count() == 1


def test_dashboard_tables_agree(spark, sf01, out_dir):
    counts = lambda: {r["output"]: r["rows"] for r in dashboard.dashboard_refresh(spark, sf01, out_dir).collect()}
    first = counts()
    assert counts() == first and set(first) == {"branches_scored", "branch_monthly", "bundles"}
    tables = {n: read_published(spark, out_dir, n) for n in first}
    assert {n: t.count() for n, t in tables.items()} == first
    keys = lambda df: {r["branch_key"] for r in df.select("branch_key").distinct().collect()}
    assert first["branches_scored"] == len(keys(scorecard.branch_dataset(spark, sf01)))
    assert keys(tables["branch_monthly"]) <= keys(scorecard.branch_dataset(spark, sf01))


def test_gap_drivers_add_up(spark, sf01):
    scored = scorecard.scored_branches(spark, sf01).cache()
    rollup = scorecard.product_rollup(spark, sf01).cache()
    rows = sc.gap_drivers(scored, rollup).collect()
    own = {}
    for r in rows:
        own.setdefault(r["branch_key"], []).append(r)
    total = lambda key, field: sum(r[field] for r in own[key])
    for key, mine in own.items():
        best = mine[0]["benchmark_branch"]
        want = total(best, "profit") / total(best, "revenue") * total(key, "revenue") - total(key, "profit")
        assert math.isclose(total(key, "mix_gap") + total(key, "margin_gap"), want, rel_tol=1e-6, abs_tol=1e-4)
        if key == best:
            assert all(abs(r["mix_gap"]) + abs(r["margin_gap"]) < 1e-6 for r in mine)
