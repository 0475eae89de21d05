"""Printed report grids built here come back as tidy tables."""

import pytest


def grid(spark, lines, width):
    rows = [("f.csv", i + 1, (cells + [None] * width)[:width]) for i, cells in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, cells array<string>")


def test_scorecard_from_reports_has_one_row_a_branch(spark, sf01):
    from branchlens.plans.scorecard import branch_scorecard_from_reports

    rows = branch_scorecard_from_reports(spark, sf01).collect()
    names = [r["branch_key"].strip("-\u2013 ") for r in rows]
    assert len(names) == len(set(names)) and all(n == r["branch_key"] for n, r in zip(names, rows))
