"""Key and number cleaning on the edge cases of printed exports."""

from pyspark.sql import functions as F

from branchlens.functions import (
    display_name,
    lenient_number,
    peer_key,
    peer_key_valid,
    plain_number_or_zero,
    scorecard_key,
    scorecard_key_valid,
    strict_number,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_lenient_numbers(spark):
    vals = ["1,234.50", "12%", "(5.00)", "1e3", "1.2.3", "-", "", None, "#VALUE!", " 7 "]
    assert one_col(spark, vals, lenient_number) == [1234.5, 12.0, 5.0, 13.0, 0.0, 0.0, 0.0, 0.0, 0.0, 7.0]


def test_strict_numbers(spark):
    vals = ["1,234.50", "-", "(5.00)", "12%", "12d", "#VALUE!", "-3.5e2", " 4 ", "nan"]
    assert one_col(spark, vals, strict_number) == [1234.5, None, None, None, None, None, -350.0, 4.0, None]


def test_plain_numbers(spark):
    vals = ["1,234.50", "nan", "Infinity", "2.5", None, "1e999"]
    assert one_col(spark, vals, plain_number_or_zero) == [0.0, 0.0, 0.0, 2.5, 0.0, 0.0]


def test_keys(spark):
    # Branch labels made up for the test.
    raw = ["Quillo - North", "QUILLO – north", "\tquillo north ", "quillo north  hills", ".", "Total", " total "]
    assert one_col(spark, raw, scorecard_key) == ["north", "north", "north", "north hills", "unknown", "total", "total"]
    assert one_col(spark, raw, peer_key) == ["north", "north", "north", "north hills", ".", "total", "total"]
    assert one_col(spark, raw, lambda c: scorecard_key_valid(scorecard_key(c))) == [True] * 5 + [False, False]
    assert one_col(spark, raw, lambda c: peer_key_valid(peer_key(c))) == [True] * 4 + [False, False, False]


def test_display_name_title_case(spark):
    assert one_col(spark, ["o'neil a-b 11th", "unknown"], display_name) == ["Quillo O'Neil A-B 11Th", "Quillo Unknown"]
