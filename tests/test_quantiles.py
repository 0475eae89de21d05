"""Exact quantiles against Spark's own percentile."""

import pytest
from pyspark.sql import functions as F

from branchlens.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.3, 0.5, 0.75, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    """Made-up groups: even, heavy-tailed, nearly all ties, a null key, and nulls alone."""
    u = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    rows = spark.range(30_000).select(
        F.when(F.col("id") < 12_000, "even").when(F.col("id") < 20_000, "tail").when(F.col("id") < 29_990, "ties").alias("k"),
        F.when(F.col("id") < 12_000, u).when(F.col("id") < 20_000, F.exp(40 * u) - 5)
        .when(F.col("id") % 100 > 0, 7.0).otherwise(u * 20).alias("x"),
    )
    return rows.union(spark.createDataFrame([("nothing", None), ("even", None), ("one", 3.5)], "k string, x double"))


@pytest.mark.parametrize("most", [200, 1_000_000])
def test_quantiles_equal_percentile_however_little_fits(values, most):
    want = values.groupBy("k").agg(F.percentile("x", F.array(*map(F.lit, PROBS))).alias("q")).collect()
    got = {r["k"]: r["quantiles"] for r in exact_quantiles(values, ["k"], "x", PROBS, most=most).collect()}
    assert got.keys() == {r["k"] for r in want} and None in got
    for r in want:
        assert got[r["k"]] == (r["q"] if r["q"] is None else pytest.approx(r["q"], rel=1e-12))


def test_an_empty_table_has_no_groups(spark):
    assert exact_quantiles(spark.createDataFrame([], "k string, x double"), ["k"], "x", PROBS).count() == 0
