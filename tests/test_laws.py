"""Laws of the jobs whose exact output depends on a fit or an estimate."""

import pytest
from pyspark.sql import functions as F
from branchlens.operators import scorecard as sc
from branchlens.plans import bundles, peer, scorecard


@pytest.fixture(scope="module")
def scored(spark, sf01):
    return scorecard.scored_branches(spark, sf01).cache()


def test_scorecard_views(spark, scored):
    n = scored.count()
    summary = sc.cluster_summary(scored).collect()
    assert sum(r["count"] for r in summary) == n
    kpi = sc.portfolio_kpis(scored).first()
    ds = scored.agg(F.sum("branch_revenue_est"), F.avg("health_score"), F.min("health_score")).first()
    assert kpi["branches"] == n
    assert kpi["total_revenue"] == pytest.approx(ds[0])
    assert kpi["avg_health_score"] == pytest.approx(ds[1])
    least = [r["branch"] for r in scored.collect() if r["health_score"] == ds[2]]
    assert kpi["least_healthy_branch"] == sorted(least)[0] or kpi["least_healthy_branch"] in least
    gaps = sc.gap_profit(scored.drop("benchmark_branch", "benchmark_margin", "gap_profit")).collect()
    bench = {r["cluster"]: r["benchmark_branch"] for r in gaps}
    for r in gaps:
        if r["branch_key"] == bench[r["cluster"]]:
            assert r["gap_profit"] == pytest.approx(0.0, abs=1e-6)
    listing = sc.branch_listing(scored)
    assert len(listing.columns) == 15 and listing.count() == n


def test_search_is_case_blind_and_sort_free(spark, scored):
    a = sc.branch_search_sort(scored, "PARK").collect()
    b = sc.branch_search_sort(scored, "park", "gap_profit", False).collect()
    assert {r["branch"] for r in a} == {r["branch"] for r in b}
    assert all("park" in r["branch"].lower() for r in a)
    assert [r["rank"] for r in a] == list(range(1, len(a) + 1))
    assert len(sc.branch_search_sort(scored, "").collect()) == scored.count()


def test_branch_detail(spark, sf01):
    row = scorecard.branch_detail(spark, sf01).first()
    assert row["branch"] == "Quillo Airport Concourse"
    months = [m["month"] for m in row["monthly"]]
    assert months == sorted(months) and all(m["revenue"] != 0 for m in row["monthly"])
    profits = [p["profit"] for p in row["top_products"]]
    assert profits == sorted(profits, reverse=True) and len(profits) <= 10
    assert scorecard.branch_detail(spark, sf01, "No Such Branch").count() == 0


@pytest.mark.parametrize(
    "job",
    [bundles.baskets, bundles.pair_support_lift, bundles.item_sales_current, bundles.bundle_suggestions,
     bundles.item_comovement, peer.branch_features, scorecard.branch_dataset],
)
def test_plans_stay_in_the_jvm(spark, sf01, job):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_global_rank_matches_a_full_sort(spark):
    from branchlens.operators.ranking import global_rank

    rows = [(f"b{i:03d}", float(i % 7) if i % 11 else None) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, v double")
    for desc in (True, False):
        got = {r["k"]: r["rank"] for r in global_rank(df, "v", desc, [F.col("k").asc()], ranges=5).collect()}
        key = (lambda t: (t[1] is None, -(t[1] or 0), t[0])) if desc else (lambda t: (t[1] is None, t[1] or 0, t[0]))
        expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=key))}
        assert got == expected


def test_global_rank_splits_a_value_that_most_rows_share(spark):
    from branchlens.operators.ranking import global_rank

    df = spark.range(5000).select(F.col("id").alias("k"), F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0).cast("double").alias("v"))
    ranked = global_rank(df, "v", True, [F.col("k").asc()], ranges=8)
    expected = sorted(((r["k"], r["v"]) for r in df.collect()), key=lambda r: (-r[1], r[0]))
    assert [r["k"] for r in ranked.orderBy("rank").collect()] == [k for k, _ in expected]
