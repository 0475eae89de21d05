"""Worked examples with hand-computed answers, on small tables built here."""

import datetime as dt

import pytest
from branchlens.operators import monthly as mo
from branchlens.operators import scorecard as sc
from branchlens.operators import segmentation as seg
from branchlens.sources import loaders

MONTHS = ["jan_2025", "feb_2025", "mar_2025", "apr_2025", "may_2025", "jun_2025"]


def wide(spark, rows):
    return spark.createDataFrame(rows, ", ".join(["branch string"] + [f"{m} string" for m in MONTHS]))


def test_one_series_both_families(spark):
    df = wide(spark, [("Quillo - North", "0", "100", "200", "400", "0", "300")])
    loaded = loaders.load_monthly_sales(df)
    trend = mo.branch_trend_features(mo.scorecard_month_points(loaded)).first()
    assert trend["avg_monthly_revenue"] == pytest.approx(250)
    assert trend["growth_rate"] == pytest.approx(2)
    assert trend["volatility"] == pytest.approx(0.447214, abs=1e-6)
    assert mo.branch_period_drop(loaded).first()["may_june_drop"] == pytest.approx(0.25)
    cats = spark.createDataFrame([("north", "food", "1", "1")], "branch string, category string, total_cost string, total_profit string")
    feats = mo.branch_features(mo.branch_monthly_panel(df, cats)).first()
    assert feats["avg_revenue"] == pytest.approx(166.666667)
    assert feats["growth"] == 0
    assert feats["volatility"] == pytest.approx(0.979796, abs=1e-6)


def test_all_zero_series_keeps_a_row(spark):
    df = wide(spark, [("Quillo North", "0", "-", None, "0.00", "0", "0")])
    t = mo.branch_trend_features(mo.scorecard_month_points(loaders.load_monthly_sales(df))).collect()
    assert [(r["branch_key"], r["avg_monthly_revenue"], r["growth_rate"], r["volatility"]) for r in t] == [
        ("north", 0.0, 0.0, 0.0)
    ]


def test_absolute_health(spark):
    df = spark.createDataFrame(
        [("a", 0.30, 0.10, 0.20, 0.60, 0.70)],
        "branch_key string, overall_margin double, growth_rate double, volatility double, beverage_share double, "
        "top5_profit_share double",
    )
    assert sc.health_absolute(df).first()["health_score"] == pytest.approx(66.0)


def xyz(spark):
    return spark.createDataFrame(
        [
            ("X", 0, 0.30, 0.2, 0.1, 300.0, 3000.0, 900.0),
            ("Y", 0, 0.20, 0.1, 0.2, 200.0, 2000.0, 400.0),
            ("Z", 0, 0.40, 0.0, 0.3, 100.0, 1000.0, 400.0),
        ],
        "branch_id string, cluster int, margin double, growth double, volatility double, avg_revenue double, "
        "total_revenue double, total_profit double",
    )


def test_signed_gap(spark):
    df = spark.createDataFrame(
        [("x", 0, 80.0, 0.30, 3000.0, 900.0), ("y", 0, 30.0, 0.20, 2000.0, 400.0), ("z", 0, 40.0, 0.40, 1000.0, 400.0)],
        "branch_key string, cluster int, health_score double, overall_margin double, branch_revenue_est double, "
        "branch_profit_est double",
    )
    gaps = {r["branch_key"]: r["gap_profit"] for r in sc.gap_profit(df).collect()}
    assert gaps == pytest.approx({"x": 0.0, "y": 200.0, "z": -100.0})


def test_silhouette(spark):
    pts = spark.createDataFrame(
        [("a", 0, 0.0), ("b", 0, 1.0), ("c", 1, 4.0), ("d", 1, 5.0), ("e", 2, 10.0)],
        "id string, cluster int, x double",
    )
    per = seg.silhouette(pts, "id", ["x"])
    assert seg.mean_silhouette(per) == pytest.approx(0.596825, abs=1e-6)
    assert {r["id"]: r["silhouette"] for r in per.collect()}["e"] == 0.0


def test_discounted_bundles_keep_target_margin(spark, sf01):
    from branchlens.plans import bundles as plans

    priced = plans.bundle_pricing(spark, sf01).collect()
    assert priced
    for r in priced:
        assert r["expected_profit"] > 0
        if r["discount"] > 0:
            assert r["expected_profit"] / r["bundle_price"] >= 0.15 - 1e-9
