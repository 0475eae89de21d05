"""Jobs that publish tables write CSV files equal to what they return."""

import os

from branchlens.plans import bundles, peer
from tests.compare import rows_of_spark, same_rows


def read_back(spark, path):
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def test_peer_analysis_writes_its_tables(spark, sf01, out_dir):
    final = peer.peer_analysis(spark, sf01, out_dir=out_dir)
    for name in ("branch_monthly_panel", "branch_features", "branch_clusters", "branch_final_analysis",
                 "cluster_benchmarks", "cluster_profile"):
        assert os.path.isdir(os.path.join(out_dir, name)), name
    back = read_back(spark, os.path.join(out_dir, "branch_final_analysis"))
    assert back.count() == final.count()
    cols = ["branch_id", "total_revenue", "total_profit"]
    ok, why = same_rows(rows_of_spark(back, cols), rows_of_spark(final, cols))
    assert ok, why


def test_bundle_suggestions_overwrite(spark, sf01, out_dir):
    first = bundles.bundle_suggestions(spark, sf01, out_dir=out_dir)
    bundles.bundle_suggestions(spark, sf01, out_dir=out_dir)
    back = read_back(spark, os.path.join(out_dir, "bundle_suggestions"))
    assert back.count() == first.count()


def test_features_are_written_as_returned(spark, sf01, out_dir):
    for job in (peer.branch_monthly_panel, peer.branch_features):
        table = job(spark, sf01, out_dir=out_dir)
        ok, why = same_rows(rows_of_spark(read_back(spark, os.path.join(out_dir, job.__name__)), ["branch_id"]), rows_of_spark(table, ["branch_id"]))
        assert ok, why
