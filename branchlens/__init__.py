"""branchlens: retail branch analytics on Spark.

Turns point-of-sale exports of a multi-branch chain into tidy tables, derives
per-branch revenue, margin, growth and product-mix features, groups branches
into peer clusters, scores their health, sizes each branch's profit gap to its
best peer, and mines till receipts to propose profitable bundles for slow
sellers. Every job is a function from DataFrames to DataFrames; the jobs in
``branchlens.plans`` take a SparkSession and a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
