"""Jobs: each takes a SparkSession and the folder holding the Parquet tables
(``<tables_dir>/<table>.parquet``) and returns its result DataFrame. Jobs
that publish tables take an optional ``out_dir`` and write CSV there.
"""
