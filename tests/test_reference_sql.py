"""Each job with reference SQL gives the same rows as DuckDB on the same tables."""

import os

import duckdb
import pytest

from branchlens.plans import bundles, controls, peer, reports, scorecard, streams
from branchlens.plans.reference_sql import reference_queries
from tests.compare import rows_of_spark, same_rows

MODULES = (streams, peer, scorecard, bundles, reports, controls)
TABLES = (
    "monthly_export", "category_export", "product_export", "item_sales", "receipt_lines",
    "monthly_report", "category_report", "item_report", "group_report",
)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t)}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_matches_reference_sql(spark, tables, name):
    path, duck = tables
    df = job(name)(spark, path)
    expected = duck.sql(reference_queries()[name])
    cols = expected.columns
    assert set(cols) <= set(df.columns), (cols, df.columns)
    ok, why = same_rows(rows_of_spark(df, cols), expected.fetchall())
    assert ok, why
