"""Table sources and sinks: Parquet tables, export loaders, CSV output."""

from branchlens.sources.tables import read_table, read_table_csv, write_table_csv
from branchlens.sources.report_files import scan_report_lines
from branchlens.sources.conform import ALIASES, conform_columns, find_column, require_columns
from branchlens.sources.loaders import (
    load_category_summary,
    load_group_totals,
    load_monthly_sales,
    load_product_profitability,
)

__all__ = [
    "ALIASES",
    "conform_columns",
    "find_column",
    "load_category_summary",
    "load_group_totals",
    "load_monthly_sales",
    "load_product_profitability",
    "read_table",
    "read_table_csv",
    "scan_report_lines",
    "require_columns",
    "write_table_csv",
]
