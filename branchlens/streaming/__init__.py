"""Incremental jobs: basket pair statistics over arriving till lines, and
upserts of restated item sales."""

from branchlens.streaming.receipt_pairs import run_receipt_pairs_stream
from branchlens.streaming.item_sales import upsert_item_sales

__all__ = ["run_receipt_pairs_stream", "upsert_item_sales"]
