"""Resolving canonical columns from export headers by alias.

Header names compare after lower-casing and deleting every character that is
not a-z or 0-9. The first column in table order that matches any alias of a
canonical name wins, so ``total_cost_pct`` never stands for ``total_cost``
when ``total_cost`` comes first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Header aliases of each canonical column.
ALIASES: dict[str, tuple[str, ...]] = {
    "branch": ("branch", "store", "location"),
    "category": ("category",),
    "item": ("item", "product", "description", "item description"),
    "qty": ("qty", "quantity"),
    "total_cost": ("total cost", "cost"),
    "total_profit": ("total profit", "profit"),
    "total_price": ("total price", "revenue", "total amount"),
}
# Product tables also accept a bare price column as the printed total price.
PRODUCT_PRICE_ALIASES = ALIASES["total_price"] + ("price",)

# Canonical columns each export declares, and which of them are required.
TABLE_CANONICALS: dict[str, tuple[str, ...]] = {
    "monthly_export": ("branch",),
    "category_export": ("branch", "category", "qty", "total_cost", "total_profit", "total_price"),
    "product_export": ("branch", "item", "qty", "total_cost", "total_profit", "total_price"),
}
REQUIRED = frozenset({"branch", "category", "item", "total_cost", "total_profit"})


def _key(name: str) -> str:
    return "".join(ch for ch in name.lower() if ch.isascii() and ch.isalnum())


class Header:
    """A table's columns by their comparison key, each at its first position."""

    def __init__(self, columns: Sequence[str]):
        self.columns = columns
        self.first = {_key(c): i for i, c in reversed(list(enumerate(columns)))}

    def find(self, aliases: Iterable[str]) -> str | None:
        """The leftmost column that any alias names."""
        places = self.first.keys() & set(map(_key, aliases))
        return self.columns[min(self.first[p] for p in places)] if places else None


def find_column(columns: Sequence[str], aliases: Iterable[str]) -> str | None:
    return Header(columns).find(aliases)


def aliases_for(table: str, canonical: str) -> tuple[str, ...]:
    if table == "product_export" and canonical == "total_price":
        return PRODUCT_PRICE_ALIASES
    return ALIASES[canonical]


def resolve(columns: Sequence[str], table: str) -> dict[str, str | None]:
    header = Header(columns)
    return {c: header.find(aliases_for(table, c)) for c in TABLE_CANONICALS[table]}


def require_columns(columns: Sequence[str], table: str, needed: Iterable[str]) -> dict[str, str]:
    """Resolve ``needed`` canonicals or fail naming the missing ones."""
    header = Header(columns)
    found = {c: header.find(aliases_for(table, c)) for c in needed}
    if missing := [c for c, source in found.items() if source is None]:
        raise ValueError(f"{table}: missing required columns {missing}")
    return found


def conform_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, canonical) with the chosen source column or null.

    Only schemas are inspected; no data is read.
    """
    rows = []
    for name, df in tables.items():
        for canonical, src in resolve(df.columns, name).items():
            rows.append((name, canonical, src))
    return spark.createDataFrame(rows, "table_name string, canonical string, source string")
