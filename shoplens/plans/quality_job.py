"""Writing clean and quarantine tables, and the deduplicated order lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from shoplens.operators import quality
from shoplens.sources.sinks import replace_parquet
from shoplens.sources.tables import ShopTables


def write_split(good: DataFrame, bad: DataFrame, out_dir: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Store passing rows at ``<out_dir>/<name>_clean`` and failures at ``<name>_quarantine``."""
    return (replace_parquet(good, os.path.join(out_dir, f"{name}_clean")),
            replace_parquet(bad, os.path.join(out_dir, f"{name}_quarantine")))


def split_order_items(t: ShopTables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check the lines once, store them with their reasons, and split the stored rows."""
    return write_split(*quality.order_items_quarantine(
        t, lambda checked: replace_parquet(checked, os.path.join(out_dir, "order_items_checked"))), out_dir, "order_items")


def split_orders(t: ShopTables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check the orders once, store them with their reasons, and split the stored rows."""
    return write_split(*quality.orders_quarantine(
        t, lambda checked: replace_parquet(checked, os.path.join(out_dir, "orders_checked"))), out_dir, "orders")


def split_customers(t: ShopTables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the customers; their checks need no shuffle, so each side just scans the table."""
    return write_split(*quality.customers_quarantine(t.customers), out_dir, "customers")


def quarantine_all(t: ShopTables, out_dir: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Run the three load-rule checks and store their clean and quarantine tables."""
    return {
        "order_items": split_order_items(t, out_dir),
        "orders": split_orders(t, out_dir),
        "customers": split_customers(t, out_dir),
    }


def write_deduplicated_lines(order_items: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Store the deduplicated lines at ``path``; return them read back and the rows removed."""
    stored = replace_parquet(quality.dedup_order_items(order_items), path)
    return stored, order_items.count() - stored.count()
