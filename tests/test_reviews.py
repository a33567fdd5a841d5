"""Reviews over a few made-up feed rows, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from strata.plans import reviews
from strata.sources.feeds import FEEDS, LANDED_FILES_SCHEMA, feed_table_schema


def path(feed: str, batch: str) -> str:
    return f"landing/{feed}/{batch}/{feed}_{batch}_080000.csv"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    one, two = Decimal("1.00"), Decimal("2.00")
    a, b, c = "20250301", "20250302", "20250303"
    feeds = {
        "raw_customers": [(7, "Ann", None, None, "Rome", "", b), (7, "Anna", None, None, "Rome", "TX", c), (None, "Nobody", None, None, None, None, a)],
        "raw_orders": [
            (1, "2025-03-01", 7, one, "SHIPPED", a),
            (2, "2025-03-01", 7, one, "SHIPPED", b),
            (3, "2025-03-05", 7, one, "SHIPPED", b),
            (4, "2025-03-05", 7, one, "CANCELLED", b),
            (5, "2025-03-05", 8, one, "SHIPPED", b),
            (6, "2025-03-05", 7, one, None, b),
            (7, "junk", 7, one, "SHIPPED", b),
        ],
        "raw_order_items": [
            (10, 1, 100, 2, two, b),  # its order came a day earlier
            (20, 2, 100, 1, one, b),
            (21, 2, 999, 1, one, b),
            (30, 3, 100, 50, one, b),
            (31, 3, 100, -1, one, b),
            (32, 3, 100, None, one, b),
            (40, 4, 100, 1, one, b),
            (50, 5, 100, 1, one, b),
            (60, 6, 100, 1, None, b),
            (70, 7, 100, 1, one, b),
            (80, None, 100, 1, one, b),
            (81, 88, 100, 1, one, b),
        ],
        "raw_products": [(100, "lamp", "home", one, a), (100, "lamp", "home", None, b), (101, "cup", "home", two, b)],
    }
    for name, rows in feeds.items():
        rows = [(*row[:-1], path(name, row[-1])) for row in rows]
        spark.createDataFrame(rows, feed_table_schema(FEEDS[name])).write.parquet(f"{root}/{name}.parquet")
    landed = [(path("raw_products", c), "raw_products", c, "header_only.csv", "product_id", 10, datetime(2025, 3, 3))]
    spark.createDataFrame(landed, LANDED_FILES_SCHEMA).write.parquet(f"{root}/landed_files.parquet")
    return root


def rows_of(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_sales_across_batches(spark, tables):
    found = reviews.sales_across_batches(spark, tables)
    assert rows_of(found, "order_id", "customer_name", "customer_state", "order_date", "order_total", "order_count", "batch_id") == {
        (1, "Ann", None, "20250301", Decimal("4.00"), 1, "20250301"),
        (2, "Ann", None, "20250301", Decimal("1.00"), 1, "20250302"),
        (3, "Ann", None, "20250305", Decimal("50.00"), 2, "20250302"),
        (7, "Ann", None, None, Decimal("1.00"), 1, "20250302"),
    }


def test_product_catalogue_changes(spark, tables):
    found = reviews.product_catalogue_changes(spark, tables)
    assert {tuple(r) for r in found.collect()} == {
        ("20250302", 100, "price", "20250301", Decimal("1.00"), None),
        ("20250302", 101, "added", "20250301", None, Decimal("2.00")),
        ("20250303", 100, "dropped", "20250302", None, None),
        ("20250303", 101, "dropped", "20250302", Decimal("2.00"), None),
    }


def test_repeat_purchase_interval(spark, tables):
    # Orders 2 and 3 are dated four days apart, order 7 has no readable date.
    assert {tuple(r) for r in reviews.repeat_purchase_interval(spark, tables).collect()} == {(7, 1, 4.0, 4)}


def test_revenue_leakage(spark, tables):
    assert {tuple(r) for r in reviews.revenue_leakage(spark, tables).collect()} == {
        ("20250302", "order in other batch", 1, Decimal("4.00")),
        ("20250302", "in gold", 4, Decimal("52.00")),
        ("20250302", "unknown product", 1, Decimal("1.00")),
        ("20250302", "returned", 1, Decimal("-1.00")),
        ("20250302", "cancelled", 1, Decimal("1.00")),
        ("20250302", "unknown customer", 1, Decimal("1.00")),
        ("20250302", "no status", 1, None),
        ("20250302", "unknown order", 2, Decimal("2.00")),
    }


def test_quantity_outliers(spark, tables):
    found = reviews.quantity_outliers(spark, tables)
    assert rows_of(found, "order_item_id", "quantity", "usual_quantity", "value") == {(30, 50, 1.0, Decimal("50.00"))}
