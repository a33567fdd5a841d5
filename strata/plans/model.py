"""The sales model over a folder of feed tables.

``SalesModel(spark, root)`` reads the four feed tables stored under
``root`` (``<root>/raw_orders.parquet`` and so on) and exposes every layer
as a lazily built ``DataFrame``: bronze feeds, silver tables, quarantine,
sales lines and the fact table.  Nothing is computed until an action runs,
so a job that uses only the fact table never touches product names or
customer e-mails: Catalyst prunes those columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.states import DEFAULT_STATE
from strata.operators import sales, silver
from strata.operators.quality import in_small_parts
from strata.sources.feeds import read_bronze_feed, read_table


class SalesModel:
    """Lazily derived layers of the sales feeds found under ``root``."""

    def __init__(self, spark: SparkSession, root: str, default_state: str = DEFAULT_STATE):
        self.spark = spark
        self.root = root
        self.default_state = default_state
        self._frames: dict[str, DataFrame] = {}

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]

    # bronze -------------------------------------------------------------
    def bronze(self, feed_name: str) -> DataFrame:
        return self._memo(f"bronze:{feed_name}", lambda: read_bronze_feed(self.spark, self.root, feed_name))

    def table(self, name: str) -> DataFrame:
        """Any other table stored under the root (listings and so on)."""
        return self._memo(f"table:{name}", lambda: read_table(self.spark, self.root, name))

    # silver -------------------------------------------------------------
    @property
    def silver_customers(self) -> DataFrame:
        return self._memo("silver_customers", lambda: silver.silver_customers(in_small_parts(self.bronze("raw_customers"))))

    @property
    def silver_products(self) -> DataFrame:
        return self._memo("silver_products", lambda: silver.silver_products(in_small_parts(self.bronze("raw_products"))))

    @property
    def silver_orders(self) -> DataFrame:
        return self._memo(
            "silver_orders",
            lambda: silver.silver_orders(in_small_parts(self.bronze("raw_orders")), self.bronze("raw_customers")),
        )

    @property
    def checked_items(self) -> DataFrame:
        return self._memo(
            "checked_items",
            lambda: silver.checked_items(in_small_parts(self.bronze("raw_order_items")), self.bronze("raw_orders")),
        )

    @property
    def silver_order_items(self) -> DataFrame:
        return self._memo("silver_order_items", lambda: silver.split_items(self.checked_items)[0])

    @property
    def quarantined_items(self) -> DataFrame:
        return self._memo("quarantined_items", lambda: silver.split_items(self.checked_items)[1])

    # gold ---------------------------------------------------------------
    @property
    def sales_lines(self) -> DataFrame:
        return self._memo(
            "sales_lines",
            lambda: sales.sales_lines(
                self.silver_orders, self.silver_order_items, self.silver_products, self.silver_customers
            ),
        )

    @property
    def fact_sales(self) -> DataFrame:
        return self._memo(
            "fact_sales",
            lambda: sales.fact_sales(
                self.silver_orders,
                self.silver_order_items,
                self.silver_products,
                self.silver_customers,
                self.default_state,
            ),
        )
