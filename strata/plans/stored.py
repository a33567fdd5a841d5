"""Reports over stored layers instead of raw feeds.

Computing silver and the fact table from the raw feeds for every report is
fine for a folder of feed tables, but on a large warehouse the reports should
read what the layer jobs already wrote.  :func:`open_model` returns the model
a job should use for ``root``:

* a folder written by :class:`~strata.plans.layers.Warehouse` (it holds the
  ledger): silver, quarantine and ``fact_sales`` are read as stored, with
  partition pruning on ``batch_id``;
* any other folder: a :class:`~strata.plans.model.SalesModel` that derives
  the layers from the feed tables found there.

Jobs that look at raw rows as sent (scorecards, repeats, latest versions)
always need the feed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.states import DEFAULT_STATE
from strata.operators.sales import FACT_COLUMNS
from strata.plans.layers import Warehouse
from strata.plans.model import SalesModel
from strata.plans.tables import read_parquet_or_none


class StoredSalesModel(SalesModel):
    """The layers of a warehouse folder, read as stored."""

    def __init__(self, spark: SparkSession, warehouse: str, default_state: str = DEFAULT_STATE):
        super().__init__(spark, warehouse, default_state)
        self.warehouse = Warehouse(spark, warehouse, default_state)

    def bronze(self, feed_name: str) -> DataFrame:
        return self._memo(f"bronze:{feed_name}", lambda: self.warehouse.read_layer("bronze", feed_name))

    def _layer(self, layer: str, name: str) -> DataFrame:
        return self._memo(f"{layer}:{name}", lambda: self.warehouse.read_layer(layer, name))

    @property
    def silver_customers(self) -> DataFrame:
        return self._layer("silver", "raw_customers")

    @property
    def silver_products(self) -> DataFrame:
        return self._layer("silver", "raw_products")

    @property
    def silver_orders(self) -> DataFrame:
        return self._layer("silver", "raw_orders")

    @property
    def silver_order_items(self) -> DataFrame:
        return self._layer("silver", "raw_order_items")

    @property
    def quarantined_items(self) -> DataFrame:
        return self._layer("quarantine", "raw_order_items")

    @property
    def checked_items(self) -> DataFrame:
        return self._memo("checked_items", lambda: self.silver_order_items.unionByName(self.quarantined_items))

    @property
    def fact_sales(self) -> DataFrame:
        return self._memo("fact_sales", lambda: self._layer("gold", "fact_sales").select(*FACT_COLUMNS))


def is_warehouse(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` holds a ledger written by the layer jobs."""
    return read_parquet_or_none(spark, f"{root.rstrip('/')}/_ledger") is not None


def open_model(spark: SparkSession, root: str) -> SalesModel:
    """The stored layers when ``root`` is a warehouse, else the layers
    derived from the feed tables under ``root``."""
    if is_warehouse(spark, root):
        return StoredSalesModel(spark, root)
    return SalesModel(spark, root)
