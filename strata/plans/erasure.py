"""Erasing one customer, with all their orders, from every layer of a warehouse.

An erasure first notes the keys, then writes the rows that stay of each batch
concerned to a folder of its own, and only then puts them in place of the old
ones.  A stop at any point loses nothing: the next call goes on from the last
finished step.  Bronze holds the erased rows no longer, so replays don't bring
them back, and loads leave out the noted keys, so landed files don't either.

Layout::

    <warehouse>/_erasures/<customer>/keys      the customer and their orders
    <warehouse>/_erasures/<customer>/kept/...  rows that stay, by layer and table
    <warehouse>/_erasures/<customer>/removed   rows erased per table and batch
    <warehouse>/_erasures/<customer>/done      same, once all layers are rewritten

``kept`` may be deleted when ``done`` exists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.layers import ERASED_SCHEMA, PARENT_FEEDS, Warehouse, feed_tables
from strata.plans.tables import read_parquet_or_none
from strata.scratch import new_work_dir
from strata.sources.feeds import FEEDS, read_table

#: Tables that hold rows of customers or orders.
CONCERNED = (
    *((layer, name) for layer in ("bronze", "silver") for name in ("raw_customers", "raw_orders", "raw_order_items")),
    ("quarantine", "raw_order_items"),
    ("gold", "fact_sales"),
)

REMOVED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("layer", "table_name", "batch_id")] + [T.StructField("rows_removed", T.LongType())])


def _marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with a column ``erased``."""
    found = F.lit(False)
    for key in ("customer_id", "order_id"):
        if key in rows.columns:
            wanted = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"__{key}", F.lit(True))
            rows, found = rows.join(wanted, key, "left"), found | F.coalesce(f"__{key}", F.lit(False))
    return rows.withColumn("erased", found).drop("__customer_id", "__order_id")


class Erasure:
    """One customer's erasure from a warehouse."""

    def __init__(self, warehouse: Warehouse, customer_id: int):
        self.warehouse, self.spark, self.customer_id = warehouse, warehouse.spark, customer_id
        self.path = f"{warehouse.path}/_erasures/{customer_id}"

    def run(self) -> DataFrame:
        """Erase the customer, or finish doing so; returns the rows removed per
        ``layer``, ``table_name`` and ``batch_id``."""
        if read_parquet_or_none(self.spark, f"{self.path}/removed") is None:
            self.prepare()
        removed = self.spark.read.schema(REMOVED_SCHEMA).parquet(f"{self.path}/removed")
        if read_parquet_or_none(self.spark, f"{self.path}/done") is None:
            self.apply(removed)
            removed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/done")
        return removed

    def prepare(self) -> None:
        """Note the keys and write what stays; changes no layer."""
        orders = self.warehouse.read_layer("bronze", "raw_orders").where(F.col("customer_id") == self.customer_id)
        customer = self.spark.range(1).select(F.lit(self.customer_id).cast("long").alias("customer_id"), F.lit(None).cast("long").alias("order_id"))
        noted = customer.unionByName(orders.where("order_id IS NOT NULL").select(F.lit(None).cast("long").alias("customer_id"), "order_id").distinct())
        noted.write.mode("overwrite").parquet(f"{self.path}/keys")
        keys = self.spark.read.schema(ERASED_SCHEMA).parquet(f"{self.path}/keys")

        removed = []
        for layer, name in CONCERNED:
            rows = _marked(self.warehouse.read_layer(layer, name), keys)
            counts = rows.where("erased").groupBy("batch_id").agg(F.count("*").alias("rows_removed"))
            path = f"{self.path}/counts/{layer}/{name}"
            counts.write.mode("overwrite").parquet(path)
            counts = self.spark.read.schema("batch_id string, rows_removed long").parquet(path)
            kept = rows.where("NOT erased").drop("erased").join(counts.select("batch_id"), "batch_id", "left_semi")
            kept.write.mode("overwrite").parquet(f"{self.path}/kept/{layer}/{name}")
            removed.append(counts.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "batch_id", "rows_removed"))
        for feed in PARENT_FEEDS:
            kept = _marked(self.warehouse.key_table(feed), keys).where("NOT erased").drop("erased")
            kept.write.mode("overwrite").parquet(f"{self.path}/kept/keys/{feed}")
        reduce(DataFrame.unionByName, removed).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/removed")

    def apply(self, removed: DataFrame) -> None:
        """Put what stays in place of the old rows; may be repeated."""
        batches: dict[tuple[str, str], list[str]] = {}
        for row in removed.collect():
            batches.setdefault((row["layer"], row["table_name"]), []).append(row["batch_id"])
        for (layer, name), concerned in batches.items():
            schema = self.warehouse.read_layer(layer, name).schema
            kept = self.spark.read.schema(schema).parquet(f"{self.path}/kept/{layer}/{name}")
            self.warehouse.replace_batches(layer, name, concerned, kept)
        for feed in PARENT_FEEDS:
            schema = T.StructType([T.StructField(FEEDS[feed].key, T.LongType()), T.StructField("added", T.StringType())])
            self.spark.read.schema(schema).parquet(f"{self.path}/kept/keys/{feed}").write.mode("overwrite").parquet(f"{self.warehouse.path}/_keys/{feed}")
        for layer in ("bronze", "silver", "gold"):
            self.warehouse.recount(layer, removed.where(F.col("layer").isin([layer, "quarantine"] if layer == "silver" else [layer])))


def erase_customer(spark: SparkSession, root: str, customer_id: int = 99) -> DataFrame:
    """Load all feeds into a warehouse, erase a customer, and report how many rows
    each table and batch lost."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    warehouse.run(feed_tables(spark, root), read_table(spark, root, "landed_files"))
    return Erasure(warehouse, customer_id).run()
