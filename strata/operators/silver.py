"""Silver layer: one clean row per key and batch.

Order of the steps matters and follows the bronze-to-silver job:

1. drop rows whose key is NULL;
2. keep the latest version of each key within its batch;
3. enforce the parent (orders need a customer, lines an order) against
   every batch of the parent feed as sent, without cascading;
4. for order lines, set aside negative quantities (quarantine).

A negative line that loses deduplication or has no order never reaches
quarantine; quarantined and silver lines together are exactly the
checked lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.quality import (
    dedup_by_key,
    drop_null_keys,
    keep_with_parent,
    negative_quantity,
    split_by_rule,
    splittable,
)
from strata.sources.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed


def clean_feed(bronze: DataFrame, spec: Feed) -> DataFrame:
    """Steps 1 and 2: NULL keys dropped, latest version per (batch, key)."""
    return dedup_by_key(drop_null_keys(bronze, spec.key), spec)


#: A list of at most this many missing parents is sent to every task.
SENT_KEYS = 1 << 21


def clean_batches(bronze: DataFrame, spec: Feed, missing: DataFrame | None = None) -> DataFrame:
    """Steps 1 to 3 on whole batches that are to be stored.

    ``missing`` lists (as ``parent_id``) the parents these rows name that were never
    sent.  It is marked on the rows before the latest are kept, so that the rows move
    only once, into ranges of batch and key, and can be written just as they lie."""
    rows = drop_null_keys(bronze, spec.key)
    if missing is None:
        return dedup_by_key(rows.repartitionByRange("batch_id", spec.key), spec)
    column = spec.parent.column
    orphans = missing.select(F.col("parent_id").alias(column), F.lit(True).alias("orphan")).distinct()
    marked = rows.join(F.broadcast(orphans) if missing.count() <= SENT_KEYS else splittable(orphans), column, "left")
    latest = dedup_by_key(marked.repartitionByRange("batch_id", spec.key), spec)
    return latest.where(F.col(column).isNotNull() & F.col("orphan").isNull()).select(*bronze.columns)


def silver_customers(bronze_customers: DataFrame) -> DataFrame:
    return clean_feed(bronze_customers, CUSTOMERS)


def silver_products(bronze_products: DataFrame) -> DataFrame:
    return clean_feed(bronze_products, PRODUCTS)


def silver_orders(bronze_orders: DataFrame, bronze_customers: DataFrame, increment: bool = False) -> DataFrame:
    """Latest order versions whose customer id was ever sent.

    ``increment`` says the orders are a few new batches checked against the
    whole customer history (see ``keep_with_parent``)."""
    parent = ORDERS.parent
    return keep_with_parent(
        clean_feed(bronze_orders, ORDERS), parent.column, bronze_customers, parent.key, reduce_parent=increment
    )


def checked_items(bronze_items: DataFrame, bronze_orders: DataFrame, increment: bool = False) -> DataFrame:
    """Latest line versions whose order id was ever sent (before quarantine)."""
    parent = ORDER_ITEMS.parent
    return keep_with_parent(
        clean_feed(bronze_items, ORDER_ITEMS), parent.column, bronze_orders, parent.key, reduce_parent=increment
    )


def split_items(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver lines, quarantined lines) by the negative-quantity rule."""
    return split_by_rule(checked, negative_quantity())


def silver_order_items(bronze_items: DataFrame, bronze_orders: DataFrame) -> DataFrame:
    return split_items(checked_items(bronze_items, bronze_orders))[0]


def quarantined_items(bronze_items: DataFrame, bronze_orders: DataFrame) -> DataFrame:
    return split_items(checked_items(bronze_items, bronze_orders))[1]
