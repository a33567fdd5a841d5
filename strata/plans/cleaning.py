"""Jobs over the feed tables that expose the bronze and silver steps.

Each public function takes ``(spark, root)``, where ``root`` is a folder
holding the feed tables, and returns a ``DataFrame``.  The ``*_SQL``
constants state the same result in plain SQL over the feed tables; the
tests run them on DuckDB and compare.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.lineage import batch_of
from strata.functions.money import line_total
from strata.operators import quality
from strata.plans.stored import open_model
from strata.plans.sql_fragments import BATCH_SQL, FILE_TIME_SQL, with_silver
from strata.operators.silver import clean_feed
from strata.sources.feeds import ORDER_ITEMS, ORDERS, read_feed

# -- bronze shape --------------------------------------------------------------


def add_file_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with its batch and file extract time (bronze shape)."""
    return open_model(spark, root).bronze("raw_order_items")


ADD_FILE_TIMESTAMP_SQL = (
    f"SELECT *, {BATCH_SQL} AS batch_id, {FILE_TIME_SQL} AS timestamp FROM raw_order_items"
)


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order rows with a non-NULL order id, repeats and other NULLs kept."""
    return quality.drop_null_keys(read_feed(spark, root, "raw_orders"), "order_id")


DROP_NULL_KEYS_SQL = "SELECT * FROM raw_orders WHERE order_id IS NOT NULL"


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each order line per batch; the NULL id is a group."""
    return quality.dedup_by_key(quality.in_small_parts(open_model(spark, root).bronze("raw_order_items")), ORDER_ITEMS)


DEDUP_BY_KEY_SQL = (
    f"WITH b AS (SELECT *, {BATCH_SQL} AS batch_id, {FILE_TIME_SQL} AS timestamp FROM raw_order_items) "
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, order_item_id "
    "ORDER BY timestamp DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST, "
    "quantity DESC NULLS LAST, unit_price DESC NULLS LAST, source_file DESC NULLS LAST) AS rn FROM b) t "
    "WHERE rn = 1"
)


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Every order line flagged ``rejected`` when its quantity is below zero."""
    return quality.flag_rejected(read_feed(spark, root, "raw_order_items"), F.col("quantity") < 0)


QUARANTINE_SPLIT_SQL = "SELECT *, coalesce(quantity < 0, false) AS rejected FROM raw_order_items"


def subtract_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines that equal no rejected (negative-quantity) line."""
    items = quality.in_small_parts(read_feed(spark, root, "raw_order_items"))
    return quality.subtract_rows(items, items.where(F.col("quantity") < 0))


SUBTRACT_ROWS_SQL = (
    "SELECT * FROM raw_order_items EXCEPT SELECT * FROM raw_order_items WHERE quantity < 0"
)


def orders_with_customer(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose customer id was sent in any customer batch."""
    return quality.keep_with_parent(
        read_feed(spark, root, "raw_orders"), "customer_id", read_feed(spark, root, "raw_customers"), "customer_id"
    )


ORDERS_WITH_CUSTOMER_SQL = (
    "SELECT * FROM raw_orders WHERE customer_id IN "
    "(SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)"
)


def items_with_order(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose order id was sent in any order batch."""
    return quality.keep_with_parent(
        read_feed(spark, root, "raw_order_items"), "order_id", read_feed(spark, root, "raw_orders"), "order_id"
    )


ITEMS_WITH_ORDER_SQL = (
    "SELECT * FROM raw_order_items WHERE order_id IN "
    "(SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)"
)


def line_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Value of every order line: quantity times unit price, exactly."""
    items = read_feed(spark, root, "raw_order_items")
    return items.select("order_item_id", "source_file", "quantity", "unit_price", line_total().alias("line_total"))


LINE_TOTAL_SQL = (
    "SELECT order_item_id, source_file, quantity, unit_price, "
    "CAST(quantity AS BIGINT) * unit_price AS line_total FROM raw_order_items"
)


# -- silver tables -------------------------------------------------------------


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return open_model(spark, root).silver_customers


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return open_model(spark, root).silver_products


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return open_model(spark, root).silver_orders


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    return open_model(spark, root).silver_order_items


def quarantined_items(spark: SparkSession, root: str) -> DataFrame:
    return open_model(spark, root).quarantined_items


SILVER_CUSTOMERS_SQL = with_silver("SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = with_silver("SELECT * FROM silver_products")
SILVER_ORDERS_SQL = with_silver("SELECT * FROM silver_orders")
SILVER_ORDER_ITEMS_SQL = with_silver("SELECT * FROM silver_order_items")
QUARANTINED_ITEMS_SQL = with_silver("SELECT * FROM quarantined_items")


def orphan_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated orders that the customer check removes, with the reason."""
    m = open_model(spark, root)
    candidates = clean_feed(m.bronze("raw_orders"), ORDERS)
    dropped = quality.drop_with_parent(candidates, "customer_id", m.bronze("raw_customers"), "customer_id")
    return dropped.select(
        "batch_id",
        "order_id",
        "customer_id",
        F.when(F.col("customer_id").isNull(), F.lit("null customer"))
        .otherwise(F.lit("unknown customer"))
        .alias("reason"),
    )


ORPHAN_ORDERS_REPORT_SQL = with_silver(
    "SELECT batch_id, order_id, customer_id, CASE WHEN customer_id IS NULL THEN 'null customer' "
    "ELSE 'unknown customer' END AS reason FROM dedup_orders WHERE customer_id IS NULL OR "
    "customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)"
)


# -- scans of chosen batches ---------------------------------------------------


def _batch_filter(batches: list[str]):
    """Rows of the given batches.  The ``contains`` pre-filter is pushed into
    the Parquet scan; the exact test on the parsed batch follows."""
    pre = reduce(lambda a, b: a | b, [F.col("source_file").contains(f"{b}/") for b in batches])
    return pre & batch_of("source_file").isin(batches)


def scan_batch(spark: SparkSession, root: str, feed_name: str = "raw_orders", batch: str = "20250305") -> DataFrame:
    """All rows of one feed and one batch, with ``batch_id``."""
    rows = read_feed(spark, root, feed_name).where(_batch_filter([batch]))
    return rows.withColumn("batch_id", batch_of("source_file"))


SCAN_BATCH_SQL = f"SELECT *, {BATCH_SQL} AS batch_id FROM raw_orders WHERE {BATCH_SQL} = '20250305'"

SCAN_BATCH_LIST_BATCHES = ["20250302", "20250309", "20250316", "20250323"]


def scan_batch_list(
    spark: SparkSession, root: str, feed_name: str = "raw_order_items", batches: list[str] | None = None
) -> DataFrame:
    """All rows of a chosen list of batches of one feed, tagged with ``batch_id``.
    A listed batch without files contributes nothing."""
    batches = batches or SCAN_BATCH_LIST_BATCHES
    rows = read_feed(spark, root, feed_name).where(_batch_filter(batches))
    return rows.withColumn("batch_id", batch_of("source_file"))


SCAN_BATCH_LIST_SQL = (
    f"SELECT *, {BATCH_SQL} AS batch_id FROM raw_order_items WHERE {BATCH_SQL} IN "
    "('20250302', '20250309', '20250316', '20250323')"
)

UNION_BATCHES = [f"202503{d:02d}" for d in range(1, 8)]


def union_batches(
    spark: SparkSession, root: str, feed_name: str = "raw_orders", batches: list[str] | None = None
) -> DataFrame:
    """Several batches of a feed as one table, repeats kept; one scan reads all."""
    return scan_batch_list(spark, root, feed_name, batches or UNION_BATCHES)


UNION_BATCHES_SQL = (
    f"SELECT *, {BATCH_SQL} AS batch_id FROM raw_orders WHERE {BATCH_SQL} BETWEEN '20250301' AND '20250307'"
)
