"""Jobs that expose the gold steps: joins, order totals, state routing.

Each public function takes ``(spark, root)`` and returns a ``DataFrame``;
``*_SQL`` constants state the same result in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import format_date_key, parse_order_date
from strata.functions.states import DEFAULT_STATE, state_partition
from strata.operators import sales
from strata.plans.stored import open_model
from strata.plans.sql_fragments import order_date_sql, with_sales, with_silver
from strata.sources.feeds import read_feed


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line-level sales of non-cancelled silver orders, joined within batch."""
    return open_model(spark, root).sales_lines


SALES_LINES_SQL = with_sales("SELECT * EXCLUDE (category) FROM sales_lines")


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The order-level fact table: derived from the feed tables, or read as
    stored when ``root`` is a warehouse folder."""
    return open_model(spark, root).fact_sales


FACT_SALES_SQL = with_sales("SELECT * FROM fact_sales")


def join_order_items(spark: SparkSession, root: str) -> DataFrame:
    m = open_model(spark, root)
    return sales.join_order_items(m.silver_orders, m.silver_order_items).select(
        "batch_id", "order_id", "customer_id", "order_status", "order_item_id", "product_id", "quantity", "unit_price"
    )


JOIN_ORDER_ITEMS_SQL = with_silver(
    "SELECT o.batch_id, o.order_id, o.customer_id, o.order_status, i.order_item_id, i.product_id, "
    "i.quantity, i.unit_price FROM silver_orders o JOIN silver_order_items i "
    "ON i.batch_id = o.batch_id AND i.order_id = o.order_id"
)


def join_products(spark: SparkSession, root: str) -> DataFrame:
    m = open_model(spark, root)
    return sales.join_products(m.silver_order_items, m.silver_products).select(
        "batch_id", "order_item_id", "order_id", "product_id", "product_name", "category", "quantity", "unit_price"
    )


JOIN_PRODUCTS_SQL = with_silver(
    "SELECT i.batch_id, i.order_item_id, i.order_id, i.product_id, p.product_name, p.category, "
    "i.quantity, i.unit_price FROM silver_order_items i JOIN silver_products p "
    "ON p.batch_id = i.batch_id AND p.product_id = i.product_id"
)


def join_customers(spark: SparkSession, root: str) -> DataFrame:
    m = open_model(spark, root)
    return sales.join_customers(m.silver_orders, m.silver_customers).select(
        "batch_id", "order_id", "customer_id", "customer_name", "customer_city", "customer_state"
    )


JOIN_CUSTOMERS_SQL = with_silver(
    "SELECT o.batch_id, o.order_id, o.customer_id, c.full_name AS customer_name, c.city AS customer_city, "
    "c.state AS customer_state FROM silver_orders o LEFT JOIN silver_customers c "
    "ON c.batch_id = o.batch_id AND c.customer_id = o.customer_id"
)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact total, line count and units per (batch, order) of silver lines."""
    return sales.order_totals(open_model(spark, root).silver_order_items)


ORDER_TOTALS_SQL = with_silver(
    "SELECT batch_id, order_id, sum(CAST(quantity AS BIGINT) * unit_price) AS total, count(*) AS lines, "
    "sum(quantity) AS units FROM silver_order_items WHERE order_id IS NOT NULL GROUP BY batch_id, order_id"
)


def exclude_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders whose status is neither NULL nor exactly CANCELLED."""
    return sales.exclude_cancelled(open_model(spark, root).silver_orders)


EXCLUDE_CANCELLED_SQL = with_silver("SELECT * FROM silver_orders WHERE order_status <> 'CANCELLED'")


def default_state(spark: SparkSession, root: str, default: str = DEFAULT_STATE) -> DataFrame:
    """Silver customers with the gold partition their state routes to."""
    c = open_model(spark, root).silver_customers
    return c.select("batch_id", "customer_id", "state", state_partition("state", default).alias("state_partition"))


DEFAULT_STATE_SQL = with_silver(
    "SELECT batch_id, customer_id, state, coalesce(nullif(state, ''), 'Unknown') AS state_partition "
    "FROM silver_customers"
)


def filter_by_state(spark: SparkSession, root: str, partition: str = DEFAULT_STATE) -> DataFrame:
    """The fact rows of one state partition."""
    return open_model(spark, root).fact_sales.where(F.col("state_partition") == F.lit(partition))


FILTER_BY_STATE_SQL = with_sales("SELECT * FROM fact_sales WHERE state_partition = 'Unknown'")


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer states among sales lines (NULL is a value) with counts."""
    lines = open_model(spark, root).sales_lines
    return lines.groupBy("customer_state").agg(F.count(F.lit(1)).alias("lines"))


DISTINCT_VALUES_SQL = with_sales(
    "SELECT customer_state, count(*) AS lines FROM sales_lines GROUP BY customer_state"
)


def missing_state_count(spark: SparkSession, root: str) -> DataFrame:
    """Per batch with sales lines: lines whose customer state is missing."""
    lines = open_model(spark, root).sales_lines
    return lines.groupBy("batch_id").agg(
        F.count_if(F.col("customer_state").isNull()).alias("lines")
    )


MISSING_STATE_COUNT_SQL = with_sales(
    "SELECT batch_id, count(*) FILTER (WHERE customer_state IS NULL) AS lines FROM sales_lines GROUP BY batch_id"
)


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows by (batch_id, order_id): a top-k, not a scan
    of everything on one task."""
    return open_model(spark, root).fact_sales.orderBy("batch_id", "order_id").limit(n)


PREVIEW_ROWS_SQL = with_sales("SELECT * FROM fact_sales ORDER BY batch_id, order_id LIMIT 20")


def parse_order_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sent order-date text with the date it reads as."""
    texts = read_feed(spark, root, "raw_orders").select(F.col("order_date").alias("order_date_text"))
    texts = texts.where(F.col("order_date_text").isNotNull()).distinct()
    return texts.select("order_date_text", parse_order_date("order_date_text").alias("order_date"))


PARSE_ORDER_DATE_SQL = (
    f"SELECT DISTINCT order_date AS order_date_text, {order_date_sql('order_date')} AS order_date "
    "FROM raw_orders WHERE order_date IS NOT NULL"
)


def format_order_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sent order-date text with its ``yyyyMMdd`` key."""
    texts = read_feed(spark, root, "raw_orders").select(F.col("order_date").alias("order_date_text"))
    texts = texts.where(F.col("order_date_text").isNotNull()).distinct()
    return texts.select(
        "order_date_text", format_date_key(parse_order_date("order_date_text")).alias("date_key")
    )


FORMAT_ORDER_DATE_SQL = (
    f"SELECT DISTINCT order_date AS order_date_text, strftime({order_date_sql('order_date')}, '%Y%m%d') "
    "AS date_key FROM raw_orders WHERE order_date IS NOT NULL"
)
