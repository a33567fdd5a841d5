"""Gold layer: sales lines and the order-level fact table.

All joins stay inside one batch: an order meets the lines, products and
customer rows of its own batch only.  Orders whose status is exactly
``CANCELLED`` or NULL are left out; other spellings stay.

``fact_sales`` aggregates lines to orders *before* attaching order and
customer columns.  The line-level join then only needs to know that a
line's product exists in the batch (a semi join), the aggregate combines
map-side, and the customer join runs at order grain instead of line grain.
The result equals grouping :func:`sales_lines` by batch and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import format_date_key, parse_order_date
from strata.functions.money import line_total
from strata.functions.states import DEFAULT_STATE, state_partition
from strata.operators.quality import splittable

CANCELLED = "CANCELLED"

FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_name",
    "customer_city",
    "customer_state",
    "order_date",
    "order_status",
    "order_total",
    "order_count",
    "batch_id",
    "state_partition",
]


def not_cancelled(status: str = "order_status") -> Column:
    """Status neither NULL nor exactly 'CANCELLED' (case and spaces count)."""
    return F.col(status).isNotNull() & (F.col(status) != F.lit(CANCELLED))


def exclude_cancelled(orders: DataFrame) -> DataFrame:
    return orders.where(not_cancelled())


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order with its lines of the same batch; orders without lines vanish."""
    o = orders.select("batch_id", "order_id", "customer_id", "order_status")
    i = items.select("batch_id", "order_id", "order_item_id", "product_id", "quantity", "unit_price")
    return o.join(i, ["batch_id", "order_id"], "inner")


def join_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its product of the same batch; unknown products vanish."""
    p = products.select("batch_id", "product_id", "product_name", "category")
    return items.join(splittable(p), ["batch_id", "product_id"], "inner")


def customer_columns(customers: DataFrame) -> DataFrame:
    """Customer attributes under the names the fact table uses."""
    return customers.select(
        "batch_id",
        "customer_id",
        F.col("full_name").alias("customer_name"),
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
    )


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer of the same batch; no match gives NULLs."""
    return orders.join(splittable(customer_columns(customers)), ["batch_id", "customer_id"], "left")


def sales_lines(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Line-level sales of non-cancelled silver orders within their batch.

    ``product_columns`` appends further catalogue columns (e.g. category).
    """
    o = exclude_cancelled(orders).select(
        "batch_id", "order_id", "customer_id", "order_date", "order_status"
    )
    i = items.select("batch_id", "order_id", "order_item_id", "product_id", "quantity", "unit_price")
    p = products.select("batch_id", "product_id", "product_name", *product_columns)
    lines = o.join(i, ["batch_id", "order_id"], "inner").join(splittable(p), ["batch_id", "product_id"], "inner")
    lines = join_customers(lines, customers)
    return lines.select(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_city",
        F.nullif(F.col("customer_state"), F.lit("")).alias("customer_state"),
        format_date_key(parse_order_date("order_date")).alias("order_date"),
        "order_status",
        "product_id",
        "product_name",
        "quantity",
        "unit_price",
        line_total().alias("total_sales"),
        "batch_id",
        "order_item_id",
        *product_columns,
    )


def product_lines(orders: DataFrame, items: DataFrame, products: DataFrame, product_columns: tuple[str, ...] = ()) -> DataFrame:
    """The lines of :func:`sales_lines` without customers, for product reports."""
    lines = join_order_items(exclude_cancelled(orders), items)
    lines = lines.join(splittable(products.select("batch_id", "product_id", *product_columns)), ["batch_id", "product_id"])
    return lines.select("batch_id", "order_id", "product_id", "quantity", line_total().alias("total_sales"), *product_columns)


def order_line_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per (batch, order): exact total and count of the lines whose product is
    in the batch's catalogue."""
    known = items.join(
        splittable(products.select("batch_id", "product_id")), ["batch_id", "product_id"], "left_semi"
    )
    return known.groupBy("batch_id", "order_id").agg(
        F.sum(line_total()).alias("order_total"), F.count(F.lit(1)).alias("order_count")
    )


def fact_sales(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    default_state: str = DEFAULT_STATE,
) -> DataFrame:
    """One row per non-cancelled order and batch with at least one line."""
    totals = order_line_totals(items, products)
    o = exclude_cancelled(orders).select(
        "batch_id", "order_id", "customer_id", "order_date", "order_status"
    )
    rows = join_customers(o.join(totals, ["batch_id", "order_id"], "inner"), customers)
    state = F.nullif(F.col("customer_state"), F.lit(""))
    return rows.select(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_city",
        state.alias("customer_state"),
        format_date_key(parse_order_date("order_date")).alias("order_date"),
        "order_status",
        "order_total",
        "order_count",
        "batch_id",
        state_partition(state, default_state).alias("state_partition"),
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Per (batch, order) of silver lines: exact total, line count and units."""
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("batch_id", "order_id")
        .agg(
            F.sum(line_total()).alias("total"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
        )
    )
