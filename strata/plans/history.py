"""Current-state and history jobs: latest orders, customer dimension,
price and address histories, and customer identity groups.

Each public function takes ``(spark, root)``; ``*_SQL`` constants state the
same result in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.operators.history import change_history, latest_versions
from strata.plans import tables
from strata.plans.stored import open_model
from strata.plans.sql_fragments import BATCH_SQL, FILE_TIME_SQL, with_silver
from strata.scratch import new_work_dir
from strata.sources.feeds import CUSTOMERS, ORDERS, read_bronze_feed, read_feed

ORDER_VERSION = ["batch_id", *ORDERS.version_order]
CUSTOMER_VERSION = ["batch_id", *CUSTOMERS.version_order]


def latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every order id across all batches, with the number
    of rows sent for it."""
    orders = read_bronze_feed(spark, root, "raw_orders")
    latest = latest_versions(orders, "order_id", ORDER_VERSION, count_as="versions")
    return latest.select(
        "order_id", "order_date", "customer_id", "total_amount", "order_status", "batch_id", "versions"
    )


def _latest_sql(table: str, key: str, order: list[str], cols: str, extra: str = "") -> str:
    o = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (
        f"SELECT {cols}{extra} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {o}) AS rn, "
        f"count(*) OVER (PARTITION BY {key}) AS versions FROM (SELECT *, {BATCH_SQL} AS batch_id, "
        f"{FILE_TIME_SQL} AS timestamp FROM {table}) b WHERE {key} IS NOT NULL) t WHERE rn = 1"
    )


LATEST_ORDERS_SQL = _latest_sql(
    "raw_orders",
    "order_id",
    ORDER_VERSION,
    "order_id, order_date, customer_id, total_amount, order_status, batch_id",
    ", versions",
)


def customer_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge customer rows into a current customer table, in two loads.

    The table lives in the session's shared checkpoint folder.  The older
    half of the batches is merged first, then the newer half: new ids are
    inserted, ids whose incoming version is later are replaced and all
    other rows are kept.  The merge is idempotent and order-free, so the
    result equals merging batch by batch or everything at once.  Only the
    batch names reach the driver, to split the loads.
    """
    rows = read_bronze_feed(spark, root, "raw_customers").where(F.col("customer_id").isNotNull())
    rows = rows.select("customer_id", *CUSTOMERS.value_columns, "batch_id", "timestamp", "source_file")
    batches = sorted(r["batch_id"] for r in rows.select("batch_id").distinct().collect())
    path = new_work_dir(spark, "customer_dimension")
    dim = tables.KeyedTable(spark, path, key="customer_id", order=CUSTOMER_VERSION)
    if not batches:
        dim.merge(rows)
    else:
        cut = batches[(len(batches) - 1) // 2]
        dim.merge(rows.where(F.col("batch_id") <= cut))
        newer = rows.where(F.col("batch_id") > cut)
        if len(batches) > 1:
            dim.merge(newer)
    return dim.read().select("customer_id", *CUSTOMERS.value_columns, "batch_id")


CUSTOMER_DIMENSION_UPSERT_SQL = _latest_sql(
    "raw_customers",
    "customer_id",
    CUSTOMER_VERSION,
    "customer_id, full_name, email, address, city, state, batch_id",
)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Runs of batches with an unchanged price per product (silver)."""
    products = open_model(spark, root).silver_products
    h = change_history(products, "product_id", "batch_id", ["price"])
    return h.select(
        "product_id", "price", "valid_from", "valid_to", F.col("periods").alias("batches"), "is_current"
    )


def _history_sql(source: str, key: str, tracked: list[str], extra: str) -> str:
    changed = " OR ".join(
        f"{c} IS DISTINCT FROM lag({c}) OVER (PARTITION BY {key} ORDER BY batch_id)" for c in tracked
    )
    cols = ", ".join(tracked)
    return with_silver(
        f"SELECT {key}, {cols}, min(batch_id) AS valid_from, max(batch_id) AS valid_to{extra}, "
        f"run = max(run) OVER (PARTITION BY {key}) AS is_current FROM (SELECT *, sum(st) OVER "
        f"(PARTITION BY {key} ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS run FROM (SELECT {key}, batch_id, "
        f"{cols}, CASE WHEN lag(batch_id) OVER (PARTITION BY {key} ORDER BY batch_id) IS NULL OR {changed} "
        f"THEN 1 ELSE 0 END AS st FROM {source}) a) b GROUP BY {key}, run, {cols}"
    )


PRODUCT_PRICE_HISTORY_SQL = _history_sql("silver_products", "product_id", ["price"], ", count(*) AS batches")


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Runs of batches with the same address, city and state per customer."""
    customers = open_model(spark, root).silver_customers
    h = change_history(customers, "customer_id", "batch_id", ["address", "city", "state"])
    return h.select("customer_id", "address", "city", "state", "valid_from", "valid_to", "is_current")


CUSTOMER_ADDRESS_HISTORY_SQL = _history_sql(
    "silver_customers", "customer_id", ["address", "city", "state"], ""
)


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids linked by a shared (trimmed, lower-cased) e-mail, grouped
    transitively; each group is named by its smallest id."""
    customers = read_feed(spark, root, "raw_customers").select("customer_id", "email")
    edges = customers.select("customer_id", F.lower(F.trim(F.col("email"))).alias("email_key"))
    return connected_components(customers, edges, "customer_id", "email_key")
