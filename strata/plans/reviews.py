"""Reviews across batches: true sales, catalogue changes, repeat purchases,
lost revenue, suspicious quantities and overstated figures.

Each public function takes ``(spark, root)`` and returns a ``DataFrame``;
``*_SQL`` constants state the same result in plain SQL for the tests.
Accounts and products can be hot, so windows run over pre-aggregated rows (one
per batch or day) and lookups are joined as splittable sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.dates import format_date_key, parse_order_date
from strata.functions.money import line_total
from strata.functions.states import DEFAULT_STATE
from strata.operators.history import latest_versions
from strata.operators.quality import dedup_by_key, drop_null_keys, in_small_parts, keep_latest, keep_with_parent, negative_quantity, parent_keys, splittable
from strata.operators.sales import CANCELLED, customer_columns, exclude_cancelled
from strata.operators.silver import clean_feed
from strata.plans.sql_fragments import BATCH_SQL, order_date_sql, with_sales, with_silver
from strata.plans.stored import open_model
from strata.sources.feeds import ORDER_ITEMS, ORDERS, read_table

MONEY = "decimal(38,2)"

#: A quantity this many times a product's median is taken for a typing error.
OUTLIER_FACTOR = 20


def _customers_as_of(wanted: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer columns for each (customer_id, batch_id) of ``wanted``: those of
    the latest batch up to it, else of the earliest later one."""
    known = customer_columns(customers)
    attributes = F.struct("customer_name", "customer_city", "customer_state")
    rows = known.select("customer_id", "batch_id", F.lit(0).alias("asks"), attributes.alias("found"))
    asked = wanted.select("customer_id", "batch_id").distinct().withColumn("asks", F.lit(1))
    rows = rows.unionByName(asked, allowMissingColumns=True)
    ordered = Window.partitionBy("customer_id").orderBy("batch_id", "asks")
    before = F.last("found", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("found", ignorenulls=True).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return rows.withColumn("found", F.coalesce(before, after)).where("asks = 1").select("customer_id", "batch_id", "found.*")


def sales_across_batches(spark: SparkSession, root: str) -> DataFrame:
    """One row per current order with its lines, whatever batch each came in.

    The fact table joins within a batch, so an order whose lines, customer or
    products came on another day is missing there.  Here the latest version of
    every order meets the latest version of each of its lines.
    """
    m = open_model(spark, root)
    orders = latest_versions(in_small_parts(m.bronze("raw_orders")), "order_id", ["batch_id", *ORDERS.version_order])
    orders = keep_with_parent(exclude_cancelled(orders), "customer_id", m.bronze("raw_customers"), "customer_id")
    lines = dedup_by_key(drop_null_keys(in_small_parts(m.bronze("raw_order_items")), "order_item_id"), ORDER_ITEMS, by_batch=False)
    lines = keep_with_parent(lines.where(~negative_quantity()), "product_id", m.bronze("raw_products"), "product_id")
    totals = lines.groupBy("order_id").agg(F.sum(line_total()).cast(MONEY).alias("order_total"), F.count(F.lit(1)).alias("order_count"))
    customers = splittable(_customers_as_of(orders, m.silver_customers))
    return orders.join(totals, "order_id").join(customers, ["customer_id", "batch_id"], "left").select(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_city",
        F.nullif("customer_state", F.lit("")).alias("customer_state"),
        format_date_key(parse_order_date("order_date")).alias("order_date"),
        "order_status",
        "order_total",
        "order_count",
        "batch_id",
    )


def _latest_across(key: str, source: str, order: list[str]) -> str:
    by = ", ".join(f"{c} DESC NULLS LAST" for c in ["batch_id", *order])
    return f"(SELECT * FROM {source} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {by}) = 1)"


SALES_ACROSS_BATCHES_SQL = with_silver(
    f"SELECT o.order_id, o.customer_id, c.full_name AS customer_name, c.city AS customer_city, "
    f"nullif(c.state, '') AS customer_state, strftime({order_date_sql('o.order_date')}, '%Y%m%d') AS order_date, "
    f"o.order_status, t.order_total, t.order_count, o.batch_id "
    f"FROM {_latest_across('order_id', 'bronze_orders', ORDERS.version_order)} o "
    f"JOIN (SELECT order_id, sum(CAST(quantity AS BIGINT) * unit_price) AS order_total, count(*) AS order_count "
    f"FROM {_latest_across('order_item_id', 'bronze_order_items', ORDER_ITEMS.version_order)} i "
    f"WHERE coalesce(quantity, 0) >= 0 AND product_id IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL) "
    f"GROUP BY order_id) t ON t.order_id = o.order_id "
    f"JOIN silver_customers c ON c.customer_id = o.customer_id WHERE o.order_status <> 'CANCELLED' "
    f"QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.batch_id <= o.batch_id DESC, "
    f"CASE WHEN c.batch_id <= o.batch_id THEN c.batch_id END DESC, c.batch_id) = 1"
)


def product_catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products added, dropped or repriced in each batch since the one before.

    A batch whose product files hold only a header has an empty catalogue.
    """
    m = open_model(spark, root)
    landed = read_table(spark, root, "landed_files").where("table_name = 'raw_products'").select("batch_id")
    batches = m.bronze("raw_products").select("batch_id").unionByName(landed).distinct()
    # One row per batch, so a single window over all of them stays small.
    steps = batches.withColumn("previous_batch", F.lag("batch_id").over(Window.orderBy("batch_id"))).where("previous_batch IS NOT NULL")
    products = m.silver_products.select("batch_id", "product_id", "price")
    new = products.join(steps, "batch_id").select("batch_id", "previous_batch", "product_id", F.col("price").alias("new_price"), F.lit(True).alias("is_new"))
    old = products.withColumnRenamed("batch_id", "previous_batch").join(steps, "previous_batch")
    old = old.select("batch_id", "previous_batch", "product_id", F.col("price").alias("old_price"), F.lit(True).alias("is_old"))
    both = new.join(old, ["batch_id", "previous_batch", "product_id"], "full")
    change = F.when(F.col("is_old").isNull(), "added").when(F.col("is_new").isNull(), "dropped").when(~F.col("old_price").eqNullSafe(F.col("new_price")), "price")
    return both.withColumn("change", change).where("change IS NOT NULL").select("batch_id", "product_id", "change", "previous_batch", "old_price", "new_price")


PRODUCT_CATALOGUE_CHANGES_SQL = with_silver(
    f"SELECT * FROM (SELECT s.batch_id, p.product_id, CASE WHEN bool_and(p.batch_id = s.batch_id) THEN 'added' "
    f"WHEN bool_and(p.batch_id <> s.batch_id) THEN 'dropped' "
    f"WHEN max(price) FILTER (p.batch_id = s.batch_id) IS DISTINCT FROM max(price) FILTER (p.batch_id <> s.batch_id) THEN 'price' END AS change, "
    f"s.previous_batch, max(price) FILTER (p.batch_id <> s.batch_id) AS old_price, max(price) FILTER (p.batch_id = s.batch_id) AS new_price "
    f"FROM (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch FROM "
    f"(SELECT {BATCH_SQL} AS batch_id FROM raw_products UNION SELECT batch_id FROM landed_files WHERE table_name = 'raw_products') b) s "
    f"JOIN silver_products p ON p.batch_id IN (s.batch_id, s.previous_batch) WHERE s.previous_batch IS NOT NULL "
    f"GROUP BY s.batch_id, s.previous_batch, p.product_id) t WHERE change IS NOT NULL"
)


def repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: number, median and longest of the days between orders.

    Orders are first counted per customer and day.  A day with n orders gives
    n - 1 intervals of 0 days, so the window only sees distinct days.
    """
    fact = open_model(spark, root).fact_sales.select("order_id", "customer_id", "order_date", "batch_id")
    orders = keep_latest(fact, ["order_id"], ["batch_id"])
    days = orders.groupBy("customer_id", F.to_date("order_date", "yyyyMMdd").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    same_day = F.when(F.col("day").isNotNull() & (F.col("orders") > 1), F.lit(0))
    intervals = F.array(F.struct(F.col("gap").alias("days"), F.lit(1).cast("bigint").alias("times")), F.struct(same_day.alias("days"), (F.col("orders") - 1).alias("times")))
    rows = days.withColumn("gap", gap).select("customer_id", F.explode(intervals).alias("interval")).select("customer_id", "interval.*")
    return rows.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("times"))), F.lit(0)).alias("intervals"),
        F.percentile("days", 0.5, F.col("times")).alias("median_days"),
        F.max("days").alias("longest_days"),
    )


REPEAT_PURCHASE_INTERVAL_SQL = with_sales(
    "SELECT customer_id, count(days) AS intervals, CAST(median(days) AS DOUBLE) AS median_days, CAST(max(days) AS INTEGER) AS longest_days FROM "
    "(SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS days FROM "
    "(SELECT customer_id, CAST(strptime(order_date, '%Y%m%d') AS DATE) AS day FROM fact_sales "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC) = 1) o) i GROUP BY customer_id"
)


def revenue_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Where the lines and the money of each batch went: the fact table, or the
    first reason that kept them out of it."""
    m = open_model(spark, root)
    lines = clean_feed(m.bronze("raw_order_items"), ORDER_ITEMS).select("batch_id", "order_id", "product_id", "quantity", "unit_price")
    sent = parent_keys(m.bronze("raw_orders"), "order_id").withColumn("ever_sent", F.lit(True))
    here = clean_feed(m.bronze("raw_orders"), ORDERS).select("batch_id", "order_id", F.lit(True).alias("in_batch"))
    clean = m.silver_orders.select("batch_id", "order_id", "order_status", F.lit(True).alias("in_silver"))
    products = m.silver_products.select("batch_id", "product_id", F.lit(True).alias("in_catalogue"))
    lines = (
        lines.join(splittable(sent), "order_id", "left")
        .join(splittable(here.join(clean, ["batch_id", "order_id"], "left")), ["batch_id", "order_id"], "left")
        .join(splittable(products), ["batch_id", "product_id"], "left")
    )
    outcome = (
        F.when(F.col("ever_sent").isNull(), "unknown order")
        .when(negative_quantity(), "returned")
        .when(F.col("in_batch").isNull(), "order in other batch")
        .when(F.col("in_silver").isNull(), "unknown customer")
        .when(F.col("order_status").isNull(), "no status")
        .when(F.col("order_status") == CANCELLED, "cancelled")
        .when(F.col("in_catalogue").isNull(), "unknown product")
        .otherwise("in gold")
    )
    return lines.groupBy("batch_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"), F.sum(line_total()).cast(MONEY).alias("value"))


REVENUE_LEAKAGE_SQL = with_silver(
    "SELECT batch_id, outcome, count(*) AS lines, sum(CAST(quantity AS BIGINT) * unit_price) AS value FROM (SELECT i.*, CASE "
    "WHEN i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) THEN 'unknown order' "
    "WHEN i.quantity < 0 THEN 'returned' "
    "WHEN (i.batch_id, i.order_id) NOT IN (SELECT (batch_id, order_id) FROM dedup_orders) THEN 'order in other batch' "
    "WHEN o.order_id IS NULL THEN 'unknown customer' WHEN o.order_status IS NULL THEN 'no status' "
    "WHEN o.order_status = 'CANCELLED' THEN 'cancelled' WHEN p.product_id IS NULL THEN 'unknown product' ELSE 'in gold' END AS outcome "
    "FROM dedup_items i LEFT JOIN silver_orders o ON o.batch_id = i.batch_id AND o.order_id = i.order_id "
    "LEFT JOIN silver_products p ON p.batch_id = i.batch_id AND p.product_id = i.product_id) t GROUP BY batch_id, outcome"
)


def quantity_outliers(spark: SparkSession, root: str, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Order lines with a quantity more than ``factor`` times the product's median."""
    lines = open_model(spark, root).silver_order_items.where("quantity > 0 AND product_id IS NOT NULL")
    usual = lines.groupBy("product_id").agg(F.percentile("quantity", 0.5).alias("usual_quantity"))
    return (
        lines.join(splittable(usual), "product_id")
        .where(F.col("quantity") > factor * F.col("usual_quantity"))
        .select("batch_id", "order_item_id", "order_id", "product_id", "quantity", "usual_quantity", line_total().cast(MONEY).alias("value"))
    )


QUANTITY_OUTLIERS_SQL = with_silver(
    "SELECT batch_id, order_item_id, order_id, product_id, quantity, usual_quantity, CAST(quantity AS BIGINT) * unit_price AS value FROM "
    "(SELECT *, CAST(median(quantity) OVER (PARTITION BY product_id) AS DOUBLE) AS usual_quantity FROM silver_order_items "
    f"WHERE quantity > 0 AND product_id IS NOT NULL) t WHERE quantity > {OUTLIER_FACTOR} * usual_quantity"
)


def _rows_so_far(wanted: DataFrame, feed: DataFrame, key: str, name: str) -> DataFrame:
    """For each (key, batch_id) of ``wanted``, how many rows of ``feed`` have the
    key in this batch or an earlier one."""
    sent = feed.where(F.col(key).isNotNull()).select(key, "batch_id", F.lit(1).alias("sent"), F.lit(0).alias("asks"))
    rows = sent.unionByName(wanted.select(key, "batch_id", F.lit(0).alias("sent"), F.lit(1).alias("asks")))
    by_batch = rows.groupBy(key, "batch_id").agg(F.sum("sent").alias("sent"), F.max("asks").alias("asks"))
    so_far = F.sum("sent").over(Window.partitionBy(key).orderBy("batch_id"))
    return by_batch.withColumn(name, so_far).where("asks = 1").select(key, "batch_id", name)


def overstated_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose published revenue was a multiple of the true one, or missing.

    Figures published before parents were checked by semi joins counted an order
    once for every time its customer had been sent, and a line once for every time
    its order had been sent, unless the batch had quarantined lines, since the set
    difference that removed these collapsed repeated rows too.  Orders of customers
    with the state ``Unknown`` were never written.  ``factor`` is the published
    total divided by the true one.
    """
    m = open_model(spark, root)
    facts = m.fact_sales.select("batch_id", "order_id", "customer_id", "customer_state", "order_total", "order_count")
    customers = _rows_so_far(facts, m.bronze("raw_customers"), "customer_id", "customer_rows")
    orders = _rows_so_far(facts, m.bronze("raw_orders"), "order_id", "order_rows")
    collapsed = m.quarantined_items.select("batch_id").distinct().withColumn("collapsed", F.lit(True))
    factor = (
        F.when(F.col("customer_state") == DEFAULT_STATE, 0)
        .when(F.col("collapsed"), F.col("customer_rows"))
        .otherwise(F.col("customer_rows") * F.col("order_rows"))
    )
    facts = facts.join(splittable(customers), ["customer_id", "batch_id"]).join(orders, ["order_id", "batch_id"]).join(splittable(collapsed), "batch_id", "left")
    return facts.withColumn("factor", factor.cast("bigint")).where("factor != 1").select(
        "batch_id",
        "order_id",
        "factor",
        "order_total",
        F.when(F.col("factor") != 0, F.col("order_total") * F.col("factor")).cast(MONEY).alias("reported_total"),
        "order_count",
        (F.col("order_count") * F.col("factor")).alias("reported_count"),
    )


OVERSTATED_REVENUE_SQL = with_sales(
    "SELECT batch_id, order_id, factor, order_total, CASE WHEN factor <> 0 THEN order_total * factor END AS reported_total, "
    "order_count, order_count * factor AS reported_count FROM (SELECT f.*, CAST(CASE WHEN f.customer_state = 'Unknown' THEN 0 ELSE "
    "(SELECT count(*) FROM bronze_customers c WHERE c.customer_id = f.customer_id AND c.batch_id <= f.batch_id) * "
    "CASE WHEN f.batch_id IN (SELECT batch_id FROM quarantined_items) THEN 1 ELSE "
    "(SELECT count(*) FROM bronze_orders o WHERE o.order_id = f.order_id AND o.batch_id <= f.batch_id) END END AS BIGINT) AS factor "
    "FROM fact_sales f) t WHERE factor <> 1"
)
