"""Business and monitoring reports over the silver and fact tables.

Each public function takes ``(spark, root)`` and returns a ``DataFrame``;
``*_SQL`` constants state the same result in plain SQL for the tests.
All reports are aggregates that combine map-side before their shuffle, so
a hot key (one account, one product) is collapsed inside each input task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.dates import batch_date, parse_order_date
from strata.functions.lineage import batch_of
from strata.functions.money import line_total
from strata.operators import quality, sales
from strata.plans.stored import open_model
from strata.plans.sql_fragments import BATCH_SQL, order_date_sql, with_sales, with_silver
from strata.sources.feeds import FEED_ORDER, FEEDS, read_bronze_feed, read_feed, read_table

MONEY = "decimal(38,2)"


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


# -- over the fact table -------------------------------------------------------


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, revenue, lines, first and last order date, batches."""
    fact = open_model(spark, root).fact_sales
    return fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_total").cast(MONEY).alias("revenue"),
        F.sum("order_count").alias("lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("batch_id").alias("batches"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = with_sales(
    "SELECT customer_id, count(DISTINCT order_id) AS orders, sum(order_total) AS revenue, "
    "sum(order_count) AS lines, min(order_date) AS first_order_date, max(order_date) AS last_order_date, "
    "count(DISTINCT batch_id) AS batches FROM fact_sales GROUP BY customer_id"
)


def customer_order_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Histogram: how many customers placed exactly n orders."""
    fact = open_model(spark, root).fact_sales
    per_customer = fact.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders_per_customer"))
    return per_customer.groupBy("orders_per_customer").agg(_count("customers"))


CUSTOMER_ORDER_FREQUENCY_SQL = with_sales(
    "SELECT orders_per_customer, count(*) AS customers FROM (SELECT customer_id, "
    "count(DISTINCT order_id) AS orders_per_customer FROM fact_sales GROUP BY customer_id) t "
    "GROUP BY orders_per_customer"
)


def daily_sales_by_order_date(spark: SparkSession, root: str) -> DataFrame:
    """Orders, batches and revenue by the order's own date."""
    fact = open_model(spark, root).fact_sales
    return fact.groupBy("order_date").agg(
        _count("orders"),
        F.count_distinct("batch_id").alias("batches"),
        F.sum("order_total").cast(MONEY).alias("revenue"),
    )


DAILY_SALES_BY_ORDER_DATE_SQL = with_sales(
    "SELECT order_date, count(*) AS orders, count(DISTINCT batch_id) AS batches, "
    "sum(order_total) AS revenue FROM fact_sales GROUP BY order_date"
)


def revenue_by_state_batch(spark: SparkSession, root: str) -> DataFrame:
    fact = open_model(spark, root).fact_sales
    return fact.groupBy("batch_id", "state_partition").agg(
        _count("orders"),
        F.sum("order_count").alias("lines"),
        F.sum("order_total").cast(MONEY).alias("revenue"),
    )


REVENUE_BY_STATE_BATCH_SQL = with_sales(
    "SELECT batch_id, state_partition, count(*) AS orders, sum(order_count) AS lines, "
    "sum(order_total) AS revenue FROM fact_sales GROUP BY batch_id, state_partition"
)


def approx_distinct_customers_by_state(spark: SparkSession, root: str, log_entries: int = 15) -> DataFrame:
    """Distinct customers per (batch, state partition) at bounded error.

    A theta sketch of 2^``log_entries`` entries is exact until it is full and
    has a relative standard error of about 0.6% beyond.  Sketches merge
    map-side, so no group's ids are gathered in one place.
    """
    fact = open_model(spark, root).fact_sales
    sketches = fact.groupBy("batch_id", "state_partition").agg(F.theta_sketch_agg("customer_id", log_entries).alias("sketch"))
    return sketches.select("batch_id", "state_partition", F.theta_sketch_estimate("sketch").cast("double").alias("customers"))


APPROX_DISTINCT_CUSTOMERS_BY_STATE_SQL = with_sales(
    "SELECT batch_id, state_partition, CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers "
    "FROM fact_sales GROUP BY batch_id, state_partition"
)


def order_total_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of order totals per state partition.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per group whose
    rank error is at most n / ``accuracy``; each result is one of the
    group's values.
    """
    fact = open_model(spark, root).fact_sales.where(F.col("order_total").isNotNull())
    q = F.percentile_approx(F.col("order_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy("state_partition").agg(_count("orders"), q.alias("q"))
    return agg.select(
        "state_partition",
        "orders",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of products bought in one order, the number of orders.

    Baskets are the distinct products of one (batch, order).  Pairs come
    from a self join on the basket key with ``product_a < product_b``; the
    count per pair combines map-side.  Adaptive execution splits a skewed
    basket partition across tasks.
    """
    lines = open_model(spark, root).sales_lines
    baskets = lines.select("batch_id", "order_id", "product_id").distinct()
    a = baskets.select("batch_id", "order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("batch_id", "order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["batch_id", "order_id"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(_count("orders"))


BASKET_PAIRS_SQL = with_sales(
    "SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders FROM "
    "(SELECT DISTINCT batch_id, order_id, product_id FROM sales_lines) a JOIN "
    "(SELECT DISTINCT batch_id, order_id, product_id FROM sales_lines) b "
    "ON a.batch_id = b.batch_id AND a.order_id = b.order_id AND a.product_id < b.product_id "
    "GROUP BY a.product_id, b.product_id"
)


# -- over sales lines ----------------------------------------------------------


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    m = open_model(spark, root)
    lines = sales.product_lines(m.silver_orders, m.silver_order_items, m.silver_products, ("category",))
    return lines.groupBy("category").agg(
        F.sum("total_sales").cast(MONEY).alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.count_distinct("batch_id", "order_id").alias("orders"),
    )


REVENUE_BY_CATEGORY_SQL = with_sales(
    "SELECT category, sum(total_sales) AS revenue, sum(quantity) AS units, "
    "count(DISTINCT (batch_id, order_id)) AS orders FROM sales_lines GROUP BY category"
)


def top_products_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue (ties by product id).

    ``orderBy(...).limit(n)`` runs as a per-partition top-k merged on one
    task, so only ``n`` rows per partition travel.
    """
    m = open_model(spark, root)
    lines = sales.product_lines(m.silver_orders, m.silver_order_items, m.silver_products)
    per_product = lines.groupBy("product_id").agg(
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("units"),
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(rank.alias("rank"), "product_id", "revenue", "units")


TOP_PRODUCTS_BY_REVENUE_SQL = with_sales(
    "SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, product_id, revenue, units FROM "
    "(SELECT product_id, coalesce(sum(total_sales), 0) AS revenue, coalesce(sum(quantity), 0) AS units "
    "FROM sales_lines GROUP BY product_id) t ORDER BY revenue DESC, product_id LIMIT 10"
)


# -- over silver tables --------------------------------------------------------


def status_mix_by_batch(spark: SparkSession, root: str) -> DataFrame:
    orders = open_model(spark, root).silver_orders
    return orders.groupBy("batch_id", "order_status").agg(_count("orders"))


STATUS_MIX_BY_BATCH_SQL = with_silver(
    "SELECT batch_id, order_status, count(*) AS orders FROM silver_orders GROUP BY batch_id, order_status"
)


def late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders whose order date is at least a day before their batch."""
    orders = open_model(spark, root).silver_orders
    dated = orders.select(
        "batch_id",
        "order_id",
        parse_order_date("order_date").alias("order_date"),
        batch_date("batch_id").alias("batch_day"),
    )
    lag = F.datediff("batch_day", "order_date")
    return dated.where(F.col("order_date").isNotNull() & (lag >= 1)).select(
        "batch_id", "order_id", "order_date", lag.cast("int").alias("lag_days")
    )


LATE_ORDERS_SQL = with_silver(
    f"SELECT batch_id, order_id, {order_date_sql('order_date')} AS order_date, "
    f"CAST(strptime(batch_id, '%Y%m%d')::DATE - {order_date_sql('order_date')} AS INTEGER) AS lag_days "
    f"FROM silver_orders WHERE {order_date_sql('order_date')} IS NOT NULL AND "
    f"strptime(batch_id, '%Y%m%d')::DATE - {order_date_sql('order_date')} >= 1"
)


def order_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders whose sent total differs from the sum of their lines."""
    m = open_model(spark, root)
    sums = m.silver_order_items.groupBy("batch_id", "order_id").agg(
        F.sum(line_total()).cast(MONEY).alias("lines_total")
    )
    joined = m.silver_orders.select("batch_id", "order_id", "total_amount").join(
        sums, ["batch_id", "order_id"], "left"
    )
    return joined.where(~F.col("total_amount").eqNullSafe(F.col("lines_total"))).select(
        "batch_id",
        "order_id",
        "total_amount",
        "lines_total",
        (F.col("total_amount") - F.col("lines_total")).cast(MONEY).alias("difference"),
    )


ORDER_AMOUNT_RECONCILIATION_SQL = with_silver(
    "SELECT o.batch_id, o.order_id, o.total_amount, s.lines_total, o.total_amount - s.lines_total AS difference "
    "FROM silver_orders o LEFT JOIN (SELECT batch_id, order_id, sum(CAST(quantity AS BIGINT) * unit_price) "
    "AS lines_total FROM silver_order_items GROUP BY batch_id, order_id) s "
    "ON s.batch_id = o.batch_id AND s.order_id = o.order_id "
    "WHERE o.total_amount IS DISTINCT FROM s.lines_total"
)


def return_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Share of each product's checked lines quarantined as returns."""
    checked = open_model(spark, root).checked_items.where(F.col("product_id").isNotNull())
    neg = F.col("quantity") < 0
    agg = checked.groupBy("product_id").agg(
        _count("lines"),
        F.count_if(neg).alias("returned"),
        F.coalesce(F.sum(F.when(neg, -F.col("quantity").cast("bigint"))), F.lit(0)).alias("returned_units"),
    )
    return agg.withColumn("return_rate", F.col("returned").cast("double") / F.col("lines").cast("double"))


RETURN_RATE_BY_PRODUCT_SQL = with_silver(
    "SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE quantity < 0) AS returned, "
    "coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS returned_units, "
    "(count(*) FILTER (WHERE quantity < 0))::DOUBLE / count(*) AS return_rate "
    "FROM checked_items WHERE product_id IS NOT NULL GROUP BY product_id"
)


def price_deviation_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Charged prices against the same batch's catalogue price, per product."""
    m = open_model(spark, root)
    lines = m.silver_order_items.where(F.col("unit_price").isNotNull()).select(
        "batch_id", "product_id", "unit_price"
    )
    prices = m.silver_products.where(F.col("price").isNotNull()).select("batch_id", "product_id", "price")
    j = lines.join(prices, ["batch_id", "product_id"])
    ratio = F.when(
        F.col("price") != 0, F.col("unit_price").cast("double") / F.col("price").cast("double")
    )
    return j.groupBy("product_id").agg(
        _count("lines"),
        F.count_if(F.col("unit_price") < F.col("price")).alias("below"),
        F.count_if(F.col("unit_price") > F.col("price")).alias("above"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
    )


PRICE_DEVIATION_BY_PRODUCT_SQL = with_silver(
    "SELECT i.product_id, count(*) AS lines, count(*) FILTER (WHERE i.unit_price < p.price) AS below, "
    "count(*) FILTER (WHERE i.unit_price > p.price) AS above, "
    "min(CASE WHEN p.price <> 0 THEN i.unit_price::DOUBLE / p.price::DOUBLE END) AS min_ratio, "
    "max(CASE WHEN p.price <> 0 THEN i.unit_price::DOUBLE / p.price::DOUBLE END) AS max_ratio "
    "FROM silver_order_items i JOIN silver_products p ON p.batch_id = i.batch_id AND p.product_id = i.product_id "
    "WHERE i.unit_price IS NOT NULL AND p.price IS NOT NULL GROUP BY i.product_id"
)


def unknown_products_report(spark: SparkSession, root: str) -> DataFrame:
    """Silver lines gold drops because the batch's catalogue lacks the product."""
    m = open_model(spark, root)
    catalogue = m.silver_products.select("batch_id", "product_id")
    unmatched = m.silver_order_items.join(catalogue, ["batch_id", "product_id"], "left_anti")
    counts = unmatched.groupBy("batch_id", "product_id").agg(_count("lines"))
    known_anywhere = catalogue.select("product_id").distinct().withColumn("elsewhere", F.lit(True))
    out = counts.join(known_anywhere, "product_id", "left")
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("null product"))
        .when(F.col("elsewhere"), F.lit("missing from batch"))
        .otherwise(F.lit("not in catalogue"))
    )
    return out.select("batch_id", "product_id", "lines", reason.alias("reason"))


UNKNOWN_PRODUCTS_REPORT_SQL = with_silver(
    "SELECT batch_id, product_id, count(*) AS lines, CASE WHEN product_id IS NULL THEN 'null product' "
    "WHEN product_id IN (SELECT product_id FROM silver_products) THEN 'missing from batch' "
    "ELSE 'not in catalogue' END AS reason FROM silver_order_items i WHERE NOT EXISTS "
    "(SELECT 1 FROM silver_products p WHERE p.batch_id = i.batch_id AND p.product_id = i.product_id) "
    "GROUP BY batch_id, product_id"
)


def _batch_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("batch_id").agg(_count(name))


def ready_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: silver orders, lines and products, and whether gold may run."""
    m = open_model(spark, root)
    batches = reduce(
        DataFrame.union, [m.bronze(name).select("batch_id") for name in FEED_ORDER]
    ).distinct()
    counts = [
        _batch_counts(m.silver_orders, "orders"),
        _batch_counts(m.silver_order_items, "items"),
        _batch_counts(m.silver_products, "products"),
    ]
    out = reduce(lambda acc, c: acc.join(c, "batch_id", "left"), counts, batches)
    out = out.fillna(0, ["orders", "items", "products"])
    return out.withColumn(
        "ready", (F.col("orders") > 0) & (F.col("items") > 0) & (F.col("products") > 0)
    )


READY_BATCHES_SQL = with_silver(
    "SELECT b.batch_id, coalesce(o.n, 0) AS orders, coalesce(i.n, 0) AS items, coalesce(p.n, 0) AS products, "
    "coalesce(o.n, 0) > 0 AND coalesce(i.n, 0) > 0 AND coalesce(p.n, 0) > 0 AS ready FROM "
    "(SELECT batch_id FROM bronze_customers UNION SELECT batch_id FROM bronze_orders UNION "
    "SELECT batch_id FROM bronze_order_items UNION SELECT batch_id FROM bronze_products) b "
    "LEFT JOIN (SELECT batch_id, count(*) n FROM silver_orders GROUP BY 1) o ON o.batch_id = b.batch_id "
    "LEFT JOIN (SELECT batch_id, count(*) n FROM silver_order_items GROUP BY 1) i ON i.batch_id = b.batch_id "
    "LEFT JOIN (SELECT batch_id, count(*) n FROM silver_products GROUP BY 1) p ON p.batch_id = b.batch_id"
)


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per order batch at each stage from raw orders to fact rows."""
    m = open_model(spark, root)
    base = _batch_counts(m.bronze("raw_orders"), "orders_read")
    stages = [
        _batch_counts(m.silver_orders, "silver_orders"),
        _batch_counts(sales.exclude_cancelled(m.silver_orders), "orders_kept"),
        _batch_counts(m.quarantined_items, "items_quarantined"),
        _batch_counts(m.sales_lines, "sales_lines"),
        _batch_counts(m.fact_sales, "fact_rows"),
    ]
    out = reduce(lambda acc, c: acc.join(c, "batch_id", "left"), stages, base)
    return out.fillna(0, ["silver_orders", "orders_kept", "items_quarantined", "sales_lines", "fact_rows"])


STAGE_ROW_COUNTS_SQL = with_sales(
    "SELECT b.batch_id, b.n AS orders_read, coalesce(s.n, 0) AS silver_orders, coalesce(k.n, 0) AS orders_kept, "
    "coalesce(q.n, 0) AS items_quarantined, coalesce(l.n, 0) AS sales_lines, coalesce(f.n, 0) AS fact_rows "
    "FROM (SELECT batch_id, count(*) n FROM bronze_orders GROUP BY 1) b "
    "LEFT JOIN (SELECT batch_id, count(*) n FROM silver_orders GROUP BY 1) s ON s.batch_id = b.batch_id "
    "LEFT JOIN (SELECT batch_id, count(*) n FROM silver_orders WHERE order_status <> 'CANCELLED' GROUP BY 1) k "
    "ON k.batch_id = b.batch_id "
    "LEFT JOIN (SELECT batch_id, count(*) n FROM quarantined_items GROUP BY 1) q ON q.batch_id = b.batch_id "
    "LEFT JOIN (SELECT batch_id, count(*) n FROM sales_lines GROUP BY 1) l ON l.batch_id = b.batch_id "
    "LEFT JOIN (SELECT batch_id, count(*) n FROM fact_sales GROUP BY 1) f ON f.batch_id = b.batch_id"
)


# -- over raw feeds ------------------------------------------------------------


def _scorecard(spark: SparkSession, root: str, name: str) -> DataFrame:
    spec = FEEDS[name]
    bronze = read_bronze_feed(spark, root, name).drop("timestamp")
    flags = {}
    if spec.parent is not None:
        parent = quality.parent_keys(read_feed(spark, root, spec.parent.feed), spec.parent.key, spec.parent.column)
        bronze = bronze.join(parent.withColumn("__found", F.lit(True)), spec.parent.column, "left")
        flags["orphan"] = F.col("__found").isNull()
    if name == "raw_order_items":
        flags["negative"] = F.coalesce(F.col("quantity") < 0, F.lit(False))
    row_cols = [*spec.names, "source_file"]
    per_row = bronze.groupBy("batch_id", *row_cols).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.max(v).alias(f"__{k}") for k, v in flags.items()],
    )
    key = F.col(spec.key)
    n = F.col("__n")
    zero = F.lit(0).cast("bigint")
    return per_row.groupBy("batch_id").agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(key.isNull(), n)), zero).alias("null_keys"),
        (F.coalesce(F.sum(F.when(key.isNotNull(), n)), zero) - F.count_distinct(key)).alias("repeated_keys"),
        (F.sum(n) - F.count(F.lit(1))).alias("exact_repeats"),
        (F.coalesce(F.sum(F.when(F.col("__orphan"), n)), zero) if "orphan" in flags else zero).alias("orphans"),
        (F.coalesce(F.sum(F.when(F.col("__negative"), n)), zero) if "negative" in flags else zero).alias(
            "negative_quantity"
        ),
    ).select(F.lit(name).alias("table_name"), "*")


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and batch: rows, NULL keys, repeated keys, exact repeats,
    missing parents and negative quantities."""
    return reduce(DataFrame.unionByName, [_scorecard(spark, root, name) for name in FEED_ORDER])


def _scorecard_sql(name: str) -> str:
    spec = FEEDS[name]
    cols = ", ".join([*spec.names, "source_file"])
    if spec.parent is not None:
        p = spec.parent
        orphan = (
            f"count(*) FILTER (WHERE {p.column} IS NULL OR {p.column} NOT IN "
            f"(SELECT {p.key} FROM {p.feed} WHERE {p.key} IS NOT NULL))"
        )
    else:
        orphan = "0"
    negative = "count(*) FILTER (WHERE quantity < 0)" if name == "raw_order_items" else "0"
    return (
        f"SELECT '{name}' AS table_name, b.batch_id, count(*) AS rows, "
        f"count(*) FILTER (WHERE {spec.key} IS NULL) AS null_keys, "
        f"count({spec.key}) - count(DISTINCT {spec.key}) AS repeated_keys, "
        f"count(*) - max(d.n) AS exact_repeats, {orphan} AS orphans, {negative} AS negative_quantity "
        f"FROM (SELECT *, {BATCH_SQL} AS batch_id FROM {name}) b JOIN "
        f"(SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT {cols}, {BATCH_SQL} AS batch_id FROM {name}) x "
        f"GROUP BY batch_id) d ON d.batch_id = b.batch_id GROUP BY b.batch_id"
    )


QUALITY_SCORECARD_SQL = " UNION ALL ".join(_scorecard_sql(n) for n in FEED_ORDER)


def file_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Order-line files that contain exact repeated rows, with counts."""
    items = read_feed(spark, root, "raw_order_items")
    return quality.repeated_rows(items, "source_file").where(F.col("repeats") > 0)


FILE_DUPLICATES_SQL = (
    "SELECT source_file, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeats FROM "
    "(SELECT *, count(*) AS n FROM raw_order_items GROUP BY ALL) t GROUP BY source_file HAVING sum(n) > count(*)"
)


def scan_all_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every customer id ever sent, with the batches and rows that carry it."""
    customers = read_bronze_feed(spark, root, "raw_customers").where(F.col("customer_id").isNotNull())
    return customers.groupBy("customer_id").agg(
        F.count_distinct("batch_id").alias("batches"), _count("rows")
    )


SCAN_ALL_BATCHES_SQL = (
    f"SELECT customer_id, count(DISTINCT {BATCH_SQL}) AS batches, count(*) AS rows FROM raw_customers "
    "WHERE customer_id IS NOT NULL GROUP BY customer_id"
)


def source_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows contributed by each landed file, and by files no listing names."""
    landed = read_table(spark, root, "landed_files").select(
        F.col("file_path"), "table_name", F.col("batch_id").alias("landed_batch")
    )
    per_file = reduce(
        DataFrame.union,
        [
            read_feed(spark, root, name)
            .groupBy(F.col("source_file").alias("file_path"))
            .agg(_count("rows"))
            .withColumn("table_name", F.lit(name))
            for name in FEED_ORDER
        ],
    )
    joined = landed.join(per_file, ["file_path", "table_name"], "full")
    return joined.select(
        "file_path",
        "table_name",
        F.coalesce(F.col("landed_batch"), batch_of("file_path")).alias("batch_id"),
        F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
    )


SOURCE_FILE_SQL = (
    "WITH f AS (SELECT 'raw_customers' AS table_name, source_file, count(*) AS n FROM raw_customers GROUP BY 2 "
    "UNION ALL SELECT 'raw_orders', source_file, count(*) FROM raw_orders GROUP BY 2 "
    "UNION ALL SELECT 'raw_order_items', source_file, count(*) FROM raw_order_items GROUP BY 2 "
    "UNION ALL SELECT 'raw_products', source_file, count(*) FROM raw_products GROUP BY 2) "
    "SELECT coalesce(l.file_path, f.source_file) AS file_path, coalesce(l.table_name, f.table_name) AS table_name, "
    r"coalesce(l.batch_id, regexp_extract(f.source_file, '([^/]*)/[^/]*$', 1)) AS batch_id, "
    "coalesce(f.n, 0) AS rows FROM landed_files l FULL JOIN f "
    "ON f.source_file = l.file_path AND f.table_name = l.table_name"
)


def state_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per state partition and batch with the change from the
    state's previous batch (NULL for its first batch).

    The window runs per state over that state's batches only, so each
    window partition holds one row per batch, however large the data.
    """
    fact = open_model(spark, root).fact_sales
    per_batch = fact.groupBy("state_partition", "batch_id").agg(
        F.sum("order_total").cast(MONEY).alias("revenue"), _count("orders")
    )
    w = Window.partitionBy("state_partition").orderBy("batch_id")
    prev = F.lag("revenue").over(w)
    return per_batch.select(
        "state_partition",
        "batch_id",
        "orders",
        "revenue",
        prev.alias("previous_revenue"),
        (F.col("revenue") - prev).cast(MONEY).alias("change"),
    )


STATE_REVENUE_TREND_SQL = with_sales(
    ", b AS (SELECT state_partition, batch_id, sum(order_total) AS revenue, count(*) AS orders FROM fact_sales "
    "GROUP BY 1, 2) SELECT state_partition, batch_id, orders, revenue, lag(revenue) OVER (PARTITION BY "
    "state_partition ORDER BY batch_id) AS previous_revenue, revenue - lag(revenue) OVER (PARTITION BY "
    "state_partition ORDER BY batch_id) AS change FROM b"
).replace("\n, b AS", ", b AS")


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between consecutive versions of an order as sent.

    The versions of an order are its distinct raw rows (repeats collapse
    first, map-side), in send order: batch, file time, then the other
    columns, ascending.  A transition is a pair of consecutive versions
    whose statuses differ (NULL-safe, spelling exact) - a re-send later in
    the same batch counts as well as one in a later batch.  Output per
    (from_status, to_status): transitions and distinct orders with one.
    Each window partition holds one order's distinct versions.
    """
    orders = open_model(spark, root).bronze("raw_orders").where(F.col("order_id").isNotNull())
    versions = orders.select("order_id", *ORDER_SEND_ORDER).distinct()
    w = Window.partitionBy("order_id").orderBy(*ORDER_SEND_ORDER)
    steps = versions.select(
        "order_id",
        F.lag("order_status").over(w).alias("from_status"),
        F.col("order_status").alias("to_status"),
        F.lag("batch_id").over(w).isNotNull().alias("has_previous"),
    )
    changed = steps.where(F.col("has_previous") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        _count("transitions"), F.count_distinct("order_id").alias("orders")
    )


# Send order of an order's versions: batch, file time, then the other columns.
ORDER_SEND_ORDER = ["batch_id", "timestamp", "source_file", "order_date", "customer_id", "total_amount", "order_status"]

_SEND_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in ORDER_SEND_ORDER)

ORDER_STATUS_TRANSITIONS_SQL = with_silver(
    ", v AS (SELECT DISTINCT order_id, batch_id, timestamp, source_file, order_date, customer_id, total_amount, "
    "order_status FROM bronze_orders WHERE order_id IS NOT NULL), "
    f"s AS (SELECT order_id, lag(order_status) OVER (PARTITION BY order_id ORDER BY {_SEND_ORDER_SQL}) AS from_status, "
    f"order_status AS to_status, lag(batch_id) OVER (PARTITION BY order_id ORDER BY {_SEND_ORDER_SQL}) AS prev "
    "FROM v) SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders "
    "FROM s WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2"
).replace("\n, v AS", ", v AS")


def customer_churn_by_batch(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Per batch: customers with a fact row, and how many of them have none
    in any of the next ``horizon`` batches (batches ranked as text).

    ``churned`` is NULL for the last ``horizon`` batches, whose look-ahead is
    not complete yet.  Batch ranks come from the distinct batches (one row
    per batch, so the unpartitioned rank window is tiny); the per-customer
    window holds one row per batch the customer ordered in.
    """
    fact = open_model(spark, root).fact_sales
    active = fact.select("customer_id", "batch_id").distinct()
    ranks = (
        active.select("batch_id")
        .distinct()
        .select("batch_id", F.dense_rank().over(Window.orderBy("batch_id")).alias("rank"))
        .withColumn("last_rank", F.max("rank").over(Window.partitionBy()))
    )
    ranked = active.join(ranks, "batch_id")
    w = Window.partitionBy("customer_id").orderBy("rank")
    gaps = ranked.withColumn("next_rank", F.lead("rank").over(w))
    gone = F.col("next_rank").isNull() | (F.col("next_rank") - F.col("rank") > horizon)
    complete = F.col("rank") + horizon <= F.col("last_rank")
    return gaps.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.when(F.max(complete), F.count_if(gone)).alias("churned"),
    )


CUSTOMER_CHURN_BY_BATCH_SQL = with_sales(
    ", a AS (SELECT DISTINCT customer_id, batch_id FROM fact_sales), "
    "r AS (SELECT batch_id, dense_rank() OVER (ORDER BY batch_id) AS rank FROM (SELECT DISTINCT batch_id FROM a) x), "
    "g AS (SELECT a.customer_id, a.batch_id, r.rank, lead(r.rank) OVER (PARTITION BY a.customer_id ORDER BY r.rank) "
    "AS next_rank FROM a JOIN r USING (batch_id)) "
    "SELECT batch_id, count(*) AS customers, CASE WHEN max(rank) + 3 <= (SELECT max(rank) FROM r) THEN "
    "count(*) FILTER (WHERE next_rank IS NULL OR next_rank - rank > 3) END AS churned FROM g GROUP BY batch_id"
).replace("\n, a AS", ", a AS")
