"""Plain SQL statements of the cleaning rules, used to check the DataFrame
jobs against an independent engine (DuckDB) over the same feed tables.

The statements read the feed tables under their own names
(``raw_customers``, ``raw_orders``, ``raw_order_items``, ``raw_products``)
and build bronze, silver and gold as common table expressions.  They
deduplicate with ``row_number`` windows, unlike the jobs, which use an
aggregate, so agreement between the two is a real check.
"""

from __future__ import annotations

from strata.sources.feeds import FEEDS, Feed

# Folder above the file, and the file's extract time (or '').
BATCH_SQL = r"regexp_extract(source_file, '([^/]*)/[^/]*$', 1)"
FILE_TIME_SQL = r"regexp_extract(source_file, '_([0-9]{8}_[0-9]{6})\.csv$', 1)"

# Order date text -> DATE: yyyy-MM-dd alone or followed by a time of day.
ORDER_DATE_SQL = (
    "TRY_CAST(nullif(regexp_extract({col}, "
    r"'^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$', 1), '') AS DATE)"
)


def order_date_sql(col: str) -> str:
    return ORDER_DATE_SQL.format(col=col)


def bronze_cte(spec: Feed) -> str:
    short = spec.name.removeprefix("raw_")
    return (
        f"bronze_{short} AS (SELECT *, {BATCH_SQL} AS batch_id, {FILE_TIME_SQL} AS timestamp "
        f"FROM {spec.name})"
    )


def dedup_cte(spec: Feed, name: str, source: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in spec.version_order)
    return (
        f"{name} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
        f"PARTITION BY batch_id, {spec.key} ORDER BY {order}) AS rn FROM {source} "
        f"WHERE {spec.key} IS NOT NULL) t WHERE rn = 1)"
    )


_C, _O, _I, _P = (FEEDS[n] for n in ("raw_customers", "raw_orders", "raw_order_items", "raw_products"))

BRONZE_CTES = ",\n".join(bronze_cte(f) for f in (_C, _O, _I, _P))

SILVER_CTES = ",\n".join(
    [
        BRONZE_CTES,
        dedup_cte(_C, "silver_customers", "bronze_customers"),
        dedup_cte(_P, "silver_products", "bronze_products"),
        dedup_cte(_O, "dedup_orders", "bronze_orders"),
        "silver_orders AS (SELECT * FROM dedup_orders WHERE customer_id IN "
        "(SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL))",
        dedup_cte(_I, "dedup_items", "bronze_order_items"),
        "checked_items AS (SELECT * FROM dedup_items WHERE order_id IN "
        "(SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL))",
        "quarantined_items AS (SELECT * FROM checked_items WHERE quantity < 0)",
        "silver_order_items AS (SELECT * FROM checked_items WHERE quantity >= 0 OR quantity IS NULL)",
    ]
)

SALES_CTES = ",\n".join(
    [
        SILVER_CTES,
        "sales_lines AS (SELECT o.order_id, o.customer_id, c.full_name AS customer_name, "
        "c.city AS customer_city, nullif(c.state, '') AS customer_state, "
        f"strftime({order_date_sql('o.order_date')}, '%Y%m%d') AS order_date, "
        "o.order_status, p.product_id, p.product_name, i.quantity, i.unit_price, "
        "CAST(i.quantity AS BIGINT) * i.unit_price AS total_sales, o.batch_id, i.order_item_id, "
        "p.category "
        "FROM silver_orders o "
        "JOIN silver_order_items i ON i.batch_id = o.batch_id AND i.order_id = o.order_id "
        "JOIN silver_products p ON p.batch_id = o.batch_id AND p.product_id = i.product_id "
        "LEFT JOIN silver_customers c ON c.batch_id = o.batch_id AND c.customer_id = o.customer_id "
        "WHERE o.order_status <> 'CANCELLED')",
        "fact_sales AS (SELECT order_id, customer_id, customer_name, customer_city, customer_state, "
        "order_date, order_status, sum(total_sales) AS order_total, count(*) AS order_count, "
        "batch_id, coalesce(customer_state, 'Unknown') AS state_partition FROM sales_lines "
        "GROUP BY order_id, customer_id, customer_name, customer_city, customer_state, "
        "order_date, order_status, batch_id)",
    ]
)


def with_silver(select: str) -> str:
    """A statement over the bronze and silver CTEs."""
    return f"WITH {SILVER_CTES}\n{select}"


def with_sales(select: str) -> str:
    """A statement over the bronze, silver, sales-line and fact CTEs."""
    return f"WITH {SALES_CTES}\n{select}"
