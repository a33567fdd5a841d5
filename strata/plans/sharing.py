"""Sales data for analysts and partners, without personal data.

Customer ids become keys: an HMAC-SHA256 of the id under a secret that stays with
the owner of the data, so orders of one customer can be linked in and between
all shared tables, but nobody can try out ids.  States and cities are shown only
where enough customers have them.
"""

from __future__ import annotations

import secrets
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import splittable
from strata.plans.model import SalesModel
from strata.plans.sql_fragments import with_sales
from strata.plans.stored import open_model
from strata.plans.tables import read_parquet_or_none, values_frame
from strata.scratch import new_work_dir

#: Customers that must have a state, or a city in its state, for it to be shown.
FEWEST_CUSTOMERS = 5

_BLOCK = 64


def create_secret(spark: SparkSession, path: str) -> None:
    """Store a new secret at ``path``, which must not exist.  Keep it apart from
    all shared data; exports with the same secret have the same keys."""
    key = secrets.token_bytes(32).ljust(_BLOCK, b"\0")
    pads = [bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C)]
    spark.createDataFrame([tuple(pads)], "inner binary, outer binary").coalesce(1).write.parquet(path)


def customer_key(secret: DataFrame, customer_id: str = "customer_id") -> Column:
    """HMAC-SHA256 of an id as 64 hex digits.  The secret is read while the query
    runs, so it stands in no query plan or event log."""
    inner, outer = secret.select("inner").scalar(), secret.select("outer").scalar()
    text = F.col(customer_id).cast("string").cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def shared_facts(facts: DataFrame, secret: DataFrame, fewest: int = FEWEST_CUSTOMERS) -> DataFrame:
    """The fact table with keys for customers, and without rare states and cities.

    A state is shown if ``fewest`` different customers have exactly this state, a
    city if as many have exactly this state and city (no state counts as one)."""
    people = facts.select("customer_state", "customer_city", "customer_id").distinct()
    enough = F.count(F.lit(1)) >= fewest
    cities = people.where("customer_city IS NOT NULL").groupBy("customer_state", "customer_city").agg(enough.alias("city_shown")).where("city_shown")
    states = people.where("customer_state IS NOT NULL").select("customer_state", "customer_id").distinct()
    states = states.groupBy("customer_state").agg(enough.alias("state_shown")).where("state_shown")
    cities = splittable(cities.toDF("shown_state", "shown_city", "city_shown"))
    same_city = (F.col("customer_city") == F.col("shown_city")) & F.col("customer_state").eqNullSafe(F.col("shown_state"))
    return facts.join(splittable(states), "customer_state", "left").join(cities, same_city, "left").select(
        "batch_id",
        "order_id",
        customer_key(secret).alias("customer_key"),
        F.when(F.col("state_shown"), F.col("customer_state")).alias("customer_state"),
        F.when(F.col("city_shown"), F.col("customer_city")).alias("customer_city"),
        "order_date",
        "order_status",
        "order_total",
        "order_count",
    )


def shared_orders(orders: DataFrame, secret: DataFrame) -> DataFrame:
    """Silver orders with keys for customers."""
    return orders.select("batch_id", "order_id", customer_key(secret).alias("customer_key"), "order_date", "order_status", "total_amount")


def export_shared(model: SalesModel, secret: DataFrame, target: str) -> None:
    """Write ``fact_sales`` and ``orders`` below ``target`` as its newest export.

    Each export has a folder of its own and takes effect once it is complete, so
    readers never see half of one.  Folders of earlier exports are left to their owner."""
    export = f"{time.time_ns():020d}"
    shared_facts(model.fact_sales, secret).write.parquet(f"{target}/{export}/fact_sales")
    shared_orders(model.silver_orders, secret).write.parquet(f"{target}/{export}/orders")
    values_frame(model.spark, "export", [export]).write.mode("append").parquet(f"{target}/_exports")


def read_shared(spark: SparkSession, target: str, name: str) -> DataFrame:
    """``fact_sales`` or ``orders`` of the newest complete export."""
    exports = read_parquet_or_none(spark, f"{target}/_exports")
    if exports is None:
        raise ValueError(f"nothing has been exported to {target}")
    return spark.read.parquet(f"{target}/{exports.agg(F.max('export')).first()[0]}/{name}")


def pseudonymized_share(spark: SparkSession, root: str) -> DataFrame:
    """Share facts and orders under a new secret, and return the shared facts."""
    secret, target = new_work_dir(spark, "sharing_secret"), new_work_dir(spark, "shared")
    create_secret(spark, secret)
    export_shared(open_model(spark, root), spark.read.parquet(secret), target)
    return read_shared(spark, target, "fact_sales")


#: The shared facts with the customer id in place of its key.
SHARED_FACTS_SQL = with_sales(
    "SELECT f.batch_id, f.order_id, f.customer_id, CASE WHEN (SELECT count(DISTINCT s.customer_id) FROM fact_sales s "
    f"WHERE s.customer_state = f.customer_state) >= {FEWEST_CUSTOMERS} THEN f.customer_state END AS customer_state, "
    "CASE WHEN (SELECT count(DISTINCT s.customer_id) FROM fact_sales s WHERE s.customer_city = f.customer_city AND "
    f"s.customer_state IS NOT DISTINCT FROM f.customer_state) >= {FEWEST_CUSTOMERS} THEN f.customer_city END AS customer_city, "
    "f.order_date, f.order_status, f.order_total, f.order_count FROM fact_sales f"
)
