"""Distinct customers of any range of batches, from one small summary per batch.

A summary is a theta sketch of the customers with a fact row in the batch.  It
holds up to 2^14 hashed ids: below that counts are exact, beyond it their relative
standard error is about 0.8%, however many customers there are.  Merging the
summaries of a range counts a customer of several batches once, so a week or a
month needs no look at the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from strata.plans.sql_fragments import with_sales
from strata.plans.stored import open_model
from strata.plans.tables import read_partitioned, write_partitions
from strata.scratch import new_work_dir

LOG_ENTRIES = 14

SUMMARY_SCHEMA = T.StructType([T.StructField("customers", T.BinaryType())])


def store_summaries(facts: DataFrame, path: str) -> None:
    """Write the summary of every batch in ``facts``; those of other batches stay."""
    summaries = facts.groupBy("batch_id").agg(F.theta_sketch_agg("customer_id", LOG_ENTRIES).alias("customers"))
    write_partitions(summaries, path, ["batch_id"])


def customers_in_ranges(spark: SparkSession, path: str) -> DataFrame:
    """``from_batch``, ``to_batch`` and the estimated ``customers`` of every range.

    Each batch is sent to the ranges that it ends, and a running union over those
    with the same start extends a range by one batch at a time.  Only batch names
    are gathered to list the starts."""
    summaries = read_partitioned(spark, path, SUMMARY_SCHEMA, ["batch_id"])
    starts = F.collect_list("batch_id").over(Window.orderBy("batch_id"))
    ends = summaries.select(F.col("batch_id").alias("to_batch"), starts.alias("starts"))
    ranges = ends.select(F.explode("starts").alias("from_batch"), "to_batch")
    extended = Window.partitionBy("from_batch").orderBy("to_batch")
    merged = F.theta_union_agg("customers", LOG_ENTRIES).over(extended)
    rows = ranges.join(summaries.withColumnRenamed("batch_id", "to_batch"), "to_batch")
    return rows.select("from_batch", "to_batch", F.theta_sketch_estimate(merged).cast("double").alias("customers"))


def active_customers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Summarize every batch of the fact table, then count customers in all ranges."""
    path = new_work_dir(spark, "active_customers")
    store_summaries(open_model(spark, root).fact_sales, path)
    return customers_in_ranges(spark, path)


#: Exact counts, which the estimates equal while a range has fewer than 2^14 customers.
ACTIVE_CUSTOMERS_SQL = with_sales(
    ", buyers AS (SELECT DISTINCT batch_id, customer_id FROM fact_sales), batches AS (SELECT DISTINCT batch_id FROM fact_sales) "
    "SELECT a.batch_id AS from_batch, b.batch_id AS to_batch, CAST(count(DISTINCT f.customer_id) AS DOUBLE) AS customers "
    "FROM batches a JOIN batches b ON b.batch_id >= a.batch_id JOIN buyers f ON f.batch_id BETWEEN a.batch_id AND b.batch_id GROUP BY ALL"
).replace("\n, buyers", ", buyers")
