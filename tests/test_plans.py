"""Physical-plan checks: no Python in the hot path, filters and column
pruning reach the Parquet scan, deduplication limits rows before its shuffle."""

from __future__ import annotations

import contextlib
import io

import pytest

from pyspark.sql import functions as F

from strata.operators import silver
from strata.operators.quality import keep_with_parent
from strata.operators.sales import join_products, order_line_totals
from strata.plans import analytics, cleaning
from strata.sources.feeds import ORDER_ITEMS, read_bronze_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_batch_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(cleaning.scan_batch(spark, str(data_dir / "sf0.001")))
    assert "StringContains(source_file,20250305/)" in text.split("PushedFilters:")[1].splitlines()[0]


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(analytics.scan_all_batches(spark, str(data_dir / "sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<customer_id:bigint,source_file:string>"]


def test_dedup_limits_rows_before_the_shuffle(spark, data_dir):
    text = plan_text(cleaning.dedup_by_key(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dedup_sorts_small_parts_of_what_it_reads(spark, data_dir):
    """A large stored file must not be sorted whole by the task that reads it."""
    text = plan_text(cleaning.dedup_by_key(spark, str(data_dir / "sf0.001")))
    assert "REBALANCE_PARTITIONS_BY_COL" in text


@pytest.mark.parametrize("job", [cleaning.subtract_rows, cleaning.silver_order_items, cleaning.quarantined_items])
def test_whole_rows_are_compared_in_small_parts(spark, data_dir, job):
    lines = job(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("hashpartitioning(source_file" in line and "REBALANCE_PARTITIONS_BY_COL" in line for line in lines)


def test_batches_to_be_stored_move_once(spark, data_dir):
    """Cleaned lines are written where the deduplication leaves them."""
    bronze = read_bronze_feed(spark, str(data_dir / "sf0.001"), "raw_order_items")
    missing = spark.range(5).withColumnRenamed("id", "parent_id")
    plan = silver.clean_batches(bronze, ORDER_ITEMS, missing)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange " in line and "source_file" not in line and "BroadcastExchange" not in line]
    assert len([line for line in moved if "rangepartitioning(batch_id" in line]) == 1
    assert all("rangepartitioning(batch_id" in line or "hashpartitioning(order_id" in line for line in moved)
    assert "SortMergeJoin" not in plan


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize("join", ["products", "totals", "parents"])
def test_hot_keys_are_split(spark, join):
    """Half of the lines are of one product; the catalogue is already laid out by product."""
    lines = spark.range(0, 200_000, 1, 8).select(
        F.lit("20250301").alias("batch_id"),
        F.col("id").alias("order_item_id"),
        (F.col("id") % 50_000).alias("order_id"),
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 1000).alias("product_id"),
        F.lit(2).alias("quantity"),
        F.lit("1.50").cast("decimal(12,2)").alias("unit_price"),
    )
    sent = spark.range(0, 3000).select(F.lit("20250301").alias("batch_id"), (F.col("id") % 1000).alias("product_id"))
    products = sent.groupBy("batch_id", "product_id").agg(F.lit("lamp").alias("product_name"), F.lit("home").alias("category"))
    before = {name: spark.conf.get(name, None) for name in SKEW_SETTINGS}
    try:
        for name, value in SKEW_SETTINGS.items():
            spark.conf.set(name, value)
        if join == "products":
            df = join_products(lines, products)
        elif join == "totals":
            df = order_line_totals(lines, products)
        else:
            df = keep_with_parent(lines, "product_id", products, "product_id")
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(rows) == (50_000 if join == "totals" else 200_000)
    assert "skew=true" in plan
