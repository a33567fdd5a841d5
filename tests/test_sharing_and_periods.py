"""Shared data, customers per period and overstated figures."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from strata.plans import active_customers, reviews, sharing
from strata.plans.model import SalesModel


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overstated_revenue_matches_sql(spark, data_dir, scale):
    tables = str(data_dir / scale)
    assert_same(reviews.overstated_revenue(spark, tables), duck(tables, reviews.OVERSTATED_REVENUE_SQL))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_customers_in_all_ranges_of_batches(spark, data_dir, scale):
    tables = str(data_dir / scale)
    assert_same(active_customers.active_customers_by_period(spark, tables), duck(tables, active_customers.ACTIVE_CUSTOMERS_SQL))


def test_large_ranges_are_within_the_error_and_a_replay_renews_one_batch(spark, tmp_path):
    path = str(tmp_path / "summaries")
    facts = spark.range(150_000).select(F.col("id").alias("customer_id"), F.explode(F.array(F.when(F.col("id") < 90_000, "a"), F.when(F.col("id") > 60_000, "b"))).alias("batch_id"))
    active_customers.store_summaries(facts.where("batch_id IS NOT NULL"), path)
    found = {tuple(r)[:2]: r["customers"] for r in active_customers.customers_in_ranges(spark, path).collect()}
    exact = {("a", "a"): 90_000, ("b", "b"): 89_999, ("a", "b"): 150_000}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - exact[k]) < 0.05 * exact[k] for k in exact)
    active_customers.store_summaries(facts.where("batch_id = 'b' AND customer_id < 60011"), path)
    again = {tuple(r)[:2]: r["customers"] for r in active_customers.customers_in_ranges(spark, path).collect()}
    assert again["b", "b"] == 10 and again["a", "a"] == found["a", "a"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shared_facts_hide_customers_and_rare_places(spark, data_dir, tmp_path, scale):
    tables, secret, target = str(data_dir / scale), str(tmp_path / "secret"), str(tmp_path / "shared")
    model = SalesModel(spark, tables)
    sharing.create_secret(spark, secret)
    stored = spark.read.parquet(secret)
    sharing.export_shared(model, stored, target)
    first = sharing.read_shared(spark, target, "fact_sales")
    key = bytes(b ^ 0x36 for b in stored.first()["inner"])
    expected = duck(tables, sharing.SHARED_FACTS_SQL)
    expected["customer_key"] = [hmac.new(key, str(int(c)).encode(), hashlib.sha256).hexdigest() for c in expected.pop("customer_id")]
    assert_same(first, expected)
    sharing.export_shared(model, stored, target)
    second = sharing.read_shared(spark, target, "fact_sales")
    assert second.inputFiles() != first.inputFiles() and second.exceptAll(first).isEmpty()
    orders = sharing.read_shared(spark, target, "orders")
    assert not {"customer_id", "customer_name", "email", "address"} & {*orders.columns, *second.columns}
    assert second.join(orders, ["batch_id", "order_id", "customer_key"], "left_anti").isEmpty()


def test_nothing_exported_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError):
        sharing.read_shared(spark, str(tmp_path), "orders")
