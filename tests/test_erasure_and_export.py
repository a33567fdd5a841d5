"""Erasing a customer, CSV exports and unusual batch names.  All rows are made up."""

from __future__ import annotations

import pytest
from strata.plans.layers import Warehouse
from strata.plans.tables import read_partitioned, replace_batch, write_partitions
from strata.sources.feeds import FEED_ORDER, FEEDS


def _feeds(spark, batch: str = "b") -> dict:
    """Two batches of four feeds; customer 1 shares order 12 with customer 2."""
    first, second = f"{batch}:1 =%", f"{batch}:2"
    rows = {
        "raw_customers": [(1, 'Ann "A" \\ Lee', "a@x", " 1 Main,\nSt ", "Ö", "CA", first), (2, "Bo", None, "", " ", "ca", first), (2, "Bo", None, "", "Rio\r\n", "ca ", second), (3, "Cy", "c", "x", "y", "TX", second)],
        "raw_orders": [(10, "2025-01-01", 1, 5, "OPEN", first), (11, "2025-01-01", 2, 5, "OPEN", first), (12, "2025-01-01", 1, 5, "OPEN", first), (12, "2025-01-02", 2, 5, "OPEN", second), (13, "2025-01-02", 3, 5, "OPEN", second), (14, "2025-01-02", 3, 5, "OPEN", first)],
        "raw_order_items": [(1, 10, 7, 1, 2, first), (2, 11, 7, 2, 2, first), (2, 11, 7, 2, 2, first), (3, 12, 7, 1, 2, second), (4, 13, 7, 1, 2, second), (5, 10, 7, -1, 2, first), (6, 14, 7, 3, 2, first), (7, None, 7, 1, 2, first)],
        "raw_products": [(7, "Pen", "Office", 2, first), (7, "Pen", "Office", 2, second)],
    }
    out = {}
    for name in FEED_ORDER:
        named = [(*r[:-1], f"landing/{name}/{r[-1]}/{name}.csv") for r in rows[name]]
        frame = spark.createDataFrame(named, ", ".join(f"`{f.name}` {'string' if f.dataType.simpleString() == 'string' else 'long'}" for f in FEEDS[name].schema) + ", source_file string")
        out[name] = frame.select(*[frame[f.name].cast(f.dataType) for f in FEEDS[name].schema], "source_file")
    return out


def _landed(feeds):
    from pyspark.sql import functions as F

    from strata.functions.lineage import batch_of

    parts = [df.select(F.lit(name).alias("table_name"), batch_of("source_file").alias("batch_id"), "source_file") for name, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


@pytest.fixture()
def warehouse(spark, tmp_path):
    wh, feeds = Warehouse(spark, str(tmp_path / "warehouse")), _feeds(spark)
    wh.run(feeds, _landed(feeds))
    return wh, feeds


@pytest.mark.parametrize("batch", ["2025-03-01T10:00", "a=b", "50%", "two words", "#1?", "x{y}[z]^*'\""])
def test_rewriting_a_batch_replaces_it_whatever_its_name(spark, tmp_path, batch):
    path, schema = str(tmp_path / "t"), "n long, state string, batch_id string"
    df = spark.createDataFrame([(1, "a", batch), (2, "b", batch), (3, "a", "other")], schema)
    write_partitions(df, path, ["batch_id", "state"])
    replace_batch(df.where("n != 2"), path, batch, ["state"])
    assert sorted(tuple(r) for r in read_partitioned(spark, path, df.schema, ["batch_id", "state"]).select("n", "batch_id").collect()) == [(1, batch), (3, "other")]


def test_later_runs_read_waiting_lists_not_older_bronze_rows(warehouse, monkeypatch):
    wh, _ = warehouse
    assert [tuple(r) for r in wh.waiting_keys("raw_orders").collect()] == []
    read = []
    original = Warehouse.read_layer
    monkeypatch.setattr(Warehouse, "read_layer", lambda self, layer, name: read.append((layer, name)) or original(self, layer, name))
    wh.outdated_silver()
    assert read == []
