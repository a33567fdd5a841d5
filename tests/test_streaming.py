"""Streaming jobs over CSV files written by the test (made-up rows).

Each file is taken exactly once across restarts, a file landing late in a
batch that was already loaded is picked up by the next run, and the upsert
keeps the latest version of each order with the number of versions sent.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from strata.sources.feeds import FEEDS
from strata.streaming import feed_stream, ingest_available, read_sink

ITEMS_HEADER = "order_item_id,order_id,product_id,quantity,unit_price\n"
ORDERS_HEADER = "order_id,order_date,customer_id,total_amount,order_status\n"


def put(root: Path, rel: str, text: str) -> None:
    path = root / rel
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_ingest_takes_each_file_once_across_restarts(spark, tmp_path):
    landing, sink, ckpt = tmp_path / "landing", str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    spec = FEEDS["raw_order_items"]
    put(landing, "20250301/items_a_20250301_080000.csv", ITEMS_HEADER + "1,10,100,2,1.50\n1,10,100,2,1.50\n")
    put(landing, "20250302/items_b_20250302_080000.csv", ITEMS_HEADER + "2,11,100,-1,1.50\n")
    put(landing, "20250302/items_c.csv", ITEMS_HEADER)  # header only
    ingest_available(feed_stream(spark, str(landing), spec), sink, ckpt)
    assert read_sink(spark, sink, spec).count() == 3

    # nothing new: a restart adds nothing
    ingest_available(feed_stream(spark, str(landing), spec), sink, ckpt)
    assert read_sink(spark, sink, spec).count() == 3

    # a late file in an already loaded batch is taken once
    put(landing, "20250301/items_d_20250301_235959.csv", ITEMS_HEADER + "3,12,101,,2.00\n")
    ingest_available(feed_stream(spark, str(landing), spec), sink, ckpt)
    ingest_available(feed_stream(spark, str(landing), spec), sink, ckpt)
    rows = {(r["order_item_id"], r["batch_id"], r["timestamp"]) for r in read_sink(spark, sink, spec).collect()}
    assert read_sink(spark, sink, spec).count() == 4
    assert rows == {
        (1, "20250301", "20250301_080000"),
        (2, "20250302", "20250302_080000"),
        (3, "20250301", "20250301_235959"),
    }


def test_many_small_files_share_a_micro_batch(spark, tmp_path):
    landing, sink, ckpt = tmp_path / "landing", tmp_path / "bronze", tmp_path / "ckpt"
    spec = FEEDS["raw_order_items"]
    for n in range(60):
        put(landing, f"2025030{n % 2 + 1}/items_{n}.csv", ITEMS_HEADER + f"{n},10,100,2,1.50\n")
    ingest_available(feed_stream(spark, str(landing), spec, bytes_per_trigger=1 << 20), str(sink), str(ckpt))
    assert sorted(r["order_item_id"] for r in read_sink(spark, str(sink), spec).collect()) == list(range(60))
    assert [p.name for p in (ckpt / "commits").iterdir() if p.name.isdigit()] == ["0"]
    assert len(list(sink.glob("batch_id=*/*.parquet"))) == 2


def test_ingest_refuses_a_reordered_header(spark, tmp_path):
    landing = tmp_path / "landing"
    spec = FEEDS["raw_order_items"]
    put(landing, "20250301/items_a_20250301_080000.csv", "order_id,order_item_id,product_id,quantity,unit_price\n10,1,100,2,1.50\n")
    with pytest.raises(Exception):
        ingest_available(feed_stream(spark, str(landing), spec), str(tmp_path / "bronze"), str(tmp_path / "ckpt"))
