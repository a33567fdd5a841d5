"""End to end over real CSV files: landing -> bronze -> silver -> gold.

The rows below are made up for the test.  They cover a re-sent customer, a
NULL key, empty and literal 'Unknown' states, a file name without an
extract time, cancelled / NULL / lower-case statuses, an unreadable date, an
orphan order, a customer known only in another batch, a repeated line,
negative / NULL / zero quantities, an unknown order and an unknown product.
"""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from strata.plans.layers import  run_landing

DROP = {
    "raw_customers/20250101/customers_20250101_080000.csv": """customer_id,full_name,email,address,city,state
1,Ann Lee,ann@example.com,"1 Main St, Apt 2",Fresno,CA
2,Bo Diaz,bo@example.com,2 Oak St,Tampa,FL
3,Cy Park,cy@example.com,3 Elm St,Nowhere,""
4,Di Shah,di@example.com,4 Ash St,Elsewhere,Unknown
,No Key,nk@example.com,5 Fir St,Macon,GA
""",
    "raw_customers/20250101/customers_20250101_090000.csv": """customer_id,full_name,email,address,city,state
1,Ann Lee,ann@example.com,9 Bay St,Oakland,CA
""",
    "raw_customers/20250102/customers_20250102_080000.csv": """customer_id,full_name,email,address,city,state
5,Ed Wong,ed@example.com,6 Yew St,Austin,TX
""",
    "raw_products/20250101/products_20250101_080000.csv": """product_id,product_name,category,price
10,Pen,Office,2.50
11,Pad,Office,4.00
""",
    "raw_products/20250102/products.csv": """product_id,product_name,category,price
10,Pen,Office,2.50
""",
    "raw_orders/20250101/orders_20250101_080000.csv": """order_id,order_date,customer_id,total_amount,order_status
100,2025-01-01,1,9.00,COMPLETED
101,2025-01-01,2,2.50,CANCELLED
102,2025-01-01,3,4.00,PENDING
103,2025-01-01,99,2.50,COMPLETED
104,2025-01-01,2,2.50,
105,junk,2,5.00,cancelled
106,2025-01-01,4,2.50,COMPLETED
""",
    "raw_orders/20250102/orders_20250102_080000.csv": """order_id,order_date,customer_id,total_amount,order_status
200,2025-01-02,5,7.50,COMPLETED
201,2025-01-02,1,2.50,COMPLETED
""",
    "raw_order_items/20250101/items_20250101_080000.csv": """order_item_id,order_id,product_id,quantity,unit_price
1,100,10,2,2.50
2,100,11,1,4.00
2,100,11,1,4.00
3,100,10,-1,2.50
4,101,10,1,2.50
5,102,11,1,4.00
6,102,11,,4.00
7,103,10,1,2.50
8,999,10,1,2.50
9,100,77,1,1.00
10,104,10,1,2.50
11,105,10,2,2.50
12,106,10,1,2.50
""",
    "raw_order_items/20250102/items_20250102_080000.csv": """order_item_id,order_id,product_id,quantity,unit_price
20,200,10,3,2.50
21,201,10,1,2.50
22,200,10,0,2.50
""",
}

EXPECTED_FACT = {
    (100, 1, "Ann Lee", "Oakland", "CA", "20250101", "COMPLETED", Decimal("9.00"), 2, "20250101", "CA"),
    (102, 3, "Cy Park", "Nowhere", None, "20250101", "PENDING", Decimal("4.00"), 2, "20250101", "Unknown"),
    (105, 2, "Bo Diaz", "Tampa", "FL", None, "cancelled", Decimal("5.00"), 1, "20250101", "FL"),
    (106, 4, "Di Shah", "Elsewhere", "Unknown", "20250101", "COMPLETED", Decimal("2.50"), 1, "20250101", "Unknown"),
    (200, 5, "Ed Wong", "Austin", "TX", "20250102", "COMPLETED", Decimal("7.50"), 2, "20250102", "TX"),
    (201, 1, None, None, None, "20250102", "COMPLETED", Decimal("2.50"), 1, "20250102", "Unknown"),
}

FACT_COLUMNS = [
    "order_id", "customer_id", "customer_name", "customer_city", "customer_state", "order_date",
    "order_status", "order_total", "order_count", "batch_id", "state_partition",
]


def write_files(root: Path, files: dict[str, str]) -> None:
    for rel, text in files.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")


def fact_rows(df):
    return {tuple(r) for r in df.select(*FACT_COLUMNS).collect()}


@pytest.fixture()
def landing(tmp_path):
    root = tmp_path / "landing"
    write_files(root, DROP)
    return root


def test_landing_folder_loads_in_steps_and_audits_headers(spark, landing, tmp_path):
    late = "raw_customers/20250102/customers_20250102_080000.csv"
    write_files(tmp_path / "drop", {k: v for k, v in DROP.items() if k != late})
    run_landing(spark, str(tmp_path / "drop"), str(tmp_path / "warehouse"))
    write_files(tmp_path / "drop", {late: DROP[late].replace("customer_id", "Customer_ID")})
    assert fact_rows(run_landing(spark, str(tmp_path / "drop"), str(tmp_path / "warehouse"))) == EXPECTED_FACT
    audit = spark.read.parquet(str(tmp_path / "warehouse" / "bronze" / "_header_audit"))
    assert audit.count() == len(DROP)
    assert [(r["missing"], r["extra"]) for r in audit.where("NOT ok").collect()] == [(["customer_id"], ["Customer_ID"])]
