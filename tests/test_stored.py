"""Reports over a warehouse written by the layer jobs equal the same reports
derived from the feed tables."""

from __future__ import annotations

import pytest
from compare import rows

from strata.plans import analytics, gold, history
from strata.plans.layers import Warehouse
from strata.plans.stored import StoredSalesModel, open_model
from strata.sources.feeds import FEED_ORDER, read_feed, read_table

REPORTS = {
    "fact_sales": gold.fact_sales,
    "sales_lines": gold.sales_lines,
    "join_customers": gold.join_customers,
    "order_totals": gold.order_totals,
    "customer_lifetime_value": analytics.customer_lifetime_value,
    "revenue_by_state_batch": analytics.revenue_by_state_batch,
    "return_rate_by_product": analytics.return_rate_by_product,
    "stage_row_counts": analytics.stage_row_counts,
    "product_price_history": history.product_price_history,
}


@pytest.fixture(scope="module")
def warehouse(spark, data_dir, tmp_path_factory):
    tables = str(data_dir / "sf0.001")
    path = str(tmp_path_factory.mktemp("stored") / "warehouse")
    feeds = {name: read_feed(spark, tables, name) for name in FEED_ORDER}
    Warehouse(spark, path).run(feeds, read_table(spark, tables, "landed_files"))
    return path


def test_open_model_picks_the_stored_layers(spark, data_dir, warehouse):
    assert isinstance(open_model(spark, warehouse), StoredSalesModel)
    assert not isinstance(open_model(spark, str(data_dir / "sf0.001")), StoredSalesModel)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_over_stored_layers(spark, data_dir, warehouse, name):
    job = REPORTS[name]
    derived = job(spark, str(data_dir / "sf0.001"))
    stored = job(spark, warehouse).select(*derived.columns)
    assert rows(stored.toPandas()) == rows(derived.toPandas())
