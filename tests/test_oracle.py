"""Every job with a SQL statement of its result agrees with DuckDB running
that statement over the same tables, on the small scale and on the table
copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from strata.plans import  gold, layers

WRITING_JOBS = {
    "raw_to_bronze": (layers.raw_to_bronze, layers.RAW_TO_BRONZE_SQL),
    "bronze_to_silver": (layers.bronze_to_silver, layers.BRONZE_TO_SILVER_SQL),
    "silver_to_gold": (layers.silver_to_gold, gold.FACT_SALES_SQL),
    "raw_to_gold": (layers.raw_to_gold, gold.FACT_SALES_SQL),
    "replay_batch": (layers.replay_batch, layers.REPLAY_BATCH_SQL),
    "sink_batch": (layers.sink_batch, layers.SINK_BATCH_SQL),
    "sink_quarantine": (layers.sink_quarantine, layers.SINK_QUARANTINE_SQL),
    "sink_by_state": (layers.sink_by_state, layers.SINK_BY_STATE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(WRITING_JOBS))
def test_writing_job_matches_sql(spark, data_dir, name, scale):
    job, sql = WRITING_JOBS[name]
    tables = str(data_dir / scale)
    assert_same(job(spark, tables), duck(tables, sql))


def test_fact_sales_matches_sql_at_larger_scale(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    assert_same(gold.fact_sales(spark, tables), duck(tables, gold.FACT_SALES_SQL))
