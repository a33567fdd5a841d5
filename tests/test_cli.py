"""The command line runs the layers and writes reports."""

from __future__ import annotations

from strata.__main__ import main
from strata.plans import gold


def test_run_then_report_over_the_warehouse(spark, data_dir, tmp_path):
    tables = str(data_dir / "sf0.001")
    warehouse = str(tmp_path / "warehouse")
    assert main(["run", "--tables", tables, "--warehouse", warehouse]) == 0
    out = str(tmp_path / "report")
    assert main(["report", "revenue_by_state_batch", "--root", warehouse, "--out", out]) == 0
    stored = spark.read.parquet(out)
    derived = gold.fact_sales(spark, tables).select("batch_id", "state_partition").distinct()
    assert stored.count() == derived.count()
