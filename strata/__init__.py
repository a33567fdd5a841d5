"""strata: a medallion (raw -> bronze -> silver -> gold) sales pipeline on Spark.

Four retail feeds (customers, orders, order lines, products) land as daily
batch folders of CSV files.  strata turns them into:

* bronze  - every landed row, tagged with its batch and file extract time;
* silver  - one row per key and batch, NULL keys dropped, parents enforced,
            negative quantities set aside in a quarantine table;
* gold    - ``fact_sales``: one row per non-cancelled order and batch with
            customer attributes, revenue and line count, partitioned by
            batch and state.

Every step is a ``DataFrame -> DataFrame`` operator built from Spark's own
relational operators, so Catalyst prunes columns, pushes filters into the
scan and picks join strategies; only the layer writers perform actions.

Subpackages:

``functions``  column expressions (lineage, dates, money, states)
``sources``    feed declarations and readers (Parquet feeds, CSV landing,
               landing/layer listings)
``operators``  data-quality, sales, history, audit and analytics operators
``plans``      ready-to-run jobs over a folder of tables, and the layer
               writers with their ledger
``streaming``  file-stream ingest and streaming upsert
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
