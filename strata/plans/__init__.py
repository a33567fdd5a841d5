"""Ready-to-run jobs over a folder of tables, and the layer writers.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` holds
the feed tables (``raw_customers``, ``raw_orders``, ``raw_order_items``,
``raw_products``) and the listings (``landed_files``, ``layer_objects``) as
``<root>/<name>.parquet``.

``cleaning``   bronze shape and silver tables
``gold``       joins, sales lines, fact table, state routing
``analytics``  business and monitoring reports
``audits``     pending batches, gold coverage, late files, header audit
``history``    latest versions, dimension upsert, histories, identity groups
``layers``     the incremental raw -> bronze -> silver -> gold jobs
``tables``     shared folders, partitioned writes, keyed upserts, ledger
``model``      lazily derived layers of one folder of feeds
"""
