"""Command line: run the layers, replay a batch, or write a report.

    python -m strata run     --landing DIR --warehouse DIR
    python -m strata run     --tables DIR --warehouse DIR
    python -m strata replay  --warehouse DIR --batch 20250310
    python -m strata report  NAME --root DIR [--out DIR] [--show N]

``--landing`` is a folder of landed CSV files (``<feed>/<batch>/<file>.csv``);
``--tables`` holds the feed tables and the landing listing as Parquet;
``--warehouse`` is where bronze, silver, quarantine, gold and the ledger
live.  A report ``--root`` may be either; with ``--out`` the report is
written as Parquet to a new folder, otherwise its first rows are printed.  The session is
taken from the environment (``spark-submit`` settings or a local master),
with the web UI off.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.plans import analytics, audits, cleaning, gold, history, reviews
from strata.plans.layers import Warehouse, run_landing
from strata.session import configure
from strata.sources.feeds import FEED_ORDER, read_feed, read_table

REPORT_MODULES = (analytics, audits, cleaning, gold, history, reviews)


def report_job(name: str):
    """The ``(spark, root)`` job called ``name`` (``NAME_job`` where a column
    helper already has the plain name), defined in one of the job modules."""
    if not name.startswith("_"):
        for module in REPORT_MODULES:
            for attr in (f"{name}_job", name):
                job = getattr(module, attr, None)
                if callable(job) and getattr(job, "__module__", None) == module.__name__:
                    return job
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="load every new landed batch through bronze, silver and gold")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing")
    source.add_argument("--tables")
    run.add_argument("--warehouse", required=True)
    replay = sub.add_parser("replay", help="recompute one batch's silver, quarantine and gold")
    replay.add_argument("--warehouse", required=True)
    replay.add_argument("--batch", required=True)
    report = sub.add_parser("report", help="compute one report")
    report.add_argument("name")
    report.add_argument("--root", required=True)
    report.add_argument("--out")
    report.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"strata-{args.command}").config("spark.ui.enabled", "false")
    spark = configure(builder.getOrCreate())
    if args.command == "run":
        wh = Warehouse(spark, args.warehouse)
        if args.landing:
            run_landing(spark, args.landing, args.warehouse)
        else:
            feeds = {name: read_feed(spark, args.tables, name) for name in FEED_ORDER}
            wh.run(feeds, read_table(spark, args.tables, "landed_files"))
        wh.ledger.read().orderBy("layer", "table_name", "batch_id").show(200, truncate=False)
    elif args.command == "replay":
        Warehouse(spark, args.warehouse).replay(args.batch).groupBy("state_partition").count().show()
    else:
        df = report_job(args.name)(spark, args.root)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
