"""The medallion jobs: raw -> bronze -> silver -> gold, incremental.

``Warehouse(spark, path)`` owns the layer tables and the ledger under one
folder.  Each stage

* finds the (table, batch) pairs its source has and its ledger lacks
  (only batch names reach the driver),
* computes all of them in one plan keyed by ``batch_id``,
* writes them with partition overwrite, and
* appends the stage's ledger rows in one write, only after all its data
  is written.

A re-run with no new input finds nothing pending and changes nothing; a
run that stopped midway leaves its batches pending and the next run
rewrites them without duplicates.  :meth:`Warehouse.replay` recomputes one
batch and replaces its silver, quarantine and gold folders completely.

Bronze rows come from *feed tables*: landed CSV rows already bound to
their columns, each with the ``source_file`` it came from (see
``strata.sources.landing`` for reading the CSV files themselves).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.lineage import batch_of
from strata.functions.states import DEFAULT_STATE
from strata.operators import sales, silver
from strata.operators.headers import audit_headers
from strata.plans.audits import late_files
from strata.plans.model import SalesModel
from strata.plans.sql_fragments import BATCH_SQL, with_sales, with_silver
from strata.plans.tables import (
    Ledger,
    Swaps,
    empty_frame,
    read_parquet_or_none,
    read_partitioned,
    replace_batch,
    values_frame,
    write_partitions,
)
from strata.scratch import new_work_dir, stored
from strata.sources.feeds import FEED_ORDER, FEEDS, read_feed, read_table, with_lineage
from strata.sources.landing import csv_feed_reader, list_landed_files, with_header_lines

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_total", T.DecimalType(38, 2)),
        T.StructField("order_count", T.LongType()),
    ]
)


# Keys of erased customers and of their orders.
ERASED_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("order_id", T.LongType())])

# Feeds that other feeds reference (customers for orders, orders for lines).
PARENT_FEEDS = tuple(sorted({FEEDS[n].parent.feed for n in FEED_ORDER if FEEDS[n].parent is not None}))

# Silver tables that must all have rows in a batch before gold may run it.
GOLD_INPUTS = ("raw_orders", "raw_order_items", "raw_products")


def bronze_schema(name: str) -> T.StructType:
    spec = FEEDS[name]
    return T.StructType(
        [*spec.schema.fields, T.StructField("source_file", T.StringType()), T.StructField("timestamp", T.StringType())]
    )


# Feed rows by feed name, or a reader of (feed name, batch ids).
FeedSource = Mapping[str, DataFrame] | Callable[[str, list[str]], DataFrame]


def new_run_id() -> str:
    return f"{time.time_ns():020d}"


def _isin(column: str, values: list[str]):
    return F.col(column).isin(values) if values else F.lit(False)


def without_erased(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Feed rows without those of erased customers and their orders."""
    erased = read_parquet_or_none(warehouse.spark, f"{warehouse.path}/_erasures/*/keys", ERASED_SCHEMA)
    for key in ("customer_id", "order_id"):
        if erased is not None and key in rows.columns:
            rows = rows.join(erased.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti").select(*rows.columns)
    return rows


class Warehouse:
    """Bronze, silver, quarantine and gold tables plus their ledger."""

    def __init__(self, spark: SparkSession, path: str, default_state: str = DEFAULT_STATE):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger = Ledger(spark, self.path)
        self.swaps = Swaps(spark, self.path)
        self.default_state = default_state

    # -- locations ----------------------------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        if layer == "quarantine":
            return f"{self.path}/silver/quarantine/{name}"
        return f"{self.path}/{layer}/{name}"

    def read_layer(self, layer: str, name: str) -> DataFrame:
        if layer == "gold":
            return read_partitioned(
                self.spark, self.table_path("gold", name), FACT_SCHEMA, ["batch_id", "state_partition"]
            )
        return read_partitioned(self.spark, self.table_path(layer, name), bronze_schema(name), ["batch_id"])

    def _pending(self, layer: str, candidates: DataFrame) -> dict[str, list[str]]:
        """(table -> sorted batch ids) present in ``candidates`` but not yet
        in ``layer``'s ledger.  Only batch names are collected."""
        return self._batches(self.unfinished(layer, candidates))

    def unfinished(self, layer: str, rows: DataFrame) -> DataFrame:
        """Rows whose (table_name, batch_id) ``layer`` has not finished."""
        done = self.ledger.read(layer).where(F.col("row_count").isNotNull()).select("table_name", "batch_id")
        return rows.join(done, ["table_name", "batch_id"], "left_anti")

    @staticmethod
    def _batches(pairs: DataFrame) -> dict[str, list[str]]:
        found: dict[str, list[str]] = {}
        for r in pairs.select("table_name", "batch_id").distinct().collect():
            found.setdefault(r["table_name"], []).append(r["batch_id"])
        return {t: sorted(b) for t, b in found.items()}

    def _clear(self, layer: str, name: str, batches: Sequence[str]) -> None:
        """Empty these batches of a table before they are written anew, so that
        nothing stays of partitions that the new rows lack.  Their ledger rows
        are open or outdated, so a run that stops here is completed by the next."""
        empty = empty_frame(self.spark, self.read_layer(layer, name).schema)
        for batch_id in batches:
            replace_batch(empty, self.table_path(layer, name), batch_id, ["state_partition"] if layer == "gold" else ())

    def _ledger_rows(self, counts: DataFrame, table: str, batches: list[str]) -> DataFrame:
        """Ledger rows for every processed batch, 0 where nothing was written."""
        expected = values_frame(self.spark, "batch_id", batches)
        return expected.join(counts, "batch_id", "left").select(
            F.lit(table).alias("table_name"),
            "batch_id",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined")
            if "quarantined" in counts.columns
            else F.lit(0).cast("bigint").alias("quarantined"),
        )

    def _commit(self, layer: str, rows: list[DataFrame], run_id: str) -> None:
        """Append a stage's ledger rows in one write, after all its data.

        If the run stops before this, every batch of the stage stays pending
        and is rewritten (partition overwrite) by the next run."""
        if rows:
            self.ledger.append(reduce(DataFrame.unionByName, rows), layer, run_id)

    def replace_batches(self, layer: str, name: str, batches: Sequence[str], rows: DataFrame) -> None:
        """Put ``rows`` in place of everything that these batches of a table hold."""
        folders = ["batch_id", "state_partition"] if layer == "gold" else ["batch_id"]
        held = self.read_layer(layer, name).where(_isin("batch_id", list(batches))).select(*folders)
        left = held.distinct().join(rows.select(*folders).distinct(), folders, "left_anti").select("batch_id").distinct()
        self._clear(layer, name, sorted(r["batch_id"] for r in left.collect()))
        write_partitions(rows, self.table_path(layer, name), folders)

    def _written_counts(self, layer: str, name: str, batches: list[str]) -> DataFrame:
        return (
            self.read_layer(layer, name)
            .where(_isin("batch_id", batches))
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )

    def recount(self, layer: str, concerned: DataFrame) -> None:
        """Correct the ledger's row counts of these (table_name, batch_id) pairs."""
        for name, batches in self._batches(concerned).items():
            counts = self._written_counts(layer, name, batches)
            if layer == "silver" and name == "raw_order_items":
                counts = counts.join(self._written_counts("quarantine", name, batches).withColumnRenamed("row_count", "quarantined"), "batch_id", "full")
            self.ledger.correct(self._ledger_rows(counts, name, batches), layer)

    # -- raw -> bronze --------------------------------------------------------
    def load_bronze(self, feeds: FeedSource, landed_files: DataFrame) -> DataFrame:
        """Load every landed (table, batch) not yet in the bronze ledger.

        ``feeds`` maps feed names to feed tables (declared columns plus
        ``source_file``), or is a function ``(feed name, batch ids) ->
        rows`` that reads only those batches (such as
        :func:`strata.sources.landing.csv_feed_reader`, which opens only the
        pending batches' files).  ``landed_files`` lists the landed files, so
        batches whose files are all header-only are recorded with 0 rows.  If
        it has their ``header_line``, missing and unexpected columns of each
        loaded file are reported in ``bronze/_header_audit``.
        """
        run_id = new_run_id()
        landed = landed_files.select("table_name", "batch_id").distinct()
        pending = self._pending("bronze", landed)
        reopened = self._batches(self.ledger.read("bronze").where("row_count IS NULL"))
        if pending and "header_line" in landed_files.columns:
            audit = audit_headers(self.unfinished("bronze", landed_files), ("file_path", "table_name", "batch_id"))
            write_partitions(audit, f"{self.path}/bronze/_header_audit", ["table_name", "batch_id"])
        done = []
        for name in FEED_ORDER:
            batches = pending.get(name, [])
            if not batches:
                continue
            if callable(feeds):
                source = feeds(name, batches)
            elif name in feeds:
                source = feeds[name]
            else:
                continue
            rows = without_erased(self, with_lineage(source).where(_isin("batch_id", batches)))
            self._clear("bronze", name, sorted({*batches} & {*reopened.get(name, [])}))
            write_partitions(rows.select(*bronze_schema(name).names, "batch_id"), self.table_path("bronze", name), ["batch_id"])
            if name in PARENT_FEEDS:
                self._extend_key_table(name, batches, run_id)
            done.append(self._ledger_rows(self._written_counts("bronze", name, batches), name, batches))
        self._commit("bronze", done, run_id)
        return self.ledger.read("bronze").select("table_name", "batch_id", "row_count")

    def reload(self, pairs: DataFrame) -> None:
        """Open these (table_name, batch_id) pairs in bronze again, because files
        landed after they were loaded.  The next :meth:`run` takes them from
        landing anew and renews every later layer that depends on them."""
        self.swaps.finish()
        opened = pairs.select("table_name", "batch_id").distinct()
        self._commit("bronze", [opened.withColumn("row_count", F.lit(None).cast("bigint"))], new_run_id())

    def reloaded_batches(self) -> dict[str, list[str]]:
        """Batches that bronze loaded again after silver had cleaned them, per feed."""
        cleaned = self.ledger.read("silver").select("table_name", "batch_id", F.col("run_id").alias("cleaned"))
        loaded = self.ledger.read("bronze").where("row_count IS NOT NULL")
        return self._batches(loaded.join(cleaned, ["table_name", "batch_id"]).where("run_id > cleaned"))

    # -- bronze -> silver -----------------------------------------------------
    def _silver_rows(self, name: str, rows: DataFrame, parents: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
        """Silver and quarantined rows of whole batches of a feed, laid out by batch.
        Parent checks see every batch of the parent feed."""
        if parents is None:
            return silver.clean_batches(rows, FEEDS[name]), None
        checked = silver.clean_batches(rows, FEEDS[name], self._note_waiting(name, rows, parents))
        if name != "raw_order_items":
            return checked, None
        return silver.split_items(stored(checked, "checked_items"))

    def _bronze_tables(self) -> dict[str, DataFrame]:
        return {name: self.read_layer("bronze", name) for name in FEED_ORDER}

    # -- parent key tables -----------------------------------------------------
    def key_table(self, name: str) -> DataFrame:
        """Distinct keys ever loaded into bronze for a parent feed.

        Parent checks read this compact table instead of the key column of
        every bronze batch; it is extended after each bronze load.  ``added``
        is the run that brought the key."""
        key = FEEDS[name].key
        schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("added", T.StringType())])
        stored = read_parquet_or_none(self.spark, f"{self.path}/_keys/{name}", schema)
        if stored is None:
            keys = self.read_layer("bronze", name).select(key).where(F.col(key).isNotNull()).distinct()
            return keys.withColumn("added", F.lit(""))
        return stored

    def _extend_key_table(self, name: str, batches: list[str], run_id: str) -> None:
        """Append the keys of newly loaded batches that the table lacks.

        The anti join makes this idempotent: a load that is redone after a
        stop appends nothing twice.  The first extension of a warehouse
        without a key table takes the keys of all of bronze."""
        key = FEEDS[name].key
        path = f"{self.path}/_keys/{name}"
        schema = T.StructType([T.StructField(key, T.LongType())])
        existing = read_parquet_or_none(self.spark, path, schema)
        source = self.read_layer("bronze", name)
        if existing is not None:
            source = source.where(_isin("batch_id", batches))
        new = source.select(key).where(F.col(key).isNotNull()).distinct()
        if existing is not None:
            new = new.join(existing, key, "left_anti")
        new.withColumn("added", F.lit(run_id)).write.mode("append").parquet(path)

    def _parents(self) -> dict[str, DataFrame]:
        return {name: self.key_table(name).drop("added") for name in PARENT_FEEDS}

    def waiting_keys(self, name: str) -> DataFrame:
        """Parent keys that rows of each batch of a feed still wait for: those
        that bronze had never loaded when the batch was cleaned."""
        schema = T.StructType([T.StructField("parent_id", T.LongType())])
        return read_partitioned(self.spark, f"{self.path}/_waiting/{name}", schema, ["batch_id"])

    def _note_waiting(self, name: str, rows: DataFrame, parents: DataFrame) -> DataFrame:
        """Store the waiting list of the batches in ``rows``, and return it."""
        parent = FEEDS[name].parent
        wanted = rows.select(F.col(parent.column).alias("parent_id"), "batch_id").where("parent_id IS NOT NULL").distinct()
        known = parents.select(F.col(FEEDS[parent.feed].key).alias("parent_id"))
        waiting = stored(wanted.join(known, "parent_id", "left_anti"), "waiting_keys")
        write_partitions(waiting, f"{self.path}/_waiting/{name}", ["batch_id"])
        return waiting

    def outdated_silver(self) -> dict[str, list[str]]:
        """Finished batches that dropped rows for lack of a parent that a later
        run has brought, per feed.  Only waiting lists and keys are read."""
        cleaned = self.ledger.read("silver").where("row_count IS NOT NULL").select("table_name", "batch_id", "run_id")
        outdated: dict[str, list[str]] = {}
        for name in FEED_ORDER:
            parent = FEEDS[name].parent
            if parent is None:
                continue
            finished = cleaned.where(F.col("table_name") == name).drop("table_name")
            oldest = finished.agg(F.min("run_id")).first()[0]
            if oldest is None:
                continue
            arrived = self.key_table(parent.feed).where(F.col("added") > oldest).withColumnRenamed(FEEDS[parent.feed].key, "parent_id")
            found = self.waiting_keys(name).join(arrived, "parent_id").groupBy("batch_id").agg(F.max("added").alias("added")).join(finished, "batch_id")
            if batches := [r["batch_id"] for r in found.where("added > run_id").select("batch_id").collect()]:
                outdated[name] = sorted(batches)
        return outdated

    def load_silver(self, bronze: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Clean every bronze (table, batch) not yet in the silver ledger, and
        again those that lacked a parent key which has arrived since.

        Without ``bronze`` the stored bronze layer is read and its batches
        come from the bronze ledger, so finding work never scans the data;
        given frames, their batches are taken from the rows.
        """
        run_id = new_run_id()
        stored = bronze is None
        if stored:
            bronze = self._bronze_tables()
            candidates = self.ledger.read("bronze").where("row_count IS NOT NULL").select("table_name", "batch_id")
        else:
            bronze = dict(bronze)
            candidates = None
            for name in FEED_ORDER:
                pairs = bronze[name].select(F.lit(name).alias("table_name"), "batch_id").distinct()
                candidates = pairs if candidates is None else candidates.unionByName(pairs)
        pending = self._pending("silver", candidates)
        if stored:
            reloaded = self.reloaded_batches()
            for name, batches in [*self.outdated_silver().items(), *reloaded.items()]:
                pending[name] = sorted({*pending.get(name, []), *batches})
            for name, batches in reloaded.items():
                self._clear("silver", name, batches)
                if name == "raw_order_items":
                    self._clear("quarantine", name, batches)
        self._write_silver(bronze, pending, run_id, replace=False, parents=self._parents() if stored else None)
        return self.ledger.read("silver").select("table_name", "batch_id", "row_count", "quarantined")

    def _write_silver(self, bronze, pending, run_id: str, replace: bool, parents=None) -> None:
        """Clean and write these batches.  Parents are looked up in ``parents`` (the
        key tables) or else in all of ``bronze``."""
        done = []
        for name in FEED_ORDER:
            batches, parent = pending.get(name), FEEDS[name].parent
            if not batches:
                continue
            rows = bronze[name].where(_isin("batch_id", batches))
            clean, rejected = self._silver_rows(name, rows, (parents or bronze)[parent.feed] if parent else None)
            cols = [*bronze_schema(name).names, "batch_id"]
            if replace:
                for b in batches:
                    replace_batch(clean.select(*cols), self.table_path("silver", name), b)
            else:
                write_partitions(clean.select(*cols), self.table_path("silver", name), ["batch_id"], laid_out=True)
            counts = self._written_counts("silver", name, batches)
            if rejected is not None:
                qpath = self.table_path("quarantine", name)
                if replace:
                    # Clear the batch's quarantine folder even when nothing is rejected now.
                    for b in batches:
                        replace_batch(rejected.select(*cols), qpath, b)
                else:
                    write_partitions(rejected.select(*cols), qpath, ["batch_id"], laid_out=True)
                q = self._written_counts("quarantine", name, batches).withColumnRenamed("row_count", "quarantined")
                counts = counts.join(q, "batch_id", "full")
            done.append(self._ledger_rows(counts, name, batches))
        self._commit("silver", done, run_id)

    # -- silver -> gold -------------------------------------------------------
    def _silver_tables(self) -> dict[str, DataFrame]:
        return {name: self.read_layer("silver", name) for name in FEED_ORDER}

    def _fact(self, s: Mapping[str, DataFrame], batches: list[str]) -> DataFrame:
        pick = {k: v.where(_isin("batch_id", batches)) for k, v in s.items()}
        return sales.fact_sales(
            pick["raw_orders"], pick["raw_order_items"], pick["raw_products"], pick["raw_customers"], self.default_state
        )

    @staticmethod
    def ready_batches(s: Mapping[str, DataFrame]) -> DataFrame:
        """Batches whose silver orders, lines and products are all non-empty."""
        ready = None
        for name in GOLD_INPUTS:
            b = s[name].select("batch_id").distinct()
            ready = b if ready is None else ready.join(b, "batch_id", "inner")
        return ready

    def ready_from_ledger(self) -> DataFrame:
        """The same decision from the silver ledger's row counts."""
        counts = self.ledger.read("silver").where(
            F.col("table_name").isin(list(GOLD_INPUTS)) & (F.col("row_count") > 0)
        )
        return counts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).where(
            F.col("n") == len(GOLD_INPUTS)
        ).select("batch_id")

    def load_gold(self, silver_tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Build fact_sales for every ready silver batch not yet in the gold
        ledger, or cleaned again since; a batch that is not ready stays pending.  Without
        ``silver_tables`` the stored silver layer is used and readiness comes
        from the silver ledger."""
        run_id = new_run_id()
        if silver_tables is None:
            s = self._silver_tables()
            ready = self.ready_from_ledger()
        else:
            s = dict(silver_tables)
            ready = self.ready_batches(s)
        candidates = ready.select(F.lit("fact_sales").alias("table_name"), "batch_id")
        batches = self._pending("gold", candidates).get("fact_sales", [])
        if silver_tables is None:
            cleaned = self.ledger.read("silver").groupBy("batch_id").agg(F.max("run_id").alias("cleaned"))
            built = self.ledger.read("gold").where("row_count IS NOT NULL").join(cleaned, "batch_id").where("cleaned > run_id")
            outdated = self._batches(built).get("fact_sales", [])
            usable = self._batches(built.join(ready, "batch_id", "left_semi")).get("fact_sales", [])
            batches = sorted({*batches, *usable})
            if unready := sorted({*outdated} - {*usable}):
                self._clear("gold", "fact_sales", unready)
                opened = values_frame(self.spark, "batch_id", unready)
                self._commit("gold", [opened.select(F.lit("fact_sales").alias("table_name"), "batch_id", F.lit(None).cast("bigint").alias("row_count"))], run_id)
        if batches:
            self._write_gold(s, batches)
            counts = self._written_counts("gold", "fact_sales", batches)
            self._commit("gold", [self._ledger_rows(counts, "fact_sales", batches)], run_id)
        return self.read_layer("gold", "fact_sales")

    def _write_gold(self, s: Mapping[str, DataFrame], batches: list[str]) -> None:
        """Write the facts of these batches.  A batch that has a folder already is
        replaced as a whole, so no state folder of an earlier write stays."""
        path = self.table_path("gold", "fact_sales")
        written = self.read_layer("gold", "fact_sales").where(_isin("batch_id", batches)).select("batch_id").distinct()
        self._clear("gold", "fact_sales", sorted(r["batch_id"] for r in written.collect()))
        write_partitions(self._fact(s, batches), path, ["batch_id", "state_partition"])

    # -- all stages, replay ----------------------------------------------------
    def run(self, feeds: FeedSource, landed_files: DataFrame) -> DataFrame:
        """Finish any compaction or replay that stopped halfway, then bronze,
        silver and gold over everything landed."""
        self.swaps.finish()
        for batch_id in self.reopened_batches():
            self.replay(batch_id)
        self.load_bronze(feeds, landed_files)
        self.load_silver()
        return self.load_gold()

    def reopen(self, batch_id: str, tables: Sequence[str] = FEED_ORDER) -> None:
        """Mark a batch as open in silver (a ledger row with a NULL count).  A
        replay does this before it clears any folder, so if it stops halfway
        the next :meth:`run` replays the batch again."""
        opened = values_frame(self.spark, "batch_id", [batch_id])
        marks = [opened.select(F.lit(t).alias("table_name"), "batch_id", F.lit(None).cast("bigint").alias("row_count")) for t in tables]
        self._commit("silver", marks, new_run_id())

    def reopened_batches(self) -> list[str]:
        """Batches with a silver ledger row that is still open."""
        rows = (
            self.ledger.read("silver")
            .where(F.col("row_count").isNull())
            .select("batch_id")
            .distinct()
            .collect()
        )
        return sorted(r["batch_id"] for r in rows)

    def replay(self, batch_id: str, bronze: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Recompute silver, quarantine and gold of one batch and replace
        their folders completely; other batches are untouched.  Feeds that
        bronze doesn't have for the batch stay pending, and so does gold if the
        batch isn't ready."""
        self.swaps.finish()
        stored = bronze is None
        if stored:
            bronze = self._bronze_tables()
            known = self.ledger.read("bronze").where(F.col("batch_id") == batch_id)
            loaded = {r["table_name"] for r in known.select("table_name").collect()}
        else:
            bronze = dict(bronze)
            loaded = {name for name in FEED_ORDER if not bronze[name].where(F.col("batch_id") == batch_id).isEmpty()}
        tables = [name for name in FEED_ORDER if name in loaded]
        self.reopen(batch_id, tables)
        pending = {name: [batch_id] for name in tables}
        self._write_silver(bronze, pending, new_run_id(), replace=True, parents=self._parents() if stored else None)
        s = self._silver_tables()
        replace_batch(self._fact(s, [batch_id]), self.table_path("gold", "fact_sales"), batch_id, ["state_partition"])
        if not self.ready_from_ledger().where(F.col("batch_id") == batch_id).isEmpty():
            counts = self._written_counts("gold", "fact_sales", [batch_id])
            self._commit("gold", [self._ledger_rows(counts, "fact_sales", [batch_id])], new_run_id())
        return self.read_layer("gold", "fact_sales").where(F.col("batch_id") == batch_id)


def run_landing(spark: SparkSession, landing: str, warehouse: str, default_state: str = DEFAULT_STATE) -> DataFrame:
    """Load new CSV files of a landing area through all layers; return the facts.

    Only files of batches that bronze has not finished are opened."""
    wh = Warehouse(spark, warehouse, default_state)
    files = with_header_lines(wh.unfinished("bronze", list_landed_files(spark, landing)))
    return wh.run(csv_feed_reader(spark, files), files)


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fact rows that differ between two states of the fact table, with order
    totals and line counts of both.  A row that stands in one state only is
    ``added`` or ``removed``; NULL equals NULL."""
    key = ["batch_id", "order_id"]
    values = F.struct(*[c for c in before.columns if c not in key])
    both = before.select(*key, values.alias("old")).join(after.select(*key, values.alias("new")), key, "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *key,
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        F.col("old.order_total").alias("total_before"),
        F.col("new.order_total").alias("total_after"),
        F.col("old.order_count").alias("lines_before"),
        F.col("new.order_count").alias("lines_after"),
    )


# -- jobs over a folder of feed tables -------------------------------------------


def feed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, root, name) for name in FEED_ORDER}


def raw_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed feed file into a fresh bronze layer, with the header
    audit next to it, and return the bronze ledger.  The load runs a
    second time to show that nothing is pending any more."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    landed = read_table(spark, root, "landed_files")
    wh.load_bronze(feed_tables(spark, root), landed)
    return wh.load_bronze(feed_tables(spark, root), landed)


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean the feed tables (standing for bronze) into a fresh silver layer
    and quarantine; return the silver ledger."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    bronze = {name: with_lineage(df) for name, df in feed_tables(spark, root).items()}
    wh.load_silver(bronze)
    return wh.load_silver(bronze)


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Build fact_sales from the silver tables into a fresh gold layer,
    partitioned by batch and state, and read it back."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    m = SalesModel(spark, root)
    silver_tables = {
        "raw_customers": m.silver_customers,
        "raw_orders": m.silver_orders,
        "raw_order_items": m.silver_order_items,
        "raw_products": m.silver_products,
    }
    return wh.load_gold(silver_tables)


def raw_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, silver and gold in one job over everything landed; a second
    run finds nothing new.  Returns fact_sales as stored."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    landed = read_table(spark, root, "landed_files")
    wh.run(feed_tables(spark, root), landed)
    return wh.run(feed_tables(spark, root), landed)


def load_in_time(wh: Warehouse, root: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Load everything but the files that landed after bronze had finished their
    batch.  Returns all feeds, all landed files and the late ones."""
    spark = wh.spark
    feeds, landed = feed_tables(spark, root), read_table(spark, root, "landed_files")
    late = stored(late_files(spark, root).select("table_name", "batch_id", F.col("file_path").alias("source_file")), "late_files")
    in_time = {name: df.join(late.select("source_file").distinct(), "source_file", "left_anti").select(*df.columns) for name, df in feeds.items()}
    wh.run(in_time, landed)
    return feeds, landed, late


def reload_late_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load all files that came in time, then reload the batches of those that came
    late, and return the fact rows that changed."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    feeds, landed, late = load_in_time(wh, root)
    before = stored(wh.read_layer("gold", "fact_sales"), "facts_before")
    wh.reload(late)
    return fact_changes(before, wh.run(feeds, landed))


REPLAY_BATCH = "20250310"


def replay_batch(spark: SparkSession, root: str, batch_id: str = REPLAY_BATCH) -> DataFrame:
    """Build silver and gold from the feed tables (standing for bronze), then
    replay one batch: its silver, quarantine and gold folders are replaced,
    other batches stay as they are.  Returns the batch's fact rows after the
    replay."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    bronze = {name: with_lineage(df) for name, df in feed_tables(spark, root).items()}
    wh.load_silver(bronze)
    wh.load_gold()
    return wh.replay(batch_id, bronze)


ORDER_SINK_SCHEMA = T.StructType(
    [*FEEDS["raw_orders"].schema.fields, T.StructField("source_file", T.StringType())]
)


def sink_batch(spark: SparkSession, root: str, batch_id: str = REPLAY_BATCH) -> DataFrame:
    """Write the order feed partitioned by batch, rewrite one batch, and read
    everything back."""
    path = f"{new_work_dir(spark, 'sink_batch')}/raw_orders"
    orders = read_feed(spark, root, "raw_orders").withColumn("batch_id", batch_of("source_file"))
    write_partitions(orders, path, ["batch_id"])
    replace_batch(orders, path, batch_id)
    return read_partitioned(spark, path, ORDER_SINK_SCHEMA, ["batch_id"])


def sink_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write quarantined lines partitioned by batch; count what each holds."""
    path = f"{new_work_dir(spark, 'sink_quarantine')}/raw_order_items"
    write_partitions(SalesModel(spark, root).quarantined_items, path, ["batch_id"])
    stored = read_partitioned(spark, path, bronze_schema("raw_order_items"), ["batch_id"])
    return stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def sink_by_state(spark: SparkSession, root: str, batch_id: str = REPLAY_BATCH) -> DataFrame:
    """Write fact_sales by batch then state, rewrite one batch whole, and
    report orders and revenue per stored partition."""
    path = f"{new_work_dir(spark, 'sink_by_state')}/fact_sales"
    fact = SalesModel(spark, root).fact_sales
    write_partitions(fact, path, ["batch_id", "state_partition"])
    replace_batch(fact, path, batch_id, ["state_partition"])
    stored = read_partitioned(spark, path, FACT_SCHEMA, ["batch_id", "state_partition"])
    return stored.groupBy("batch_id", "state_partition").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast("decimal(38,2)").alias("order_total")
    )


_FEED_BATCHES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {BATCH_SQL} AS batch_id FROM {name}" for name in FEED_ORDER
)

RAW_TO_BRONZE_SQL = (
    f"WITH f AS ({_FEED_BATCHES_SQL}) SELECT l.table_name, l.batch_id, count(f.batch_id) AS row_count "
    "FROM (SELECT DISTINCT table_name, batch_id FROM landed_files) l LEFT JOIN f "
    "ON f.table_name = l.table_name AND f.batch_id = l.batch_id GROUP BY l.table_name, l.batch_id"
)

BRONZE_TO_SILVER_SQL = with_silver(
    f", f AS ({_FEED_BATCHES_SQL}), s AS (SELECT 'raw_customers' AS table_name, batch_id FROM silver_customers "
    "UNION ALL SELECT 'raw_orders', batch_id FROM silver_orders UNION ALL SELECT 'raw_order_items', batch_id "
    "FROM silver_order_items UNION ALL SELECT 'raw_products', batch_id FROM silver_products) "
    "SELECT k.table_name, k.batch_id, (SELECT count(*) FROM s WHERE s.table_name = k.table_name AND "
    "s.batch_id = k.batch_id) AS row_count, CASE WHEN k.table_name = 'raw_order_items' THEN (SELECT count(*) "
    "FROM quarantined_items q WHERE q.batch_id = k.batch_id) ELSE 0 END AS quarantined "
    "FROM (SELECT DISTINCT table_name, batch_id FROM f) k"
).replace("\n, f AS", ", f AS")

SINK_BATCH_SQL = f"SELECT *, {BATCH_SQL} AS batch_id FROM raw_orders"

SINK_QUARANTINE_SQL = with_silver("SELECT batch_id, count(*) AS rows FROM quarantined_items GROUP BY batch_id")

SINK_BY_STATE_SQL = with_sales(
    "SELECT batch_id, state_partition, count(*) AS orders, sum(order_total) AS order_total "
    "FROM fact_sales GROUP BY batch_id, state_partition"
)

REPLAY_BATCH_SQL = with_sales(f"SELECT * FROM fact_sales WHERE batch_id = '{REPLAY_BATCH}'")
