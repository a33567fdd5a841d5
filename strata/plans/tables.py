"""Stored tables: work folders, batch-partitioned writes, keyed upserts and
the ledger of processed batches.

Layout of a warehouse folder::

    <warehouse>/bronze/<feed>/batch_id=<b>/part-*.parquet
    <warehouse>/silver/<feed>/batch_id=<b>/...
    <warehouse>/silver/quarantine/raw_order_items/batch_id=<b>/...
    <warehouse>/gold/fact_sales/batch_id=<b>/state_partition=<s>/...
    <warehouse>/_ledger/layer=<layer>/...
    <warehouse>/_keys/<parent feed>/...      distinct parent keys ever loaded
    <warehouse>/_swaps/...                   merged partitions, before they are put in place

Writes replace whole partitions: a dynamic overwrite touches only the
partitions present in the new data, and :func:`replace_batch` clears one
batch folder completely (so a state that disappears from a replayed batch
leaves nothing behind).  Shared folders come from the session's
``spark.checkpoint.dir``, which on a cluster names storage every executor
can reach.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.history import latest_versions

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("quarantined", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
    ]
)


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now, so a missing path raises here
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema``, planned entirely in the JVM."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def values_frame(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """A one-column DataFrame of a short list of strings (batch ids and the
    like), built from a literal array rather than shipped from Python."""
    if not values:
        return empty_frame(spark, T.StructType([T.StructField(name, T.StringType())]))
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name))


def with_string_partitions(schema: T.StructType, partitions: Sequence[str]) -> T.StructType:
    """A read schema whose partition columns are strings, so batch ids such
    as ``20250301`` keep their text form and leading zeros."""
    fields = [f for f in schema.fields if f.name not in partitions]
    return T.StructType(fields + [T.StructField(p, T.StringType()) for p in partitions])


def write_partitions(
    df: DataFrame, path: str, partitions: Sequence[str], file_format: str = "parquet", laid_out: bool = False, **options
) -> None:
    """Write ``df`` partitioned by ``partitions``, replacing exactly the
    partitions it contains and leaving all others untouched.

    ``rebalance`` spreads each partition's rows over evenly sized tasks, so
    a hot batch is written in parallel instead of by one task.  Rows that are
    ``laid_out`` by partition already are written where they are.
    """
    (
        (df if laid_out else df.hint("rebalance", *partitions))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*partitions)
        .format(file_format)
        .save(path)
    )


#: Characters that Spark writes as ``%XX`` in the names of partition folders.
_ESCAPED = frozenset('"#%\'*/:=?\\{[]^\x7f') | {chr(c) for c in range(1, 32)}


def partition_folder(column: str, value: str) -> str:
    """The folder that Spark gives the rows with this partition value."""
    return f"{column}=" + "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in value)


def replace_batch(df: DataFrame, path: str, batch_id: str, sub_partitions: Sequence[str] = ()) -> None:
    """Replace the whole folder of a batch in a table with ``df`` (rows of that
    batch only), removing sub-partitions the new rows lack."""
    target = f"{path.rstrip('/')}/{partition_folder('batch_id', batch_id)}"
    rows = df.where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if sub_partitions:
        writer = writer.partitionBy(*sub_partitions)
    writer.parquet(target)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[str]) -> DataFrame:
    """A table written by :func:`write_partitions`, partition columns as text."""
    df = read_parquet_or_none(spark, path, with_string_partitions(schema, partitions))
    if df is None:
        return empty_frame(spark, with_string_partitions(schema, partitions))
    return df


class Ledger:
    """Which (table, batch) pairs each layer has finished, with row counts.

    A ledger row is appended only after its batch's data is written, so a
    run that stops midway leaves the batch pending and the next run
    rewrites it (partition overwrite: no duplicates).  A replay first
    appends a row with a NULL count (the batch is open again), then the
    final rows; the newest row per (layer, table, batch) counts.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.path = f"{warehouse.rstrip('/')}/_ledger"

    def read(self, layer: str | None = None) -> DataFrame:
        df = read_parquet_or_none(self.spark, self.path, LEDGER_SCHEMA)
        if df is None:
            df = empty_frame(self.spark, LEDGER_SCHEMA)
        if layer is not None:
            df = df.where(F.col("layer") == layer)
        latest = latest_versions(
            df.withColumn("__key", F.concat_ws("\u0001", "layer", "table_name", "batch_id")),
            "__key",
            ["run_id"],
        )
        return latest.drop("__key").select(*LEDGER_SCHEMA.names)

    def append(self, rows: DataFrame, layer: str, run_id: str) -> None:
        out = rows.select(
            F.col("table_name").cast("string"),
            F.col("batch_id").cast("string"),
            F.col("row_count").cast("bigint"),
            F.col("quarantined").cast("bigint").alias("quarantined")
            if "quarantined" in rows.columns
            else F.lit(0).cast("bigint").alias("quarantined"),
            F.lit(run_id).alias("run_id"),
            F.lit(layer).alias("layer"),
        )
        out.coalesce(1).write.mode("append").partitionBy("layer").parquet(self.path)

    def correct(self, counts: DataFrame, layer: str) -> None:
        """New row counts of finished batches.  They keep their place in the order
        of runs, so that no later layer takes them for newly loaded ones."""
        known = self.read(layer).drop("row_count", "quarantined")
        rows = known.join(counts, ["table_name", "batch_id"]).withColumn("run_id", F.concat("run_id", F.lit("+")))
        rows.select(*LEDGER_SCHEMA.names).coalesce(1).write.mode("append").partitionBy("layer").parquet(self.path)


class Swaps:
    """New contents for partitions of several tables, put in place together.

    The rows are first written beside the tables and noted as ready in one write;
    only then do they replace the old partitions.  After a stop, :meth:`finish`
    does the replacing again.  Paths are relative to the warehouse folder."""

    LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("run_id", "table_path", "partitions", "state")])

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")

    def _note(self, run_id: str, tables: dict[str, str], state: str) -> None:
        entries = [F.struct(*[F.lit(v).alias(c) for c, v in zip(self.LOG_SCHEMA.names, (run_id, path, parts, state))]) for path, parts in tables.items()]
        self.spark.range(1).select(F.inline(F.array(*entries))).write.mode("append").parquet(f"{self.warehouse}/_swaps/log")

    def prepare(self, run_id: str, contents: dict[str, tuple[DataFrame, Sequence[str]]]) -> None:
        """Write new rows per table path, with their partition columns and the
        ``piece`` (file) of its partition that each row goes to."""
        for path, (rows, _) in contents.items():
            rows.write.mode("overwrite").parquet(f"{self.warehouse}/_swaps/{run_id}/{path}")
        if contents:
            self._note(run_id, {path: ",".join(parts) for path, (_, parts) in contents.items()}, "ready")

    def finish(self) -> None:
        """Put everything in place that is ready and not in place yet."""
        log = read_parquet_or_none(self.spark, f"{self.warehouse}/_swaps/log", self.LOG_SCHEMA)
        if log is None:
            return
        waiting: dict[str, dict[str, str]] = {}
        for r in log.join(log.where("state = 'done'").select("run_id").distinct(), "run_id", "left_anti").collect():
            waiting.setdefault(r["run_id"], {})[r["table_path"]] = r["partitions"]
        for run_id, tables in sorted(waiting.items()):
            for path, partitions in tables.items():
                folders = partitions.split(",")
                rows = self.spark.read.parquet(f"{self.warehouse}/_swaps/{run_id}/{path}").repartition(*folders, "piece").drop("piece")
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(f"{self.warehouse}/{path}")
            self._note(run_id, tables, "done")


class KeyedTable:
    """The latest version of each key, maintained by appending.

    A merge only appends the newest version of each incoming key; reading picks
    the latest one (``max`` over the version order).  Stored files are never
    rewritten, so a stop during a merge loses nothing, a merge costs as much as
    its own rows, and repeating one changes nothing.

    With ``count_col`` the table also counts the versions sent.  It then keeps
    one row per key and ``source_file``, so a file that is merged again, after a
    stop or under a new stream checkpoint, still counts once.  A file's rows
    must arrive in one merge, as file streams deliver them.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str], count_col: str | None = None):
        self.spark = spark
        self.path = path
        self.key = key
        self.order = list(order)
        self.count_col = count_col

    def create(self, schema: T.StructType) -> None:
        """Make an empty table for rows of ``schema`` where none exists yet."""
        if read_parquet_or_none(self.spark, self.path) is None:
            self.merge(empty_frame(self.spark, schema))

    def _latest(self, rows: DataFrame, by: Sequence[str], count: Column | None) -> DataFrame:
        carried = [c for c in rows.columns if c not in (*by, *self.order, self.count_col)]
        versions = F.struct(*[c for c in self.order if c not in by], *carried)
        counts = [] if count is None else [count.alias(self.count_col)]
        latest = rows.groupBy(*by).agg(F.max(versions).alias("__version"), *counts)
        return latest.select(*by, "__version.*", *([] if count is None else [self.count_col]))

    def merge(self, incoming: DataFrame) -> None:
        if self.count_col:
            rows = self._latest(incoming, [self.key, "source_file"], F.count(F.lit(1)))
        else:
            rows = self._latest(incoming, [self.key], None)
        rows.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        rows = self.spark.read.parquet(self.path)
        if not self.count_col:
            return self._latest(rows, [self.key], None)
        once = self._latest(rows, [self.key, "source_file"], F.max(self.count_col))
        return self._latest(once, [self.key], F.sum(self.count_col))

    def compacted(self, path: str) -> KeyedTable:
        """A copy at ``path`` without superseded rows, to go on with in place of
        this table; run it now and then, while nothing is being merged."""
        copy = KeyedTable(self.spark, path, self.key, self.order, self.count_col)
        rows = self.spark.read.parquet(self.path)
        if self.count_col:
            rows = self._latest(rows, [self.key, "source_file"], F.max(self.count_col))
        else:
            rows = self._latest(rows, [self.key], None)
        rows.write.parquet(path)
        return copy
