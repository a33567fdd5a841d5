"""File-stream ingest into bronze, each file exactly once.

A Structured Streaming file source remembers in its checkpoint which files
it has taken, so new files - including files that land late in a batch
that was already loaded - are picked up exactly once, and a restart after
a stop resumes where it left off.  The file sink commits each micro-batch
atomically through its own log, so a batch cut off halfway is redone
without duplicates.  ``availableNow`` processes everything present and
then stops, which makes the stream usable as a scheduled incremental job.

The sink directory belongs to the stream: readers must read it through
Spark (which honours the sink's log) and nothing else may write there.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.feeds import Feed, with_lineage

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Let each task that lists files take many folders.

    By default Spark lists up to 10,000 folders with a task for each, and a stream
    lists its landing area several times before its first micro-batch.  Streams
    read the setting while they run, so wait for their end inside."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def feed_stream(
    spark: SparkSession,
    source_dir: str,
    spec: Feed,
    file_format: str = "csv",
    files_per_trigger: int = 1,
    source_file_column: bool = False,
    arrival_column: bool = False,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of a feed's landed files with bronze lineage.

    Each row's ``source_file`` is the file it came from: the file's own
    path, or - with ``source_file_column`` - a ``source_file=<path>``
    partition folder above it (for landings that are laid out that way).
    Files are taken oldest first, ``files_per_trigger`` per micro-batch, or with
    ``bytes_per_trigger`` as many as have that size together: a backlog of many
    small files then takes as many micro-batches as its data needs.
    ``arrival_column`` adds ``arrived_at``, the time at which the file landed.

    Headers must name the declared columns in their order; for landing areas
    where they drift, see :mod:`strata.streaming.landing`.
    """
    fields = list(spec.schema.fields)
    if source_file_column:
        fields.append(T.StructField("source_file", T.StringType()))
    reader = (
        spark.readStream.schema(T.StructType(fields))
        .option(*(("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)))
        .option("latestFirst", False)
    )
    if file_format == "csv":
        # One fixed schema: a file whose header names differ from it fails
        # the stream instead of binding values to the wrong columns.
        reader = reader.option("header", True).option("enforceSchema", False).option("mode", "PERMISSIVE")
    if not source_file_column:
        # Batch folders are plain names, not key=value: look into them.
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", f"*.{file_format}")
    with folders_listed_together(spark):
        rows = reader.format(file_format).load(source_dir)
    if not source_file_column:
        rows = rows.withColumn("source_file", F.col("_metadata.file_path"))
    arrival = [F.col("_metadata.file_modification_time").alias("arrived_at")] if arrival_column else []
    return with_lineage(rows.select(*spec.names, "source_file", *arrival))


def ingest_available(stream: DataFrame, sink_dir: str, checkpoint_dir: str, partitions: tuple[str, ...] = ("batch_id",)) -> None:
    """Write everything currently available to a Parquet file sink
    partitioned by batch, then stop.

    Rows are gathered by partition first, so a micro-batch of many small files
    adds one file to each partition that it has rows for."""
    gathered = stream.repartition(*partitions) if partitions else stream
    writer = (
        gathered.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(*partitions)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with folders_listed_together(stream.sparkSession):
        query = writer.start(sink_dir)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_sink(spark: SparkSession, sink_dir: str, spec: Feed) -> DataFrame:
    """Rows the stream has committed, read through the sink's log."""
    schema = T.StructType(
        [
            *spec.schema.fields,
            T.StructField("source_file", T.StringType()),
            T.StructField("timestamp", T.StringType()),
            T.StructField("batch_id", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(sink_dir)
