"""Declarations of the four sales feeds and readers for them.

A feed is declared once: its columns with types, its primary key and, for
orders and order lines, the parent it must reference.  Every reader,
cleaner and writer works from these declarations instead of hard-coding
column lists.

A *feed table* holds landed rows as sent, each with ``source_file`` (the
full landing path of the file it came from).  ``bronze`` adds the two
lineage columns every later layer carries: ``batch_id`` and ``timestamp``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.functions.lineage import batch_of, file_time_of


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "decimal(12,2)": T.DecimalType(12, 2),
}


@dataclass(frozen=True)
class Parent:
    """A foreign key: ``column`` must equal ``key`` of some row of ``feed``."""

    column: str
    feed: str
    key: str


@dataclass(frozen=True)
class Feed:
    """One landed feed: name, typed columns (key first) and rules."""

    name: str
    key: str
    columns: tuple[tuple[str, str], ...]
    parent: Parent | None = None

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        """Columns other than the key, in declared order."""
        return [c for c, _ in self.columns if c != self.key]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, _TYPES[t], True) for c, t in self.columns]
        )

    @property
    def version_order(self) -> list[str]:
        """Columns that order versions of one key, most significant first.

        The latest file time wins; ties fall to the other columns in
        declared order and finally the source file, each descending with
        NULLs last.
        """
        return ["timestamp", *self.value_columns, "source_file"]


# The four feeds with the columns each CSV file is expected to carry.
CUSTOMERS = Feed(
    name="raw_customers",
    key="customer_id",
    columns=(
        ("customer_id", "bigint"),
        ("full_name", "string"),
        ("email", "string"),
        ("address", "string"),
        ("city", "string"),
        ("state", "string"),
    ),
)
ORDERS = Feed(
    name="raw_orders",
    key="order_id",
    columns=(
        ("order_id", "bigint"),
        ("order_date", "string"),
        ("customer_id", "bigint"),
        ("total_amount", "decimal(12,2)"),
        ("order_status", "string"),
    ),
    parent=Parent("customer_id", "raw_customers", "customer_id"),
)
ORDER_ITEMS = Feed(
    name="raw_order_items",
    key="order_item_id",
    columns=(
        ("order_item_id", "bigint"),
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "int"),
        ("unit_price", "decimal(12,2)"),
    ),
    parent=Parent("order_id", "raw_orders", "order_id"),
)
PRODUCTS = Feed(
    name="raw_products",
    key="product_id",
    columns=(
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category", "string"),
        ("price", "decimal(12,2)"),
    ),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS)}

# Processing order of the layers: parents before children.
FEED_ORDER = ("raw_customers", "raw_orders", "raw_order_items", "raw_products")


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None


# The two listings: landed CSV files, and objects written to the layers.
LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("header_line", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
LAYER_OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("object_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def feed_table_schema(spec: Feed) -> T.StructType:
    """A feed table's stored schema: declared columns plus ``source_file``."""
    return T.StructType([*spec.schema.fields, T.StructField("source_file", T.StringType())])


def table_schema(name: str) -> T.StructType | None:
    """The declared schema of a known table, or None."""
    if name in FEEDS:
        return feed_table_schema(FEEDS[name])
    return {"landed_files": LANDED_FILES_SCHEMA, "layer_objects": LAYER_OBJECTS_SCHEMA}.get(name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``, read with its declared
    schema when it has one (no schema-inference pass over the files)."""
    schema = table_schema(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A feed table as landed: declared columns plus ``source_file``."""
    spec = feed(name)
    return read_table(spark, root, name).select(*spec.names, "source_file")


def with_lineage(df: DataFrame, path_column: str = "source_file") -> DataFrame:
    """Add ``batch_id`` (folder above the file) and ``timestamp`` (file
    extract time or '') derived from the row's landing path."""
    return df.withColumns(
        {"batch_id": batch_of(path_column), "timestamp": file_time_of(path_column)}
    )


def read_bronze_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Bronze shape of a feed: landed rows plus ``batch_id`` and ``timestamp``."""
    return with_lineage(read_feed(spark, root, name))
