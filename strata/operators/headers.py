"""Header audit: which expected columns a file's header lacks or adds.

Works on any table of files with ``table_name`` and ``header_line`` (the
landing listing, or :func:`strata.sources.landing.list_landed_files`).  Names
are the header split on commas, taken exactly: case-sensitive, with spaces
and a leading byte-order mark kept.  Order is ignored.  The audit only
reports; it never rejects a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.feeds import FEED_ORDER, FEEDS


def _no_names():
    return F.array().cast("array<string>")


def expected_columns():
    """Map from feed name to its expected column names."""
    return F.create_map(
        *[x for name in FEED_ORDER for x in (F.lit(name), F.array(*[F.lit(c) for c in FEEDS[name].names]))]
    )


def audit_headers(files: DataFrame, keep: tuple[str, ...] = ("file_path", "table_name")) -> DataFrame:
    """Per file: ``missing`` and ``extra`` names (sorted, empty when none) and
    ``ok`` when both are empty.  A NULL header has no names."""
    want = F.coalesce(F.try_element_at(expected_columns(), F.col("table_name")), _no_names())
    got = F.coalesce(F.split("header_line", ","), _no_names())
    out = files.select(
        *keep,
        F.array_sort(F.array_except(want, got)).alias("missing"),
        F.array_sort(F.array_except(got, want)).alias("extra"),
    )
    return out.withColumn("ok", (F.size("missing") == 0) & (F.size("extra") == 0))
