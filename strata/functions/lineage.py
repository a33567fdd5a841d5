"""Row lineage taken from landed file paths.

A landed file sits at ``<root>/<table>/<batch_id>/<file name>``.  The batch
is the folder directly above the file; the extract time is encoded in the
file name as ``..._yyyyMMdd_HHmmss.csv``.  Both are derived with regular
expressions on the path string, never by listing storage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File names ending in "_<8 digits>_<6 digits>.csv" carry the extract time
# yyyyMMdd_HHmmss; group 1 is those 15 characters.
FILE_TIME_PATTERN = r"_([0-9]{8}_[0-9]{6})\.csv$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name_of(path: str | Column) -> Column:
    """Last segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def batch_of(path: str | Column) -> Column:
    """Batch id: the path segment directly above the file name ('' if none).

    Plain substring search, linear in the path length; a regular
    expression anchored at the end would be retried from every position.
    """
    p = _col(path)
    above = F.substring_index(F.substring_index(p, "/", -2), "/", 1)
    return F.when(F.instr(p, "/") > 0, above).when(p.isNotNull(), F.lit(""))


def file_time_of(path: str | Column) -> Column:
    """Extract time ``yyyyMMdd_HHmmss`` from the file name, or '' (never NULL
    for a non-NULL path).  The digits are not checked to be a real time."""
    return F.regexp_extract(file_name_of(path), FILE_TIME_PATTERN, 1)


def parse_file_time(file_time: str | Column) -> Column:
    """Read a ``yyyyMMdd_HHmmss`` text as a UTC timestamp; NULL when empty or
    not a valid time.  The explicit zone keeps the result independent of the
    session time zone."""
    text = F.nullif(_col(file_time), F.lit(""))
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))


def path_segment(path: str | Column, index: int) -> Column:
    """1-based path segment (negative counts from the end); NULL if absent."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(index))
