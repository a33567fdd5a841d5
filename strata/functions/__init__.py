"""Column expressions shared by every layer.

All helpers return ``pyspark.sql.Column`` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from strata.functions.dates import batch_date, format_date_key, parse_order_date
from strata.functions.lineage import (
    FILE_TIME_PATTERN,
    batch_of,
    file_name_of,
    file_time_of,
    parse_file_time,
    path_segment,
)
from strata.functions.money import line_total
from strata.functions.states import DEFAULT_STATE, state_partition

__all__ = [
    "DEFAULT_STATE",
    "FILE_TIME_PATTERN",
    "batch_date",
    "batch_of",
    "file_name_of",
    "file_time_of",
    "format_date_key",
    "line_total",
    "parse_file_time",
    "parse_order_date",
    "path_segment",
    "state_partition",
]
