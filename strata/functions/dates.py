"""Order dates and batch dates.

Senders write ``order_date`` as text.  Only ``yyyy-MM-dd`` (optionally
followed by a space and ``HH:mm:ss``) is a readable date; everything else
(``MM/dd/yyyy``, ``2025-02-30``, ``0000-00-00``, ``junk``) becomes NULL
without raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date, alone or followed by a time of day; group 1 is the date.
_ORDER_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(text: str | Column) -> Column:
    """Sent order-date text -> DATE, NULL when it cannot be read."""
    day = F.nullif(F.regexp_extract(_col(text), _ORDER_DATE_PATTERN, 1), F.lit(""))
    return F.try_to_date(day, "yyyy-MM-dd")


def format_date_key(day: str | Column) -> Column:
    """DATE -> ``yyyyMMdd`` text, the form the fact table stores."""
    return F.date_format(_col(day), "yyyyMMdd")


def batch_date(batch_id: str | Column) -> Column:
    """A batch id read as ``yyyyMMdd``; NULL when it is not a date."""
    return F.try_to_date(_col(batch_id), "yyyyMMdd")
