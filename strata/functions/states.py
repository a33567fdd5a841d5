"""Routing customer states to gold partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition name for rows whose state is missing or empty.
DEFAULT_STATE = "Unknown"


def state_partition(state: str | Column = "customer_state", default: str = DEFAULT_STATE) -> Column:
    """The state itself, or ``default`` when it is NULL or ''.

    No trimming or case change: ' TX ' and 'ca' stay partitions of their
    own, and a literal 'Unknown' shares the default partition.
    """
    s = F.col(state) if isinstance(state, str) else state
    return F.coalesce(F.nullif(s, F.lit("")), F.lit(default))
