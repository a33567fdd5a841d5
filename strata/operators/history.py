"""Versions over time: latest version per key and slowly changing history.

``latest_versions`` is the same max-of-struct aggregate as deduplication,
widened across batches, so merging batch by batch or all at once gives
the same table (``max`` is associative, commutative and idempotent).

``change_history`` turns one row per (key, batch) into runs of batches
with unchanged attributes (gaps and islands): a ``lag`` over each key's
batches marks where a run starts and a running sum numbers the runs.  A
key has at most one row per batch, so each window partition is bounded by
the number of batches, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_PACKED = "__latest"


def latest_versions(
    df: DataFrame, key: str, order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """One row per non-NULL ``key``: the version first when ordered by
    ``order`` (each descending, NULLs last), with every other column of that
    version.  ``count_as`` adds the number of rows sent for the key."""
    order = [c for c in order if c != key]
    rest = [c for c in df.columns if c != key and c not in order]
    aggs = [F.max(F.struct(*order, *rest)).alias(_PACKED)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    cols = [F.col(f"{_PACKED}.{c}").alias(c) for c in order + rest]
    return out.select(key, *cols, *([count_as] if count_as else []))


def merge_latest(current: DataFrame, incoming: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Upsert: new keys are inserted, keys whose incoming version is later
    replace the current row, all other rows are kept.  Idempotent."""
    both = current.unionByName(incoming.select(*current.columns))
    return latest_versions(both, key, order).select(*current.columns)


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def change_history(
    df: DataFrame, key: str, period: str, tracked: Sequence[str]
) -> DataFrame:
    """Runs of consecutive periods (ordered as text) in which ``tracked``
    columns keep the same values (NULL equals NULL, compared exactly).

    Output per run: key, tracked columns, ``valid_from`` (first period),
    ``valid_to`` (last period of the run), ``periods`` and ``is_current``.
    """
    w = Window.partitionBy(key).orderBy(period)
    changed = None
    for c in tracked:
        d = _differs(F.col(c), F.lag(c).over(w))
        changed = d if changed is None else (changed | d)
    starts = df.select(key, period, *tracked).withColumn(
        "__start", F.when(F.lag(period).over(w).isNull() | changed, 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = numbered.groupBy(key, "__run", *tracked).agg(
        F.min(period).alias("valid_from"),
        F.max(period).alias("valid_to"),
        F.count(F.lit(1)).alias("periods"),
    )
    last = Window.partitionBy(key)
    return runs.withColumn("is_current", F.col("__run") == F.max("__run").over(last)).drop("__run")
