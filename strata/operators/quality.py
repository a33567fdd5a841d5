"""Data-quality operators: NULL keys, duplicates, parents and quarantine.

Deduplication is a rank-1 filter: ``row_number()`` over each key ordered by
the version columns (descending, NULLs last), kept where it is 1.  Catalyst
plans it with a *partial* ``WindowGroupLimit`` before the shuffle, so every
input task already keeps only its best row per key: a key that holds a third
of all rows sends at most one row per task across the network.  The order
covers every column, so the kept row is the same on every run and every
task retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.sources.feeds import Feed

_RANK = "__rank"


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not NULL; everything else unchanged."""
    return df.where(F.col(key).isNotNull())


def keep_latest(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``by`` group: the first when ordered by ``order``, each
    column descending with NULLs last.

    Remaining columns break any further tie in the same way, so rows that
    tie on every column are whole-row duplicates and the choice is
    deterministic.  NULL ``by`` values form a group of their own.  Column
    order is kept.
    """
    by = list(by)
    order = [c for c in order if c not in by]
    rest = [c for c in df.columns if c not in by and c not in order]
    w = Window.partitionBy(*by).orderBy(*[F.col(c).desc_nulls_last() for c in order + rest])
    ranked = df.withColumn(_RANK, F.row_number().over(w))
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)


def in_small_parts(df: DataFrame) -> DataFrame:
    """Rows with their ``source_file``, dealt out by it in parts of even size.

    Partial grouping sorts or hashes all rows that a task reads, and stored files may
    give it many millions.  After this a task has a bounded part, whatever the
    layout; rows of one file stay together, so they compress well on the way.  It moves
    all rows once more, so loads that are bound by that leave it out."""
    return df.hint("rebalance", "source_file")


def dedup_by_key(df: DataFrame, spec: Feed, by_batch: bool = True) -> DataFrame:
    """Latest version of each key of a bronze-shaped feed.

    With ``by_batch`` (the default) keys are deduplicated within each batch,
    as if the job ran once per batch; otherwise across the whole input.
    """
    by = ["batch_id", spec.key] if by_batch else [spec.key]
    order = list(spec.version_order)
    if not by_batch:
        order = ["batch_id", *order]
    return keep_latest(df, by, order)


def splittable(df: DataFrame) -> DataFrame:
    """``df`` as the small side of a join whose other side may have hot keys.

    Adaptive execution splits a hot key only where both sides arrive straight
    from a shuffle for the join.  Distinct keys and latest versions are already
    laid out by their key and would skip that shuffle; spreading them evenly
    first brings it back, at the price of moving the small side once more.
    """
    return df.hint("rebalance")


def parent_keys(parent: DataFrame, key: str, as_name: str | None = None) -> DataFrame:
    """Distinct non-NULL parent keys.  The distinct is a partial aggregate,
    so repeated parents (an account sent in every batch) are collapsed
    before the shuffle."""
    keys = parent.select(F.col(key).alias(as_name or key)).where(F.col(as_name or key).isNotNull())
    return keys.distinct()


def keep_with_parent(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str, reduce_parent: bool = False
) -> DataFrame:
    """Rows whose ``column`` equals the key of at least one parent row.

    A semi join: a parent sent many times never multiplies a child, and a
    NULL reference never matches.

    With ``reduce_parent`` - for a small increment checked against a large
    history - the parent is first cut down to the keys the increment
    actually references.  That first join has the increment's distinct keys
    on its build side, so adaptive execution can broadcast them when their
    measured size is small and the history is scanned without a shuffle.
    """
    keys = parent_keys(parent, parent_key, column)
    if reduce_parent:
        wanted = df.select(column).where(F.col(column).isNotNull()).distinct()
        keys = keys.join(wanted, column, "left_semi")
    kept = df.join(splittable(keys), on=column, how="left_semi")
    return kept.select(*df.columns)


def drop_with_parent(df: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose ``column`` is NULL or matches no parent (the complement of
    :func:`keep_with_parent`)."""
    dropped = df.join(splittable(parent_keys(parent, parent_key, column)), on=column, how="left_anti")
    return dropped.select(*df.columns)


def negative_quantity(quantity: str = "quantity") -> Column:
    """The quarantine rule for order lines: quantity below zero.  NULL and
    zero are valid; the flag is never NULL."""
    return F.coalesce(F.col(quantity) < 0, F.lit(False))


def flag_rejected(df: DataFrame, rule: Column, name: str = "rejected") -> DataFrame:
    """Every row with a boolean ``name`` column that is true exactly when the
    rule holds."""
    return df.withColumn(name, F.coalesce(rule, F.lit(False)))


def split_by_rule(df: DataFrame, rule: Column) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): the two sides partition the input with no overlap."""
    bad = F.coalesce(rule, F.lit(False))
    return df.where(~bad), df.where(bad)


def subtract_rows(df: DataFrame, rejected: DataFrame) -> DataFrame:
    """Whole-row set difference (EXCEPT DISTINCT): NULL equals NULL and
    repeated rows collapse.  When ``rejected`` is a filter of ``df``
    Catalyst turns this into a negated filter plus a distinct."""
    return df.subtract(rejected)


def repeated_rows(df: DataFrame, by: str) -> DataFrame:
    """Per ``by`` value: rows, distinct whole rows and their difference."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy(by).agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("repeats", F.col("rows") - F.col("distinct_rows"))
