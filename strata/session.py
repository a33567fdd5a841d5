"""Session settings the jobs are designed for.

The caller owns the session; :func:`configure` only sets runtime SQL options
that matter for these plans:

* adaptive execution, so join strategies follow measured sizes (a side is
  broadcast only when its actual size is under the threshold) and small
  shuffle partitions are coalesced;
* skew-join splitting, for hot keys such as one account or one product that
  carries a large share of all rows;
* a session time zone of UTC, so file times and arrival times compare as
  instants whatever the machine's zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply the recommended runtime settings; optionally size the shuffle
    (a few hundred MB of shuffle data per partition is a good target)."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark
