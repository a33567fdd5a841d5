"""Connected components of a graph given as a table of links.

Every link is kept as (high, low), the larger and the smaller node id.  Two
steps alternate until nothing changes:

* *large star*: each node hands the smallest node it is linked with to all of
  its larger neighbours;
* *small star*: each node links its smaller neighbours, and itself, to the
  smallest of them.

What remains is one star per component around its smallest node.  The number
of rounds grows with the logarithm of the longest chain, and links that are
stars already need none.  No step gathers the neighbours of a node: minima are
combined before the shuffle and shuffled anew for the join, so adaptive
execution can split the partition of a node that holds a large share of the
links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.quality import splittable
from strata.scratch import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    )
    hubs = splittable(both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("hub")))
    return stored(links.join(hubs, links["low"] == hubs["node"]).select("high", F.col("hub").alias("low")).distinct(), "links")


def _small_star(links: DataFrame) -> DataFrame:
    hubs = stored(links.groupBy("high").agg(F.min("low").alias("hub")), "hubs")
    lower = links.join(hubs, "high").where(F.col("low") != F.col("hub")).select(F.col("low").alias("high"), F.col("hub").alias("low"))
    return stored(lower.unionByName(hubs.select("high", F.col("hub").alias("low"))).distinct(), "links")


def _only_stars(links: DataFrame) -> bool:
    """Whether every node is linked with one smaller node at most, and none that
    has such a link is itself the smaller end of another."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.agg(F.max(F.when(F.col("up") > 0, F.col("up") + F.col("down")))).first()[0] in (None, 1)


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in
    a link between different nodes.  Links with a NULL end, repeated links and
    links of a node with itself add nothing; without links there are no rows."""
    ends = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).alias("a"), F.col(b).alias("b"))
    current = stored(ends.where("a IS NOT NULL AND b IS NOT NULL AND a != b").select("high", "low").distinct(), "links")
    while not _only_stars(current):
        current = _small_star(_large_star(current))
    members = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, attribute: str) -> DataFrame:
    """Group nodes that share an attribute, following chains of shared attributes.

    Per node: ``group_id`` (smallest node id of its component) and
    ``group_size``.  ``nodes`` has column ``node``; ``edges`` has ``node`` and
    ``attribute``.  Every node is linked with the smallest node that has the
    same attribute, so an attribute shared by many nodes adds one link each.
    """
    nodes = nodes.select(node).where(F.col(node).isNotNull()).distinct()
    shared = edges.select(node, attribute).where(F.col(node).isNotNull() & F.col(attribute).isNotNull())
    hubs = stored(shared.groupBy(attribute).agg(F.min(node).alias("__hub")), "attributes")
    groups = components(shared.join(hubs, attribute), node, "__hub")
    labelled = stored(
        nodes.join(groups, nodes[node] == groups["node"], "left").select(nodes[node], F.coalesce("component", nodes[node]).alias("group_id")),
        "groups",
    )
    sizes = stored(labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_sizes")
    return labelled.join(sizes, "group_id").select(node, "group_id", "group_size")
