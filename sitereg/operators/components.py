"""Connected components of an edge list, with the large-star / small-star rounds.

The algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): alternating large-star and small-star rounds shrink every
component to a star around its smallest node in O(log^2 n) rounds, each a
group-by and a join, instead of one round per hop of the longest path.  Edges
are checkpointed between rounds to cut lineage.

Nodes may be any orderable column type (numbers, strings, structs); the
label of a component is its smallest node.  To avoid emitting every pair of a
large group, link group members through a hub node for the group instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitereg.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    mins = both.groupBy("u").agg(F.min("v").alias("_m"))
    return (both.join(mins, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("_m", "u").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()
    mins = oriented.groupBy("u").agg(F.min("v").alias("_m"))
    spokes = oriented.join(mins, "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    hubs = mins.select("u", F.col("_m").alias("v"))
    return spokes.unionAll(hubs).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge of ``edges(u, v)``.

    ``component`` is the smallest node of the node's component.
    """
    shared_dir(edges.sparkSession)
    # materialise the input first: it cuts the caller's lineage before the rounds begin
    start = edges.select("u", "v").checkpoint(eager=True)
    current = start.where(F.col("u").isNotNull() & F.col("v").isNotNull()) \
        .where(F.col("u") != F.col("v")).distinct().checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        # both edge sets are distinct, so they are equal when no edge lacks a partner in the other
        changed = (nxt.withColumn("_in_next", F.lit(True))
                   .join(current.withColumn("_in_current", F.lit(True)), ["u", "v"], "full_outer")
                   .where(F.col("_in_next").isNull() | F.col("_in_current").isNull())
                   .limit(1).count())
        current = nxt
        if changed == 0:
            break
    roots = current.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots).distinct()
