"""Connected components of the identity graph.

Identities that appear on one event are linked. Each event contributes a star
from its first identity to the others (never all pairs), identities are
numbered in sorted order, and components are found over the numbers with the
alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Every round is a
few aggregations and joins on node keys; the edge set is stored after each
round to cut the lineage, so a lost executor recomputes one round at most.
Stored tables have a known size, so Spark broadcasts the small ones. The round count grows with the logarithm of the component size, and a
hot identity shared by many devices is handled by partial aggregation and, as
aggregates are stored before they are joined, by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import explode_values
from bidlens.workspace import ensure_checkpoint_dir, materialize, run_dir

MAX_ROUNDS = 200


def star_edges(ids: DataFrame, column: str = "ids") -> DataFrame:
    """Undirected edges (hi, lo), hi > lo, from each row's first identity to its others."""
    arr = F.col(column)
    # No filter on the list itself: it would be pushed below the projection that builds it.
    pairs = ids.select(
        F.get(arr, 0).alias("a"), explode_values(F.slice(arr, 2, F.greatest(F.size(arr), F.lit(1)))).alias("b")
    ).where(F.col("b").isNotNull())
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )


def _stored(frame: DataFrame) -> DataFrame:
    return materialize(frame, run_dir(frame.sparkSession, "components"))


def _with_minimum(edges: DataFrame, node: str, neighbour: str) -> DataFrame:
    """The edges with the smallest neighbour of their node.

    The minima are stored before the join: adaptive execution splits a hub's
    partition only where both sides of a join are plain shuffles.
    """
    minima = _stored(edges.groupBy(node).agg(F.min(neighbour).alias("m")))
    return edges.join(minima, node)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    # Each neighbour v greater than u is re-linked to the smallest node of u's neighbourhood.
    linked = _with_minimum(both, "u", "v").where(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node and its smaller neighbours are linked to the smallest of them.
    near = _with_minimum(edges, "hi", "lo")
    spokes = near.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = near.select("hi", F.col("m").alias("lo"))
    return spokes.unionByName(centre).where(F.col("hi") != F.col("lo")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every upper end has one edge only and is nobody's lower end."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    degrees = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return degrees.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def component_roots(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(hi, lo) for every node hi that isn't the smallest of its component, lo being that smallest node.

    ``edges`` has numeric columns hi and lo with hi > lo. Runs large-star /
    small-star rounds until the edges form one star for each component.
    """
    current = _stored(edges.distinct())
    for _ in range(max_rounds):
        if _is_star_forest(current):
            return current
        current = _stored(_small_star(_stored(_large_star(current))))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(identity, component_id, component_size): component_id is the smallest identity of the component.

    ``nodes`` has one column ``identity``; ``edges`` has (hi, lo) with hi > lo.
    Identities are numbered in sorted order first (a range-partitioned sort,
    checkpointed so that retries see the same numbers), so the rounds shuffle
    pairs of longs and the smallest number still names the smallest identity.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    numbered = (
        nodes.distinct().orderBy("identity")
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    hi = numbered.select(F.col("identity").alias("hi"), F.col("node").alias("hi_node"))
    lo = numbered.select(F.col("identity").alias("lo"), F.col("node").alias("lo_node"))
    numeric = edges.join(hi, "hi").join(lo, "lo").select(F.col("hi_node").alias("hi"), F.col("lo_node").alias("lo"))
    parent = component_roots(numeric, max_rounds).select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    labelled = numbered.join(parent, "node", "left").select(
        "identity", F.coalesce("root", "node").alias("root")
    ).checkpoint()
    names = numbered.select(F.col("node").alias("root"), F.col("identity").alias("component_id"))
    # One stored row per component, so that the join below can split a giant component.
    components = labelled.groupBy("root").agg(F.count(F.lit(1)).alias("component_size")).join(names, "root").checkpoint()
    return labelled.join(components, "root").select("identity", "component_id", "component_size")


def identity_components(with_ids: DataFrame, column: str = "ids") -> DataFrame:
    """Components over the identity lists of events."""
    nodes = with_ids.select(explode_values(column).alias("identity")).where(F.col("identity").isNotNull())
    return connected_components(nodes, star_edges(with_ids, column))
