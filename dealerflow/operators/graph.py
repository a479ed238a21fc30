"""Connected components over an edge table, with DataFrame joins and aggregates.

Every round re-hangs edges twice.  First each node gives its larger neighbours the
smallest node it knows; then it gives that node to its smaller neighbours.  Both steps
keep components intact, and the paths shorten until every node hangs directly below the
smallest node of its component, which takes a number of rounds that grows with the
logarithm of the longest path.  The loop ends only when a round changes nothing.

The smallest neighbours are written to the shared checkpoint folder before they are
joined back: both sides of that join are then plain exchanges, and Spark can split the
partition of a node that a large part of all edges touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (``u``, ``v``) with ``m``, the smallest of ``u`` and its neighbours ``v``."""
    smallest = cut(edges.groupBy("u").agg(F.min("v").alias("m")))
    return edges.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def _edge(a: Column, b: Column) -> Column:
    return F.struct(a.alias("u"), b.alias("v"))


def _spread(edges: DataFrame) -> DataFrame:
    """One round over edges that run from the larger node ``u`` to the smaller ``v``."""
    both = edges.select(F.explode(F.array(_edge(F.col("u"), F.col("v")), _edge(F.col("v"), F.col("u")))).alias("e")).select("e.*")
    larger = _with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    smaller = _with_smallest(cut(larger)).select(
        F.explode(F.array(_edge(F.col("u"), F.col("m")), _edge(F.col("v"), F.col("m")))).alias("e")
    )
    return cut(smaller.select("e.*").filter("u > v").distinct())


def component_roots(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``src``, ``dst``) that has another neighbour.

    ``root`` is the smallest node of the component; the root itself has no row.  Edges with a
    null end and edges from a node to itself connect nothing.
    """
    now = cut(
        edges.filter("src != dst")
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .filter("u is not null and v is not null")
        .distinct()
    )
    state = None
    while True:
        last, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        now = _spread(now)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label per node: the smallest non-null initial label in its component.

    ``nodes``: (``node``, ``label``), label null for nodes that only connect
    others.  ``edges``: (``src``, ``dst``), read in both directions.
    Returns (``node``, ``component``).
    """
    labels = nodes.groupBy("node").agg(F.min("label").alias("label"))
    rooted = cut(labels.join(component_roots(edges), "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = cut(rooted.groupBy("root").agg(F.min("label").alias("component")))
    return rooted.join(named, "root").select("node", "component")
