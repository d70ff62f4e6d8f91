"""Connected components of very large graphs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftscope.session import written


def _changed(old: tuple, edges: DataFrame) -> tuple:
    # The set of edges as a count and an order-free checksum.
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return (row["n"], row["x"]), (row["n"], row["x"]) != old


def edge_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node that an edge links to another one.

    ``component`` is the smallest node of those that edges connect.  Each
    round hangs the larger neighbours of every node, then the node and its
    smaller neighbours, from the smallest neighbour, until every component is
    a star around its smallest node.  Long chains halve with every round in
    any order of their ids, and the number of edges never grows.  Null nodes and
    edges from a node to itself link nothing.
    """
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x != y")
    edges = written(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "components")
    state, changed = _changed((), edges)
    while changed:
        # Large star: b with its larger neighbours a; low is b's smallest neighbour or b itself.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The minima are written first: the join then has two plain inputs, whose oversized partitions
        # adaptive execution can split.
        low = written(both.groupBy("a").agg(F.min("b").alias("low")), "components")
        large = edges.join(low.withColumnRenamed("a", "b"), "b").select("a", F.least("b", "low").alias("b"))
        edges = written(large.distinct(), "components")
        # Small star: a with its smaller neighbours b; all hang from the smallest of them.
        low = written(edges.groupBy("a").agg(F.min("b").alias("low")), "components")
        small = edges.join(low, "a")
        hung = small.select("a", F.col("low").alias("b")).unionByName(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = written(hung.distinct(), "components")
        state, changed = _changed(state, edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def linked_by_group(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """(node, component) of the nodes that share a group with another one, connected transitively.

    ``component`` is the smallest node id of the component.  A group links its
    members through its smallest one, so a group holding a third of all rows
    costs one edge per member and no pairs.  Rows with a null node or group
    are left out.
    """
    pairs = memberships.select(F.col(node).alias("node"), F.col(group).alias("grp"))
    pairs = pairs.where(F.col("node").isNotNull() & F.col("grp").isNotNull())
    lowest = written(pairs.groupBy("grp").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last"), "components")
    return edge_components(pairs.join(lowest, "grp"), "node", "first")


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """(node, component) of every node with a group, as ``linked_by_group`` connects them; the others are alone."""
    linked = linked_by_group(memberships, node, group)
    nodes = memberships.where(F.col(node).isNotNull() & F.col(group).isNotNull()).select(F.col(node).alias("node")).distinct()
    return nodes.join(linked, "node", "left").select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
