"""Paths in directed graphs, by joins: least hop counts, values passed along, chains, circles and levels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortest_hops(edges: DataFrame) -> DataFrame:
    """All pairs ``(up, down)`` where ``up`` reaches ``down`` by one or more edges, with the least
    number of edges as ``hops``. Pairs of a node with itself are dropped.

    ``edges`` has columns ``up`` and ``down``. Each round extends the newest pairs by one edge
    and keeps only pairs not seen before, so every pair is found first at its least hop count
    and cycles end the search. Up to 64 nodes that reach the same one are the bits of one number,
    and pairs are listed only at the end, without a shuffle of them. Each round is checkpointed to
    the shared checkpoint folder, so a lost executor recomputes only one.
    """
    e = edges.select("up", "down").filter(F.col("up").isNotNull() & F.col("down").isNotNull()).dropDuplicates().checkpoint()
    ends = e.select(F.col("up").alias("name")).unionByName(e.select(F.col("down").alias("name"))).distinct()
    nodes = ends.select("name", F.monotonically_increasing_id().alias("id")).checkpoint()
    up, down = (nodes.select(F.col("name").alias(end), F.col("id").alias(f"{end}_id")) for end in ("up", "down"))
    steps = e.join(up, "up").join(down, "down").select("up_id", "down_id").checkpoint()

    block, bit = F.shiftright("id", 6), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    own = nodes.select(F.col("id").alias("node"), block.alias("block"), bit.alias("bits"))
    none = F.lit(0).cast("long")
    levels, newest = [], own
    while levels == [] or not newest.isEmpty():
        reached = newest.join(steps, F.col("node") == F.col("up_id")).select(F.col("down_id").alias("node"), "block", "bits", none.alias("seen"))
        before = [level.select("node", "block", none.alias("bits"), F.col("bits").alias("seen")) for level in levels]
        both = reduce(DataFrame.unionByName, before, reached).groupBy("node", "block").agg(F.bit_or("bits").alias("bits"), F.bit_or("seen").alias("seen"))
        new = F.col("bits").bitwiseAND(F.bitwise_not(F.col("seen")))
        newest = both.select("node", "block", new.alias("bits"), F.lit(len(levels) + 1).alias("hops")).filter("bits != 0").checkpoint()
        levels.append(newest)
    names = nodes.groupBy(block.alias("block")).agg(F.collect_list(F.struct("name", bit.alias("bit"))).alias("names"))
    found = reduce(DataFrame.unionByName, levels).join(down, F.col("node") == F.col("down_id")).join(names, "block")
    ups = F.filter("names", lambda n: (n["bit"].bitwiseAND(F.col("bits")) != 0) & (n["name"] != F.col("down")))
    return found.select(F.explode(ups["name"]).alias("up"), "down", "hops")


def least_upstream(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each node the least ``value`` among its own and those of all nodes that reach it.

    ``nodes`` has ``node``, once each, and ``value`` of any orderable type; null values take no
    part. ``edges`` has ``up`` and ``down``; ends that are no nodes are ignored. Only values that
    went down in one step are passed on in the next, until none does. Cycles end by themselves,
    and no pairs of nodes are listed. Each step is checkpointed to the shared checkpoint folder.
    """
    steps = edges.select("up", "down").filter("up is not null and down is not null and up != down").dropDuplicates().checkpoint()
    state = nodes.select("node", "value", F.col("value").isNotNull().alias("moved")).checkpoint()
    while not (moved := state.filter("moved")).isEmpty():
        offers = moved.join(steps, F.col("node") == F.col("up")).groupBy(F.col("down").alias("to")).agg(F.min("value").alias("offer"))
        lower = F.col("offer").isNotNull() & (F.col("value").isNull() | (F.col("offer") < F.col("value")))
        state = state.join(offers, F.col("node") == F.col("to"), "left").select(
            "node", F.when(lower, F.col("offer")).otherwise(F.col("value")).alias("value"), lower.alias("moved")
        ).checkpoint()
    return state.select("node", "value")


def follow_chains(links: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """For each node the ``first`` node of the chain that leads to it, the chain's length ``n_nodes``,
    and the totals of the columns ``sums`` along it, the node itself included.

    ``links`` has ``node``, once each, and ``prev``: another node or null; there must be no cycles.
    Each step doubles the part of every chain that is known, so a chain of a thousand nodes takes
    ten joins. Each step is checkpointed to the shared checkpoint folder.
    """
    totals = ["n_nodes", *sums]
    state = links.select("node", "prev", F.col("node").alias("first"), F.lit(1).cast("long").alias("n_nodes"), *sums).checkpoint()
    while not (open_ends := state.filter("prev is not null")).isEmpty():
        ahead = state.withColumnsRenamed({c: f"__{c}" for c in state.columns})
        longer = open_ends.join(ahead, F.col("prev") == F.col("__node")).select(
            "node", F.col("__prev").alias("prev"), F.col("__first").alias("first"), *[(F.col(c) + F.col(f"__{c}")).alias(c) for c in totals]
        )
        state = state.filter("prev is null").unionByName(longer).checkpoint()
    return state.drop("prev")


def _both_ways(edges: DataFrame) -> DataFrame:
    def end(name: str, forth: bool) -> Column:
        return F.struct(F.col(name).alias("node"), F.lit(forth).alias("forth"))

    forth = edges.select(end("up", True).alias("up"), end("down", True).alias("down"))
    return forth.unionByName(edges.select(end("down", False).alias("up"), end("up", False).alias("down")))


def circles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each ``node`` with its ``circle``: the same one for nodes that reach each other.

    ``nodes`` has ``node`` of any orderable type, once each; both ends of all ``edges`` are nodes.
    Each step finds the least node before and the least node after every node. Where these are one
    node, it lies in a circle with that node, which names the circle. Nodes that differ in
    either can't share a circle, so edges between them go, until none is left.
    """
    steps = edges.select("up", "down").filter("up != down").dropDuplicates().checkpoint()
    found, rest = [], nodes.select("node")
    while not steps.isEmpty():
        # Both directions are followed at once: each node and edge is there twice, the second time reversed.
        own = rest.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("forth"), "node")
        least = least_upstream(own.select(F.struct("node", "forth").alias("node"), F.col("node").alias("value")), _both_ways(steps))
        reach = least.groupBy("node.node").agg(
            F.max(F.when(F.col("node.forth"), F.col("value"))).alias("before"), F.max(F.when(~F.col("node.forth"), F.col("value"))).alias("after")
        ).checkpoint()
        found.append(reach.filter("before = after").select("node", F.col("before").alias("circle")))
        rest = reach.filter("before != after")
        up, down = (rest.select(F.col("node").alias(end), F.struct("before", "after").alias(f"of_{end}")) for end in ("up", "down"))
        steps = steps.join(up, "up").join(down, "down").filter("of_up = of_down").select("up", "down").checkpoint()
        rest = rest.select("node")
    return reduce(DataFrame.unionByName, found, rest.select("node", F.col("node").alias("circle")))


def levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each ``node`` with its ``level``: 1 without edges into it, otherwise one more than the greatest
    level that an edge comes from. There must be no cycles. Only nodes whose level rose are
    followed in the next step."""
    steps = edges.select("up", "down").dropDuplicates().checkpoint()
    state = nodes.select("node", F.lit(1).alias("level"), F.lit(True).alias("moved")).checkpoint()
    while not (moved := state.filter("moved")).isEmpty():
        offers = moved.join(steps, F.col("node") == F.col("up")).groupBy(F.col("down").alias("to")).agg((F.max("level") + 1).alias("offer"))
        higher = F.coalesce(F.col("offer") > F.col("level"), F.lit(False))
        state = state.join(offers, F.col("node") == F.col("to"), "left").select(
            "node", F.greatest("level", "offer").alias("level"), higher.alias("moved")
        ).checkpoint()
    return state.select("node", "level")
