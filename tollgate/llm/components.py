"""Connected components by distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.storing import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, for every node in ``links``.

    ``links`` has columns ``src`` and ``dst`` of one orderable type; direction, repeats and links
    of a node to itself do not matter, and links with a null end are ignored. Each step links all
    neighbours of a node to the least one among them, alternating between larger neighbours and
    smaller ones, until nothing changes: every component is then a star around its least node.
    Components shrink in a number of steps that grows with the logarithm of their size. Minima
    are combined before each shuffle, so a node with very many links is no task of its own, and
    every step is checkpointed to the shared folder.
    """
    edges = checkpointed(
        links.filter("src is not null and dst is not null")
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = edges.filter("a != b")

    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    before = None
    while True:
        # Each node's larger neighbours move to the least of its neighbours and itself.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = least(both).select("a", F.least("a", "m").alias("m"))
        large = checkpointed(both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Each node's smaller neighbours, and the node, move to the least of them.
        low = least(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        stars = checkpointed(small.unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if now == before:
            break
        before = now
    return nodes.join(stars, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("component"))
