"""Mixing sources to target sizes by entropy balancing.

Every document starts with a rate of one copy. Among all rates that give each source its target
size, the balanced ones stay closest to that start in relative entropy. They tilt exponentially
with a document's size, ``min(max_copies, exp(tilt * size / mean size))``, with one tilt for each
source: the solution of a convex dual, found by Newton steps over the sources' size counts. Rates
are then rounded to whole copies so that each source still meets its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words are runs of characters other than the ASCII white space below.
WORD = r"[^\x20\x09-\x0D]+"
# Relative distance to the target at which Newton steps and rounding stop.
TOLERANCE = 1e-3
# Parts of a source in which documents are put in order, so that no task orders a whole source.
PARTS = 4096
# Up to this many sources, what each of them needs is sent to every task, so no source is a task of its own.
FEW_SOURCES = 100_000


def n_words(text: Column | str) -> Column:
    """The number of words of a text; none for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add ``target``: the sources' total size shared out by ``weight``, within ``max_copies``.

    ``sources`` has one row for each source with ``size`` and ``weight``. Whatever exceeds
    ``max_copies`` times a source's size goes to the others by weight. In the end every target is
    the smaller of that limit and ``level * weight``: ordered by the level at which a source fills
    up, the first one that the rest's level leaves unfilled gives the level of all. A window over
    one row for each source finds it.
    """
    full = F.col("size") * max_copies
    order = Window.orderBy(full / F.col("weight"), "weight", "size")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("size").over(everything) - F.coalesce(F.sum(full).over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    levels = sources.withColumn("__level", level)
    fits = F.when(F.col("__level") * F.col("weight") <= full, F.col("__level"))
    found = levels.withColumn("__level", F.first(fits, ignorenulls=True).over(everything))
    return found.withColumn("target", F.least(full.cast("double"), F.col("__level") * F.col("weight"))).drop("__level")


def _tilts(docs: DataFrame, max_copies: int) -> DataFrame:
    """One ``tilt`` for each ``source_id`` by Newton steps, kept within bounds that close in.

    A step reads how many documents of each size a source has, not the documents.
    """
    counts = docs.filter("size > 0").groupBy("source_id", "size").agg(
        F.count(F.lit(1)).alias("n"), F.first("target").alias("target")
    ).checkpoint()
    ratio = F.col("target") / F.col("total")
    state = (
        counts.groupBy("source_id")
        .agg(
            F.sum(F.col("n") * F.col("size")).alias("total"), F.first("target").alias("target"),
            (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"), F.min("size").alias("least"),
        )
        # At the lower bound no rate exceeds target / total; at the upper one all are max_copies.
        .withColumn("low", F.log(F.greatest(F.least(ratio, F.lit(1.0)), F.lit(1e-12))) * F.col("mean") / F.col("least"))
        .withColumn("high", F.lit(math.log(max_copies)) * F.col("mean") / F.col("least"))
        .withColumn("tilt", F.when(ratio >= max_copies, F.col("high")).otherwise(F.lit(0.0)))
        .withColumn("done", ratio >= max_copies)
        .checkpoint()
    )
    x = F.col("size") / F.col("mean")
    rate = F.least(F.lit(float(max_copies)), F.exp(F.least(F.col("tilt") * x, F.lit(50.0))))
    while not state.filter("not done").isEmpty():
        sums = (
            counts.drop("target").join(state.filter("not done").select("source_id", "mean", "tilt"), "source_id")
            .groupBy("source_id")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("got"),
                F.sum(F.when(rate < max_copies, F.col("n") * F.col("size") * x * rate).otherwise(0.0)).alias("slope"),
            )
        )
        over = F.col("got") - F.col("target")
        newton = F.col("tilt") - over / F.when(F.col("slope") > 0, F.col("slope"))
        moved = (
            state.join(sums, "source_id", "left")
            .withColumn("low", F.when(over < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(over > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("done", F.col("done") | (F.abs(over) <= F.col("target") * TOLERANCE)
                        | (F.col("high") - F.col("low") <= F.abs(F.col("high")) * 1e-12))
        )
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        step = F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = moved.withColumn("tilt", F.when(F.col("done"), F.col("tilt")).otherwise(step)).drop("got", "slope").checkpoint()
    return state.select("source_id", "tilt", "mean")


def _left(state: DataFrame) -> DataFrame:
    """Words that sources still lack, where that is more than ``TOLERANCE`` of the target."""
    got = F.sum(F.col("copies") * F.col("size"))
    left = state.groupBy("source_id").agg((F.first("target") - got).alias("__left"), F.first("target").alias("__target"))
    return left.filter(F.col("__left") > F.col("__target") * TOLERANCE).drop("__target")


def _take_closest(state: DataFrame) -> DataFrame:
    """One copy more of the document closest in size to what a source lacks, if that helps."""
    gap = F.abs(F.col("size") - F.col("__left"))
    best = (
        state.filter("__open").join(_left(state), "source_id").filter(gap < F.col("__left"))
        .groupBy("source_id").agg(F.min(F.struct(gap, "__order", "doc_id")).alias("__best"))
        .select("source_id", F.col("__best.__order").alias("__order"), F.col("__best.doc_id").alias("__doc"))
    )
    chosen = F.col("__open") & F.coalesce(F.col("doc_id") == F.col("__doc"), F.lit(False))
    joined = state.join(best, ["source_id", "__order"], "left")
    return joined.withColumn("copies", F.col("copies") + chosen.cast("int")).drop("__doc")


def balanced_copies(docs: DataFrame, max_copies: int = 3, seed: int = 0) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, 0 to ``max_copies``.

    ``docs`` has ``source_id`` (never null), ``size`` and its source's ``target``, and ``doc_id``,
    whose hash with ``seed`` breaks ties between documents, so reruns agree. All columns stay.
    A document gets its rate's whole part, and one copy more with the chance of its fraction:
    documents are ordered by a random number less that fraction and take copies in that order as
    far as their source's target goes. Those too large for what is left are passed over until the
    target is within ``TOLERANCE`` or nothing fits; then the one document closest in size to what
    is left may still go over it. Empty documents keep one copy, as they count
    for nothing.
    """
    tilts = _tilts(docs, max_copies)
    few = tilts.count() <= FEW_SOURCES

    def with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
        return docs.join(F.broadcast(sources) if few else sources, "source_id", "left")

    rate = F.least(
        F.lit(float(max_copies)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0)))
    )
    chance = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    state = (
        with_source(docs, tilts)
        .withColumn("__rate", F.when(F.col("target") <= 0, F.when(F.col("size") > 0, 0.0).otherwise(1.0)).otherwise(F.coalesce(rate, F.lit(1.0))))
        .withColumn("copies", F.floor("__rate").cast("int"))
        .withColumn("__order", chance - F.col("__rate") + F.col("copies"))
        .withColumn("__part", F.floor((F.col("__order") + 1) * (PARTS // 2)).cast("int"))
        .withColumn("__open", (F.col("copies") < max_copies) & (F.col("size") > 0))
        .drop("tilt", "mean", "__rate")
        .checkpoint()
    )
    while True:
        left = _left(state)
        tried = with_source(state, left).withColumn(
            "__fits", F.col("__open") & (F.col("size") <= F.coalesce("__left", F.lit(0.0)))
        )
        need = F.when(F.col("__fits"), F.col("size")).otherwise(0)
        parts = tried.filter("__fits").groupBy("source_id", "__part").agg(F.sum("size").alias("__size"))
        before = Window.partitionBy("source_id").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select("source_id", "__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"))
        within = Window.partitionBy("source_id", "__part").orderBy("__order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
        taken = F.col("__fits") & (F.col("__before") + F.col("__upto") <= F.col("__left"))
        state = (
            tried.withColumn("__upto", F.sum(need).over(within))
            .join(parts, ["source_id", "__part"], "left")
            .withColumn("__taken", F.coalesce(taken, F.lit(False)))
            .withColumn("copies", F.col("copies") + F.col("__taken").cast("int"))
            .withColumn("__open", F.col("__open") & ~F.col("__taken"))
            .drop("__left", "__fits", "__upto", "__before")
            .checkpoint()
        )
        if state.filter("__taken").isEmpty():
            return _take_closest(state).drop("__order", "__part", "__open", "__taken")
        state = state.drop("__taken")


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 0) -> DataFrame:
    """Sizes, targets and copies of documents, for sources weighted in turn by ``cycle``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources are ordered by code point, a null
    source last as a source of its own. Returns one row for each row of ``docs``: ``doc_id``,
    ``source``, ``size`` in words, ``source_size``, ``target`` of its source, and ``copies``.
    """
    sizes = docs.select("doc_id", "source", n_words("text").alias("size")).checkpoint()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.pmod(F.col("source_id") - 1, F.lit(len(cycle))) + 1).cast("int"))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("size"))
        .withColumn("source_id", F.row_number().over(by_name)).withColumn("weight", weight)
    )
    targets = weighted_targets(sources, max_copies).select(
        F.col("source").alias("__source"), "source_id", F.col("size").alias("source_size"), "target"
    )
    known = sizes.join(targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    return balanced_copies(known, max_copies, seed).drop("source_id")
