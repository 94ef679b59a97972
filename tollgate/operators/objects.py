"""Readiness gates over object-store listings: exact keys, wildcards, globs, prefixes, folders,
sizes, freshness and first match in a directory; plus listing analytics.

Each gate takes the sensor rows of its kind and the listing, and returns one verdict row per
sensor. Prefix and pattern tests never become a cross join: a prefix or pattern is cut back to
its literal directory, each key is exploded into its few directory levels, and the two meet in
an equi-join on ``(bucket, directory)``. Only the candidates under that directory are tested.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions import patterns as P
from tollgate.functions.verdict import ERROR, PENDING, SUCCESS

OBJECT_COLS = ["bucket", "key", "size", "etag", "last_modified", "storage_class", "listing_id", "listed_at"]


# ---------------------------------------------------------------------------------------------
# Listings


def listing_order(df: DataFrame) -> Column:
    return F.struct(F.col("listed_at"), F.col("listing_id"))


def latest_listing_ids(listing: DataFrame) -> DataFrame:
    """The latest listing of each ``(bucket, prefix)``: greatest ``listed_at``, then ``listing_id``."""
    return listing.groupBy("bucket", "prefix").agg(
        F.max(F.struct("listed_at", "listing_id")).alias("latest")
    ).select("bucket", "prefix", F.col("latest.listing_id").alias("listing_id"), F.col("latest.listed_at").alias("listed_at"))


def latest_listings(listing: DataFrame) -> DataFrame:
    """Rows of each prefix's latest listing, one per ``(listing_id, key)``."""
    ids = latest_listing_ids(listing).select("listing_id")
    rows = listing.join(ids, "listing_id", "left_semi")
    return rows.dropDuplicates(["listing_id", "key"])


def current_objects(listing: DataFrame) -> DataFrame:
    """Objects present in the latest listing of their prefix.

    A key seen in several current listings takes its attributes from the latest of them.
    Partial aggregation keeps a hot bucket from landing in one task.
    """
    rows = latest_listings(listing)
    best = F.max(
        F.struct(
            F.col("listed_at"), F.col("listing_id"), F.col("size"), F.col("etag"),
            F.col("last_modified"), F.col("storage_class"),
        )
    ).alias("o")
    return rows.groupBy("bucket", "key").agg(best).select(
        "bucket", "key", "o.size", "o.etag", "o.last_modified", "o.storage_class", "o.listing_id", "o.listed_at"
    )


def consecutive_listings(listing: DataFrame) -> DataFrame:
    """One row per listing with the ids of the listing before and after it in its prefix."""
    heads = listing.select("bucket", "prefix", "listing_id", "listed_at").dropDuplicates(["listing_id"])
    w = Window.partitionBy("bucket", "prefix").orderBy("listed_at", "listing_id")
    return heads.select(
        "bucket", "prefix", "listing_id", "listed_at",
        F.lag("listing_id").over(w).alias("prev_id"),
        F.lead("listing_id").over(w).alias("next_id"),
    )


def _paired_keys(listing: DataFrame, key_rows: DataFrame) -> DataFrame:
    """Key rows of each listing next to the key rows of the listing before it.

    ``key_rows`` has one row per ``(listing_id, key)``. The previous listing's rows are relabelled
    with the id of the listing after them, so one full outer join on ``(listing_id, key)`` pairs
    each key with itself across consecutive listings.
    """
    heads = consecutive_listings(listing)
    cur = key_rows.join(heads.select("listing_id", "bucket", "prefix", "prev_id"), "listing_id").filter(
        F.col("prev_id").isNotNull()
    )
    prev = key_rows.join(heads.select("listing_id", "next_id"), "listing_id").filter(F.col("next_id").isNotNull())
    prev = prev.drop("listing_id").withColumnRenamed("next_id", "listing_id")
    cur_cols = [c for c in key_rows.columns if c not in ("listing_id", "key", "bucket", "prefix")]
    cur = cur.select("listing_id", "key", "bucket", "prefix", *[F.col(c).alias(f"new_{c}") for c in cur_cols],
                     F.lit(True).alias("in_new"))
    prev = prev.select("listing_id", "key", *[F.col(c).alias(f"old_{c}") for c in cur_cols], F.lit(True).alias("in_old"))
    return cur, prev, heads


def listing_diff(listing: DataFrame) -> DataFrame:
    """Keys added and deleted between consecutive listings of a prefix, by name only."""
    keys = listing.select("listing_id", "key").dropDuplicates()
    cur, prev, heads = _paired_keys(listing, keys)
    joined = cur.join(prev, ["listing_id", "key"], "full_outer")
    changed = joined.filter(F.col("in_new").isNull() | F.col("in_old").isNull()).select(
        "listing_id", "key", F.when(F.col("in_new").isNull(), F.lit("deleted")).otherwise(F.lit("added")).alias("change")
    )
    names = heads.select("listing_id", "bucket", "prefix")
    return changed.join(names, "listing_id").select("bucket", "prefix", "listing_id", "key", "change")


def listing_rewrites(listing: DataFrame) -> DataFrame:
    """Keys in consecutive listings whose etag or size changed, nulls compared as values."""
    one = listing.groupBy("listing_id", "key").agg(
        F.max(F.struct("last_modified", "etag", "size")).alias("v")
    ).select("listing_id", "key", F.col("v.etag").alias("etag"), F.col("v.size").alias("size"))
    cur, prev, _ = _paired_keys(listing, one)
    both = cur.join(prev, ["listing_id", "key"], "inner")
    differs = ~F.col("new_etag").eqNullSafe(F.col("old_etag")) | ~F.col("new_size").eqNullSafe(F.col("old_size"))
    return both.filter(differs).select(
        "bucket", "prefix", "listing_id", "key", "old_etag", "new_etag", "old_size", "new_size"
    )


def keys_unchanged_polls(listing: DataFrame, period_s: float = 3600, min_objects: int = 1) -> DataFrame:
    """Judge each listing of a prefix by its object count alone.

    A listing whose count differs from the one before (0 before the first) is a change and is
    ``pending``. Otherwise the prefix has been idle since the last change: ``success`` once idle
    for ``period_s`` with at least ``min_objects`` keys, ``error`` when idle with fewer.
    One key replacing another is not seen, by design of a count comparison.
    """
    counts = listing.groupBy("bucket", "prefix", "listing_id", "listed_at").agg(
        F.count_distinct("key").alias("n_keys")
    )
    w = Window.partitionBy("bucket", "prefix").orderBy("listed_at", "listing_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = F.col("n_keys") != F.lag("n_keys", 1, 0).over(w)
    step = counts.withColumn("is_change", changed)
    step = step.withColumn("last_change_at", F.max(F.when(F.col("is_change"), F.col("listed_at"))).over(upto))
    step = step.withColumn("first_at", F.min("listed_at").over(upto))
    idle = (
        F.unix_micros(F.col("listed_at")) - F.unix_micros(F.coalesce(F.col("last_change_at"), F.col("first_at")))
    ) / 1e6
    status = (
        F.when(F.col("is_change"), F.lit(PENDING))
        .when((idle >= period_s) & (F.col("n_keys") >= min_objects), F.lit(SUCCESS))
        .when(idle >= period_s, F.lit(ERROR))
        .otherwise(F.lit(PENDING))
    )
    return step.select("bucket", "prefix", "listing_id", "n_keys", "last_change_at", status.alias("status"))


def common_prefixes(listing: DataFrame) -> DataFrame:
    """Distinct folders one level below each listed prefix, with the keys beneath each."""
    rows = latest_listings(listing).filter(F.col("key").startswith(F.col("prefix")))
    rest = F.expr("substring(key, length(prefix) + 1)")
    folder = F.concat(F.col("prefix"), F.substring_index(rest, "/", 1), F.lit("/"))
    return (
        rows.filter(rest.contains("/"))
        .groupBy("bucket", "prefix", folder.alias("folder"))
        .agg(F.count_distinct("key").alias("n_keys"))
    )


def prefix_freshness(listing: DataFrame) -> DataFrame:
    """Size, object count and age of the newest object per prefix, from its latest listing."""
    rows = latest_listings(listing)
    out = rows.groupBy("bucket", "prefix", "listing_id", "listed_at").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_bytes"),
        F.max("last_modified").alias("newest_modified"),
    )
    age = (F.unix_micros("listed_at") - F.unix_micros("newest_modified")) / F.lit(1e6)
    return out.withColumn("age_s", age.cast("double"))


def distinct_keys_approx(events: DataFrame, log_size: int = 14) -> DataFrame:
    """Events and an estimate of distinct keys per bucket.

    One sketch of ``2 ** log_size`` registers per bucket merges before the shuffle, so no key set
    ever moves whole. Its relative error is about ``1.04 / sqrt(2 ** log_size)``, and less for
    few keys.
    """
    return events.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("key", log_size)), F.lit(0)).alias("approx_keys"),
    )


# ---------------------------------------------------------------------------------------------
# Gates


def _empty_targets() -> Column:
    return F.col("targets").isNull() | (F.size(F.col("targets")) == 0)


def _explode_targets(sensors: DataFrame, *keep: str) -> DataFrame:
    return sensors.select("sensor_id", *keep, F.explode("targets").alias("target"))


def named_targets(sensors: DataFrame, *keep: str) -> DataFrame:
    """Distinct targets of each sensor as ``tb`` and ``tk``, bucket and key: ``s3://b/k`` names its own bucket."""
    t = _explode_targets(sensors, "bucket", *keep)
    is_url = F.col("target").startswith("s3://")
    rest = F.expr("substring(target, 6)")
    key = F.when(rest.contains("/"), F.expr("substring(substring(target, 6), instr(substring(target, 6), '/') + 1)"))
    return t.select(
        "sensor_id", *keep,
        F.when(is_url, F.nullif(F.substring_index(rest, "/", 1), F.lit(""))).otherwise(F.col("bucket")).alias("tb"),
        F.when(is_url, F.coalesce(key, F.lit(""))).otherwise(F.col("target")).alias("tk"),
    ).dropDuplicates()


def key_gates(sensors: DataFrame, objects: DataFrame) -> DataFrame:
    """All exact keys of a sensor must be current. A target ``s3://b/k`` names its own bucket."""
    t = named_targets(sensors)
    found = t.join(
        objects.select(F.col("bucket").alias("tb"), F.col("key").alias("tk"), F.lit(True).alias("hit")),
        ["tb", "tk"],
        "left",
    )
    per = found.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_expected"),
        F.count_if(F.col("hit").isNotNull()).alias("n_found"),
        F.count_if(F.col("tb").isNull() | F.col("tk").isNull()).alias("n_bad"),
    )
    out = sensors.select("sensor_id", "targets").join(per, "sensor_id", "left")
    status = (
        F.when(_empty_targets() | (F.col("n_bad") > 0), F.lit(ERROR))
        .when(F.col("n_found") == F.col("n_expected"), F.lit(SUCCESS))
        .otherwise(F.lit(PENDING))
    )
    return out.select(
        "sensor_id",
        F.coalesce("n_expected", F.lit(0)).cast("int").alias("n_expected"),
        F.coalesce("n_found", F.lit(0)).cast("int").alias("n_found"),
        status.alias("status"),
    )


def pattern_matches(patterns: DataFrame, objects: DataFrame, regex: Column, path: Column) -> DataFrame:
    """Objects whose ``path`` matches each distinct pattern row.

    ``patterns`` has ``bucket`` and ``pattern`` (plus ``recursive`` for globs). The regex is built
    once per distinct pattern, the pattern's literal directory joins the object's directory
    levels, and only candidates that start with the pattern's literal text are tested with it.
    Returns the pattern's columns and the object's, without ``bucket`` twice.
    """
    literal = P.literal_prefix(F.col("pattern"))
    pats = patterns.dropDuplicates().withColumns({"__regex": regex, "__literal": literal, "__dir": P.directory_of(literal)})
    objs = objects.withColumn("__path", path)
    objs = objs.select("*", F.explode(P.directory_prefixes(F.col("__path"))).alias("__dir"))
    cand = pats.join(objs, ["bucket", "__dir"]).filter(F.col("__path").startswith(F.col("__literal")))
    return cand.filter(F.regexp_like(F.col("__path"), F.col("__regex"))).drop("__regex", "__literal", "__dir", "__path")


def target_objects(targets: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects of each distinct ``(bucket, pattern, wild)``: a shell-style pattern if ``wild``, else one key."""
    asked = targets.select("bucket", "pattern", "wild").dropDuplicates()
    matched = pattern_matches(asked.filter("wild"), objects, P.wildcard_regex_udf(F.col("pattern")), F.col("key"))
    named = asked.filter(~F.col("wild")).join(objects.withColumn("pattern", F.col("key")), ["bucket", "pattern"])
    return matched.unionByName(named)


def _asked_sets(targets: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Sensors with what they ask for, and one row for each distinct set of patterns and each of its patterns.

    Many sensors ask for the same: what a set matches is found once, not for each of them.
    """
    asked = targets.select("sensor_id", *columns, F.array_sort(F.array_distinct(F.array_compact("targets"))).alias("patterns"))
    sets = asked.select(*columns, "patterns").dropDuplicates()
    return asked, sets.select(*columns, "patterns", F.explode("patterns").alias("pattern"))


def _set_matches(pairs: DataFrame, matches: DataFrame, columns: list[str]) -> DataFrame:
    """Per set of patterns: ``n_met``, those with a match, and ``n_keys``, the distinct keys matched."""
    counts = matches.groupBy(*columns, "pattern").agg(F.count(F.lit(1)).alias("n"))
    met = pairs.join(counts, [*columns, "pattern"]).groupBy(*columns, "patterns").agg(
        F.count(F.lit(1)).alias("n_met"), F.max("n").alias("n")
    )
    several = pairs.filter(F.size("patterns") > 1).join(matches.select(*columns, "pattern", "key"), [*columns, "pattern"])
    keys = several.groupBy(*columns, "patterns").agg(F.count_distinct("key").alias("n_distinct"))
    found = met.join(keys, [*columns, "patterns"], "left")
    return found.withColumn("n_keys", F.coalesce("n_distinct", "n")).drop("n", "n_distinct")


def wildcard_gates(sensors: DataFrame, objects: DataFrame) -> DataFrame:
    """Each shell-style pattern of a sensor must match at least one current key of its bucket."""
    asked, pairs = _asked_sets(sensors, ["bucket"])
    patterns = pairs.filter(F.col("bucket").isNotNull()).select("bucket", "pattern")
    m = pattern_matches(patterns, objects.select("bucket", "key"), P.wildcard_regex_udf(F.col("pattern")), F.col("key"))
    out = asked.join(_set_matches(pairs, m, ["bucket"]), ["bucket", "patterns"], "left")
    n_pat = F.coalesce(F.size("patterns"), F.lit(0))
    n_pat = F.when(n_pat < 0, 0).otherwise(n_pat)
    status = (
        F.when(F.col("no_targets") | F.col("bucket").isNull(), F.lit(ERROR))
        .when(F.coalesce(F.col("n_met"), F.lit(0)) == n_pat, F.lit(SUCCESS))
        .otherwise(F.lit(PENDING))
    )
    return out.join(sensors.select("sensor_id", _empty_targets().alias("no_targets")), "sensor_id").select(
        "sensor_id",
        n_pat.cast("int").alias("n_patterns"),
        F.coalesce("n_met", F.lit(0)).cast("int").alias("n_met"),
        F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"),
        status.alias("status"),
    )


def glob_gates(sensors: DataFrame, objects: DataFrame) -> DataFrame:
    """Each path glob of a file sensor must match a current file, or a directory holding one.

    A current object is the file ``/bucket/key``.
    """
    asked, pairs = _asked_sets(
        sensors.withColumns({"recursive": F.coalesce("recursive", F.lit(False)), "bucket": F.lit("")}), ["bucket", "recursive"]
    )
    files = objects.select(F.lit("").alias("bucket"), F.concat(F.lit("/"), "bucket", F.lit("/"), "key").alias("key"))
    regex = P.glob_regex_udf(F.col("pattern"), F.col("recursive"))
    m = pattern_matches(pairs.select("bucket", "recursive", "pattern"), files, regex, F.col("key"))
    out = asked.join(_set_matches(pairs, m, ["bucket", "recursive"]), ["bucket", "recursive", "patterns"], "left")
    status = (
        F.when(F.col("no_targets"), F.lit(ERROR))
        .when((F.size("patterns") > 0) & (F.col("n_met") == F.size("patterns")), F.lit(SUCCESS))
        .otherwise(F.lit(PENDING))
    )
    return out.join(sensors.select("sensor_id", _empty_targets().alias("no_targets")), "sensor_id").select(
        "sensor_id", F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_paths"), status.alias("status")
    )


def by_prefix(prefixes: DataFrame, objects: DataFrame, value: Column, merge: Callable[[str], Column]) -> DataFrame:
    """The aggregate ``value`` of all objects whose key starts with each distinct ``(bucket, prefix)``.

    ``merge`` puts aggregates of parts together. A prefix that is a whole folder takes that
    folder's value. Others are tested against the next level below their folder, which is
    summed up by name first, so keys further down are no rows. The value is null without objects.
    """
    pre = prefixes.select("bucket", "prefix").dropDuplicates().withColumn("dirp", P.directory_of(F.col("prefix")))
    levels = objects.select("*", F.explode(P.directory_prefixes(F.col("key"))).alias("dirp"))
    name = F.substring_index(F.expr("substring(key, length(dirp) + 1)"), "/", 1)
    names = levels.groupBy("bucket", "dirp", name.alias("name")).agg(value.alias("n"))
    folders = names.groupBy("bucket", "dirp").agg(merge("n").alias("n"))
    whole = pre.filter(F.col("prefix") == F.col("dirp")).join(folders, ["bucket", "dirp"])
    part = pre.filter(F.col("prefix") != F.col("dirp")).join(names, ["bucket", "dirp"])
    part = part.filter(F.concat("dirp", "name").startswith(F.col("prefix"))).drop("name")
    found = whole.unionByName(part).groupBy("bucket", "prefix").agg(merge("n").alias("n"))
    return pre.drop("dirp").join(found, ["bucket", "prefix"], "left")


def prefix_counts(prefixes: DataFrame, objects: DataFrame) -> DataFrame:
    """Number of objects whose key starts with each distinct ``(bucket, prefix)``."""
    return by_prefix(prefixes, objects, F.count(F.lit(1)), F.sum).fillna(0, "n")


def prefix_gates(sensors: DataFrame, objects: DataFrame) -> DataFrame:
    """Some current key of the bucket must start with each prefix; ``n_matches`` counts the keys.

    Targets that extend another target of the same sensor are dropped before summing: the
    remaining prefixes select disjoint key sets, so their counts add up to the distinct keys.
    """
    t = _explode_targets(sensors, "bucket").filter(F.col("bucket").isNotNull() & F.col("target").isNotNull())
    t = t.select("sensor_id", "bucket", F.col("target").alias("prefix")).dropDuplicates()
    counts = prefix_counts(t, objects)
    per_t = t.join(counts, ["bucket", "prefix"], "left")
    covered = sensors.select(
        "sensor_id",
        F.filter(
            F.array_distinct(F.col("targets")),
            lambda x: ~F.exists(F.array_distinct(F.col("targets")), lambda u: (u != x) & x.startswith(u)),
        ).alias("roots"),
    )
    per_t = per_t.join(covered, "sensor_id").withColumn("is_root", F.array_contains("roots", F.col("prefix")))
    per = per_t.groupBy("sensor_id").agg(
        F.sum(F.when(F.col("is_root"), F.col("n")).otherwise(F.lit(0))).alias("n_matches"),
        F.min("n").alias("least"),
    )
    out = sensors.select("sensor_id", "targets", "bucket").join(per, "sensor_id", "left")
    status = (
        F.when(_empty_targets() | F.col("bucket").isNull(), F.lit(ERROR))
        .when(F.col("least") > 0, F.lit(SUCCESS))
        .otherwise(F.lit(PENDING))
    )
    return out.select("sensor_id", F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"), status.alias("status"))


def folder_targets(sensors: DataFrame) -> DataFrame:
    """``sensor_id``, ``bucket`` and ``prefix`` of the folders that sensors name.

    The folder is the target with one trailing delimiter removed and then appended, so names
    with and without the trailing delimiter are the same folder.
    """
    d = F.coalesce(F.col("delimiter"), F.lit("/"))
    t = _explode_targets(sensors, "bucket", "delimiter").filter(F.col("bucket").isNotNull() & F.col("target").isNotNull())
    trimmed = F.when(
        (F.length(d) > 0) & F.col("target").endswith(d), F.expr("substring(target, 1, length(target) - length(coalesce(delimiter, '/')))")
    ).otherwise(F.col("target"))
    return t.select("sensor_id", "bucket", F.concat(trimmed, d).alias("prefix")).dropDuplicates()


def folder_gates(sensors: DataFrame, objects: DataFrame) -> DataFrame:
    """Each folder must exist one level below its parent: some current key starts with it."""
    t = folder_targets(sensors)
    per_t = t.join(prefix_counts(t, objects), ["bucket", "prefix"], "left")
    per = per_t.groupBy("sensor_id").agg(F.min("n").alias("least"))
    out = sensors.select("sensor_id", "targets", "bucket").join(per, "sensor_id", "left")
    status = (
        F.when(_empty_targets() | F.col("bucket").isNull(), F.lit(ERROR))
        .when(F.col("least") > 0, F.lit(SUCCESS))
        .otherwise(F.lit(PENDING))
    )
    return out.select("sensor_id", status.alias("status"))


def first_targets(sensors: DataFrame, *keep: str) -> DataFrame:
    """Each sensor's first target as ``bucket``, ``pattern`` and ``wild``, null where it has none."""
    wild = F.coalesce("wildcard_match", F.lit(False)).alias("wild")
    return sensors.select("sensor_id", "bucket", F.get(F.col("targets"), 0).alias("pattern"), wild, *keep)


def condition_gates(
    sensors: DataFrame, objects: DataFrame, condition: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """A user's condition over all objects that a sensor's first target matches, taken together.

    ``condition(matches, by)`` gets the matches of all distinct targets, with every column of
    ``objects``, and the columns ``by`` that tell targets apart. It returns one row for each
    target with ``by``, the boolean ``holds`` and whatever evidence it likes, which the verdicts
    keep. Sensors that share a target share its matches. A target without matches is pending.
    """
    by = ["bucket", "pattern", "wild"]
    asked = first_targets(sensors, _empty_targets().alias("no_targets"))
    matches = target_objects(asked.filter("bucket is not null and pattern is not null"), objects)
    counts = matches.groupBy(*by).agg(F.count(F.lit(1)).alias("n_matches"))
    judged = condition(matches, by)
    out = asked.join(counts, by, "left").join(judged, by, "left")
    status = (
        F.when(F.col("bucket").isNull() | F.col("no_targets"), F.lit(ERROR))
        .when((F.col("n_matches") > 0) & F.col("holds"), F.lit(SUCCESS))
        .otherwise(F.lit(PENDING))
    )
    evidence = [c for c in judged.columns if c not in (*by, "holds")]
    return out.select("sensor_id", F.coalesce("n_matches", F.lit(0)).alias("n_matches"), *evidence, status.alias("status"))


def size_gates(sensors: DataFrame, objects: DataFrame) -> DataFrame:
    """A size condition over the objects the first target matches, under ``any`` or ``all``."""
    by = ["bucket", "pattern", "wild"]
    s = first_targets(sensors, "min_size_bytes").filter("bucket is not null and pattern is not null")
    matches = target_objects(s, objects.select("bucket", "key", "size"))
    counts = matches.groupBy(*by).agg(F.count(F.lit(1)).alias("n_matches"))
    # Sizes are tested once for each distinct target and limit, not for each sensor.
    limits = s.select(*by, "min_size_bytes").dropDuplicates().join(matches, by).filter("size >= min_size_bytes")
    passing = limits.groupBy(*by, "min_size_bytes").agg(F.count(F.lit(1)).alias("n_passing"))
    per = s.join(counts, by, "left").join(passing, [*by, "min_size_bytes"], "left").select("sensor_id", "n_matches", "n_passing")
    out = sensors.join(per, "sensor_id", "left")
    n_m, n_p = F.coalesce("n_matches", F.lit(0)), F.coalesce("n_passing", F.lit(0))
    q = F.col("size_quantifier")
    status = (
        F.when(
            F.col("bucket").isNull() | _empty_targets() | F.get(F.col("targets"), 0).isNull()
            | F.col("min_size_bytes").isNull() | q.isNull() | ~q.isin("any", "all"),
            F.lit(ERROR),
        )
        .when(n_m == 0, F.lit(PENDING))
        .when((q == "any") & (n_p >= 1), F.lit(SUCCESS))
        .when((q == "all") & (n_p == n_m), F.lit(SUCCESS))
        .otherwise(F.lit(PENDING))
    )
    return out.select("sensor_id", n_m.cast("long").alias("n_matches"), n_p.cast("long").alias("n_passing"), status.alias("status"))


def update_gates(sensors: DataFrame, objects: DataFrame) -> DataFrame:
    """The object must have been modified strictly after the run's cutoff.

    The cutoff is the logical date plus the schedule interval. A missing object is an error.
    """
    s = sensors.select(
        "sensor_id", "bucket", F.get(F.col("targets"), 0).alias("key"),
        (F.col("logical_date") + F.make_dt_interval(secs=F.col("schedule_interval_s").cast("double"))).alias("cutoff"),
    )
    j = s.join(objects.select("bucket", "key", "last_modified"), ["bucket", "key"], "left")
    status = (
        F.when(F.col("bucket").isNull() | F.col("key").isNull() | F.col("last_modified").isNull(), F.lit(ERROR))
        .when(F.col("last_modified") > F.col("cutoff"), F.lit(SUCCESS))
        .otherwise(F.lit(PENDING))
    )
    return j.select("sensor_id", "cutoff", "last_modified", status.alias("status"))


def sftp_gates(sensors: DataFrame, objects: DataFrame) -> DataFrame:
    """Pick the first name in sorted order that matches in one directory, then require freshness.

    Candidates are keys equal to the directory followed by a non-empty name without ``/``.
    The chosen file's time, cut to whole seconds, must be at or after ``newer_than``.
    """
    s = sensors.select(
        "sensor_id", "bucket", F.get(F.col("targets"), 0).alias("dir"), "file_pattern", "newer_than"
    ).filter(F.col("bucket").isNotNull() & F.col("dir").isNotNull())
    s = s.withColumn("dirp", P.directory_of(F.col("dir")))
    regexes = s.select(F.col("file_pattern").alias("fp")).dropDuplicates().withColumn(
        "regex", F.coalesce(P.wildcard_regex_udf(F.col("fp")), F.lit("(?s)^.*$"))
    )
    s = s.join(regexes, F.col("file_pattern").eqNullSafe(F.col("fp"))).drop("fp")
    objs = objects.select("bucket", "key", "last_modified", P.directory_of(F.col("key")).alias("dirp"))
    cand = s.join(objs, ["bucket", "dirp"])
    name = F.expr("substring(key, length(dir) + 1)")
    cand = cand.filter(F.col("key").startswith(F.col("dir")) & (F.length(name) > 0) & ~name.contains("/"))
    cand = cand.filter(F.regexp_like(name, F.col("regex")))
    chosen = cand.groupBy("sensor_id").agg(F.min(F.struct(name.alias("name"), "key", "last_modified")).alias("c"))
    out = sensors.select("sensor_id", "bucket", "targets", "newer_than").join(chosen, "sensor_id", "left")
    fresh = F.col("newer_than").isNull() | (F.date_trunc("second", F.col("c.last_modified")) >= F.col("newer_than"))
    status = (
        F.when(F.col("bucket").isNull() | _empty_targets() | F.get(F.col("targets"), 0).isNull(), F.lit(ERROR))
        .when(F.col("c").isNull(), F.lit(PENDING))
        .when(fresh, F.lit(SUCCESS))
        .otherwise(F.lit(PENDING))
    )
    return out.select("sensor_id", F.col("c.key").alias("chosen_key"), status.alias("status"))
