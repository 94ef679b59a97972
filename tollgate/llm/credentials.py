"""Finding credentials in text, and telling live ones from examples by who else has them.

Patterns find candidates in every text. A value printed in the documents of many owners is an
example copied from a manual; one that a few owners hold looks live. Hashes of the values are
counted over the whole corpus by distinct documents and owners to tell them apart. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.storing import written

# Kinds in order: pattern, the group that holds the value, and the least length of that group.
KINDS = {
    "assign": (
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
LIVE = "live"
# A value in the documents of this many owners is an example.
EXAMPLE_OWNERS = 5
# A live value has at least this many different characters.
LEAST_CHARACTERS = 6
REDACTED = "[credential]"


def _found(text: Column, kind: str) -> Column:
    """Matches of one kind from left to right as ``(start, rank, kind, end, value)``.

    Each match is set between marks; the lengths of the parts between marks give its place in
    code points. A mark that the text has already is first changed to another control character,
    which no pattern matches.
    """
    pattern, group, least = KINDS[kind]
    marked = F.regexp_replace(F.translate(text, "\x01", "\x02"), pattern, "\x01$0\x01")
    rank = list(KINDS).index(kind)
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")

    def step(seen: Column, part: Column) -> Column:
        value = F.regexp_extract(part, pattern, group)
        end = seen["at"] + F.length(part)
        match = F.struct(
            seen["at"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value")
        )
        keep = seen["inside"] & (F.length(part) >= least) & (F.length(value) >= least)
        return F.struct(
            end.alias("at"), (~seen["inside"]).alias("inside"),
            F.when(keep, F.array_append(seen["found"], match)).otherwise(seen["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), empty.alias("found"))
    return F.aggregate(F.split(marked, "\x01"), start, step, lambda seen: seen["found"])


def candidates(text: Column | str) -> Column:
    """All matches in a text by start, then kind; none for a null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_sort(F.concat(*[_found(text, kind) for kind in KINDS]))


def value_owners(found: DataFrame, owner: str) -> DataFrame:
    """``value_hash``, ``documents`` and ``owners`` of every candidate value.

    ``found`` has one row for each document with its ``__candidates``. Values are counted once for
    each document and owner before they are counted over owners, so a value in very many
    documents is spread out. A null owner counts as one owner.
    """
    values = found.select(owner, F.explode(F.array_distinct(F.transform("__candidates", lambda c: F.sha2(c["value"], 256)))).alias("value_hash"))
    by_owner = values.groupBy("value_hash", owner).agg(F.count(F.lit(1)).alias("documents"))
    return by_owner.groupBy("value_hash").agg(F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("owners"))


def _with_live(found: DataFrame, owner: str, example_owners: int) -> DataFrame:
    """Add ``__live``, the distinct live values of each row; ``found`` must give the same rows each time."""
    examples = value_owners(found, owner).filter(F.col("owners") >= example_owners).select("value_hash", F.lit(True).alias("example"))
    varied = F.filter("__candidates", lambda c: F.size(F.array_distinct(F.split(c["value"], ""))) >= LEAST_CHARACTERS)
    values = found.select("__row", F.explode(F.array_distinct(varied["value"])).alias("value"))
    live = (
        values.withColumn("value_hash", F.sha2("value", 256)).join(examples, "value_hash", "left")
        .filter("example is null").groupBy("__row").agg(F.collect_list("value").alias("__live"))
    )
    return found.join(live, "__row", "left").withColumn("__live", F.coalesce("__live", F.array().cast("array<string>")))


def scan(docs: DataFrame, owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``doc_id``, ``owner`` and ``spans`` of every row of ``docs``, which needs ``text`` too.

    ``spans`` has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``value`` of every
    match, and again with kind ``live`` for values that look live, by start and then kind. Rows
    without matches have an empty array. Texts are read once and not shuffled.
    """
    found = docs.select(
        F.monotonically_increasing_id().alias("__row"), "doc_id", F.col(owner).alias("owner"), candidates("text").alias("__candidates")
    ).checkpoint()
    judged = _with_live(found, "owner", example_owners)
    live = F.transform(
        F.filter("__candidates", lambda c: F.array_contains("__live", c["value"])),
        lambda c: c.withField("rank", F.lit(len(KINDS))).withField("kind", F.lit(LIVE)),
    )
    return judged.select("doc_id", "owner", F.array_sort(F.concat("__candidates", F.array_distinct(live))).alias("spans"))


def redact(docs: DataFrame, owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``docs`` with every live value in ``text`` replaced; examples and all other columns stay.

    Texts are searched once and stored with what was found; only those with candidates are shuffled.
    """
    found = written(docs.withColumns({"__row": F.monotonically_increasing_id(), "__candidates": candidates("text")}), "candidates")
    by_length = F.array_sort("__live", lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(by_length, F.col("text"), lambda text, value: F.replace(text, value, F.lit(REDACTED)))
    judged = _with_live(found.filter(F.size("__candidates") > 0), owner, example_owners).withColumn("text", clean)
    return found.filter(F.size("__candidates") == 0).select(*docs.columns).unionByName(judged.select(*docs.columns))
