"""Judging page addresses by host and path rules, and by what the judged pages redirect to.

A rule names a host, with its subdomains, and the start of a path. The longest rule that fits an
address decides it. Addresses that no rule fits take the verdict of their aliases: pages joined by
redirect and canonical links form connected components, and a block anywhere in a component
reaches its members, unless one of them is allowed by a rule, which takes precedence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components

# Attributes of a tag in any order: where a page redirects to, and the address it prefers.
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh)[^>]*?\burl\s*=\s*[\"']?([^\"'>\s]+)"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical)[^>]*?\bhref\s*=\s*[\"']?([^\"'>\s]+)"
LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), *LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, as a struct of ``rule`` and ``verdict``, or null.

    Keys are a host and the start of a path, like ``example.net/en/``. Rules are part of the plan, so keep them to a few hundred.
    """
    longest = sorted(rules, key=lambda r: (len(r), r), reverse=True)
    fits = []
    for rule in longest:
        name, _, start = rule.partition("/")
        same = (host == name) | host.endswith(f".{name}")
        fits.append((same & path.startswith(f"/{start}"), rule))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(
        lambda rest, fit: F.when(fit[0], F.struct(F.lit(fit[1]).alias("rule"), F.lit(rules[fit[1]]).alias("verdict"))).otherwise(rest),
        reversed(fits), none,
    )


def _in_folder(page: Column, target: Column) -> Column:
    """The path and query of ``target``, seen from the folder of the path ``page``."""
    own, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    whole = F.concat(F.regexp_extract(page, r"(?s)^/(.*/)?", 1), own)
    names = F.split(F.regexp_replace(whole, r"(^|/)(\.\.?)$", "$1$2/"), "/")
    up = F.aggregate(names, F.array().cast("array<string>"), lambda held, name: (
        F.when(name == "..", F.slice(held, F.lit(1), F.greatest(F.size(held) - 1, F.lit(0)))).when(name == ".", held)
        .otherwise(F.concat(held, F.array(name)))
    ))
    return F.concat(F.lit("/"), F.array_join(up, "/"), rest)


def alias_links(pages: DataFrame) -> DataFrame:
    """``src`` and ``dst`` addresses of every redirect and canonical link in ``html``.

    Links without ``://`` are relative to their page's host, folder or path. Those of other schemes,
    like ``mailto:``, are left out, as are links of a page to itself.
    """
    url = F.col("url")
    target = F.explode(F.array(F.regexp_extract("html", REFRESH, 1), F.regexp_extract("html", CANONICAL, 1)))
    links = pages.filter(url.contains("://") & F.col("html").isNotNull()).select(url.alias("src"), target.alias("dst"))
    origin = F.regexp_extract("src", r"(?s)^(.*?://[^/?#]*)", 1)
    dst = F.when(F.col("dst").contains("://"), F.col("dst")).when(
        F.col("dst").startswith("//"), F.concat(F.regexp_extract("src", r"(?s)^(.*?:)//", 1), "dst")
    ).when(F.col("dst").startswith("/"), F.concat(origin, "dst")).when(
        F.col("dst").startswith("?"), F.concat(F.regexp_extract("src", r"(?s)^([^?#]*)", 1), "dst")
    ).when(~F.col("dst").rlike(r"^(#|$|[A-Za-z][A-Za-z0-9+.\-]*:)"), F.concat(origin, _in_folder(path(F.col("src")), F.col("dst"))))
    return links.select("src", dst.alias("dst")).filter("dst is not null and dst != src").distinct()


def judge(pages: DataFrame, rules: dict[str, str], links: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias`` to every page.

    ``pages`` needs ``url`` and, unless ``links`` (``src``, ``dst``) are given, ``html``. Link
    targets need not be pages themselves; rules judge them too. ``alias`` names the component of
    an address that has links. A page that no rule fits is blocked if its component holds a
    blocked address and no allowed one; otherwise it gets ``default``. A null address has an
    empty host and path and so no rule. Columns of these names are replaced.
    """
    links = (alias_links(pages) if links is None else links).checkpoint()
    members = connected_components(links)
    judged = members.withColumn("__found", rule_for(host(F.col("node")), path(F.col("node")), rules))
    verdicts = judged.groupBy("component").agg(
        F.coalesce(F.bool_or(F.col("__found.verdict") == "block"), F.lit(False)).alias("__block"),
        F.coalesce(F.bool_or(F.col("__found.verdict") == "allow"), F.lit(False)).alias("__allow"),
    )
    blocked = members.join(verdicts, "component").select(
        F.col("node").alias("__node"), F.col("component").alias("alias"), (F.col("__block") & ~F.col("__allow")).alias("__blocked")
    )
    out = pages.drop("host", "path", "rule", "verdict", "alias").join(blocked, F.col("url") == F.col("__node"), "left")
    out = out.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    out = out.withColumn("__rule", rule_for(F.col("host"), F.col("path"), rules))
    inherited = F.when(F.col("__blocked"), F.lit("block")).otherwise(F.lit(default))
    return (
        out.withColumn("rule", F.col("__rule.rule"))
        .withColumn("verdict", F.coalesce(F.col("__rule.verdict"), inherited))
        .drop("__node", "__blocked", "__rule")
    )
