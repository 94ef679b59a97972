"""Shell-style and path-glob patterns as Java regular expressions, and prefix helpers for joins.

Patterns live in sensor rows, so they are translated once per distinct pattern (a small table)
by a vectorised Python function; the matching itself runs in the JVM with ``rlike``.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WILDCARD_START = r"^([^*?\[]*)"


def _char(c: str) -> str:
    """One literal character as a Java regex escape, safe inside and outside classes."""
    return "\\x{%x}" % ord(c)


def _class(body: str, negated: bool, exclude_slash: bool) -> str:
    """A bracket class: single characters and ``a-z`` ranges. A reversed range matches nothing."""
    items: list[str] = []
    k = 0
    while k < len(body):
        if k + 2 < len(body) and body[k + 1] == "-":
            lo, hi = body[k], body[k + 2]
            if lo <= hi:
                items.append(_char(lo) + "-" + _char(hi))
            k += 3
        else:
            items.append(_char(body[k]))
            k += 1
    if not items:
        return ("[^/]" if exclude_slash else ".") if negated else "(?!)"
    if negated:
        return "[^" + "".join(items) + ("/" if exclude_slash else "") + "]"
    cls = "[" + "".join(items) + "]"
    return "(?!/)" + cls if exclude_slash else cls


def _translate(pat: str, path_mode: bool) -> str:
    """Translate one pattern (or one path segment) to regex text, without anchors."""
    any_run = "[^/]*" if path_mode else ".*"
    any_one = "[^/]" if path_mode else "."
    out: list[str] = []
    i, n = 0, len(pat)
    while i < n:
        c = pat[i]
        i += 1
        if c == "*":
            if not out or out[-1] != any_run:
                out.append(any_run)
        elif c == "?":
            out.append(any_one)
        elif c == "[":
            # Where a class ends is found as Python's own fnmatch does: a first "]" is one of its characters.
            j = i
            negated = j < n and pat[j] == "!"
            if negated:
                j += 1
            if j < n and pat[j] == "]":
                j += 1
            while j < n and pat[j] != "]":
                j += 1
            if j >= n:
                out.append(_char("["))
            else:
                start = i + 1 if negated else i
                out.append(_class(pat[start:j], negated, path_mode))
                i = j + 1
        else:
            out.append(_char(c))
    return "".join(out)


def wildcard_regex(pattern: str) -> str:
    """Shell-style pattern over a whole key: ``*`` crosses ``/``, ``?`` is one character,
    ``[abc]``, ``[a-z]`` and ``[!abc]`` are classes, an unclosed ``[`` is literal."""
    return "(?s)^" + _translate(pattern, path_mode=False) + "$"


def glob_regex(pattern: str, recursive: bool) -> str:
    """Path glob: wildcards stop at ``/``; a ``**`` segment spans whole segments when recursive;
    a wildcard never matches a leading dot. The regex also accepts any path beneath a matching
    directory, so a directory counts when it holds a file."""
    directory_only = pattern.endswith("/") and pattern != "/"
    if directory_only:
        pattern = pattern.rstrip("/")
    segs = pattern.split("/")
    out = ""
    for idx, seg in enumerate(segs):
        last = idx == len(segs) - 1
        if seg == "**" and recursive:
            if last:
                # A trailing ``**`` also matches the folder itself, which then holds every file below.
                out += ".*"
            else:
                out += r"(?:(?!\.)[^/]*/)*"
            continue
        piece = _translate(seg, path_mode=True)
        if seg and not seg.startswith("."):
            piece = r"(?!\.)" + piece
        out += piece + ("" if last else "/")
    tail = "/.+" if directory_only else "(?:/.*)?"
    return "(?s)^" + out + tail + "$"


@pandas_udf(StringType())
def wildcard_regex_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda p: None if p is None else wildcard_regex(p))


@pandas_udf(StringType())
def glob_regex_udf(patterns: pd.Series, recursive: pd.Series) -> pd.Series:
    return pd.Series(
        [None if p is None else glob_regex(p, bool(r) if r is not None else False) for p, r in zip(patterns, recursive)]
    )


def literal_prefix(pattern: Column) -> Column:
    """Text before the first wildcard character."""
    return F.regexp_extract(pattern, "(?s)" + WILDCARD_START, 1)


def directory_of(text: Column) -> Column:
    """Text up to and including its last ``/``; empty when it has none."""
    return F.regexp_extract(text, "(?s)^(.*/)", 1)


def directory_prefixes(path: Column) -> Column:
    """Every prefix of ``path`` that ends with ``/``, plus the empty prefix.

    Joining on one of these replaces a prefix test with an equi-join: a pattern or prefix is
    cut back to its directory, and each key is exploded into its few directory levels.
    """
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, F.greatest(i, F.lit(1))), "/"), F.lit("/"))),
    )
