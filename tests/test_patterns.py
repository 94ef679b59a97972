"""Pattern translation: shell-style patterns against Python's fnmatch, path globs by cases."""

from __future__ import annotations

import fnmatch
import random

import pytest
from pyspark.sql import functions as F

from tollgate.functions import patterns as P

ALPHABET = "ab/.*?[]!-"


def _random_cases(n: int, seed: int = 7):
    rnd = random.Random(seed)
    cases = []
    for _ in range(n):
        pat = "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 6)))
        key = "".join(rnd.choice("ab/.-[]!") for _ in range(rnd.randint(0, 6)))
        cases.append((pat, key))
    # hand-picked corner cases: unclosed bracket, negation, ranges, crossing slashes
    cases += [("a[", "a["), ("[!a]", "b"), ("[!a]", "a"), ("[a-b]x", "bx"), ("*", "a/b"), ("a*b", "a/x/b"),
              ("[]]", "]"), ("[!]]", "a"), ("[b-a]", "a"), ("?", "/"), ("a?c", "a/c"), ("\\*", "\\x")]
    return cases


def test_wildcard_matches_fnmatch(spark):
    cases = _random_cases(400)
    df = spark.createDataFrame(cases, "pattern STRING, key STRING")
    got = df.select(
        "pattern", "key", F.regexp_like(F.col("key"), P.wildcard_regex_udf(F.col("pattern"))).alias("m")
    ).collect()
    bad = [(r.pattern, r.key, r.m) for r in got if r.m != fnmatch.fnmatchcase(r.key, r.pattern)]
    assert not bad, bad[:10]


@pytest.mark.parametrize(
    "pattern,recursive,path,want",
    [
        ("/b/dir/*.csv", False, "/b/dir/x.csv", True),
        ("/b/dir/*.csv", False, "/b/dir/sub/x.csv", False),
        ("/b/dir/*", False, "/b/dir/sub/x.csv", True),  # the directory sub matches and holds a file
        ("/b/dir/*", False, "/b/dir/.hidden", False),
        ("/b/dir/.*", False, "/b/dir/.hidden", True),
        ("/b/**/x.csv", True, "/b/dir/sub/x.csv", True),
        ("/b/**/x.csv", True, "/b/x.csv", True),
        ("/b/**/x.csv", False, "/b/dir/sub/x.csv", False),
        ("/b/**/x.csv", False, "/b/dir/x.csv", True),
        ("/b/**", True, "/b/dir/.h/x", True),
        ("/b/**", True, "/b/.h/x", True),
        ("/b/*/x", False, "/b/.h/x", False),
        ("/b/dir", False, "/b/dir/any/file", True),
        ("/b/dir/", False, "/b/dir/file", True),
        ("/b/d?r/[a-c]*", False, "/b/dir/b1", True),
        ("/b/d?r/[!a-c]*", False, "/b/dir/b1", False),
    ],
)
def test_glob_cases(pattern, recursive, path, want):
    import re

    java = P.glob_regex(pattern, recursive)
    py = re.sub(r"\\x\{([0-9a-f]+)\}", lambda m: re.escape(chr(int(m.group(1), 16))), java)
    assert bool(re.match(py, path)) == want


def test_directory_prefixes(spark):
    df = spark.createDataFrame([("a/b/c.txt",), ("x",), ("a//b/",), ("/p/q",)], "k STRING")
    got = [r.d for r in df.select(P.directory_prefixes(F.col("k")).alias("d")).collect()]
    assert got == [["", "a/", "a/b/"], [""], ["", "a/", "a//", "a//b/"], ["", "/", "/p/"]]
