"""Running SQL scripts and bound statements on Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def split_statements(script: str) -> list[str]:
    """Split a script on top-level ``;``, keeping quoted text and comments intact.

    A script that opens a ``BEGIN ... END`` compound block is one statement and is not split.
    Empty statements are dropped.
    """
    text = script.strip()
    if text[:5].upper() == "BEGIN" and (len(text) == 5 or not text[5].isalnum()):
        return [text.rstrip(";").strip()]
    out, cur = [], []
    i, n = 0, len(script)
    quote = None
    while i < n:
        c = script[i]
        nxt = script[i + 1] if i + 1 < n else ""
        if quote:
            cur.append(c)
            if c == "\\" and quote != "`" and nxt:
                cur.append(nxt)
                i += 2
                continue
            if c == quote:
                quote = None
        elif c in ("'", '"', "`"):
            quote = c
            cur.append(c)
        elif c == "-" and nxt == "-":
            end = script.find("\n", i)
            end = n if end < 0 else end
            cur.append(script[i:end])
            i = end
            continue
        elif c == "/" and nxt == "*":
            end = script.find("*/", i + 2)
            end = n if end < 0 else end + 2
            cur.append(script[i:end])
            i = end
            continue
        elif c == ";":
            out.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    out.append("".join(cur))
    return [s.strip() for s in out if _has_code(s)]


def _has_code(stmt: str) -> bool:
    """Whether a statement holds more than white space and comments."""
    body = []
    for line in stmt.splitlines():
        body.append(line.split("--", 1)[0])
    text = "\n".join(body)
    while "/*" in text:
        a = text.index("/*")
        b = text.find("*/", a + 2)
        text = text[:a] + ("" if b < 0 else text[b + 2:])
    return bool(text.strip())


def run_sql(
    spark: SparkSession,
    statements: str | Sequence[str],
    args: Mapping | Sequence | None = None,
    return_last: bool = True,
) -> DataFrame | list[DataFrame]:
    """Run statements in order, binding ``args`` as parameters, never pasting them into text.

    ``statements`` is a list, or a script split on top-level ``;``. A failing statement raises
    and the ones after it do not run. Returns the last statement's result, or all results.
    """
    stmts = split_statements(statements) if isinstance(statements, str) else [s for s in statements if s.strip()]
    results = []
    for stmt in stmts:
        results.append(spark.sql(stmt, args=args) if args else spark.sql(stmt))
    if return_last:
        return results[-1] if results else None
    return results
