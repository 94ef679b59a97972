"""The shape of SQL text: what stays the same when a query is run again with other literals."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \\t\\r\\n"
# Text in double quotes or backquotes; what never closes runs to the end.
QUOTED_NAME = r'"[^"]*+(?:"|\z)|`[^`]*+(?:`|\z)'
LINE_COMMENT = r"--[^\r\n]*+"
BLOCK_COMMENT = r"/\*(?s:.*?)(?:\*/|\z)"
QUOTED_TEXT = r"'[^']*+(?:'|\z)"
PIECE = f"{LINE_COMMENT}|{BLOCK_COMMENT}|{QUOTED_TEXT}|{QUOTED_NAME}|[^-/'\"`]++|[-/]"
NUMBER = r"(?<![\p{L}\p{N}_])[0-9]+(?:\.[0-9]+)?"
TOKEN = f"{QUOTED_NAME}|'+|[{SPACES}]+|[^\"`'{SPACES}]++"


def _is_name(piece: Column) -> Column:
    return piece.startswith('"') | piece.startswith("`")


def query_shape(text: Column) -> Column:
    """``text`` without its comments, with ``?`` for each quoted text and number, lower-case outside
    quotes and with single spaces. Names in double quotes or backquotes stay as they are.

    The text is cut into pieces once from left to right, so that a quote inside a comment, or a
    comment inside quotes, opens nothing. Two single quotes that stand for one end a piece
    and begin the next: each quoted piece first becomes a single quote, and a row of
    those is one literal.
    """
    def plain(piece: Column) -> Column:
        lower = F.translate(piece, string.ascii_uppercase, string.ascii_lowercase)
        return F.regexp_replace(lower, NUMBER, "?")

    def reduced(piece: Column) -> Column:
        comment = piece.startswith("--") | piece.startswith("/*")
        return F.when(comment, " ").when(piece.startswith("'"), "'").when(_is_name(piece), piece).otherwise(plain(piece))

    def spaced(token: Column) -> Column:
        return F.when(token.rlike(f"^[{SPACES}]"), " ").when(token.startswith("'"), "?").otherwise(token)

    joined = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), reduced), "")
    tokens = F.transform(F.regexp_extract_all(joined, F.lit(TOKEN), F.lit(0)), spaced)
    # Spaces at either end are tokens of their own; an unclosed name keeps those inside it.
    started = F.when(F.get(tokens, F.lit(0)) == " ", F.slice(tokens, 2, F.size(tokens))).otherwise(tokens)
    ended = F.when(F.try_element_at(started, F.lit(-1)) == " ", F.slice(started, 1, F.size(started) - 1)).otherwise(started)
    return F.array_join(ended, "")
