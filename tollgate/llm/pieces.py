"""Cutting texts into independent pieces and encoding every distinct piece once per worker.

Byte-level vocabularies encode a text run by run: no token crosses from a character that is not
white space into white space. A text may therefore be cut before every space that follows such a
character, each piece encoded alone, and the ids joined. Words repeat far more often than texts,
so each Python worker remembers the ids of the pieces it has met.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Callable, Iterable, Iterator
from typing import TYPE_CHECKING

from pyspark import cloudpickle

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of pieces and ids that a worker remembers between tasks. Other pieces are encoded again.
REMEMBERED_BYTES = 48 << 20
ENTRY_BYTES = 190  # what an entry takes besides its characters and ids
# Characters encoded together, which bounds what a worker holds beyond the remembered pieces.
GROUP_CHARS = 500_000

CUT = re.compile(r"(?<!\s)(?= )")


def worker_state(key: str, make: Callable[[], object]) -> object:
    """The object stored under ``key`` in this Python process, made on first use.

    Spark reuses Python workers between tasks, but unpickles a function anew for each one;
    what is stored here survives until the worker ends.
    """
    state = sys.modules.setdefault("tollgate_worker_state", types.ModuleType("tollgate_worker_state")).__dict__
    if key not in state:
        state[key] = make()
    return state[key]


class Remembered(dict):
    """Ids of pieces, up to ``REMEMBERED_BYTES`` in all; the first ones stay, as frequent pieces come early."""

    held = 0

    def remember(self, new: dict[str, bytes]) -> None:
        for piece, ids in new.items():
            if self.held >= REMEMBERED_BYTES:
                return
            if not piece[-1:].isspace():
                self[piece] = ids
                self.held += ENTRY_BYTES + len(piece) + len(ids)

    def forget(self) -> None:
        self.clear()
        self.held = 0


def make_tokenizer(tokenizer: str) -> Tokenizer:
    """A tokenizer of the ``tokenizers`` library, for which special tokens in a text are ordinary text.

    It encodes on one thread: Spark runs a task on every core, and each thread would keep memory.
    """
    import tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    made = tokenizers.Tokenizer.from_str(tokenizer)
    made.encode_special_tokens = True
    return made


def cut(text: str) -> list[str]:
    """``text`` cut before each space that follows a character other than white space."""
    return CUT.split(text)


def cut_at_spaces(text: str) -> list[str]:
    """``text`` cut before every space: several times faster than ``cut``, and equal to it unless
    a piece before the last ends in white space."""
    return cut(text) if "\0" in text else text.replace(" ", "\0 ").split("\0")


def encode_texts(
    texts: Iterable[str | None], known: Remembered, encode: Callable[[list[str]], Iterable[bytes]]
) -> Iterator[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers; a null text has none.

    ``encode`` gives the ids of pieces that ``known`` lacks, which then remembers them.
    """

    def flush(group: list[list[str]]) -> Iterator[bytes]:
        found = [list(map(known.get, pieces)) for pieces in group]
        for n, ids in enumerate(found):
            # Pieces that end in white space are never remembered, so a wrong cut shows here.
            if None in ids and any(i is None and p[-1:].isspace() for p, i in zip(group[n], ids, strict=True)):
                group[n] = cut("".join(group[n]))
                found[n] = list(map(known.get, group[n]))
        missing = list(
            {p for pieces, ids in zip(group, found, strict=True) if None in ids
             for p, i in zip(pieces, ids, strict=True) if i is None}
        )
        new = dict(zip(missing, encode(missing), strict=True))
        for pieces, ids in zip(group, found, strict=True):
            yield b"".join(ids if None not in ids else [new[p] if i is None else i for p, i in zip(pieces, ids, strict=True)])
        known.remember(new)

    group, chars = [], 0
    for text in texts:
        group.append(cut_at_spaces(text) if text else [])
        chars += len(text or "")
        if chars >= GROUP_CHARS:
            yield from flush(group)
            group, chars = [], 0
    yield from flush(group)
