"""Compare texts without regard to case, as a column that can be a join key."""

from __future__ import annotations

import functools
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded_char(char: str) -> str:
    """A character under Unicode simple case folding, which never changes a text's length."""
    return next((c for c in (char.casefold(), char.lower()) if len(c) == 1), char)


@functools.cache
def _changed() -> tuple[str, str]:
    """All characters that folding changes, and what they become."""
    every = (chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    pairs = [(c, folded_char(c)) for c in every if folded_char(c) != c]
    return "".join(c for c, _ in pairs), "".join(f for _, f in pairs)


def fold_case(text: Column) -> Column:
    """``text`` under Unicode simple case folding: equal for texts that differ in case only."""
    return F.translate(text, *_changed())
