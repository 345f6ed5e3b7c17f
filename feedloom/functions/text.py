"""Column expressions for matching and formatting text.

Three matching modes are used by the feed rules, each a literal Java regex
that Spark compiles once per task:

* allow-list: an anchored prefix, case ignored;
* keywords: whole words, where the neighbouring characters must not be a
  letter, digit or underscore of any script;
* aliases: plain substrings, with no word boundaries.

Case is ignored with Unicode simple case folding (``(?iu)``); ``(?i)`` alone
would fold ASCII only and miss letters such as ``É``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that a whole word can't have beside it. The letter outside the basic plane
# makes Java look behind by code points; else it would see half of such a letter.
WORD_CHAR = "[\\p{L}\\p{N}_\U0001D400]"

# Unicode white space (the White_Space property): tabs, line breaks, no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def quote_literal(text: str) -> str:
    """Escape ``text`` so a Java (or RE2) regex matches it literally.

    Java takes the dotted capital and the dotless small i for cases of ``i``; simple case
    folding doesn't, so every kind of i is matched with its own cases only.
    """
    out = []
    for ch in text:
        code = ord(ch)
        if ch in "iI\u0130\u0131":
            out.append("(?-i:[iI])" if ch in "iI" else f"(?-i:{ch})")
            continue
        if code < 0x20 or code == 0x7F:
            out.append("\\x{%x}" % code)
        elif ch.isascii() and not ch.isalnum() and ch not in " _":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def any_literal(terms: Iterable[str]) -> str:
    """Case-insensitive pattern matching any of ``terms`` as a substring."""
    return "(?iu)(?:" + "|".join(quote_literal(t) for t in terms) + ")"


def any_whole_word(terms: Iterable[str]) -> str:
    """Case-insensitive pattern matching any of ``terms`` as a whole word or phrase."""
    alternation = "|".join(quote_literal(t) for t in terms)
    return f"(?iu)(?<!{WORD_CHAR})(?:{alternation})(?!{WORD_CHAR})"


def url_prefix_pattern(site: str, sections: Iterable[str]) -> str:
    """Anchored pattern: ``http(s)://`` + ``site/`` + one of ``sections`` + ``/``."""
    site = site.strip().rstrip("/")
    section_alt = "|".join(quote_literal(s) for s in sections)
    return f"(?iu)^https?://{quote_literal(site)}/(?:{section_alt})/"


def joined(*cols: Column | str) -> Column:
    """``a + ' ' + b + ...`` with nulls read as empty text (``concat_ws`` would skip them)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(" "))
        parts.append(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")))
    return F.concat(*parts)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null becomes empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.coalesce(c, F.lit("")), _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True when the text is null or holds no non-white-space character."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | ~c.rlike(r"(?U)\S")


def html_escape(col: Column | str) -> Column:
    """Escape ``& < > " '`` for HTML, ``&`` first; null becomes empty."""
    c = F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                        ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def slug(col: Column | str, prefix: str = "tab-") -> Column:
    """``prefix`` + the text with each code point outside ``[a-zA-Z0-9_-]`` turned into ``-``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(prefix), F.regexp_replace(c, r"[^a-zA-Z0-9_\-]", "-"))


def iso_utc(col: Column | str) -> Column:
    """Timestamp as ISO-8601 text to the second with a ``+00:00`` offset (session in UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssxxx")


def parse_iso(col: Column | str) -> Column:
    """ISO-8601 text with an offset to a timestamp; unparsable text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c)


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def ordered_join(value: str, separator: str, *order_by: str) -> Column:
    """Aggregate: the group's ``value`` texts in ``order_by`` order, joined by ``separator``.

    ``value`` and ``order_by`` are column names or SQL expressions; null values are skipped.
    """
    return F.expr(f"listagg({value}, {sql_string(separator)}) "
                  f"WITHIN GROUP (ORDER BY {', '.join(order_by)})")
