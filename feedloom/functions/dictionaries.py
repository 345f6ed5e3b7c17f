"""Compile the entity and topic dictionaries into column expressions.

The dictionaries are small, ordered configuration tables (tens of entries).
They are read once on the driver, behind a size check, and turned into
literal ``CASE``/``array`` expressions, so tagging stays inside whole-stage
codegen with no join and no Python in the row path. Entity terms of ordinary text are tested with ``contains`` on the text
lower-cased once; only rare texts fall back to a Unicode regex scan.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import any_literal

# Upper bounds on a dictionary that becomes one expression. Larger ones stay tables (see
# ``operators.directory``).
MAX_ENTRIES = 5_000
MAX_TERMS = 5_000

# Label of items no topic keyword matches.
OTHER_TOPIC = "Other"


class LargeDictionary(ValueError):
    """The dictionary has too many terms for one expression."""


@dataclass(frozen=True)
class Entry:
    ordinal: int
    name: str
    terms: tuple[str, ...]


def read_dictionary(df: DataFrame, name_col: str, terms_col: str) -> list[Entry]:
    """Collect an ordered dictionary table after checking that it is small."""
    rows = (df.select("ordinal", name_col, terms_col)
            .where(F.col("ordinal").isNotNull() & F.col(name_col).isNotNull())
            .limit(MAX_ENTRIES + 1).collect())
    if len(rows) > MAX_ENTRIES:
        raise LargeDictionary(f"dictionary has more than {MAX_ENTRIES} entries")
    entries = sorted((Entry(int(r[0]), r[1], tuple(t for t in (r[2] or []) if t is not None))
                      for r in rows), key=lambda e: e.ordinal)
    if sum(len(e.terms) for e in entries) > MAX_TERMS:
        raise LargeDictionary(f"dictionary has more than {MAX_TERMS} terms")
    return entries




def _stable_char(ch: str) -> bool:
    low = ch.lower()
    return len(low) == 1 and ch.upper().lower() == low and ch != "\u03a3"


@functools.cache
def _unstable_chars() -> tuple[str, ...]:
    """Characters whose lower case does not stand for their whole case class.

    A character is listed when lower-casing it gives more than one character, or when
    lower-casing its upper case gives something else (long s, dotless i, final sigma,
    micro sign, Greek symbol variants, sharp s...). Capital sigma is listed as well,
    because lower-casing a whole string turns it into a final sigma at word ends.
    """
    return tuple(chr(c) for c in range(0x80, 0x30000) if not _stable_char(chr(c)))




def _case_partners(a: str, b: str) -> bool:
    return a == b or a.upper() == b.upper() or a.lower() == b.lower()


def risky_chars(terms: list[str]) -> str | None:
    """Regex class of text characters that can defeat a lower-cased substring test.

    These are the unstable characters that a case-insensitive match may pair with a
    character of some term, plus dotted capital I (its lower case has two
    characters). A text free of them finds a stable term by "lower-cased text
    contains lower-cased term" exactly when a case-insensitive match under simple
    case folding does. None when no character is risky.
    """
    term_chars = {c for t in terms for c in t}
    risky = {u for u in _unstable_chars() if any(_case_partners(u, d) for d in term_chars)}
    risky.add("\u0130")
    return "[" + "".join("\\x{%x}" % ord(c) for c in sorted(risky)) + "]"


def _stable(term: str) -> bool:
    """True when ``term`` has no character of unstable case."""
    return all(_stable_char(c) for c in term)



def with_first_entity(df: DataFrame, entries: list[Entry], text: Column,
                      name: str = "entity") -> DataFrame:
    """Add column ``name``: the smallest-ordinal entry with a term that is a substring of ``text``.

    Terms are used verbatim and compared with Unicode simple case folding; an
    entry without terms never matches. Null when nothing matches.

    Two exact paths. In texts without a risky character (see :func:`risky_chars`;
    the usual case), terms are found with ``contains`` on the text lower-cased
    once, a fast byte search, in one ``CASE`` chain in dictionary order. Other
    texts scan all terms with a case-insensitive Unicode regex in one higher-order
    function over a literal array, so that rare path adds little generated code.
    The text and its lower case are separate columns: inside a conditional branch
    Spark would not share one lower-casing between the terms.
    """
    usable = [e for e in entries if e.terms]
    if not usable:
        return df.withColumn(name, F.lit(None).cast("string"))
    staged = (df.withColumn("_fe_text", text)
              .withColumn("_fe_low", F.lower(F.col("_fe_text"))))
    raw, low = F.col("_fe_text"), F.col("_fe_low")
    plain = ~raw.rlike(risky_chars([t for e in usable for t in e.terms]))

    def fast(e: Entry) -> Column:
        cond = None
        for t in e.terms:
            hit = (low.contains(F.lit(t.lower())) if _stable(t)
                   else raw.rlike(any_literal([t])))
            cond = hit if cond is None else (cond | hit)
        return cond

    chain = None
    for e in usable:
        chain = (F.when(fast(e), F.lit(e.name)) if chain is None
                 else chain.when(fast(e), F.lit(e.name)))
    return (staged.withColumn(name, F.when(plain, chain).otherwise(_scan_terms(usable, raw)))
            .drop("_fe_text", "_fe_low"))


def with_matching_terms(df: DataFrame, entries: list[Entry], text: Column, name: str) -> DataFrame:
    """Add column ``name``: every ``(ordinal, term)`` of the dictionary whose term occurs in ``text``.

    Same matching and the same two paths as :func:`with_first_entity`: terms are looked up
    in the text's lower case, which is worked out once a row; only texts with a risky
    character are tested with one regex a term.
    """
    found_type = "array<struct<ordinal:int,term:string>>"
    terms = [(e.ordinal, t) for e in entries for t in dict.fromkeys(e.terms)]
    if not terms:
        return df.withColumn(name, F.array().cast(found_type))
    staged = (df.withColumn("_mt_text", text)
              .withColumn("_mt_low", F.lower(F.col("_mt_text"))))
    raw, low = F.col("_mt_text"), F.col("_mt_low")
    plain = ~raw.rlike(risky_chars([t for _, t in terms]))
    listed = F.array(*[F.struct(F.lit(o).alias("ordinal"), F.lit(t).alias("term"),
                                F.lit(any_literal([t])).alias("regex")) for o, t in terms])
    fast = F.array_compact(F.array(*[
        F.when(low.contains(F.lit(t.lower())) if _stable(t) else raw.rlike(any_literal([t])), F.lit(i))
        for i, (_, t) in enumerate(terms)]))
    slow = F.filter(listed, lambda x: F.regexp_like(raw, x["regex"]))
    found = F.when(plain, F.transform(fast, lambda i: F.get(listed, i))).otherwise(slow)
    return (staged.withColumn(name, F.transform(found, lambda x: F.struct(
        x["ordinal"].alias("ordinal"), x["term"].alias("term"))).cast(found_type))
            .drop("_mt_text", "_mt_low"))


def _scan_terms(usable: list[Entry], text: Column) -> Column:
    """First entry by ordinal with a term matching ``text`` case-insensitively (regex)."""
    terms = F.array(*[
        F.struct(F.lit(e.ordinal).alias("ordinal"), F.lit(any_literal([t])).alias("regex"))
        for e in usable for t in e.terms])
    found = F.filter(terms, lambda x: F.regexp_like(text, x["regex"]))
    best = F.array_min(F.transform(found, lambda x: x["ordinal"]))
    names: list[Column] = []
    for e in usable:
        names += [F.lit(e.ordinal), F.lit(e.name)]
    return F.when(best.isNotNull(), F.try_element_at(F.create_map(*names), best))


def topic_set(entries: list[Entry], lowered_text: Column, other: str = OTHER_TOPIC) -> Column:
    """Topics, in dictionary order, having a lower-cased keyword inside ``lowered_text``.

    ``lowered_text`` must already be lower-cased. Entries without keywords never
    match; no match gives ``[other]``. The result is never empty and has no repeats.
    """
    flags = []
    for e in entries:
        if not e.terms:
            continue
        cond = None
        for kw in e.terms:
            hit = lowered_text.contains(F.lower(F.lit(kw)))
            cond = hit if cond is None else (cond | hit)
        flags.append(F.when(cond, F.lit(e.name)))
    if not flags:
        return F.array(F.lit(other))
    found = F.array_distinct(F.array_compact(F.array(*flags)))
    return F.when(F.size(found) == 0, F.array(F.lit(other))).otherwise(found)


def topic_rank(entries: list[Entry], topic: Column, other: str = OTHER_TOPIC) -> Column:
    """Dictionary ordinal of ``topic``; ``other`` sorts after every listed topic unless listed."""
    pairs: list[Column] = []
    seen: set[str] = set()
    for e in entries:
        if e.name not in seen:
            seen.add(e.name)
            pairs += [F.lit(e.name), F.lit(e.ordinal)]
    last = max((e.ordinal for e in entries), default=0) + 1
    lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
    return F.coalesce(F.try_element_at(lookup, topic),
                      F.when(topic == F.lit(other), F.lit(last)),
                      F.lit(last + 1))
