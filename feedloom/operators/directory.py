"""Tag hits from a directory of names too large to compile into one expression.

Each name gets a key: the one of its runs of a few characters that the fewest names have. A
text that holds the name holds the key, so an equality join of the texts' runs of characters
with the keys finds the names that may occur; only these are looked for in the text. The
directory stays a table, and Spark sends its keys to the texts only if they are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.folding import fold_case
from feedloom.session import stage

#: Lengths of keys; a name takes the longest that fits.
KEY_LENGTHS = (8, 4, 2, 1)


def char_runs(text: Column, length: int) -> Column:
    """Every distinct run of ``length`` characters in ``text``."""
    # A look-ahead takes no characters, so the search goes on at the next one.
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)))


def name_keys(names: DataFrame) -> DataFrame:
    """Add ``key`` and ``key_length`` to distinct folded ``name`` values that aren't empty."""
    length = F.coalesce(*(F.when(F.length("name") >= n, F.lit(n)) for n in KEY_LENGTHS))
    runs = F.coalesce(*(F.when(F.col("key_length") == n, char_runs(F.col("name"), n)) for n in KEY_LENGTHS))
    found = stage(names.select("name").where("name <> ''").distinct().withColumn("key_length", length)
                  .select("name", "key_length", F.explode(runs).alias("key")), "name-runs")
    shared = found.groupBy("key").agg(F.count("*").alias("_names"))
    return (found.join(shared, "key").groupBy("name")
            .agg(F.min(F.struct("_names", "key", "key_length")).alias("_best"))
            .select("name", "_best.key", "_best.key_length"))


def names_in_texts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``_id`` and ``name`` of every text in whose ``_text`` a name occurs, both case-folded.

    ``names`` are distinct; an empty one occurs in every text.
    """
    index = stage(name_keys(names), "name-index")
    lengths = sorted(r[0] for r in index.select("key_length").distinct().collect())
    runs = F.concat(*(char_runs(F.col("_text"), n) for n in lengths)) if lengths else F.array().cast("array<string>")
    maybe = texts.select("_id", F.explode(runs).alias("key")).join(index, "key").select("_id", "name")
    found = maybe.join(texts, "_id").where(F.contains("_text", "name")).select("_id", "name")
    if names.where("name = ''").isEmpty():
        return found
    return found.unionByName(texts.select("_id", F.lit("").alias("name")))


def tag_from_directory(hits: DataFrame, names: DataFrame, text: Column,
                       rank: str = "ordinal") -> DataFrame:
    """Label hits with the first directory entry that has a name inside ``text``.

    ``names`` holds ``entity``, ``name`` and the column ``rank``, whose smallest value goes
    first. Names are used as they are, compared under Unicode simple case folding and found
    inside words too. Null names never match, and an empty one matches every text. Hits that no
    entry names are dropped. The same text is searched once, however many hits have it.
    """
    folded = stage(names.where("name is not null and entity is not null")
                   .select(fold_case(F.col("name")).alias("name"), F.struct(F.col(rank).alias("rank"), "entity").alias("entry"))
                   .groupBy("name").agg(F.min("entry").alias("entry")), "folded-names")
    keyed = hits.withColumn("_text", fold_case(text)).withColumn("_id", F.md5("_text"))
    texts = stage(keyed.groupBy("_id").agg(F.first("_text").alias("_text")), "distinct-texts")
    found = names_in_texts(texts, folded.select("name")).join(folded, "name")
    first = found.groupBy("_id").agg(F.min("entry")["entity"].alias("entity"))
    return keyed.drop("_text", "entity").join(first, "_id").drop("_id")
