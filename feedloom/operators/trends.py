"""Entity and topic trends of published item lists.

Every function works on an *item table*: one row per published item with the
list's key columns (``json_path`` for stored snapshots, ``run_id`` for a run's
feed), ``seq`` (1-based position in the list), ``title``, ``url``, ``snippet``
and ``entity``. Counting is a grouped aggregate with partial aggregation before
the shuffle; rankings are ``row_number`` windows over the counts (one row per
entity or entity and topic, never per item) with a literal limit, which Spark
runs as a ``WindowGroupLimit`` on both sides of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dictionaries import OTHER_TOPIC, Entry, topic_rank, topic_set
from feedloom.functions.text import joined, strip_space
from feedloom.operators.snapshots import snapshot_items

UNKNOWN_ENTITY = "Unknown"


def snapshot_item_table(snapshots: DataFrame) -> DataFrame:
    """Items of every snapshot keyed by ``json_path``; a null company becomes ``Unknown``."""
    return (snapshot_items(snapshots, "json_path")
            .select("json_path", "seq", "title", "url", "snippet",
                    F.coalesce("company", F.lit(UNKNOWN_ENTITY)).alias("entity")))


def feed_item_table(feed_rows: DataFrame) -> DataFrame:
    """A run's published rows as an item table keyed by ``run_id``.

    ``seq`` becomes the 1-based position in the run's list, the order a snapshot of
    the run stores them in. A run publishes at most its cap or one snapshot, so the
    window never holds more than one list.
    """
    w = Window.partitionBy("run_id").orderBy("seq")
    return feed_rows.select(
        "run_id", F.row_number().over(w).cast("long").alias("seq"), "title", "url", "snippet",
        F.coalesce("entity", F.lit(UNKNOWN_ENTITY)).alias("entity"))


def item_topics(topics: list[Entry]) -> Column:
    """Topic set of an item from its lower-cased ``title + ' ' + snippet``."""
    return topic_set(topics, F.lower(joined("title", "snippet")))


def classify_topics(items: DataFrame, keys: Sequence[str], topics: list[Entry]) -> DataFrame:
    """``keys, seq, topics``: every topic with a keyword inside the item's title and snippet."""
    return items.select(*keys, "seq", item_topics(topics).alias("topics"))


def entity_counts(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Items per list and entity, with the position of the entity's first item."""
    return (items.groupBy(*keys, "entity")
            .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")))


def entity_topic_counts(items: DataFrame, keys: Sequence[str], topics: list[Entry]) -> DataFrame:
    """Items per list, entity and topic; an item counts once for each of its topics."""
    return (items.select(*keys, "entity", "seq", F.explode(item_topics(topics)).alias("topic"))
            .groupBy(*keys, "entity", "topic")
            .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")))


def rank_entities(counts: DataFrame, keys: Sequence[str], limit: int | None = 10) -> DataFrame:
    """Rank a list's entities by count, ties in first-seen order; keep ``rank <= limit``."""
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("first_seq").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(limit))
    return ranked


def top_topics_per_entity(topic_counts: DataFrame, keys: Sequence[str], topics: list[Entry],
                          limit: int = 5) -> DataFrame:
    """Each entity's ``limit`` most frequent topics.

    Ties: the earlier first item, then dictionary order, with ``Other`` after every
    dictionary topic unless the dictionary lists it.
    """
    w = (Window.partitionBy(*keys, "entity")
         .orderBy(F.col("n").desc(), F.col("first_seq").asc(),
                  topic_rank(topics, F.col("topic"), OTHER_TOPIC).asc(), F.col("topic").asc()))
    return (topic_counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(limit)))


def percent_of_max(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each count as a whole percentage of the list's largest count, halves to even.

    Counts of zero or less are dropped; the largest gets 100.
    """
    positive = counts.where(F.col("n") > 0)
    top = F.max("n").over(Window.partitionBy(*keys))
    return positive.withColumn(
        "pct", F.bround(F.col("n").cast("double") / top.cast("double") * F.lit(100.0))
        .cast("int"))


def group_items_by_entity(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every entity's items of a list, in feed order, as one array.

    The items of one list already travel as one stored row, so the group never
    exceeds the list it came from.
    """
    return (items.groupBy(*keys, "entity")
            .agg(F.sort_array(F.collect_list(F.struct("seq", "title", "url", "snippet")))
                 .alias("items")))


def trend_lines(entity_ranks: DataFrame, top_topics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, rank, line``: ``Entity: Topic(n), Topic(n)`` per entity, in entity rank order.

    ``entity_ranks`` must be unlimited; ``top_topics`` holds at most a few rows per entity.
    """
    lines = (top_topics
             .groupBy(*keys, "entity")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "rank", F.format_string("%s(%d)", "topic", "n").alias("text")))).alias("t")))
    return (entity_ranks.join(lines, [*keys, "entity"], "left")
            .select(*keys, F.col("rank").cast("int").alias("rank"),
                    F.concat(F.col("entity"), F.lit(": "),
                             F.array_join(F.transform("t", lambda x: x["text"]), ", "))
                    .alias("line")))


def sample_items(items: DataFrame, keys: Sequence[str], limit: int = 5) -> DataFrame:
    """The first ``limit`` items of each list, title and URL stripped of edge white space."""
    return (items.where(F.col("seq") <= F.lit(limit))
            .select(*keys, "seq", "entity", strip_space("title").alias("title"),
                    strip_space("url").alias("url")))


def order_entities(counts: DataFrame, list_feeds: DataFrame, feeds: DataFrame,
                   entity_dict: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Display order of each list's entities: the feed's preference list, then first-seen.

    ``list_feeds`` maps the list keys to ``feed_id``. The preference list is the feed's
    ``display_order`` when not null and not empty, else the dictionary's entities by
    ordinal. Names match exactly; a repeated name counts at its first place. Both lists
    are joined on the entity name, so no list is paired with every entity.
    """
    own = (feeds.select("feed_id", F.posexplode("display_order").alias("pref_pos", "entity"))
           .where(F.col("entity").isNotNull())
           .groupBy("feed_id", "entity").agg(F.min("pref_pos").alias("own_pos")))
    dictionary = (entity_dict.where(F.col("entity").isNotNull())
                  .groupBy("entity").agg(F.min("ordinal").alias("dict_pos")))
    uses_own = feeds.select(
        "feed_id", (F.coalesce(F.size("display_order"), F.lit(0)) > 0).alias("uses_own"))
    decided = (counts.join(list_feeds, list(keys), "left")
               .join(uses_own, "feed_id", "left")
               .join(own, ["feed_id", "entity"], "left")
               .join(dictionary, "entity", "left")
               .withColumn("pref", F.when(F.coalesce("uses_own", F.lit(False)), F.col("own_pos"))
                           .otherwise(F.col("dict_pos"))))
    w = Window.partitionBy(*keys).orderBy(F.col("pref").asc_nulls_last(), F.col("first_seq"))
    return decided.select(*keys, "entity", F.row_number().over(w).alias("position"),
                          F.col("pref").isNotNull().alias("listed"), "first_seq")


#: A word: letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def term_links(hits: DataFrame) -> DataFrame:
    """For each word of hits that aren't ``tagged``, the distinct links it has in both kinds of hits.

    Words of ``title`` and ``snippet`` count in lower case. Links are first reduced to one row
    per word and link, so that no task holds all links of a common word.
    """
    words = F.array_distinct(F.transform(
        F.concat(*(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD), F.lit(0))
                   for c in ("title", "snippet"))), F.lower))
    links = (hits.select("link", "tagged", F.explode(words).alias("word")).groupBy("word", "link")
             .agg(F.max("tagged").alias("_tagged"), F.max(~F.col("tagged")).alias("_untagged")))
    return (links.groupBy("word").agg(F.count_if("_untagged").alias("n_untagged"),
                                      F.count_if("_tagged").alias("n_tagged"))
            .where("n_untagged > 0")
            .withColumn("untagged_share", F.col("n_untagged") / (F.col("n_untagged") + F.col("n_tagged"))))
