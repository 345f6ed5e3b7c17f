"""Jobs over the forum post corpus: tagging, topics and per-feed search.

The search pairs feeds with posts through equi-joins only. A post matches a
feed's site when the URL (after its scheme) starts with the site; that prefix
test becomes an equality on ``substring(url, 1, len(site))`` after exploding
each post once per distinct site length, a handful of values read from the
feeds table. Posts are
ranked once per site; feeds that share a site share its ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dictionaries import Entry, topic_set, with_first_entity
from feedloom.functions.text import any_whole_word, joined
from feedloom.operators.ordering import rank_within

# Most distinct site lengths a search compiles into one explode; beyond, it tries every length.
MAX_SITE_LENGTHS = 1_000
#: Middle of the slices of undated posts, all of which follow those of any day.
UNDATED_BUCKET = 1 << 50
#: Shares of the found posts that each core hands out to the feeds.
TASKS_PER_CORE = 4


def post_text() -> Column:
    """``title + ' ' + body + ' ' + url``, the text an alias is looked up in."""
    return joined("title", "body", "url")


def tag_posts_entity(posts: DataFrame, entities: list[Entry]) -> DataFrame:
    """Every post with the first dictionary entity its text names (null when none)."""
    return with_first_entity(posts, entities, post_text()).select("post_id", "entity")


def classify_posts_topics(posts: DataFrame, topics: list[Entry]) -> DataFrame:
    """Every post with the dictionary topics its lower-cased title and body contain."""
    return posts.select("post_id", topic_set(topics, F.lower(joined("title", "body")))
                        .alias("topics"))


def normalized_site(site: Column) -> Column:
    """Site with edge white space trimmed and trailing slashes removed, lower-cased."""
    trimmed = F.regexp_replace(site, r"(?U)^\s+|\s+\z", "")
    return F.lower(F.regexp_replace(trimmed, "/+$", ""))


def site_lengths(feeds: DataFrame) -> list[int] | None:
    """Distinct lengths of the feeds' normalized sites, or None if there are very many."""
    rows = (feeds.select(F.length(normalized_site(F.col("site"))).alias("n"))
            .where(F.col("n").isNotNull()).distinct().limit(MAX_SITE_LENGTHS + 1).collect())
    return sorted(int(r[0]) for r in rows) if len(rows) <= MAX_SITE_LENGTHS else None


def feed_sites(feeds: DataFrame) -> DataFrame:
    """``feed_id`` and normalized ``site`` of the feeds that have one."""
    return feeds.select("feed_id", normalized_site(F.col("site")).alias("site")).where("site is not null")


def site_posts(feeds: DataFrame, posts: DataFrame, entity_names: list[str],
               intents: list[str]) -> DataFrame:
    """Posts naming an entity and an intent, once for each ``site`` of the feeds they lie on."""
    text = joined("title", "body")
    names = [n for n in entity_names if n]
    found = F.lit(False)
    if names and intents:
        found = text.rlike(any_whole_word(names)) & text.rlike(any_whole_word(intents))
    rest = F.lower(F.regexp_replace("url", r"(?i)^https?://", ""))
    lengths = site_lengths(feeds)
    if lengths is None:
        tried = F.sequence(F.lit(0), F.length("_rest"))
    else:
        tried = F.array(*[F.lit(n) for n in lengths]).cast("array<int>")
    keyed = (posts.where(found).select("post_id", "url", "title", "posted_at", rest.alias("_rest"))
             .select("*", F.explode(tried).alias("_len"))
             .where(F.length("_rest") >= F.col("_len"))
             .withColumn("site", F.expr("substring(_rest, 1, _len)")))
    return (keyed.join(feed_sites(feeds).select("site").distinct(), "site", "left_semi")
            .select("site", "post_id", "url", "title", "posted_at"))


def search_corpus(feeds: DataFrame, posts: DataFrame, entity_names: list[str],
                  intents: list[str]) -> DataFrame:
    """Per feed, the posts on its site naming an entity and an intent, newest first.

    ``seq`` ranks a feed's posts by ``posted_at`` descending (null last), ties by
    ``post_id``. Entity names and intents match as whole words or phrases, case ignored.
    """
    matched = site_posts(feeds, posts, entity_names, intents)
    # Newest first: slices of a day, then undated posts in slices of their ids, so that one
    # site spreads over many tasks.
    undated = F.lit(UNDATED_BUCKET) + F.shiftright("post_id", 16)
    bucket = F.coalesce(-F.unix_date(F.to_date("posted_at")).cast("long"), undated)
    ranked = rank_within(matched, ["site"],
                         [F.col("posted_at").desc_nulls_last(), F.col("post_id").asc()], bucket)
    # Each post now gives a row for every feed of its site: few posts make many rows, so they are
    # spread over all cores first.
    spread = ranked.repartition(posts.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE)
    return (spread.join(feed_sites(feeds), "site")
            .select("feed_id", "post_id", "url", "title", "posted_at", "seq"))


def landed_counts(sites: DataFrame, found: DataFrame, landed: DataFrame) -> DataFrame:
    """Per feed, its ``expected`` URLs and how many of them ``landed``.

    ``sites`` are the feeds' sites, ``found`` the distinct URLs found on each ``site`` and
    ``landed`` each feed's distinct landed URLs. The URLs of a site are counted once for all
    feeds that search it, so they are never repeated for each feed.
    """
    searches = sites.groupBy("feed_id").agg(F.sort_array(F.collect_set("site")).alias("sites"))
    expected = (searches.select("sites").distinct().select("sites", F.explode("sites").alias("site"))
                .join(found, "site").select("sites", "url").distinct()
                .groupBy("sites").agg(F.count("*").alias("expected")))
    hits = (landed.join(searches.select("feed_id", F.explode("sites").alias("site")), "feed_id")
            .join(found, ["site", "url"], "left_semi").select("feed_id", "url").distinct()
            .groupBy("feed_id").agg(F.count("*").alias("landed")))
    return searches.join(expected, "sites").join(hits, "feed_id", "left").select("feed_id", "expected", "landed")
