"""Curation of landed search pages into per-run item lists.

Flow: pages -> hits -> URL allow-list -> keyword filter -> entity tag ->
page budget -> de-duplication by URL -> cap.

Plan shape, chosen so that no run, feed or URL has to fit in one task:

* The allow-list, keyword and entity rules are per-row expressions on the
  exploded hits; they run in the scan's stage and drop most rows before any
  shuffle.
* Re-landed page copies are found from three narrow columns, and hits are
  anti-joined to these few page ids after the rules have dropped most hits.
  Written to a table first, the ids have a known size, and Spark broadcasts
  them if they are few.
* The page budget is a window over **page** rows only, and only over pages
  with ``start <= 91``; a run therefore contributes at most 91 rows to its
  window partition, however many pages or hits it landed.
* De-duplication keeps the first row per ``(run_id, url)`` with
  ``row_number() == 1``; Spark plans it with a partial ``WindowGroupLimit``
  before the shuffle, so a URL repeated millions of times ships one row per
  map task.
* The cap ranks a run's de-duplicated rows with a literal upper bound (the
  largest cap of any feed) besides the per-feed cap, which again lets Spark
  keep only the top rows of every run on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dictionaries import Entry, with_first_entity
from feedloom.functions.text import any_whole_word, joined, url_prefix_pattern
from feedloom.rules import FeedRules

HIT_COLUMNS = ["feed_id", "run_id", "page_id", "start", "seq", "link", "title", "snippet"]
TAGGED_COLUMNS = HIT_COLUMNS + ["entity"]
ITEM_COLUMNS = ["feed_id", "run_id", "seq", "title", "url", "snippet", "entity", "first_seen"]
PAGE_BUDGET_COLUMNS = ["feed_id", "run_id", "page_id", "start", "failed", "accepted", "used",
                       "run_failed"]


# --- pages and hits -----------------------------------------------------------------------

def first_copies(search_pages: DataFrame) -> DataFrame:
    """``page_id`` of the first landing of every ``(run_id, start)``: the smallest page_id.

    A plain aggregate on three narrow columns, combined map-side before its shuffle.
    """
    return (search_pages.groupBy("run_id", "start")
            .agg(F.min("page_id").alias("page_id"))
            .select("page_id"))


def first_copy_pages(search_pages: DataFrame) -> DataFrame:
    """The pages that are the first landing of their ``(run_id, start)``."""
    return search_pages.join(first_copies(search_pages), "page_id", "left_semi")


def later_copies(search_pages: DataFrame) -> DataFrame:
    """``page_id`` of the pages that landed after the first copy of their ``(run_id, start)``."""
    keys = search_pages.select("run_id", "start", "page_id")
    repeated = (keys.groupBy(F.col("run_id").alias("_run"), F.col("start").alias("_start"))
                .agg(F.min("page_id").alias("_first"), F.max("page_id").alias("_last"))
                .where("_last > _first"))
    return (keys.join(repeated, F.col("run_id").eqNullSafe(F.col("_run"))
                      & F.col("start").eqNullSafe(F.col("_start")))
            .where("page_id > _first").select("page_id"))


def drop_later_copies(hits: DataFrame, later: DataFrame) -> DataFrame:
    """Hits of pages that aren't among the ``later`` copies."""
    return hits.where(F.col("page_id").isNotNull()).join(later, "page_id", "left_anti")


def explode_hits(search_pages: DataFrame) -> DataFrame:
    """One row per element of ``items`` of every page; missing text becomes ``""``.

    ``seq = start + position``; null or empty ``items`` give no rows.
    """
    return (search_pages
            .select("feed_id", "run_id", "page_id", "start",
                    F.posexplode("items").alias("pos", "hit"))
            .select("feed_id", "run_id", "page_id", "start",
                    (F.col("start").cast("long") + F.col("pos")).alias("seq"),
                    F.coalesce(F.col("hit.link"), F.lit("")).alias("link"),
                    F.coalesce(F.col("hit.title"), F.lit("")).alias("title"),
                    F.coalesce(F.col("hit.snippet"), F.lit("")).alias("snippet")))


def scan_search_pages(search_pages: DataFrame) -> DataFrame:
    """Flatten pages into ordered hits, reading each (run_id, start) from its first copy only."""
    return drop_later_copies(explode_hits(search_pages), later_copies(search_pages)).select(
        *HIT_COLUMNS)


# --- per-row rules ------------------------------------------------------------------------

def url_allowed(link: Column, rules: FeedRules) -> Column:
    """True when ``link`` isn't empty and one of the allow-list's patterns, if any, occurs in it."""
    patterns = rules.allow_patterns
    if patterns is None:
        patterns = (url_prefix_pattern(rules.site, rules.sections),)
    allowed = link != F.lit("")
    return allowed & link.rlike("(?iu)" + "|".join(f"(?:{p})" for p in patterns)) if patterns else allowed


def filter_url_allowlist(hits: DataFrame, rules: FeedRules) -> DataFrame:
    """Keep hits whose link starts with ``http(s)://<site>/<allowed section>/``, case ignored."""
    return hits.where(url_allowed(F.coalesce(F.col("link"), F.lit("")), rules))


def hit_text() -> Column:
    """``title + ' ' + snippet + ' ' + link``, the text the keyword and entity rules read."""
    return joined("title", "snippet", "link")


def has_keyword(text: Column, rules: FeedRules) -> Column:
    """True when ``text`` holds an interview keyword as a whole word (no keywords: always)."""
    if not rules.keywords:
        return F.lit(True)
    return text.rlike(any_whole_word(rules.keywords))


def filter_keywords(hits: DataFrame, rules: FeedRules) -> DataFrame:
    """Keep hits whose text contains an interview keyword as a whole word, case ignored."""
    return hits.where(has_keyword(hit_text(), rules))


def tag_entity(hits: DataFrame, entities: list[Entry]) -> DataFrame:
    """Label hits with the first dictionary entity an alias of which occurs in the text.

    Dictionary order wins over position in the text; hits no entity names are dropped.
    """
    # Drop untagged rows by exploding a zero- or one-element array: a plain filter on the
    # new column would be pushed below its projection and evaluate the lookup twice.
    tagged = with_first_entity(hits, entities, hit_text(), "_entity")
    return (tagged.withColumn("entity", F.explode(F.array_compact(F.array("_entity"))))
            .drop("_entity"))


def curate_hits(hits: DataFrame, entities: list[Entry], rules: FeedRules) -> DataFrame:
    """Allow-list, keyword filter and entity tag of hits; a per-row (stream-safe) transform."""
    return tag_entity(filter_keywords(filter_url_allowlist(hits, rules), rules), entities)


def judge_hits(hits: DataFrame, entities: list[Entry], rule_sets: dict[str, FeedRules]) -> DataFrame:
    """Tag the hits that any of the rule sets accepts, with a boolean column for each set."""
    text, link = hit_text(), F.coalesce(F.col("link"), F.lit(""))
    judged = hits.withColumns({name: url_allowed(link, rules) & has_keyword(text, rules)
                               for name, rules in rule_sets.items()})
    return tag_entity(judged.where(F.array_contains(F.array(*rule_sets), True)), entities)


def run_starts(runs: DataFrame) -> DataFrame:
    """``(run_id, first_seen)``: each run's start time truncated to the second."""
    return runs.select("run_id", F.date_trunc("second", "started_at").alias("first_seen"))


def project_items(tagged: DataFrame, runs: DataFrame) -> DataFrame:
    """Turn tagged hits into items: ``url = link``, ``first_seen`` = run start to the second.

    Runs missing from ``runs`` give a null ``first_seen``.
    """
    return (tagged.join(run_starts(runs), "run_id", "left")
            .select("feed_id", "run_id", "seq", "title", F.col("link").alias("url"), "snippet",
                    "entity", "first_seen"))


# --- page budget --------------------------------------------------------------------------

def feed_caps(feeds: DataFrame, rules: FeedRules) -> DataFrame:
    """``(feed_id, cap)``: the feed's max_results, or the default cap when null."""
    return feeds.select("feed_id", F.coalesce("max_results", F.lit(rules.default_cap)).alias("cap"))


def with_cap(df: DataFrame, feeds: DataFrame, rules: FeedRules) -> DataFrame:
    """Add each row's ``cap``; feeds missing from ``feeds`` get the default."""
    return (df.join(feed_caps(feeds, rules), "feed_id", "left")
            .withColumn("cap", F.coalesce("cap", F.lit(rules.default_cap))))


def largest_cap(feeds: DataFrame, rules: FeedRules) -> int:
    """The largest cap of any feed: one scalar aggregated over the feeds table."""
    row = feeds.agg(F.max(F.coalesce("max_results", F.lit(rules.default_cap)))).first()
    value = row[0] if row is not None else None
    return max(int(value) if value is not None else 0, rules.default_cap)


def counted_pages(search_pages: DataFrame, accepted: DataFrame) -> DataFrame:
    """First copies of pages with their ``accepted`` hits and whether the search ``stops`` there."""
    counts = accepted.groupBy("page_id").agg(F.count(F.lit(1)).alias("accepted"))
    return (first_copy_pages(search_pages)
            .select("feed_id", "run_id", "page_id", "start", "failed",
                    (F.coalesce(F.col("failed"), F.lit(False))
                     | F.coalesce(F.col("search_information.total_results") == F.lit("0"),
                                  F.lit(False))).alias("stops"))
            .join(counts, "page_id", "left")
            .withColumn("accepted", F.coalesce("accepted", F.lit(0)).cast("long")))


def page_budget(search_pages: DataFrame, accepted: DataFrame, feeds: DataFrame,
                rules: FeedRules) -> DataFrame:
    """Which first-copy pages the fetch loop used, and whether each run failed.

    ``accepted`` holds the tagged hits of the first copies. In start order, a page is
    used when ``start <= last_page_start``, no earlier page failed or reported zero
    results, and earlier pages accepted fewer than ``cap`` rows. A used page that
    failed fails its whole run.
    """
    pages = counted_pages(search_pages, accepted)
    reachable = with_cap(pages.where(F.col("start") <= F.lit(rules.last_page_start)), feeds, rules)
    earlier = (Window.partitionBy("run_id").orderBy("start")
               .rowsBetween(Window.unboundedPreceding, -1))
    used = (reachable
            .withColumn("used",
                        ~F.coalesce(F.max("stops").over(earlier), F.lit(False))
                        & (F.coalesce(F.sum("accepted").over(earlier), F.lit(0)) < F.col("cap")))
            .select("page_id", "run_id", "used",
                    (F.col("used") & F.coalesce(F.col("failed"), F.lit(False))).alias("fails")))
    run_failed = used.groupBy("run_id").agg(F.max("fails").alias("run_failed"))
    return (pages.join(used.select("page_id", "used"), "page_id", "left")
            .join(run_failed, "run_id", "left")
            .select("feed_id", "run_id", "page_id", "start", "failed", "accepted",
                    F.coalesce("used", F.lit(False)).alias("used"),
                    F.coalesce("run_failed", F.lit(False)).alias("run_failed")))


def next_requests(pages: DataFrame, runs: DataFrame, feeds: DataFrame, rules: FeedRules) -> DataFrame:
    """The page that each unfinished search needs next.

    ``pages`` come from :func:`counted_pages`. A search goes through the starts 1, 11, 21, ...
    and is over when its pages gave as many hits as the feed's cap, or after a page where it
    stops. A run's list holds one entry per start, ten at most.
    """
    step = 10
    asked = pages.where(F.col("start").between(1, rules.last_page_start) & (F.col("start") % step == 1))
    lists = (asked.groupBy("run_id")
             .agg(F.sort_array(F.collect_list(F.struct("start", "accepted", "stops"))).alias("_pages")))
    begin = F.struct(F.lit(1).alias("start"), F.lit(0).cast("long").alias("accepted"),
                     F.lit(False).alias("stops"))

    def follow(at: Column, page: Column) -> Column:
        open_ = ~at["stops"] & (at["accepted"] < F.col("cap")) & (page["start"] == at["start"])
        return F.when(open_, F.struct((at["start"] + step).alias("start"),
                                      (at["accepted"] + page["accepted"]).alias("accepted"),
                                      page["stops"].alias("stops"))).otherwise(at)

    none = F.array().cast(lists.schema["_pages"].dataType)
    return (with_cap(runs.select("feed_id", "run_id").join(lists, "run_id", "left"), feeds, rules)
            .withColumn("_at", F.aggregate(F.coalesce("_pages", none), begin, follow))
            .where(~F.col("_at.stops") & (F.col("_at.accepted") < F.col("cap"))
                   & (F.col("_at.start") <= rules.last_page_start))
            .select("feed_id", "run_id", "_at.start", "_at.accepted",
                    (F.col("cap") - F.col("_at.accepted")).alias("wanted")))


def budgeted_hits(accepted: DataFrame, budget: DataFrame) -> DataFrame:
    """Accepted hits on pages the fetch loop used, before de-duplication."""
    return accepted.join(budget.where("used").select("page_id"), "page_id", "left_semi")


# --- de-duplication and cap ---------------------------------------------------------------

def dedup_by_url(items: DataFrame, url_col: str = "url") -> DataFrame:
    """Keep, per (run_id, url), the row with the smallest seq. Idempotent.

    ``row_number() == 1`` lets Spark drop repeats before the shuffle.
    """
    w = Window.partitionBy("run_id", url_col).orderBy("seq")
    return items.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def cap_results(items: DataFrame, feeds: DataFrame, rules: FeedRules,
                upper_bound: int | None = None) -> DataFrame:
    """Keep each run's rows with the ``cap`` smallest seq.

    ``upper_bound`` (default: the largest cap of any feed) is a literal limit on the
    rank, so Spark keeps only that many rows of every run on the map side before the
    shuffle; the per-feed cap is applied after it.
    """
    bound = largest_cap(feeds, rules) if upper_bound is None else upper_bound
    w = Window.partitionBy("run_id").orderBy("seq")
    columns = items.columns
    ranked = (items.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= F.lit(bound)))
    return (with_cap(ranked, feeds, rules)
            .where(F.col("_rn") <= F.col("cap"))
            .select(*columns))
