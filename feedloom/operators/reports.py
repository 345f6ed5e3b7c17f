"""Text jobs: Markdown digests, model prompts, HTML exports and summary choice.

Each job maps tables to a table and runs on the executors. Multi-line texts are
built as a long table of ``(key, sort keys, line)`` rows, unioned from the
parts, and joined with one ordered ``listagg`` per key, so the only grouping is
by list, and every part is a bounded top-k result or the list's own items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.folding import fold_case
from feedloom.functions.text import html_escape, is_blank, joined, ordered_join, slug, strip_space
from feedloom.operators.directory import names_in_texts
from feedloom.session import stage

DIGEST_TITLE = "# Daily Interview Feed Summary"
TOP_HEADING = "## Top Companies by Mentions"
TREND_HEADING = "## Trend by Company"
SAMPLE_HEADING = "## Sample Questions"
# Text shown when no summary of any kind exists.
PLACEHOLDER_SUMMARY = "No summary available."
# Lowest sort key of a section's closing blank line (larger than any rank or position).
_END = 1 << 60

# Line breaks that end a Markdown line: CRLF, LF, CR, line and paragraph separators.
LINE_BREAK = r"\r\n|[\n\r\u2028\u2029]"


def _line(keys: Sequence[str], sec: int | Column, k1, k2, text: Column | str) -> list[Column]:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)
    return [*[F.col(k) for k in keys], lit(sec).cast("long").alias("sec"),
            lit(k1).cast("long").alias("k1"), lit(k2).cast("long").alias("k2"),
            (F.lit(text) if isinstance(text, str) else text).alias("line")]


def rules_digest(lists: DataFrame, top: DataFrame, ranks: DataFrame, top_topics: DataFrame,
                 samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One Markdown digest per list.

    ``lists`` holds every list key (empty lists included) and ``has_items``; ``top``
    the top entities, ``ranks`` every entity's rank, ``top_topics`` each entity's top
    topics and ``samples`` the sample items. The text ends with one newline; an empty
    list gives only the title and the sample heading.
    """
    k = list(keys)
    full = lists.where("has_items").select(*k)
    parts = [
        lists.select(*_line(k, 0, 0, 0, DIGEST_TITLE)),
        lists.select(*_line(k, 0, 1, 0, "")),
        full.select(*_line(k, 1, 0, 0, TOP_HEADING)),
        top.select(*_line(k, 1, F.col("rank"), 0,
                          F.format_string("- %s: %d questions", "entity", "n"))),
        full.select(*_line(k, 1, _END, 0, "")),
        full.select(*_line(k, 2, 0, 0, TREND_HEADING)),
        ranks.select(*_line(k, 2, F.col("rank"), 0, F.concat(F.lit("- "), "entity", F.lit(":")))),
        top_topics.join(ranks.select(*k, "entity", F.col("rank").alias("entity_rank")),
                        [*k, "entity"])
        .select(*_line(k, 2, F.col("entity_rank"), F.col("rank"),
                       F.format_string("  - %s: %d", "topic", "n"))),
        full.select(*_line(k, 2, _END, 0, "")),
        lists.select(*_line(k, 3, 0, 0, SAMPLE_HEADING)),
        samples.select(*_line(k, 3, F.col("seq"), 0,
                              F.format_string("- %s: %s (%s)", "entity", "title", "url"))),
        lists.select(*_line(k, 3, _END, 0, "")),
    ]
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    return lines.groupBy(*k).agg(ordered_join("line", "\n", "sec", "k1", "k2").alias("digest"))


def prompt_table(lists: DataFrame, lines: DataFrame, items: DataFrame, keys: Sequence[str],
                 n_examples: int = 15) -> DataFrame:
    """One prompt per list: its trend lines, then its first ``n_examples`` items as bullets."""
    k = list(keys)
    trend = lines.groupBy(*k).agg(ordered_join("line", "\n", "rank").alias("trend"))
    bullets = (items.where(F.col("seq") <= F.lit(n_examples))
               .select(*k, "seq", F.format_string("- %s: %s", "entity", strip_space("title"))
                       .alias("bullet"))
               .groupBy(*k).agg(ordered_join("bullet", "\n", "seq").alias("examples")))
    return (lists.select(*k).join(trend, k, "left").join(bullets, k, "left")
            .select(*k, F.concat(F.lit("Topic counts:\n"), F.coalesce("trend", F.lit("")),
                                 F.lit("\n\nExamples:\n"), F.coalesce("examples", F.lit("")))
                    .alias("prompt")))


def card_html() -> Column:
    """One item as an HTML card with escaped url, title and snippet."""
    return F.concat(
        F.lit("<div class='card'><div class='item-title'><a href='"), html_escape("url"),
        F.lit("' target='_blank' rel='noopener'>"), html_escape("title"),
        F.lit("</a></div><div class='snippet'>"), html_escape("snippet"),
        F.lit("</div></div>"))


def entity_cards(order: DataFrame, items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One export row per listed entity: position, slug, escaped label and item cards."""
    k = list(keys)
    cards = (items.select(*k, "entity", "seq", card_html().alias("card"))
             .groupBy(*k, "entity").agg(ordered_join("card", "\n", "seq").alias("cards")))
    return (order.where("listed").join(cards, [*k, "entity"], "left")
            .select(*k, F.col("position").cast("int").alias("position"), "entity",
                    slug("entity").alias("slug"), html_escape("entity").alias("label"),
                    F.coalesce("cards", F.lit("")).alias("cards")))


def strip_section(docs: DataFrame, key: str, text_col: str = "text",
                  heading: str = "## sample questions") -> DataFrame:
    """Remove every ``heading`` section from Markdown texts.

    A line whose stripped, lower-cased text starts with ``heading`` starts a skip and is
    dropped; while skipping, the next line whose stripped text starts with ``## `` ends
    the skip and is kept, even if it matches, so back-to-back matching sections
    alternate. Kept lines are joined by LF (a final line break is lost). Null text
    stays null. ``docs`` must hold one row per ``key``.
    """
    parts = F.split(text_col, LINE_BREAK)
    # A final line break ends the last line; it does not open an empty one.
    parts = F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)
                   ).otherwise(parts)
    lines = docs.select(key, F.posexplode(parts).alias("pos", "line"))
    stripped = F.regexp_replace("line", r"(?U)^\s+|\s+\z", "")
    heads = lines.select(
        key, "pos", "line",
        stripped.startswith("## ").alias("h"),
        F.lower(stripped).startswith(heading.lower()).alias("m"))
    by_doc = Window.partitionBy(key).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    heads = (heads
             .withColumn("grp", F.sum(F.col("h").cast("int")).over(by_doc))
             .withColumn("run", F.sum((F.col("h") & ~F.col("m")).cast("int")).over(by_doc)))
    # Inside a run of matching headings, odd ones start a skip and even ones end it.
    in_run = (Window.partitionBy(key, "run").orderBy("pos")
              .rowsBetween(Window.unboundedPreceding, 0))
    heads = heads.withColumn(
        "starts_skip", F.col("m") & (F.sum(F.col("m").cast("int")).over(in_run) % 2 == 1))
    dropped = F.max("starts_skip").over(Window.partitionBy(key, "grp"))
    kept = (heads.withColumn("drop", dropped)
            .where(~F.col("drop"))
            .groupBy(key).agg(ordered_join("line", "\n", "pos").alias("_kept")))
    return (docs.join(kept, key, "left")
            .select(key, F.when(F.col(text_col).isNotNull(), F.coalesce("_kept", F.lit("")))
                    .alias(text_col)))


def latest_replies(replies: DataFrame) -> DataFrame:
    """Per run, the reply with the latest ``received_at``, ties by the greatest reply_id."""
    best = F.max(F.struct("received_at", "reply_id", "text")).alias("r")
    return (replies.groupBy("run_id").agg(best)
            .select("run_id", "r.reply_id", "r.received_at", "r.text"))


def unanswered_runs(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """``run_id`` of the runs without a model reply, which need a digest."""
    answered = latest_replies(replies).where(F.col("text").isNotNull())
    return runs.select("run_id").join(answered, "run_id", "left_anti")


def choose_summary(runs: DataFrame, feeds: DataFrame, replies: DataFrame,
                   digests: DataFrame, key: str = "run_id") -> DataFrame:
    """The summary each run shows and where it came from.

    The model reply if its text is not null (a blank reply counts), else the run's
    digest. Text with a non-white-space character is used; else the feed's stored
    summary when it is a non-empty string; else a placeholder. ``shown`` is the
    summary without its sample-questions section (the placeholder as is). ``digests`` may
    leave out runs that have a reply.
    """
    latest = latest_replies(replies).select(key, F.col("text").alias("reply"))
    stored = feeds.select("feed_id", "last_summary")
    a = (runs.select(key, "feed_id")
         .join(latest, key, "left")
         .join(digests.select(key, "digest"), key, "left")
         .join(stored, "feed_id", "left")
         .withColumn("a", F.coalesce("reply", "digest"))
         .withColumn("a_src", F.when(F.col("reply").isNotNull(), F.lit("model"))
                     .otherwise(F.lit("digest"))))
    has_text = ~is_blank(F.col("a"))
    has_stored = F.coalesce(F.col("last_summary") != F.lit(""), F.lit(False))
    chosen = a.select(
        "feed_id", key,
        F.when(has_text, F.col("a_src")).when(has_stored, F.lit("stored"))
        .otherwise(F.lit("none")).alias("source"),
        F.when(has_text, F.col("a")).when(has_stored, F.col("last_summary"))
        .otherwise(F.lit(PLACEHOLDER_SUMMARY)).alias("summary"))
    shown = strip_section(chosen.select(key, F.col("summary").alias("text")), key)
    return (chosen.join(shown, key, "left")
            .select("feed_id", key, "source", "summary",
                    F.when(F.col("source") == "none", F.col("summary"))
                    .otherwise(F.col("text")).alias("shown")))


def check_summaries(summaries: DataFrame, items: DataFrame, entity_dict: DataFrame) -> DataFrame:
    """What each run's summary claims without support in the run's items, and what it leaves out.

    ``summaries`` holds ``feed_id``, ``run_id`` and ``text``. ``unsupported``: entities that the
    text names, but no item has or names. ``omitted``: entities of items that the text doesn't
    name. A name or alias counts wherever it occurs, inside words too, in any case. Both lists
    follow the dictionary, of any size, and may be empty.
    """
    known = entity_dict.where("ordinal is not null and entity is not null")
    aliases = F.concat(F.array("entity"), F.coalesce("aliases", F.array().cast("array<string>")))
    names = stage(known.select("entity", F.explode(aliases).alias("name")).where("name is not null")
                  .select("entity", fold_case(F.col("name")).alias("name")).distinct(), "entity-names")
    texts = (summaries.select("run_id", F.lit(True).alias("said"), F.col("text").alias("_text"))
             .unionByName(items.select("run_id", F.lit(False).alias("said"), joined("title", "snippet", "url").alias("_text")))
             .withColumn("_text", fold_case(F.col("_text"))).withColumn("_id", F.md5("_text")))
    texts = stage(texts, "summary-texts")
    distinct = texts.groupBy("_id").agg(F.first("_text").alias("_text"))
    named = (names_in_texts(distinct, names.select("name").distinct()).join(names, "name")
             .select("_id", "entity").distinct())
    marks = (texts.select("_id", "run_id", "said").join(named, "_id")
             .select("run_id", "entity", "said", F.lit(False).alias("tagged"))
             .unionByName(items.select("run_id", "entity", F.lit(False).alias("said"), F.lit(True).alias("tagged")))
             .groupBy("run_id", "entity")
             .agg(F.max("said").alias("said"), F.min("said").alias("only_said"), F.max("tagged").alias("tagged")))
    entry = F.struct("ordinal", "entity")
    lists = (marks.join(known.groupBy("entity").agg(F.min("ordinal").alias("ordinal")), "entity").groupBy("run_id")
             .agg(F.sort_array(F.collect_list(F.when(F.col("only_said"), entry)))["entity"].alias("unsupported"),
                  F.sort_array(F.collect_list(F.when(F.col("tagged") & ~F.col("said"), entry)))["entity"].alias("omitted")))
    empty = F.array().cast("array<string>")
    return (summaries.select("feed_id", "run_id").join(lists, "run_id", "left")
            .select("feed_id", "run_id", *(F.coalesce(c, empty).alias(c) for c in ("unsupported", "omitted"))))
