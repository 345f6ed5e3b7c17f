"""Plain SQL statements of the upkeep results, for checking the jobs.

Each constant is a self-contained DuckDB query over the feed tables registered as views under
their own names, stating the results of :mod:`feedloom.plans.upkeep_jobs` for small folders.
"""

from feedloom.plans.feed_jobs_sql import (
    ALLOW_LIST,
    BUILD_FEED_SQL,
    CAP_RESULTS_SQL,
    FALLBACK_TO_SNAPSHOT_SQL,
    FEED_CTE,
    FILTER_KEYWORDS_SQL,
    PAGE_BUDGET_SQL,
    SCAN_SEARCH_PAGES_SQL,
    TAG_ENTITY_SQL,
)
from feedloom.plans.report_jobs_sql import SEARCH_CORPUS_SQL

PREVIEW_RULE_CHANGE_SQL = f"""
WITH old AS ({CAP_RESULTS_SQL}), new AS ({CAP_RESULTS_SQL.replace(ALLOW_LIST, "")}),
sides AS (
  SELECT 'lost' AS change, * FROM old ANTI JOIN new USING (run_id, url)
  UNION ALL SELECT 'gained', * FROM new ANTI JOIN old USING (run_id, url)
)
SELECT feed_id, run_id, url, change, seq, title, entity FROM sides SEMI JOIN runs USING (run_id)"""

UNTAGGED_TERMS_SQL = f"""
WITH accepted AS ({FILTER_KEYWORDS_SQL}), named AS ({TAG_ENTITY_SQL}),
words AS (
  SELECT link, page_id IN (SELECT n.page_id FROM named n WHERE n.seq = a.seq) AS tagged,
         lower(unnest(regexp_extract_all(title || ' ' || snippet, '[\\pL\\pM\\p{{Nd}}]+'))) AS word
  FROM accepted a
)
SELECT word, count(DISTINCT link) FILTER (WHERE NOT tagged) AS n_untagged,
       count(DISTINCT link) FILTER (WHERE tagged) AS n_tagged, n_untagged / (n_untagged + n_tagged) AS untagged_share
FROM words GROUP BY word HAVING n_untagged > 0"""

# The tables as they stood when each run published, under the names the feed statement reads.
_AT_PUBLISH = """
search_pages AS (
  SELECT p.* FROM memory.main.search_pages p
  JOIN (SELECT run_id, max(updated_at) AS published FROM publish_log GROUP BY run_id) USING (run_id)
  WHERE p.fetched_at <= published
),"""

REPUBLISH_LATE_RUNS_SQL = f"""
WITH old AS (WITH{_AT_PUBLISH}{FEED_CTE} SELECT * FROM feed), new AS ({BUILD_FEED_SQL}),
changed AS (
  SELECT run_id FROM (FROM old EXCEPT FROM new) UNION SELECT run_id FROM (FROM new EXCEPT FROM old)
)
SELECT feed_id, run_id,
       (SELECT count(DISTINCT url) FROM new n WHERE n.run_id = r.run_id
        AND url NOT IN (SELECT url FROM old o WHERE o.run_id = r.run_id AND url IS NOT NULL)) AS added,
       (SELECT count(DISTINCT url) FROM old o WHERE o.run_id = r.run_id
        AND url NOT IN (SELECT url FROM new n WHERE n.run_id = r.run_id AND url IS NOT NULL)) AS removed,
       (SELECT count(*) FROM new n WHERE n.run_id = r.run_id) AS count
FROM runs r SEMI JOIN changed USING (run_id)
WHERE run_id IN (SELECT run_id FROM publish_log)"""

REBUILD_ITEM_HISTORY_SQL = f"""
WITH items AS (
  SELECT feed_id, run_id, CAST(i AS BIGINT) AS seq, it.title, it.url, it.snippet,
         CASE WHEN regexp_matches(it.first_seen, '^\\d{{4}}-\\d\\d-\\d\\d[T ]\\d\\d:\\d\\d.*(Z|[+-]\\d\\d:?\\d\\d)$')
              THEN TRY_CAST(it.first_seen AS TIMESTAMPTZ) END AS first_seen, it.company AS old_entity
  FROM (SELECT feed_id, run_id, unnest(items) AS it, generate_subscripts(items, 1) AS i FROM snapshots)
  UNION ALL
  SELECT feed_id, run_id, seq, title, url, snippet, first_seen, entity FROM ({BUILD_FEED_SQL}) WHERE NOT is_fallback
),
texts AS (
  SELECT row_number() OVER () AS id, *, coalesce(title, '') || ' ' || coalesce(snippet, '') AS t FROM items
),
aliases AS (SELECT ordinal, entity, unnest(aliases) AS alias FROM entity_dict),
keywords AS (SELECT ordinal, topic, unnest(keywords) AS word FROM topic_dict),
entities AS (
  SELECT id, arg_min(entity, ordinal) AS entity FROM texts
  JOIN aliases ON regexp_matches(t || ' ' || coalesce(url, ''), '(?i)\\Q' || alias || '\\E') GROUP BY id
),
topics AS (
  SELECT id, list(topic ORDER BY ordinal) AS topics
  FROM (SELECT DISTINCT id, ordinal, topic FROM texts JOIN keywords ON contains(lower(t), lower(word))) GROUP BY id
)
SELECT feed_id, run_id, seq, title, url, snippet, first_seen, old_entity, entity, coalesce(topics, ['Other']) AS topics
FROM texts LEFT JOIN entities USING (id) LEFT JOIN topics USING (id)"""

RECOVER_STALE_RUNS_SQL = f"""
WITH texts AS (
  SELECT post_id, url, posted_at, coalesce(title, '') AS title, coalesce(body, '') AS snippet,
         coalesce(title, '') || ' ' || coalesce(body, '') || ' ' || url AS t
  FROM posts
  WHERE posted_at IS NOT NULL {ALLOW_LIST.replace("link", "url")}
),
aliases AS (SELECT ordinal, entity, unnest(aliases) AS alias FROM entity_dict),
named AS (
  SELECT post_id, arg_min(entity, ordinal) AS entity FROM texts
  JOIN aliases ON regexp_matches(t, '(?i)\\Q' || alias || '\\E')
  WHERE regexp_matches(t,
    '(^|[^\\pL\\pN_])(onsite|phone|screen|oa|interview|experience|question|questions)($|[^\\pL\\pN_])', 'i')
  GROUP BY post_id
),
newest AS (
  SELECT r.feed_id, r.run_id, r.started_at, t.*, n.entity
  FROM runs r JOIN ({FALLBACK_TO_SNAPSHOT_SQL}) d ON d.run_id = r.run_id AND d.stale
  JOIN ({SEARCH_CORPUS_SQL}) c ON c.feed_id = r.feed_id AND c.posted_at <= r.started_at
  JOIN texts t ON t.post_id = c.post_id JOIN named n ON n.post_id = c.post_id
  QUALIFY row_number() OVER (PARTITION BY r.run_id, t.url ORDER BY t.posted_at DESC, t.post_id) = 1
)
SELECT feed_id, run_id, row_number() OVER (PARTITION BY run_id ORDER BY posted_at DESC, post_id) AS seq,
       title, url, snippet, entity, date_trunc('second', started_at) AS first_seen
FROM newest LEFT JOIN feeds USING (feed_id)
QUALIFY seq <= coalesce(max_results, 40)"""

SEARCH_RECALL_SQL = f"""
WITH expected AS (SELECT DISTINCT feed_id, url FROM ({SEARCH_CORPUS_SQL})),
landed AS (SELECT DISTINCT feed_id, link AS url FROM ({SCAN_SEARCH_PAGES_SQL}))
SELECT f.feed_id, count(e.url) AS expected, count(l.url) AS landed,
       CASE WHEN expected > 0 THEN landed / expected END AS recall
FROM feeds f LEFT JOIN expected e ON e.feed_id = f.feed_id
LEFT JOIN landed l ON l.feed_id = e.feed_id AND l.url = e.url
GROUP BY f.feed_id"""

# A search stands at the k-th start if all pages before it landed, none of them ended the
# search and together they gave fewer hits than the cap.
PLAN_SEARCH_REQUESTS_SQL = f"""
WITH counted AS (
  SELECT b.run_id, b.start, b.accepted,
         b.failed OR coalesce(p.search_information.total_results = '0', false) AS stops
  FROM ({PAGE_BUDGET_SQL}) b JOIN search_pages p USING (page_id)
)
SELECT r.feed_id, r.run_id, CAST(1 + 10 * k AS INTEGER) AS start,
       CAST(coalesce(sum(c.accepted), 0) AS BIGINT) AS accepted,
       CAST(coalesce(any_value(f.max_results), 40) - coalesce(sum(c.accepted), 0) AS BIGINT) AS wanted
FROM runs r CROSS JOIN range(10) t(k) LEFT JOIN feeds f USING (feed_id)
LEFT JOIN counted c ON c.run_id = r.run_id AND c.start % 10 = 1 AND c.start BETWEEN 1 AND 10 * k
WHERE NOT EXISTS (FROM counted g WHERE g.run_id = r.run_id AND g.start = 1 + 10 * k)
GROUP BY r.feed_id, r.run_id, k
HAVING count(c.start) = k AND NOT coalesce(bool_or(c.stops), false) AND wanted > 0"""

TIDY_FEED_STORE_SQL = """
WITH newest AS (SELECT max(updated_at) AS t FROM manifests),
shown AS (
  SELECT json_path FROM manifests
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY updated_at DESC, run_id DESC) = 1
),
named AS (SELECT json_path, max(updated_at) AS last_named FROM manifests GROUP BY json_path)
SELECT s.feed_id, s.json_path, n.last_named,
       CASE WHEN s.json_path IN (SELECT json_path FROM shown WHERE json_path IS NOT NULL) THEN 'current'
            WHEN epoch_us(n.last_named) >= epoch_us(t) - 30 * 86400000000 THEN 'recent'
            WHEN n.json_path IS NOT NULL THEN 'expired'
            WHEN regexp_matches(s.updated_at, 'T.*(Z|[+-]\\d\\d:?\\d\\d)$')
                 AND epoch_us(TRY_CAST(s.updated_at AS TIMESTAMPTZ)) < epoch_us(t) - 86400000000 THEN 'orphan'
            ELSE 'unfinished' END AS status
FROM snapshots s CROSS JOIN newest LEFT JOIN named n ON n.json_path = s.json_path"""
