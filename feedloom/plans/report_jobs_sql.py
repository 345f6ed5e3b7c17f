"""Plain SQL statements of the reporting results, for checking the jobs.

Each constant is a self-contained DuckDB query over the feed tables registered as
views under their own names, building on the feed statements of
:mod:`feedloom.plans.feed_jobs_sql`. Meant for small test folders only.
"""

from feedloom.plans.feed_jobs_sql import _DECISIONS, _KEYWORDED, FEED_CTE
from feedloom.plans.trend_jobs_sql import _WS

_TOPIC_MATCH = """
keywords AS (SELECT ordinal, topic, unnest(keywords) AS kw FROM topic_dict),
fresh AS (SELECT * FROM feed WHERE NOT is_fallback),
fresh_topics AS (
  SELECT f.feed_id, f.run_id, f.seq, f.entity, f.first_seen,
         coalesce(list(DISTINCT k.topic) FILTER (WHERE k.topic IS NOT NULL), []) AS ts
  FROM fresh f LEFT JOIN keywords k
    ON contains(lower(coalesce(f.title, '') || ' ' || coalesce(f.snippet, '')), lower(k.kw))
  GROUP BY f.feed_id, f.run_id, f.seq, f.entity, f.first_seen
),
fresh_topic_rows AS (
  SELECT feed_id, run_id, seq, entity, first_seen,
         unnest(CASE WHEN len(ts) = 0 THEN ['Other'] ELSE ts END) AS topic
  FROM fresh_topics
)"""

RUN_YIELD_FUNNEL_SQL = "WITH" + FEED_CTE + """
SELECT r.feed_id, r.run_id,
  (SELECT count(*) FROM hits x WHERE x.run_id = r.run_id) AS hits,
  (SELECT count(*) FROM allowed x WHERE x.run_id = r.run_id) AS allowed,
  (SELECT count(*) FROM keyworded x WHERE x.run_id = r.run_id) AS keyworded,
  (SELECT count(*) FROM tagged x WHERE x.run_id = r.run_id) AS tagged,
  (SELECT count(*) FROM tagged x JOIN page_budget b USING (page_id)
    WHERE b.used AND x.run_id = r.run_id) AS budgeted,
  (SELECT count(*) FROM deduped x WHERE x.run_id = r.run_id) AS deduped,
  (SELECT count(*) FROM capped x WHERE x.run_id = r.run_id) AS capped,
  (SELECT count(*) FROM feed x WHERE x.run_id = r.run_id) AS published
FROM runs r"""

FEED_HEALTH_SQL = "WITH" + FEED_CTE + """
SELECT f.feed_id,
  (SELECT count(*) FROM runs r WHERE r.feed_id = f.feed_id) AS runs,
  (SELECT count(*) FROM runs r
    WHERE r.feed_id = f.feed_id
      AND r.run_id IN (SELECT run_id FROM page_budget WHERE run_failed)) AS failed,
  (SELECT count(*) FROM decisions d JOIN runs r USING (run_id)
    WHERE r.feed_id = f.feed_id AND d.stale) AS stale,
  (SELECT count(*) FROM decisions d JOIN runs r USING (run_id)
    WHERE r.feed_id = f.feed_id AND d.source = 'partial') AS partial,
  (SELECT count(*) FROM decisions d JOIN runs r USING (run_id)
    WHERE r.feed_id = f.feed_id AND d.source = 'snapshot') AS from_snapshot,
  (SELECT count(*) FROM decisions d JOIN runs r USING (run_id)
    WHERE r.feed_id = f.feed_id AND d.source = 'none') AS empty,
  (SELECT count(*) FROM feed x WHERE x.feed_id = f.feed_id) AS items
FROM feeds f"""

ENTITY_DAILY_MENTIONS_SQL = "WITH" + FEED_CTE + """
SELECT feed_id, entity, CAST(first_seen AS DATE) AS day, count(*) AS n,
       count(DISTINCT url) AS n_urls
FROM feed WHERE NOT is_fallback
GROUP BY ALL"""

TOPIC_SHARE_DAILY_SQL = "WITH" + FEED_CTE + "," + _TOPIC_MATCH + """,
totals AS (SELECT CAST(first_seen AS DATE) AS day, count(*) AS total FROM fresh GROUP BY ALL)
SELECT CAST(t.first_seen AS DATE) AS day, t.topic, count(*) AS n, any_value(x.total) AS total,
       count(*) / any_value(x.total) AS share
FROM fresh_topic_rows t JOIN totals x ON x.day = CAST(t.first_seen AS DATE)
GROUP BY ALL"""

CROSS_FEED_URL_OVERLAP_SQL = "WITH" + FEED_CTE + """
SELECT url, count(DISTINCT feed_id) AS n_feeds, count(DISTINCT run_id) AS n_runs,
       min(first_seen) AS first_seen
FROM feed WHERE NOT is_fallback
GROUP BY url HAVING count(DISTINCT feed_id) >= 2"""

DUPLICATE_RATE_PER_FEED_SQL = "WITH" + FEED_CTE + """,
b AS (SELECT x.run_id, count(*) AS n FROM tagged x JOIN page_budget p USING (page_id)
      WHERE p.used GROUP BY ALL),
d AS (SELECT run_id, count(*) AS n FROM deduped GROUP BY ALL),
per_feed AS (
  SELECT r.feed_id, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS budgeted,
         CAST(coalesce(sum(d.n), 0) AS BIGINT) AS deduped
  FROM runs r LEFT JOIN b USING (run_id) LEFT JOIN d USING (run_id)
  GROUP BY r.feed_id
)
SELECT feed_id, budgeted, deduped,
       CASE WHEN budgeted > 0 THEN 1 - deduped / budgeted END AS dup_share
FROM per_feed"""

SNAPSHOT_DRIFT_SQL = """
WITH keys AS (
  SELECT feed_id, json_path,
         lag(json_path) OVER (PARTITION BY feed_id
                              ORDER BY try_cast(updated_at AS TIMESTAMPTZ) NULLS FIRST, json_path)
           AS prev_path
  FROM snapshots
),
urls AS (
  SELECT DISTINCT json_path, u AS url
  FROM (SELECT json_path, unnest(items).url AS u FROM snapshots)
  WHERE u IS NOT NULL AND u <> ''
)
SELECT k.feed_id, k.json_path, k.prev_path,
  (SELECT count(*) FROM urls c WHERE c.json_path = k.json_path
     AND NOT EXISTS (SELECT 1 FROM urls p WHERE p.json_path = k.prev_path AND p.url = c.url))
     AS added,
  (SELECT count(*) FROM urls p WHERE p.json_path = k.prev_path
     AND NOT EXISTS (SELECT 1 FROM urls c WHERE c.json_path = k.json_path AND p.url = c.url))
     AS removed,
  (SELECT count(*) FROM urls c WHERE c.json_path = k.json_path
     AND EXISTS (SELECT 1 FROM urls p WHERE p.json_path = k.prev_path AND p.url = c.url))
     AS kept
FROM keys k"""

ENTITY_TOPIC_WEEKLY_SQL = "WITH" + FEED_CTE + "," + _TOPIC_MATCH + """,
weekly AS (
  SELECT entity, topic, CAST(date_trunc('week', first_seen) AS DATE) AS week, count(*) AS n
  FROM fresh_topic_rows GROUP BY ALL
)
SELECT w.entity, w.topic, w.week, w.n, coalesce(p.n, 0) AS prev_n, w.n - coalesce(p.n, 0) AS change
FROM weekly w LEFT JOIN weekly p
  ON p.entity = w.entity AND p.topic = w.topic AND p.week = w.week - INTERVAL 7 DAY"""

_LATEST_ITEMS = """
latest AS (
  SELECT feed_id, json_path FROM manifests
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY updated_at DESC, run_id DESC) = 1
),
latest_items AS (
  SELECT l.feed_id, l.json_path, CAST(i AS BIGINT) AS seq, it.title, it.url, it.snippet,
         it.company, it.first_seen
  FROM (SELECT l.feed_id, l.json_path, unnest(s.items) AS it, generate_subscripts(s.items, 1) AS i
        FROM latest l JOIN snapshots s ON s.json_path = l.json_path) l
)"""

READ_LATEST_SNAPSHOT_SQL = "WITH" + _LATEST_ITEMS + "\nSELECT * FROM latest_items"

TOP_ENTITIES_ALL_FEEDS_SQL = "WITH" + _LATEST_ITEMS + """,
c AS (
  SELECT coalesce(company, 'Unknown') AS entity, count(*) AS n,
         count(DISTINCT feed_id) AS n_feeds
  FROM latest_items GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, entity) AS INTEGER) AS rank, entity, n, n_feeds
FROM c QUALIFY rank <= 10"""

AUDIT_SNAPSHOTS_SQL = """
SELECT m.run_id, m.feed_id, m.updated_at, m.json_path, m.count,
       s.json_path IS NOT NULL AS exists,
       CAST(len(s.items) AS BIGINT) AS actual_count,
       coalesce(s.json_path IS NOT NULL AND m.count = len(s.items), false) AS matches
FROM (SELECT DISTINCT * FROM manifests) m
LEFT JOIN snapshots s ON s.json_path = m.json_path"""

FALLBACK_STREAKS_SQL = "WITH" + FEED_CTE + """,
ordered AS (
  SELECT r.feed_id, r.run_id, r.started_at, coalesce(d.stale, false) AS stale,
         sum(CASE WHEN coalesce(d.stale, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY r.feed_id ORDER BY r.started_at, r.run_id) AS island,
         row_number() OVER (PARTITION BY r.feed_id ORDER BY r.started_at DESC, r.run_id DESC)
           AS from_end
  FROM runs r LEFT JOIN decisions d USING (run_id)
),
streaks AS (SELECT feed_id, island, count(*) AS len FROM ordered WHERE stale GROUP BY ALL)
SELECT o.feed_id,
       coalesce((SELECT max(len) FROM streaks s WHERE s.feed_id = o.feed_id), 0) AS longest,
       coalesce((SELECT len FROM streaks s WHERE s.feed_id = o.feed_id
                 AND s.island = max(o.island)), 0) AS current,
       arg_max(o.run_id, o.started_at) FILTER (WHERE NOT o.stale) AS last_fresh_run_id
FROM ordered o GROUP BY o.feed_id"""

FALLBACK_ORIGIN_SQL = "WITH" + FEED_CTE + """,
hist AS (
  SELECT l.feed_id, l.json_path AS manifest_path, m.run_id AS manifest_run_id,
         len(s.items) AS snap_rows
  FROM latest l
  JOIN (SELECT * FROM manifests
        QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY updated_at DESC, run_id DESC) = 1) m
    ON m.feed_id = l.feed_id
  LEFT JOIN snapshots s ON s.json_path = l.json_path
),
ordered AS (
  SELECT r.feed_id, r.run_id, o.stale, o.n_fresh,
         row_number() OVER (PARTITION BY r.feed_id ORDER BY r.started_at, r.run_id) AS pos
  FROM runs r JOIN outcome o USING (run_id)
),
replay AS (
  SELECT o.*,
         (SELECT max(pos) FROM ordered a WHERE a.feed_id = o.feed_id AND NOT a.stale
            AND a.pos <= o.pos) AS anchor_pos
  FROM ordered o
)
SELECT r.feed_id, r.run_id,
  CASE WHEN r.anchor_pos IS NOT NULL THEN a.run_id
       WHEN h.feed_id IS NOT NULL AND h.manifest_path IS NULL THEN f.run_id
       WHEN h.snap_rows IS NOT NULL THEN h.manifest_run_id END AS origin_run_id,
  CAST(CASE WHEN r.anchor_pos IS NOT NULL THEN r.pos - r.anchor_pos
            WHEN h.feed_id IS NOT NULL AND h.manifest_path IS NULL THEN r.pos - 1
            WHEN h.snap_rows IS NOT NULL THEN r.pos
            ELSE r.pos - 1 END AS BIGINT) AS hops,
  CAST(CASE WHEN r.anchor_pos IS NOT NULL THEN a.n_fresh
            WHEN h.feed_id IS NOT NULL AND h.manifest_path IS NULL THEN f.n_fresh
            WHEN h.snap_rows IS NOT NULL THEN h.snap_rows
            ELSE 0 END AS BIGINT) AS n_rows
FROM replay r
LEFT JOIN ordered a ON a.feed_id = r.feed_id AND a.pos = r.anchor_pos
LEFT JOIN ordered f ON f.feed_id = r.feed_id AND f.pos = 1
LEFT JOIN hist h ON h.feed_id = r.feed_id"""

LATE_PAGES_PER_RUN_SQL = """
WITH first_pages AS (
  SELECT * FROM search_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, start ORDER BY page_id) = 1
),
late AS (
  SELECT r.run_id, r.feed_id, epoch_us(p.fetched_at) - epoch_us(r.started_at) AS d
  FROM first_pages p JOIN runs r USING (run_id)
)
SELECT run_id, feed_id, count(*) AS n_late, CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_s
FROM late WHERE d > CAST(3600000000 AS BIGINT) GROUP BY ALL"""

VALIDATE_SEARCH_PAGES_SQL = """
SELECT p.page_id, p.run_id, p.start,
  CASE WHEN p.run_id NOT IN (SELECT run_id FROM runs) THEN 'orphan'
       WHEN p.failed THEN 'failed'
       WHEN EXISTS (SELECT 1 FROM search_pages q WHERE q.run_id = p.run_id AND q.start = p.start
                    AND q.page_id < p.page_id) THEN 'duplicate'
       WHEN p.start > 91 THEN 'beyond_limit'
       WHEN coalesce(p.search_information.total_results = '0', false) THEN 'zero_results'
       WHEN coalesce(len(p.items), 0) = 0 THEN 'no_items'
       ELSE 'ok' END AS status,
  CAST(coalesce(len(p.items), 0) AS INTEGER) AS n_items,
  CAST(coalesce(len(list_filter(p.items, lambda x: coalesce(x.link, '') = '')), 0) AS INTEGER)
    AS n_missing_link
FROM search_pages p"""

TAG_POSTS_ENTITY_SQL = r"""
WITH aliases AS (SELECT ordinal, entity, unnest(aliases) AS alias FROM entity_dict)
SELECT p.post_id,
       (SELECT arg_min(a.entity, a.ordinal) FROM aliases a
        WHERE regexp_matches(coalesce(p.title, '') || ' ' || coalesce(p.body, '') || ' '
                             || coalesce(p.url, ''), '(?i)\Q' || a.alias || '\E')) AS entity
FROM posts p"""

CLASSIFY_POSTS_TOPICS_SQL = """
WITH keywords AS (SELECT ordinal, topic, unnest(keywords) AS kw FROM topic_dict),
m AS (
  SELECT DISTINCT p.post_id, k.ordinal, k.topic
  FROM posts p JOIN keywords k
    ON contains(lower(coalesce(p.title, '') || ' ' || coalesce(p.body, '')), lower(k.kw))
)
SELECT p.post_id,
       CASE WHEN count(m.topic) = 0 THEN ['Other']
            ELSE list(m.topic ORDER BY m.ordinal) FILTER (WHERE m.topic IS NOT NULL) END AS topics
FROM posts p LEFT JOIN m USING (post_id) GROUP BY p.post_id"""

SEARCH_CORPUS_SQL = r"""
WITH sites AS (
  SELECT feed_id,
         lower(regexp_replace(regexp_replace(site, '^' || WS || '+|' || WS || '+$', '', 'g'), '/+$', '')) AS s
  FROM feeds
),
names AS (SELECT DISTINCT entity FROM entity_dict),
q AS (
  SELECT p.*, coalesce(p.title, '') || ' ' || coalesce(p.body, '') AS t FROM posts p
),
ok AS (
  SELECT q.* FROM q
  WHERE EXISTS (SELECT 1 FROM names n WHERE regexp_matches(
          q.t, '(?i)(^|[^\pL\pN_])\Q' || n.entity || '\E($|[^\pL\pN_])'))
    AND regexp_matches(q.t,
          '(?i)(^|[^\pL\pN_])(interview|onsite|phone|screen|OA|questions)($|[^\pL\pN_])')
)
SELECT s.feed_id, o.post_id, o.url, o.title, o.posted_at,
       row_number() OVER (PARTITION BY s.feed_id
                          ORDER BY o.posted_at DESC NULLS LAST, o.post_id) AS seq
FROM ok o JOIN sites s
  ON starts_with(lower(regexp_replace(o.url, '^[hH][tT][tT][pP][sS]?://', '')), s.s)""".replace(
    "WS", _WS)

ALIAS_YIELD_SQL = "WITH" + _KEYWORDED + r""",
dict_aliases AS (
  SELECT DISTINCT ordinal, entity, alias
  FROM (SELECT ordinal, entity, unnest(aliases) AS alias FROM entity_dict)
  WHERE alias IS NOT NULL
),
alias_matches AS (
  SELECT k.run_id, k.seq, a.ordinal, a.alias
  FROM keyworded k JOIN dict_aliases a
    ON regexp_matches(k.title || ' ' || k.snippet || ' ' || k.link, '(?i)\Q' || a.alias || '\E')
),
winners AS (SELECT run_id, seq, min(ordinal) AS winner FROM alias_matches GROUP BY run_id, seq)
SELECT a.ordinal, a.entity, a.alias,
       count(m.seq) AS n_matched,
       count(CASE WHEN m.ordinal = w.winner THEN 1 END) AS n_tagged,
       count(m.seq) - count(CASE WHEN m.ordinal = w.winner THEN 1 END) AS n_shadowed
FROM dict_aliases a
LEFT JOIN alias_matches m ON m.ordinal = a.ordinal AND m.alias = a.alias
LEFT JOIN winners w ON w.run_id = m.run_id AND w.seq = m.seq
GROUP BY a.ordinal, a.entity, a.alias"""

FALLBACK_SNAPSHOT_AGE_SQL = "WITH" + _DECISIONS + """
SELECT r.feed_id, d.run_id, d.snap_path AS json_path, s.run_id AS snapshot_run_id,
       TRY_CAST(s.updated_at AS TIMESTAMPTZ) AS snapshot_updated_at,
       CAST(floor((epoch_us(r.started_at) - epoch_us(TRY_CAST(s.updated_at AS TIMESTAMPTZ)))
                  / 1000000) AS BIGINT) AS age_s
FROM decisions d JOIN runs r USING (run_id) LEFT JOIN snapshots s ON s.json_path = d.snap_path
WHERE d.source = 'snapshot'"""

PUBLISH_LATENCY_SQL = """
SELECT r.feed_id, r.run_id, r.started_at, p.updated_at AS published_at,
       CAST(floor((epoch_us(p.updated_at) - epoch_us(r.started_at)) / 1000000) AS BIGINT) AS latency_s
FROM runs r LEFT JOIN (SELECT DISTINCT run_id, updated_at FROM publish_log) p USING (run_id)
"""
