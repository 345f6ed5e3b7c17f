"""Plain SQL statements of the feed-building results, for checking the jobs.

Each constant is a self-contained DuckDB query over the feed tables registered
as views under their own names. They state the same results as
:mod:`feedloom.plans.feed_jobs` in the most direct relational form (correlated
windows, a join on every alias) and are meant for small test folders only.
"""

# First landing of every (run_id, start): the copy with the smallest page_id.
_FIRST_PAGES = """
first_pages AS (
  SELECT * FROM search_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, start ORDER BY page_id) = 1
)"""

_HITS = _FIRST_PAGES + """,
hits AS (
  SELECT feed_id, run_id, page_id, start, CAST(start + i - 1 AS BIGINT) AS seq,
         coalesce(it.link, '') AS link, coalesce(it.title, '') AS title,
         coalesce(it.snippet, '') AS snippet
  FROM (SELECT feed_id, run_id, page_id, start, unnest(items) AS it,
               generate_subscripts(items, 1) AS i
        FROM first_pages)
)"""

ALLOW_LIST = r"""AND regexp_matches(link,
    '^https?://forum\.example\.net/discuss/(interview-question|study-guide|general-discussion|interview-experience)/',
    'i')"""
_ALLOWED = _HITS + f""",
allowed AS (
  SELECT * FROM hits
  WHERE link <> '' {ALLOW_LIST}
)"""

_KEYWORDED = _ALLOWED + r""",
keyworded AS (
  SELECT * FROM allowed
  WHERE regexp_matches(title || ' ' || snippet || ' ' || link,
    '(^|[^\pL\pN_])(onsite|phone|screen|oa|interview|experience|question|questions)($|[^\pL\pN_])',
    'i')
)"""

_TAGGED = _KEYWORDED + r""",
aliases AS (SELECT ordinal, entity, unnest(aliases) AS alias FROM entity_dict),
tagged AS (
  SELECT k.feed_id, k.run_id, k.page_id, k.start, k.seq, k.link, k.title, k.snippet,
         arg_min(a.entity, a.ordinal) AS entity
  FROM keyworded k
  JOIN aliases a
    ON regexp_matches(k.title || ' ' || k.snippet || ' ' || k.link, '(?i)\Q' || a.alias || '\E')
  GROUP BY ALL
)"""

_BUDGET = _TAGGED + """,
accepted AS (SELECT page_id, count(*) AS n FROM tagged GROUP BY page_id),
budget0 AS (
  SELECT p.feed_id, p.run_id, p.page_id, p.start, p.failed,
         coalesce(a.n, 0) AS accepted,
         coalesce(f.max_results, 40) AS cap,
         coalesce(sum(coalesce(a.n, 0)) OVER w, 0) AS prior_accepted,
         coalesce(bool_or(p.failed OR coalesce(p.search_information.total_results = '0', false))
                  OVER w, false) AS prior_stop
  FROM first_pages p
  LEFT JOIN accepted a USING (page_id)
  LEFT JOIN feeds f ON f.feed_id = p.feed_id
  WINDOW w AS (PARTITION BY p.run_id ORDER BY p.start
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
budget1 AS (
  SELECT *, (start <= 91 AND NOT prior_stop AND prior_accepted < cap) AS used FROM budget0
),
page_budget AS (
  SELECT feed_id, run_id, page_id, start, failed, accepted, used,
         bool_or(used AND failed) OVER (PARTITION BY run_id) AS run_failed
  FROM budget1
)"""

_CAPPED = _BUDGET + """,
items AS (
  SELECT t.feed_id, t.run_id, t.seq, t.title, t.link AS url, t.snippet, t.entity,
         date_trunc('second', r.started_at) AS first_seen
  FROM tagged t LEFT JOIN runs r USING (run_id)
),
deduped AS (
  SELECT i.* FROM items i
  JOIN tagged t ON t.run_id = i.run_id AND t.seq = i.seq
  JOIN page_budget b ON b.page_id = t.page_id
  WHERE b.used
  QUALIFY row_number() OVER (PARTITION BY i.run_id, i.url ORDER BY i.seq) = 1
),
capped AS (
  SELECT d.* FROM deduped d LEFT JOIN feeds f ON f.feed_id = d.feed_id
  QUALIFY row_number() OVER (PARTITION BY d.run_id ORDER BY d.seq) <= coalesce(f.max_results, 40)
)"""

_DECISIONS = _CAPPED + """,
latest AS (
  SELECT feed_id, json_path FROM manifests
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY updated_at DESC, run_id DESC) = 1
),
outcome AS (
  SELECT r.feed_id, r.run_id,
         coalesce(rf.run_failed, false) OR coalesce(c.n, 0) = 0 AS stale,
         coalesce(c.n, 0) AS n_fresh
  FROM runs r
  LEFT JOIN (SELECT run_id, bool_or(run_failed) AS run_failed FROM page_budget GROUP BY run_id) rf
    USING (run_id)
  LEFT JOIN (SELECT run_id, count(*) AS n FROM capped GROUP BY run_id) c USING (run_id)
),
decisions AS (
  SELECT o.feed_id, o.run_id, o.stale,
         CASE WHEN NOT o.stale THEN 'fresh'
              WHEN l.feed_id IS NOT NULL AND l.json_path IS NULL THEN 'partial'
              WHEN s.json_path IS NOT NULL THEN 'snapshot'
              ELSE 'none' END AS source,
         s.json_path AS snap_path, o.n_fresh, len(s.items) AS snap_rows
  FROM outcome o
  LEFT JOIN latest l ON l.feed_id = o.feed_id
  LEFT JOIN snapshots s ON s.json_path = l.json_path
)"""

_FEED = _DECISIONS + """,
feed AS (
  SELECT c.feed_id, c.run_id, c.seq, c.title, c.url, c.snippet, c.entity, c.first_seen,
         false AS is_fallback
  FROM capped c JOIN decisions d USING (run_id)
  WHERE d.source IN ('fresh', 'partial')
  UNION ALL
  SELECT d.feed_id, d.run_id, CAST(i AS BIGINT) AS seq, it.title, it.url, it.snippet,
         it.company AS entity, CAST(it.first_seen AS TIMESTAMPTZ) AS first_seen,
         true AS is_fallback
  FROM (SELECT d.feed_id, d.run_id, unnest(s.items) AS it, generate_subscripts(s.items, 1) AS i
        FROM decisions d JOIN snapshots s ON s.json_path = d.snap_path
        WHERE d.source = 'snapshot') d
)"""

SCAN_SEARCH_PAGES_SQL = "WITH" + _HITS + "\nSELECT * FROM hits"
FILTER_URL_ALLOWLIST_SQL = "WITH" + _ALLOWED + "\nSELECT * FROM allowed"
FILTER_KEYWORDS_SQL = "WITH" + _KEYWORDED + "\nSELECT * FROM keyworded"
TAG_ENTITY_SQL = "WITH" + _TAGGED + "\nSELECT * FROM tagged"
PROJECT_ITEMS_SQL = "WITH" + _CAPPED + "\nSELECT * FROM items"
PAGE_BUDGET_SQL = "WITH" + _BUDGET + "\nSELECT * FROM page_budget"
DEDUP_BY_URL_SQL = "WITH" + _CAPPED + "\nSELECT * FROM deduped"
CAP_RESULTS_SQL = "WITH" + _CAPPED + "\nSELECT * FROM capped"
FALLBACK_TO_SNAPSHOT_SQL = "WITH" + _DECISIONS + """
SELECT feed_id, run_id, stale, source,
       CASE WHEN source = 'snapshot' THEN snap_path END AS json_path,
       CAST(CASE WHEN source IN ('fresh', 'partial') THEN n_fresh
                 WHEN source = 'snapshot' THEN snap_rows ELSE 0 END AS BIGINT) AS n_rows
FROM decisions"""
BUILD_FEED_SQL = "WITH" + _FEED + "\nSELECT * FROM feed"

# Fragment other statements build on: every run's published rows as ``feed``.
FEED_CTE = _FEED

# Every run in start order; a stale one publishes what the last run with own items did.
REPLAY_FEED_RUNS_SQL = "WITH" + _FEED + """,
ordered AS (
  SELECT r.feed_id, r.run_id, r.started_at, d.stale,
         row_number() OVER (PARTITION BY r.feed_id ORDER BY r.started_at, r.run_id) AS nth
  FROM runs r JOIN decisions d USING (run_id)
),
pointed AS (
  SELECT feed_id, run_id,
         arg_max(CASE WHEN NOT stale OR nth = 1 THEN run_id END, CASE WHEN NOT stale OR nth = 1 THEN nth END)
           OVER (PARTITION BY feed_id ORDER BY nth) AS source_run
  FROM ordered
)
SELECT p.feed_id, p.run_id,
       CASE WHEN p.run_id = p.source_run THEN f.seq
            ELSE row_number() OVER (PARTITION BY p.run_id ORDER BY f.seq) END AS seq,
       f.title, f.url, f.snippet, f.entity, f.first_seen,
       f.is_fallback OR p.run_id <> p.source_run AS is_fallback
FROM pointed p JOIN feed f ON f.run_id = p.source_run"""
