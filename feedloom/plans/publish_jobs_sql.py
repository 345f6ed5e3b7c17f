"""Plain SQL statements of the publishing results, for checking the jobs.

Each constant is a self-contained DuckDB query over the feed tables registered
as views under their own names, stating the results of
:mod:`feedloom.plans.publish_jobs` for small test folders. The publish time of
a manifest row is the wall clock, so the manifest itself has no statement.
"""

from feedloom.plans.feed_jobs_sql import FEED_CTE
from feedloom.plans.trend_jobs_sql import _COUNTS

# Snapshot of every run: token from the UTC start date and the salt (or run_id),
# item count from the published rows.
WRITE_SNAPSHOT_SQL = "WITH" + FEED_CTE + """,
tokens AS (
  SELECT r.feed_id, r.run_id,
         substr(sha256(strftime(r.started_at, '%Y-%m-%d') || '::' ||
                       CASE WHEN coalesce(f.salt, '') = '' THEN r.run_id ELSE f.salt END), 1, 16)
           AS token
  FROM runs r LEFT JOIN feeds f USING (feed_id)
)
SELECT t.feed_id, t.run_id, t.token,
       t.feed_id || '/data/' || t.token || '/' || t.run_id || '/' || t.token || '.json' AS json_path,
       CAST((SELECT count(*) FROM feed WHERE feed.run_id = t.run_id) AS BIGINT) AS count
FROM tokens t"""

# The counting statements of the snapshot trends, applied to each feed's latest
# snapshot with the feed as the list key.
_LATEST_COUNTS = """
latest AS (
  SELECT feed_id, json_path FROM manifests
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY updated_at DESC, run_id DESC) = 1
),
latest_snapshots AS (
  SELECT l.feed_id AS json_path, s.items FROM latest l JOIN snapshots s USING (json_path)
),""" + _COUNTS.replace("FROM snapshots)", "FROM latest_snapshots)")

SUMMARIZE_LATEST_SQL = "WITH" + _LATEST_COUNTS + """,
feeds_logged AS (SELECT DISTINCT feed_id FROM manifests),
ec AS (SELECT json_path AS feed_id, map_from_entries(list({'k': entity, 'v': n})) AS m
       FROM counts GROUP BY json_path),
etc0 AS (SELECT json_path AS feed_id, entity, map_from_entries(list({'k': topic, 'v': n})) AS m
         FROM topic_counts GROUP BY json_path, entity),
etc AS (SELECT feed_id, map_from_entries(list({'k': entity, 'v': m})) AS m
        FROM etc0 GROUP BY feed_id),
te AS (SELECT json_path AS feed_id, list({'entity': entity, 'n': n} ORDER BY rank) AS t
       FROM ranks WHERE rank <= 10 GROUP BY json_path)
SELECT f.feed_id,
       coalesce(ec.m, MAP {}) AS entity_counts,
       coalesce(etc.m, MAP {}) AS entity_topic_counts,
       coalesce(te.t, []) AS top_entities
FROM feeds_logged f
LEFT JOIN ec USING (feed_id) LEFT JOIN etc USING (feed_id) LEFT JOIN te USING (feed_id)"""

UPSERT_CURRENT_MANIFEST_SQL = """
SELECT DISTINCT feed_id, run_id, updated_at, json_path, count FROM manifests
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY updated_at DESC, run_id DESC) = 1"""

URL_HISTORY_MERGE_SQL = "WITH" + FEED_CTE + """
SELECT feed_id, url,
       arg_min(run_id, (first_seen, run_id)) AS first_run_id, min(first_seen) AS first_seen,
       arg_max(run_id, (first_seen, run_id)) AS last_run_id, max(first_seen) AS last_seen,
       count(DISTINCT run_id) AS n_runs
FROM feed WHERE NOT is_fallback
GROUP BY feed_id, url"""
