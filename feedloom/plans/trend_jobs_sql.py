"""Plain SQL statements of the snapshot trend and report results, for checking the jobs.

Each constant is a self-contained DuckDB query over the feed tables registered as
views under their own names. They state the results of
:mod:`feedloom.plans.trend_jobs` in the most direct relational form and are meant
for small test folders only.
"""

import re

from feedloom.plans.feed_jobs_sql import FEED_CTE

# Unicode white space (the White_Space property) as an RE2 character class literal.
_WS = r"'[\t\n\x0B\f\r\x{85}\pZ]'"

_ITEMS = """
items AS (
  SELECT json_path, CAST(i AS BIGINT) AS seq, it.title AS title, it.url AS url,
         it.snippet AS snippet, coalesce(it.company, 'Unknown') AS entity
  FROM (SELECT json_path, unnest(items) AS it, generate_subscripts(items, 1) AS i
        FROM snapshots)
)"""

_TOPICS = _ITEMS + """,
keywords AS (SELECT ordinal, topic, unnest(keywords) AS kw FROM topic_dict),
matches AS (
  SELECT DISTINCT i.json_path, i.seq, k.ordinal, k.topic
  FROM items i JOIN keywords k
    ON contains(lower(coalesce(i.title, '') || ' ' || coalesce(i.snippet, '')), lower(k.kw))
),
item_topics AS (
  SELECT i.json_path, i.seq, i.entity,
         CASE WHEN count(m.topic) = 0 THEN ['Other']
              ELSE list(m.topic ORDER BY m.ordinal) FILTER (WHERE m.topic IS NOT NULL) END
           AS topics
  FROM items i LEFT JOIN matches m USING (json_path, seq)
  GROUP BY i.json_path, i.seq, i.entity
)"""

_COUNTS = _TOPICS + """,
counts AS (
  SELECT json_path, entity, count(*) AS n, min(seq) AS first_seq
  FROM items GROUP BY json_path, entity
),
ranks AS (
  SELECT *, row_number() OVER (PARTITION BY json_path ORDER BY n DESC, first_seq) AS rank
  FROM counts
),
topic_counts AS (
  SELECT json_path, entity, topic, count(*) AS n, min(seq) AS first_seq
  FROM (SELECT json_path, entity, seq, unnest(topics) AS topic FROM item_topics)
  GROUP BY json_path, entity, topic
),
top_topics AS (
  SELECT tc.*, row_number() OVER (
           PARTITION BY tc.json_path, tc.entity
           ORDER BY tc.n DESC, tc.first_seq,
                    coalesce(d.ordinal, CASE WHEN tc.topic = 'Other'
                                             THEN (SELECT max(ordinal) + 1 FROM topic_dict)
                                             ELSE (SELECT max(ordinal) + 2 FROM topic_dict) END),
                    tc.topic) AS rank
  FROM topic_counts tc
  LEFT JOIN (SELECT topic, min(ordinal) AS ordinal FROM topic_dict GROUP BY topic) d
    USING (topic)
  QUALIFY rank <= 5
),
lines AS (
  SELECT r.json_path, CAST(r.rank AS INTEGER) AS rank,
         r.entity || ': ' || string_agg(t.topic || '(' || t.n || ')', ', ' ORDER BY t.rank)
           AS line
  FROM ranks r JOIN top_topics t USING (json_path, entity)
  GROUP BY r.json_path, r.rank, r.entity
),
samples AS (
  SELECT json_path, seq, entity,
         regexp_replace(coalesce(title, ''), '^' || ws() || '+|' || ws() || '+$', '', 'g') AS title,
         regexp_replace(coalesce(url, ''), '^' || ws() || '+|' || ws() || '+$', '', 'g') AS url
  FROM items WHERE seq <= 5
)"""

_COUNTS = _COUNTS.replace("ws()", _WS)

CLASSIFY_TOPICS_SQL = "WITH" + _TOPICS + "\nSELECT json_path, seq, topics FROM item_topics"

ENTITY_COUNTS_SQL = "WITH" + _COUNTS + "\nSELECT json_path, entity, n, first_seq FROM counts"

ENTITY_TOPIC_COUNTS_SQL = "WITH" + _COUNTS + """
SELECT json_path, entity, topic, n, first_seq FROM topic_counts"""

TOP_ENTITIES_SQL = "WITH" + _COUNTS + """
SELECT json_path, CAST(rank AS INTEGER) AS rank, entity, n FROM ranks WHERE rank <= 10"""

TOP_TOPICS_PER_ENTITY_SQL = "WITH" + _COUNTS + """
SELECT json_path, entity, CAST(rank AS INTEGER) AS rank, topic, n FROM top_topics"""

PERCENT_OF_MAX_SQL = "WITH" + _COUNTS + """
SELECT json_path, entity, n,
       CAST(round_even(n / max(n) OVER (PARTITION BY json_path) * 100, 0) AS INTEGER) AS pct
FROM counts WHERE n > 0"""

TREND_LINES_SQL = "WITH" + _COUNTS + "\nSELECT json_path, rank, line FROM lines"

SAMPLE_ITEMS_SQL = "WITH" + _COUNTS + "\nSELECT json_path, seq, entity, title, url FROM samples"

GROUP_ITEMS_BY_ENTITY_SQL = "WITH" + _ITEMS + """
SELECT json_path, entity,
       list({'seq': seq, 'title': title, 'url': url, 'snippet': snippet} ORDER BY seq) AS items
FROM items GROUP BY json_path, entity"""

_ORDER = _COUNTS + """,
own AS (
  SELECT feed_id, e AS entity, min(p) AS pos
  FROM (SELECT feed_id, unnest(display_order) AS e, generate_subscripts(display_order, 1) AS p
        FROM feeds)
  WHERE e IS NOT NULL GROUP BY feed_id, e
),
dict AS (SELECT entity, min(ordinal) AS pos FROM entity_dict GROUP BY entity),
ordered AS (
  SELECT c.json_path, c.entity, c.first_seq,
         CASE WHEN coalesce(len(f.display_order), 0) > 0 THEN o.pos ELSE d.pos END AS pref
  FROM counts c
  JOIN snapshots s USING (json_path)
  LEFT JOIN feeds f ON f.feed_id = s.feed_id
  LEFT JOIN own o ON o.feed_id = s.feed_id AND o.entity = c.entity
  LEFT JOIN dict d ON d.entity = c.entity
),
positions AS (
  SELECT json_path, entity,
         CAST(row_number() OVER (PARTITION BY json_path ORDER BY pref NULLS LAST, first_seq)
              AS INTEGER) AS position,
         pref IS NOT NULL AS listed
  FROM ordered
)"""

ORDER_ENTITIES_SQL = "WITH" + _ORDER + "\nSELECT * FROM positions"

ENTITY_CARDS_SQL = "WITH" + _ORDER + r""",
esc AS (
  SELECT json_path, entity, seq,
         '<div class=''card''><div class=''item-title''><a href='''
         || replace(replace(replace(replace(replace(coalesce(url, ''), '&', '&amp;'), '<', '&lt;'),
                    '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
         || ''' target=''_blank'' rel=''noopener''>'
         || replace(replace(replace(replace(replace(coalesce(title, ''), '&', '&amp;'), '<', '&lt;'),
                    '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
         || '</a></div><div class=''snippet''>'
         || replace(replace(replace(replace(replace(coalesce(snippet, ''), '&', '&amp;'), '<', '&lt;'),
                    '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
         || '</div></div>' AS card
  FROM items
)
SELECT p.json_path, p.position, p.entity,
       'tab-' || regexp_replace(p.entity, '[^a-zA-Z0-9_-]', '-', 'g') AS slug,
       replace(replace(replace(replace(replace(p.entity, '&', '&amp;'), '<', '&lt;'),
               '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS label,
       (SELECT string_agg(card, chr(10) ORDER BY seq) FROM esc e
        WHERE e.json_path = p.json_path AND e.entity = p.entity) AS cards
FROM positions p WHERE p.listed"""

RULES_DIGEST_SQL = "WITH" + _COUNTS + """,
parts AS (
  SELECT json_path, 0 AS sec, 0 AS k1, 0 AS k2, '# Daily Interview Feed Summary' AS line
  FROM snapshots
  UNION ALL SELECT json_path, 0, 1, 0, '' FROM snapshots
  UNION ALL SELECT json_path, 1, 0, 0, '## Top Companies by Mentions' FROM snapshots
            WHERE len(items) > 0
  UNION ALL SELECT json_path, 1, rank, 0, '- ' || entity || ': ' || n || ' questions' FROM ranks
            WHERE rank <= 10
  UNION ALL SELECT json_path, 1, 1000000, 0, '' FROM snapshots WHERE len(items) > 0
  UNION ALL SELECT json_path, 2, 0, 0, '## Trend by Company' FROM snapshots WHERE len(items) > 0
  UNION ALL SELECT json_path, 2, rank, 0, '- ' || entity || ':' FROM ranks
  UNION ALL SELECT t.json_path, 2, r.rank, t.rank, '  - ' || t.topic || ': ' || t.n
            FROM top_topics t JOIN ranks r USING (json_path, entity)
  UNION ALL SELECT json_path, 2, 1000000, 0, '' FROM snapshots WHERE len(items) > 0
  UNION ALL SELECT json_path, 3, 0, 0, '## Sample Questions' FROM snapshots
  UNION ALL SELECT json_path, 3, seq, 0, '- ' || entity || ': ' || title || ' (' || url || ')'
            FROM samples
  UNION ALL SELECT json_path, 3, 1000000, 0, '' FROM snapshots
)
SELECT json_path, string_agg(line, chr(10) ORDER BY sec, k1, k2) AS digest
FROM parts GROUP BY json_path"""

PROMPT_TABLE_SQL = "WITH" + _COUNTS + """
SELECT s.json_path,
       'Topic counts:' || chr(10)
       || coalesce((SELECT string_agg(line, chr(10) ORDER BY rank) FROM lines l
                    WHERE l.json_path = s.json_path), '')
       || chr(10) || chr(10) || 'Examples:' || chr(10)
       || coalesce((SELECT string_agg('- ' || entity || ': '
                                      || regexp_replace(coalesce(title, ''), '^' || ws() || '+|' || ws() || '+$', '', 'g'),
                                      chr(10) ORDER BY seq)
                    FROM items i WHERE i.json_path = s.json_path AND i.seq <= 15), '') AS prompt
FROM snapshots s""".replace("ws()", _WS)


def _strip_section(source: str) -> str:
    """CTEs removing the sample-questions section from ``source`` (columns ``k, text``),
    ending in ``stripped (k, text)``. The lines are walked one by one with a
    recursive CTE that carries whether a section is being skipped."""
    return f"""
strip_split AS (
  SELECT k, regexp_split_to_array(text, '\\r\\n|[\\n\\r\\x{{2028}}\\x{{2029}}]') AS parts
  FROM {source} WHERE text IS NOT NULL
),
strip_lines AS (
  SELECT k, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos
  FROM (SELECT k, CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END
                    AS parts
        FROM strip_split)
),
strip_marks AS (
  SELECT k, pos, line,
         starts_with(regexp_replace(line, '^' || ws() || '+|' || ws() || '+$', '', 'g'), '## ')
           AS h,
         starts_with(lower(regexp_replace(line, '^' || ws() || '+|' || ws() || '+$', '', 'g')),
                     '## sample questions') AS m
  FROM strip_lines
),
strip_walk AS (
  SELECT k, pos, m AS skipping, NOT m AS keep FROM strip_marks WHERE pos = 1
  UNION ALL
  SELECT w.k, s.pos,
         CASE WHEN w.skipping THEN NOT s.h ELSE s.m END,
         CASE WHEN w.skipping THEN s.h ELSE NOT s.m END
  FROM strip_walk w JOIN strip_marks s ON s.k = w.k AND s.pos = w.pos + 1
),
strip_kept AS (
  SELECT k, string_agg(line, chr(10) ORDER BY pos) AS text
  FROM strip_walk JOIN strip_marks USING (k, pos) WHERE keep GROUP BY k
),
stripped AS (
  SELECT i.k, CASE WHEN i.text IS NULL THEN NULL ELSE coalesce(kept.text, '') END AS text
  FROM {source} i LEFT JOIN strip_kept kept USING (k)
)""".replace("ws()", _WS)


STRIP_SECTION_SQL = """WITH RECURSIVE
replies AS (SELECT DISTINCT reply_id AS k, text FROM model_replies),""" + _strip_section(
    "replies") + """
SELECT k AS reply_id, text FROM stripped"""

# Every run's published rows as item lists keyed by run_id (in the ``json_path``
# column the snapshot statements use), then the digest statement over them.
_RUN_LISTS = FEED_CTE + """,
run_snaps AS (
  SELECT r.run_id AS json_path,
         list({'title': f.title, 'url': f.url, 'snippet': f.snippet, 'company': f.entity}
              ORDER BY f.seq) FILTER (WHERE f.seq IS NOT NULL) AS items
  FROM runs r LEFT JOIN feed f USING (run_id)
  GROUP BY r.run_id
),"""

_RUN_DIGESTS = _RUN_LISTS + (
    re.sub(r"\bFROM items\b", "FROM run_items",
           RULES_DIGEST_SQL[len("WITH"):].replace("\nitems AS (", "\nrun_items AS ("))
    .replace("FROM snapshots", "FROM run_snaps")
    .replace("SELECT json_path, string_agg(line, chr(10) ORDER BY sec, k1, k2) AS digest\n"
             "FROM parts GROUP BY json_path",
             ",\nrun_digests AS (SELECT json_path AS run_id, "
             "string_agg(line, chr(10) ORDER BY sec, k1, k2) AS digest\n"
             "FROM parts GROUP BY json_path)"))

CHOOSE_SUMMARY_SQL = "WITH RECURSIVE" + _RUN_DIGESTS + """,
latest_reply AS (
  SELECT run_id, text FROM (SELECT DISTINCT * FROM model_replies)
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC, reply_id DESC) = 1
),
first_choice AS (
  SELECT r.feed_id, r.run_id, coalesce(lr.text, d.digest) AS a,
         lr.text IS NOT NULL AS from_model, fd.last_summary
  FROM runs r
  LEFT JOIN latest_reply lr USING (run_id)
  LEFT JOIN run_digests d USING (run_id)
  LEFT JOIN feeds fd ON fd.feed_id = r.feed_id
),
chosen AS (
  SELECT feed_id, run_id,
         CASE WHEN regexp_matches(a, '[^' || ws_chars() || ']')
                THEN CASE WHEN from_model THEN 'model' ELSE 'digest' END
              WHEN coalesce(last_summary, '') <> '' THEN 'stored'
              ELSE 'none' END AS source,
         CASE WHEN regexp_matches(a, '[^' || ws_chars() || ']') THEN a
              WHEN coalesce(last_summary, '') <> '' THEN last_summary
              ELSE 'No summary available.' END AS summary
  FROM first_choice
),
summaries AS (SELECT run_id AS k, summary AS text FROM chosen),""" + _strip_section(
    "summaries") + """
SELECT c.feed_id, c.run_id, c.source, c.summary,
       CASE WHEN c.source = 'none' THEN c.summary ELSE s.text END AS shown
FROM chosen c JOIN stripped s ON s.k = c.run_id"""
CHOOSE_SUMMARY_SQL = CHOOSE_SUMMARY_SQL.replace("ws_chars()", "'" + _WS[2:-2] + "'")

CHECK_MODEL_SUMMARIES_SQL = "WITH RECURSIVE" + FEED_CTE + f""",
latest_reply AS (
  SELECT run_id AS k, text FROM (SELECT DISTINCT * FROM model_replies)
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC, reply_id DESC) = 1
),
answered AS (
  SELECT * FROM latest_reply WHERE regexp_matches(text, '[^{_WS[2:-2]}]') AND k IN (SELECT run_id FROM runs)
),""" + _strip_section("answered") + r""",
names AS (
  SELECT ordinal, entity, unnest(list_prepend(entity, coalesce(aliases, []))) AS name FROM entity_dict
),
said AS (
  SELECT DISTINCT k AS run_id, entity FROM stripped JOIN names ON regexp_matches(text, '(?i)\Q' || name || '\E')
),
answered_items AS (
  SELECT run_id, entity, coalesce(title, '') || ' ' || coalesce(snippet, '') || ' ' || coalesce(url, '') AS t
  FROM feed WHERE run_id IN (SELECT k FROM answered)
),
shown AS (
  SELECT run_id, entity FROM answered_items
  UNION SELECT i.run_id, n.entity FROM answered_items i JOIN names n ON regexp_matches(t, '(?i)\Q' || name || '\E')
),
places AS (SELECT entity, min(ordinal) AS o FROM entity_dict GROUP BY entity),
unsupported AS (
  SELECT run_id, list(entity ORDER BY o) AS es FROM (FROM said EXCEPT FROM shown) JOIN places USING (entity) GROUP BY run_id
),
omitted AS (
  SELECT run_id, list(entity ORDER BY o) AS es
  FROM (SELECT run_id, entity FROM answered_items EXCEPT FROM said) JOIN places USING (entity) GROUP BY run_id
)
SELECT r.feed_id, r.run_id, coalesce(u.es, []) AS unsupported, coalesce(o.es, []) AS omitted
FROM runs r JOIN answered a ON a.k = r.run_id
LEFT JOIN unsupported u ON u.run_id = r.run_id LEFT JOIN omitted o ON o.run_id = r.run_id"""
