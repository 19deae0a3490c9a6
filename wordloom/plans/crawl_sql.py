"""DuckDB SQL restating the crawl-record jobs, for cross-checking them."""

from __future__ import annotations

# Crawl time: 'YYYY-MM-DDTHH:MM:SSZ' or 'YYYY-MM-DD HH:MM:SS' read as UTC.
_CRAWL_TIME = """CASE WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}(T\\d{2}:\\d{2}:\\d{2}Z| \\d{2}:\\d{2}:\\d{2})')
     THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') END"""

_RECORDS = f"""records AS (
  SELECT doc_id, any_value(url) AS url, any_value(host) AS host, any_value(timestamp) AS timestamp,
         any_value(text) AS text, any_value(fetched_at) AS fetched_at
  FROM web_docs GROUP BY doc_id),
timed AS (SELECT *, {_CRAWL_TIME} AS crawled_at FROM records)"""

DEDUPE_CRAWL_RECORDS_SQL = f"""WITH {_RECORDS}
SELECT doc_id, url, lower(trim(host)) AS host, text, crawled_at::TIMESTAMP AS crawled_at,
       timezone('UTC', fetched_at) AS fetched_at FROM timed"""

DAILY_CRAWL_VOLUME_SQL = f"""WITH {_RECORDS}
SELECT crawled_at::DATE AS day, count(*)::BIGINT AS documents,
       sum(length(coalesce(text, '')))::BIGINT AS n_chars,
       sum(len(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+')))::BIGINT AS tokens
FROM timed GROUP BY 1"""

CRAWL_ARRIVAL_LAG_SQL = f"""WITH {_RECORDS},
lagged AS (SELECT crawled_at::DATE AS day,
                  epoch(timezone('UTC', fetched_at)) - epoch(crawled_at) AS lag
           FROM timed WHERE crawled_at IS NOT NULL)
SELECT day, count(*)::BIGINT AS documents, max(lag)::BIGINT AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 86400)::BIGINT AS late_documents
FROM lagged GROUP BY day"""

FIRST_N_DOCUMENTS_SQL = f"""WITH {_RECORDS}
SELECT doc_id, url, host, timestamp, text, timezone('UTC', fetched_at) AS fetched_at
FROM records ORDER BY doc_id LIMIT 30000"""

ASSIGN_DENSE_IDS_SQL = """SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1)::BIGINT AS position
FROM (SELECT DISTINCT doc_id FROM web_docs)"""

APPLY_REVISIONS_UPSERT_SQL = """WITH base AS (SELECT doc_id, any_value(url) AS url, any_value(text) AS text FROM web_docs GROUP BY doc_id),
valid AS (SELECT *, lower(trim(op)) AS nop FROM doc_revisions WHERE lower(trim(op)) IN ('upsert', 'delete')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY revised_at DESC, revision_id DESC) AS r
                          FROM valid) WHERE r = 1)
SELECT coalesce(b.doc_id, l.doc_id) AS doc_id,
       CASE WHEN l.nop = 'upsert' THEN l.url ELSE b.url END AS url,
       CASE WHEN l.nop = 'upsert' THEN l.text ELSE b.text END AS text,
       CASE WHEN l.nop = 'upsert' THEN timezone('UTC', l.revised_at) END AS updated_at
FROM base b FULL OUTER JOIN latest l USING (doc_id)
WHERE l.nop IS NULL OR l.nop = 'upsert'"""

LABEL_CONFLICTS_SQL = """WITH l AS (SELECT * FROM doc_labels WHERE label IS NOT NULL),
per AS (SELECT doc_id, count(*) AS judgements, count(*) FILTER (WHERE label = 1.0) AS positives,
               min(label) <> max(label) AS conflict FROM l GROUP BY doc_id)
SELECT doc_id, judgements::BIGINT AS judgements, positives::BIGINT AS positives,
       CASE WHEN doc_id NOT IN (SELECT doc_id FROM web_docs) THEN 'unknown_document' ELSE 'conflict' END AS issue
FROM per WHERE conflict OR doc_id NOT IN (SELECT doc_id FROM web_docs)"""

LENGTH_RULE_ACCURACY_SQL = """WITH corpus AS (SELECT doc_id, coalesce(any_value(text), '') AS text FROM web_docs GROUP BY doc_id),
j AS (SELECT l.label, CASE WHEN length(c.text) > 500 THEN 1.0 ELSE 0.0 END AS pred
      FROM doc_labels l JOIN corpus c USING (doc_id) WHERE l.label IS NOT NULL)
SELECT count(*)::BIGINT AS judgements,
       avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       greatest(count(*) FILTER (WHERE label = 1.0), count(*) FILTER (WHERE label <> 1.0)) / nullif(count(*), 0)::DOUBLE
         AS majority_rate
FROM j"""

INGEST_JSON_FEED_SQL = """WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_file, line_no ORDER BY received_at, line) AS r
                 FROM crawl_feed) WHERE r = 1),
parsed AS (SELECT feed_file, line_no, try_cast(line AS JSON) AS j FROM firsts)
SELECT feed_file, line_no,
       CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN j ->> '$.url' END AS url,
       CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j ->> '$.timestamp' END AS timestamp,
       j ->> '$.text' AS text
FROM parsed WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'"""
