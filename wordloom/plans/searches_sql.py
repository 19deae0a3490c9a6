"""DuckDB SQL restating the multi-request search and model-reuse jobs."""

from __future__ import annotations

from wordloom.functions.sql_text import featurize_ctes

_CORPUS = """corpus AS (SELECT doc_id, coalesce(any_value(text), '') AS text FROM web_docs GROUP BY doc_id)"""
_N = "SELECT count(*) FROM corpus"

_FEED_RECORDS = """firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_file, line_no ORDER BY received_at, line) AS r
                 FROM crawl_feed) WHERE r = 1),
parsed AS (SELECT feed_file, line_no, try_cast(line AS JSON) AS j FROM firsts),
records AS (SELECT feed_file, line_no, j ->> '$.text' AS text FROM parsed
            WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR')"""


def _ranked(requests: str, exclude_self: bool) -> str:
    cond = "c.doc_id <> r.qid" if exclude_self else "TRUE"
    return f"""allc AS (SELECT r.request_id, r.k, c.doc_id, coalesce(s.score, 0.0) AS score
         FROM {requests} r JOIN corpus c ON {cond}
         LEFT JOIN s ON s.request_id = r.request_id AND s.doc_id = c.doc_id),
ranked AS (SELECT request_id, k, doc_id, score,
                  row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, doc_id) AS rank
           FROM allc)
SELECT request_id, rank::INTEGER AS rank, doc_id, score AS cosine_similarity FROM ranked WHERE rank <= k"""


BATCH_SIMILARITY_SEARCH_SQL = f"""WITH {_CORPUS},
{featurize_ctes('c', 'corpus')},
reqs AS (SELECT request_id, doc_id AS qid, coalesce(k, 10) AS k FROM search_requests
         WHERE doc_id IS NOT NULL AND coalesce(k, 10) > 0 AND doc_id IN (SELECT doc_id FROM corpus)),
qv AS (SELECT r.request_id, u.feature, u.weight AS qw FROM reqs r JOIN c_unit u ON u.doc_id = r.qid),
s AS (SELECT qv.request_id, u.doc_id, sum(u.weight * qv.qw) AS score
      FROM qv JOIN c_unit u USING (feature) GROUP BY 1, 2),
{_ranked('reqs', True)}"""

FREE_TEXT_SEARCH_SQL = f"""WITH {_CORPUS},
{featurize_ctes('c', 'corpus')},
reqs AS (SELECT request_id, coalesce(k, 10) AS k FROM search_requests
         WHERE doc_id IS NULL AND query_text IS NOT NULL AND coalesce(k, 10) > 0),
qdocs AS (SELECT request_id AS doc_id, query_text AS text FROM search_requests
          WHERE request_id IN (SELECT request_id FROM reqs)),
{featurize_ctes('q', 'qdocs', idf_from='c_idf', n_docs_sql=_N)},
s AS (SELECT q.doc_id AS request_id, u.doc_id, sum(u.weight * q.weight) AS score
      FROM q_unit q JOIN c_unit u USING (feature) GROUP BY 1, 2),
{_ranked('reqs', False)}"""

TRANSFORM_NEW_DOCUMENTS_SQL = f"""WITH {_CORPUS},
{featurize_ctes('c', 'corpus')},
{_FEED_RECORDS},
newdocs AS (SELECT row_number() OVER (ORDER BY feed_file, line_no) AS doc_id, feed_file, line_no, text FROM records),
{featurize_ctes('n', 'newdocs', idf_from='c_idf', n_docs_sql=_N)}
SELECT d.feed_file, d.line_no, u.feature::INTEGER AS feature, u.weight
FROM n_unit u JOIN newdocs d USING (doc_id)"""

REFRESH_FEATURES_AFTER_REVISIONS_SQL = f"""WITH {_CORPUS},
{featurize_ctes('c', 'corpus')},
valid AS (SELECT *, lower(trim(op)) AS nop FROM doc_revisions WHERE lower(trim(op)) IN ('upsert', 'delete')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY revised_at DESC, revision_id DESC) AS r
                          FROM valid) WHERE r = 1),
merged AS (SELECT coalesce(b.doc_id, l.doc_id) AS doc_id,
                  CASE WHEN l.nop = 'upsert' THEN l.text ELSE b.text END AS text
           FROM corpus b FULL OUTER JOIN latest l USING (doc_id)
           WHERE l.nop IS NULL OR l.nop = 'upsert'),
{featurize_ctes('m', 'merged', idf_from='c_idf', n_docs_sql=_N)}
SELECT doc_id, feature::INTEGER AS feature, weight FROM m_unit"""

JSON_CORPUS_END_TO_END_SQL = f"""WITH {_FEED_RECORDS},
corpus AS (SELECT (row_number() OVER (ORDER BY feed_file, line_no) - 1) AS doc_id, text FROM records
           ORDER BY feed_file, line_no LIMIT 30000),
{featurize_ctes('c', 'corpus')},
q AS (SELECT feature, weight AS qw FROM c_unit WHERE doc_id = 0),
s AS (SELECT u.doc_id, sum(u.weight * q.qw) AS score FROM c_unit u JOIN q USING (feature) GROUP BY u.doc_id),
scored AS (SELECT c.doc_id, coalesce(s.score, 0.0) AS score FROM corpus c LEFT JOIN s USING (doc_id)
           WHERE c.doc_id <> 0 AND EXISTS (SELECT 1 FROM corpus WHERE doc_id = 0))
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, doc_id)::INTEGER AS rank,
       doc_id::BIGINT AS position, score AS cosine_similarity
FROM scored ORDER BY round(score, 6) DESC, doc_id LIMIT 10"""
