"""DuckDB SQL restating searches of the stored, revised corpus."""

from __future__ import annotations

from wordloom.functions.sql_text import featurize_ctes

_N = "SELECT count(*) FROM corpus"

SEARCH_STORED_INDEX_SQL = f"""WITH corpus AS (SELECT doc_id, coalesce(any_value(text), '') AS text FROM web_docs GROUP BY doc_id),
latest AS (SELECT doc_id, arg_max(lower(trim(op)), (revised_at, revision_id)) AS op,
                  arg_max(coalesce(text, ''), (revised_at, revision_id)) AS text
           FROM doc_revisions WHERE lower(trim(op)) IN ('upsert', 'delete') GROUP BY doc_id),
revised AS (SELECT doc_id, text FROM corpus WHERE doc_id NOT IN (SELECT doc_id FROM latest)
            UNION ALL SELECT doc_id, text FROM latest WHERE op = 'upsert'),
reqs AS (SELECT request_id, doc_id, query_text, coalesce(k, 10) AS k FROM search_requests
         WHERE coalesce(k, 10) > 0 AND (doc_id IN (SELECT doc_id FROM revised) OR doc_id IS NULL AND query_text IS NOT NULL)),
asked AS (SELECT request_id AS doc_id, query_text AS text FROM reqs WHERE doc_id IS NULL),
{featurize_ctes('c', 'corpus')},
{featurize_ctes('r', 'revised', idf_from='c_idf', n_docs_sql=_N)},
{featurize_ctes('q', 'asked', idf_from='c_idf', n_docs_sql=_N)},
weights AS (SELECT request_id, feature, weight FROM reqs JOIN r_unit USING (doc_id)
            UNION ALL SELECT doc_id, feature, weight FROM q_unit),
scores AS (SELECT request_id, u.doc_id, sum(u.weight * w.weight) AS score FROM weights w JOIN r_unit u USING (feature) GROUP BY 1, 2),
every AS (SELECT q.request_id, q.k, r.doc_id FROM reqs q JOIN revised r ON q.doc_id IS DISTINCT FROM r.doc_id),
ranked AS (SELECT request_id, doc_id, k, coalesce(score, 0.0) AS score,
                  row_number() OVER (PARTITION BY request_id ORDER BY round(coalesce(score, 0.0), 6) DESC, doc_id) AS rank
           FROM every LEFT JOIN scores USING (request_id, doc_id))
SELECT request_id, rank::INTEGER AS rank, doc_id, score AS cosine_similarity FROM ranked WHERE rank <= k"""
