"""DuckDB SQL restating the vocabulary drift job, day by day."""

from __future__ import annotations

from wordloom.functions.sql_text import CORPUS_TOKENS_CTE

VOCABULARY_DRIFT_BY_DAY_SQL = f"""WITH {CORPUS_TOKENS_CTE},
times AS (SELECT doc_id, any_value(timestamp) AS ts FROM web_docs GROUP BY doc_id),
dated AS (SELECT f.doc_id, f.filtered_words,
                 CASE WHEN regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}}(T\\d{{2}}:\\d{{2}}:\\d{{2}}Z| \\d{{2}}:\\d{{2}}:\\d{{2}})')
                      THEN try_strptime(substr(ts, 1, 10) || ' ' || substr(ts, 12, 8), '%Y-%m-%d %H:%M:%S') END::DATE AS day
          FROM ftoks f JOIN times USING (doc_id)),
docs AS (SELECT * FROM dated WHERE day IS NOT NULL),
days AS (SELECT day, count(*) AS documents, coalesce(sum(len(filtered_words)), 0) AS tokens FROM docs GROUP BY day),
sizes AS (SELECT a.day, coalesce(sum(b.documents), 0) AS n FROM days a LEFT JOIN days b ON b.day < a.day GROUP BY a.day),
occ AS (SELECT doc_id, day, unnest(filtered_words) AS term FROM docs),
daily AS (SELECT day, term, count(*) AS n, count(DISTINCT doc_id) AS d FROM occ GROUP BY 1, 2),
fits AS (SELECT s.day, s.n AS docs, t.term, sum(t.n) AS n, sum(t.d) AS d FROM sizes s JOIN daily t ON t.day < s.day GROUP BY 1, 2, 3),
ranked AS (SELECT day, term, row_number() OVER (PARTITION BY day ORDER BY n DESC, term) AS r FROM fits WHERE d >= 2 AND d <= 0.95 * docs),
vocab AS (SELECT day, term FROM ranked WHERE r <= 20000),
known AS (SELECT v.day, count(*) AS vocabulary_size, coalesce(sum(t.n), 0) AS known FROM vocab v LEFT JOIN daily t USING (day, term) GROUP BY 1)
SELECT day, documents, tokens::BIGINT AS tokens, coalesce(vocabulary_size, 0) AS vocabulary_size,
       (tokens - coalesce(known, 0))::BIGINT AS unknown_tokens, (tokens - coalesce(known, 0))::DOUBLE / nullif(tokens, 0) AS unknown_share
FROM days LEFT JOIN known USING (day)"""
