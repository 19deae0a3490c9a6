"""DuckDB SQL restating the explanations of hits and labels."""

from __future__ import annotations

from wordloom.functions.sql_text import CORPUS_TOKENS_CTE
from wordloom.functions.text import ASCII_WORD_RUN
from wordloom.plans.vocab_sql import VOCAB_CTES

EXPLAIN_SEARCH_HITS_SQL = f"""WITH {VOCAB_CTES},
reqs AS (SELECT request_id, doc_id AS qid, query_text, coalesce(k, 10) AS k FROM search_requests
         WHERE coalesce(k, 10) > 0 AND (doc_id IN (SELECT doc_id FROM corpus) OR doc_id IS NULL AND query_text IS NOT NULL)),
qocc AS (SELECT request_id, unnest(regexp_extract_all(lower(query_text), '{ASCII_WORD_RUN}')) AS term FROM reqs WHERE qid IS NULL),
qraw AS (SELECT request_id, term_index, count(*) * any_value(idf) AS w FROM qocc JOIN idf USING (term) GROUP BY 1, 2),
qw AS (SELECT request_id, term_index, w / sqrt(sum(w * w) OVER (PARTITION BY request_id)) AS qw FROM qraw
       UNION ALL SELECT request_id, term_index, weight FROM reqs JOIN unit ON qid = unit.doc_id),
s AS (SELECT request_id, doc_id, sum(weight * qw) AS score FROM qw JOIN unit USING (term_index) GROUP BY 1, 2),
every AS (SELECT request_id, k, c.doc_id FROM reqs JOIN corpus c ON qid IS DISTINCT FROM c.doc_id),
hits AS (SELECT request_id, k, doc_id, coalesce(score, 0.0) AS score,
                row_number() OVER (PARTITION BY request_id ORDER BY round(coalesce(score, 0.0), 6) DESC, doc_id) AS rank
         FROM every LEFT JOIN s USING (request_id, doc_id))
SELECT request_id, rank::INTEGER AS rank, doc_id, score AS cosine_similarity, term, weight * qw AS contribution
FROM hits JOIN qw USING (request_id) JOIN unit USING (doc_id, term_index) WHERE rank <= k"""

LABEL_TERMS_SQL = f"""WITH {CORPUS_TOKENS_CTE},
judged AS (SELECT doc_id, avg(label) >= 0.5 AS kept FROM doc_labels WHERE label IS NOT NULL AND doc_id IN (SELECT doc_id FROM corpus) GROUP BY doc_id),
n AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (kept)::DOUBLE AS k FROM judged),
occ AS (SELECT kept, unnest(list_distinct(filtered_words)) AS term FROM ftoks JOIN judged USING (doc_id)),
t AS (SELECT term, count(*) FILTER (kept) AS a, count(*) FILTER (NOT kept) AS b FROM occ GROUP BY term)
SELECT term, a AS kept_documents, b AS dropped_documents, a / (a + b) AS keep_rate,
       n * pow(a * (n - k - b) - b * (k - a), 2) / nullif((a + b) * (n - a - b) * k * (n - k), 0) AS chi_square
FROM t, n"""
