"""DuckDB SQL restating the learned-vocabulary jobs, for cross-checking them."""

from __future__ import annotations

from wordloom.functions.sql_text import CORPUS_TOKENS_CTE

VOCAB_CTES = f"""{CORPUS_TOKENS_CTE},
n AS (SELECT count(*) AS n FROM corpus),
occ AS (SELECT doc_id, unnest(filtered_words) AS term FROM ftoks),
dtc AS (SELECT doc_id, term, count(*) AS cnt FROM occ GROUP BY doc_id, term),
tdf AS (SELECT term, sum(cnt) AS term_count, count(*) AS doc_freq FROM dtc GROUP BY term),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER AS term_index,
                 term_count::BIGINT AS term_count, doc_freq::BIGINT AS doc_freq
          FROM tdf WHERE doc_freq >= 2 AND doc_freq <= 0.95 * (SELECT n FROM n)
          ORDER BY term_count DESC, term LIMIT 20000),
idf AS (SELECT term_index, term, doc_freq, ln(((SELECT n FROM n) + 1.0) / (doc_freq + 1.0)) AS idf FROM vocab),
cv AS (SELECT d.doc_id, v.term_index, v.term, d.cnt FROM dtc d JOIN vocab v USING (term)),
raw AS (SELECT cv.*, cv.cnt * idf.idf AS w FROM cv JOIN idf USING (term_index)),
unit AS (SELECT doc_id, term_index, term,
                coalesce(w / nullif(sqrt(sum(w * w) OVER (PARTITION BY doc_id)), 0), 0.0) AS weight FROM raw)"""

LEARNED_VOCABULARY_SQL = f"""WITH {VOCAB_CTES}
SELECT term, term_index, term_count, doc_freq FROM vocab"""

VOCABULARY_COUNT_VECTORS_SQL = f"""WITH {VOCAB_CTES}
SELECT doc_id, term_index, cnt::BIGINT AS count FROM cv"""

IDF_WEIGHTS_VOCABULARY_SQL = f"""WITH {VOCAB_CTES}
SELECT term_index, term, doc_freq, idf FROM idf"""

NORMALIZED_COUNT_VECTORS_SQL = f"""WITH {VOCAB_CTES}
SELECT doc_id, term_index, cnt / sqrt(sum(cnt * cnt) OVER (PARTITION BY doc_id)) AS weight FROM cv"""

FEATURIZE_CORPUS_VOCABULARY_SQL = f"""WITH {VOCAB_CTES}
SELECT doc_id, term_index, term, weight FROM unit"""

SIMILAR_DOCUMENTS_VOCABULARY_SQL = f"""WITH {VOCAB_CTES},
qid AS (SELECT doc_id AS id FROM corpus ORDER BY doc_id LIMIT 1 OFFSET 42),
q AS (SELECT term_index, weight AS qw FROM unit WHERE doc_id = (SELECT id FROM qid)),
s AS (SELECT u.doc_id, sum(u.weight * q.qw) AS score FROM unit u JOIN q USING (term_index) GROUP BY u.doc_id),
scored AS (SELECT c.doc_id, c.text, coalesce(s.score, 0.0) AS score
           FROM corpus c LEFT JOIN s USING (doc_id) WHERE c.doc_id <> (SELECT id FROM qid))
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, doc_id)::INTEGER AS rank,
       doc_id, text, score AS cosine_similarity
FROM scored ORDER BY round(score, 6) DESC, doc_id LIMIT 10"""

DOCUMENT_KEYWORDS_SQL = f"""WITH {VOCAB_CTES},
r AS (SELECT doc_id, term, w AS weight,
             row_number() OVER (PARTITION BY doc_id ORDER BY w DESC, term) AS rank
      FROM raw WHERE w > 0)
SELECT doc_id, rank::INTEGER AS rank, term, weight FROM r WHERE rank <= 5"""

VOCABULARY_COMPRESSION_SQL = f"""WITH {VOCAB_CTES},
vs AS (SELECT count(*) AS v FROM tdf WHERE length(term) >= 2)
SELECT (SELECT count(*) FROM vocab)::BIGINT AS kept_terms, (SELECT v FROM vs)::BIGINT AS vocabulary_size,
       (SELECT count(*) FROM vocab) / nullif((SELECT v FROM vs), 0)::DOUBLE AS compression"""
