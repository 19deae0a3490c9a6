"""DuckDB SQL restating the hashed TF-IDF jobs, for cross-checking them.

Each constant reads the tables as views named after them (``web_docs``)
and returns the same columns as the job of the same name.
"""

from __future__ import annotations

from wordloom.functions.sql_text import CORPUS_TOKENS_CTE, murmur3_bucket_sql


def _hashed_ctes(num_features: int = 20_000) -> str:
    return f"""{CORPUS_TOKENS_CTE},
occ AS (SELECT doc_id, unnest(filtered_words) AS term FROM ftoks),
terms AS (SELECT DISTINCT term FROM occ),
buckets AS (SELECT term, {murmur3_bucket_sql('term', num_features)} AS feature FROM terms),
tf AS (SELECT o.doc_id, b.feature, count(*) AS cnt FROM occ o JOIN buckets b USING (term) GROUP BY 1, 2),
dfreq AS (SELECT feature, count(*) AS doc_freq FROM tf GROUP BY feature),
idf AS (SELECT feature, doc_freq,
               ln(((SELECT count(*) FROM corpus) + 1.0) / (doc_freq + 1.0)) AS idf FROM dfreq),
raw AS (SELECT tf.doc_id, tf.feature, tf.cnt, tf.cnt * idf.idf AS w FROM tf JOIN idf USING (feature)),
norms AS (SELECT doc_id, sqrt(sum(w * w)) AS nrm FROM raw GROUP BY doc_id),
unit AS (SELECT raw.doc_id, raw.feature, CASE WHEN nrm = 0 THEN 0.0 ELSE w / nrm END AS weight
         FROM raw JOIN norms USING (doc_id))"""


HASHED_CTES = _hashed_ctes()

FEATURIZE_CORPUS_HASHING_SQL = f"""WITH {HASHED_CTES}
SELECT doc_id, feature::INTEGER AS feature, weight FROM unit"""

HASHED_TERM_COUNTS_SQL = f"""WITH {HASHED_CTES}
SELECT doc_id, feature::INTEGER AS feature, cnt::BIGINT AS count FROM tf"""

IDF_WEIGHTS_HASHED_SQL = f"""WITH {HASHED_CTES}
SELECT feature::INTEGER AS feature, doc_freq::BIGINT AS doc_freq, idf FROM idf"""

TFIDF_RAW_POSTINGS_SQL = f"""WITH {HASHED_CTES}
SELECT doc_id, feature::INTEGER AS feature, cnt::BIGINT AS count, w AS weight FROM raw"""

VECTOR_NORMS_SQL = f"""WITH {HASHED_CTES}
SELECT c.doc_id, coalesce(n.nrm, 0.0) AS tfidf_norm,
       CASE WHEN coalesce(n.nrm, 0.0) = 0 THEN 0.0 ELSE 1.0 END AS unit_norm
FROM corpus c LEFT JOIN norms n USING (doc_id)"""

VECTOR_STATS_SQL = f"""WITH {HASHED_CTES},
nz AS (SELECT doc_id, count(*) FILTER (WHERE w <> 0) AS nonzeros FROM raw GROUP BY doc_id)
SELECT c.doc_id, 20000 AS size, coalesce(nz.nonzeros, 0)::INTEGER AS nonzeros,
       1.0 - coalesce(nz.nonzeros, 0) / 20000.0 AS sparsity
FROM corpus c LEFT JOIN nz USING (doc_id)"""

LOOKUP_DOCUMENT_SQL = f"""WITH {HASHED_CTES},
q AS (SELECT min(doc_id) AS doc_id FROM corpus)
SELECT c.doc_id, c.text, u.feature::INTEGER AS feature, u.weight
FROM corpus c JOIN q USING (doc_id) LEFT JOIN unit u ON u.doc_id = c.doc_id"""

DOCUMENT_COSINE_SCORES_SQL = f"""WITH {HASHED_CTES},
q AS (SELECT feature, weight AS qw FROM unit WHERE doc_id = (SELECT min(doc_id) FROM corpus)),
s AS (SELECT u.doc_id, sum(u.weight * q.qw) AS score FROM unit u JOIN q USING (feature) GROUP BY u.doc_id)
SELECT c.doc_id, coalesce(s.score, 0.0) AS cosine_similarity FROM corpus c LEFT JOIN s USING (doc_id)"""

SIMILAR_DOCUMENTS_TOP10_SQL = f"""WITH {HASHED_CTES},
qid AS (SELECT min(doc_id) AS id FROM corpus),
q AS (SELECT feature, weight AS qw FROM unit WHERE doc_id = (SELECT id FROM qid)),
s AS (SELECT u.doc_id, sum(u.weight * q.qw) AS score FROM unit u JOIN q USING (feature) GROUP BY u.doc_id),
scored AS (SELECT c.doc_id, c.text, coalesce(s.score, 0.0) AS score
           FROM corpus c LEFT JOIN s USING (doc_id) WHERE c.doc_id <> (SELECT id FROM qid))
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, doc_id)::INTEGER AS rank,
       doc_id, text, score AS cosine_similarity
FROM scored ORDER BY round(score, 6) DESC, doc_id LIMIT 10"""

CORPUS_PROFILE_SQL = f"""WITH {HASHED_CTES},
first_doc AS (SELECT min(doc_id) AS id FROM corpus),
vocab AS (SELECT count(DISTINCT term) AS v FROM occ WHERE length(term) >= 2)
SELECT (SELECT count(*) FROM corpus)::BIGINT AS documents,
       (SELECT v FROM vocab)::BIGINT AS vocabulary_size,
       20000 AS dimensions,
       (SELECT v FROM vocab) / (SELECT count(*) FROM corpus)::DOUBLE AS density,
       coalesce((SELECT nrm FROM norms WHERE doc_id = (SELECT id FROM first_doc)), 0.0) AS tfidf_norm,
       CASE WHEN coalesce((SELECT nrm FROM norms WHERE doc_id = (SELECT id FROM first_doc)), 0.0) = 0
            THEN 0.0 ELSE 1.0 END AS unit_norm"""


def _bucket_terms_sql(num_features: int) -> str:
    return f"""WITH {CORPUS_TOKENS_CTE},
terms AS (SELECT DISTINCT unnest(filtered_words) AS term FROM ftoks),
buckets AS (SELECT term, {murmur3_bucket_sql('term', num_features)} AS feature FROM terms),
sizes AS (SELECT feature, count(*) AS c FROM buckets GROUP BY feature)"""


TERM_BUCKETS_SQL = f"""{_bucket_terms_sql(20_000)}
SELECT term, feature::INTEGER AS feature FROM buckets"""

COLLIDING_TERMS_SQL = f"""{_bucket_terms_sql(1_000)}
SELECT b.term, b.feature::INTEGER AS feature, s.c::BIGINT AS terms_in_bucket
FROM buckets b JOIN sizes s USING (feature) WHERE s.c > 1"""


def _hash_size_row(num_features: int) -> str:
    return f"""SELECT * FROM ({_bucket_terms_sql(num_features)}
SELECT {num_features} AS num_features, coalesce(sum(c), 0)::BIGINT AS distinct_terms,
       count(*)::BIGINT AS occupied_buckets,
       coalesce(sum(c) FILTER (WHERE c > 1), 0)::BIGINT AS colliding_terms,
       coalesce(max(c), 0)::BIGINT AS max_terms_per_bucket FROM sizes)"""


HASH_SIZE_COMPARISON_SQL = f"{_hash_size_row(20_000)}\nUNION ALL\n{_hash_size_row(1_000)}"

DOCUMENT_FEATURE_REPORT_SQL = f"""WITH {HASHED_CTES},
stats AS (SELECT r.doc_id, count(*) FILTER (WHERE r.w <> 0) AS tnz, sqrt(sum(r.w * r.w)) AS tnorm
          FROM raw r GROUP BY r.doc_id),
ustats AS (SELECT doc_id, count(*) FILTER (WHERE weight <> 0) AS unz, sqrt(sum(weight * weight)) AS unorm
           FROM unit GROUP BY doc_id)
SELECT f.doc_id, substr(f.text, 1, 100) || '...' AS preview,
       len(f.words)::INTEGER AS token_count, array_to_string(f.words[1:10], ', ') || '...' AS first_tokens,
       len(f.filtered_words)::INTEGER AS filtered_count,
       array_to_string(f.filtered_words[1:10], ', ') || '...' AS first_filtered,
       20000 AS size, coalesce(s.tnz, 0)::INTEGER AS tfidf_nonzeros, coalesce(s.tnorm, 0.0) AS tfidf_norm,
       coalesce(u.unz, 0)::INTEGER AS unit_nonzeros, coalesce(u.unorm, 0.0) AS unit_norm
FROM ftoks f LEFT JOIN stats s USING (doc_id) LEFT JOIN ustats u USING (doc_id)"""

# MLlib's whitespace tokenizer: lower-case, split at each of space, \\t, \\n,
# \\x0B, \\f, \\r; trailing empty tokens dropped, so blank text gives no token
# and the empty text one empty token.
_WS = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_WORDS_CTE = f"""corpus AS (SELECT doc_id, coalesce(any_value(text), '') AS text FROM web_docs GROUP BY doc_id),
wtoks AS (SELECT doc_id, text,
                 CASE WHEN text = '' THEN ['']
                      WHEN regexp_replace(lower(text), '{_WS}+$', '') = '' THEN []::VARCHAR[]
                      ELSE string_split_regex(regexp_replace(lower(text), '{_WS}+$', ''), '{_WS}') END AS words
          FROM corpus)"""

WHITESPACE_TOKENS_SQL = f"""WITH {WHITESPACE_WORDS_CTE}
SELECT doc_id, words FROM wtoks"""


def _whitespace_featurize_sql() -> str:
    from wordloom.functions.sql_text import STOP_WORDS_SQL_LIST

    return f"""WITH {WHITESPACE_WORDS_CTE},
occ AS (SELECT doc_id, unnest(list_filter(words, lambda w: NOT list_contains({STOP_WORDS_SQL_LIST}, w))) AS term
        FROM wtoks),
terms AS (SELECT DISTINCT term FROM occ),
buckets AS (SELECT term, {murmur3_bucket_sql('term', 20000)} AS feature FROM terms),
tf AS (SELECT o.doc_id, b.feature, count(*) AS cnt FROM occ o JOIN buckets b USING (term) GROUP BY 1, 2),
idf AS (SELECT feature, ln(((SELECT count(*) FROM corpus) + 1.0) / (count(*) + 1.0)) AS idf FROM tf GROUP BY feature),
raw AS (SELECT tf.doc_id, tf.feature, tf.cnt * idf.idf AS w FROM tf JOIN idf USING (feature))
SELECT doc_id, feature::INTEGER AS feature,
       coalesce(w / nullif(sqrt(sum(w * w) OVER (PARTITION BY doc_id)), 0), 0.0) AS weight FROM raw"""


FEATURIZE_CORPUS_WHITESPACE_SQL = _whitespace_featurize_sql()
