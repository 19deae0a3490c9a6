"""DuckDB SQL restating the token-level jobs, for cross-checking them."""

from __future__ import annotations

from wordloom.functions.sql_text import CORPUS_TOKENS_CTE, STOP_WORDS_SQL_LIST

_OCC = f"""WITH {CORPUS_TOKENS_CTE},
occ AS (SELECT doc_id, unnest(filtered_words) AS term FROM ftoks),
tdf AS (SELECT term, count(*) AS term_count, count(DISTINCT doc_id) AS doc_freq FROM occ GROUP BY term)"""

REGEX_TOKENS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT doc_id, words FROM toks"""

FILTERED_TOKENS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT doc_id, filtered_words FROM ftoks"""

CUSTOM_STOP_WORD_FILTER_SQL = f"""WITH {CORPUS_TOKENS_CTE},
sw AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE word IS NOT NULL),
pos AS (SELECT doc_id, unnest(range(1, len(words) + 1)) AS p, unnest(words) AS word FROM toks),
kept AS (SELECT doc_id, list(word ORDER BY p) AS filtered_words FROM pos
         WHERE word NOT IN (SELECT word FROM sw) GROUP BY doc_id)
SELECT t.doc_id, coalesce(k.filtered_words, []::VARCHAR[]) AS filtered_words
FROM toks t LEFT JOIN kept k USING (doc_id)"""

TERM_OCCURRENCES_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT doc_id, (pos - 1)::INTEGER AS position, filtered_words[pos] AS word
FROM (SELECT doc_id, filtered_words, unnest(range(1, len(filtered_words) + 1)) AS pos FROM ftoks)"""

TERM_DOCUMENT_FREQUENCY_SQL = f"""{_OCC}
SELECT term, term_count::BIGINT AS term_count, doc_freq::BIGINT AS doc_freq FROM tdf"""

TOP_TERMS_SQL = f"""{_OCC}
SELECT row_number() OVER (ORDER BY term_count DESC, term)::INTEGER AS rank, term,
       term_count::BIGINT AS term_count, doc_freq::BIGINT AS doc_freq
FROM tdf ORDER BY term_count DESC, term LIMIT 100"""

DOCUMENT_COUNT_SQL = "SELECT count(DISTINCT doc_id)::BIGINT AS documents FROM web_docs"

VOCABULARY_SIZE_SQL = f"""{_OCC}
SELECT count(*)::BIGINT AS vocabulary_size FROM tdf WHERE length(term) >= 2"""

VOCABULARY_DENSITY_SQL = f"""{_OCC}
SELECT (SELECT count(*) FROM corpus)::BIGINT AS documents,
       count(*)::BIGINT AS vocabulary_size,
       count(*) / (SELECT count(*) FROM corpus)::DOUBLE AS density
FROM tdf WHERE length(term) >= 2"""

TEXT_PREVIEWS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT doc_id, substr(text, 1, 100) || '...' AS preview FROM corpus"""

TOKEN_PREVIEWS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT doc_id, len(words)::INTEGER AS token_count, array_to_string(words[1:10], ', ') || '...' AS token_preview,
       len(filtered_words)::INTEGER AS filtered_count,
       array_to_string(filtered_words[1:10], ', ') || '...' AS filtered_preview
FROM ftoks"""

LENGTH_LABELS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT doc_id, length(text)::INTEGER AS n_chars, CASE WHEN length(text) > 500 THEN 1.0 ELSE 0.0 END AS label
FROM corpus"""

DOCUMENT_LENGTH_HISTOGRAM_SQL = f"""WITH {CORPUS_TOKENS_CTE},
b AS (SELECT len(filtered_words) AS n,
             CASE WHEN len(filtered_words) = 0 THEN 0 ELSE floor(log2(len(filtered_words)))::INTEGER + 1 END AS bin
      FROM ftoks)
SELECT bin::INTEGER AS bin,
       (CASE WHEN bin = 0 THEN 0 ELSE 2 ** (bin - 1) END)::BIGINT AS min_tokens,
       (CASE WHEN bin = 0 THEN 0 ELSE 2 ** bin - 1 END)::BIGINT AS max_tokens,
       count(*)::BIGINT AS documents, sum(n)::BIGINT AS total_tokens
FROM b GROUP BY bin"""

FEATURELESS_DOCUMENTS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT doc_id, len(words)::INTEGER AS token_count,
       CASE WHEN trim(regexp_replace(text, '\\s+', '', 'g')) = '' THEN 'no_text'
            WHEN len(words) = 0 THEN 'no_tokens' ELSE 'stop_words_only' END AS reason
FROM ftoks WHERE len(filtered_words) = 0"""

PREVIEW_ROWS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT doc_id, text, words, filtered_words FROM ftoks ORDER BY doc_id LIMIT 20"""

HOST_VOCABULARY_PROFILE_SQL = f"""WITH {CORPUS_TOKENS_CTE},
hosts AS (SELECT doc_id, lower(trim(any_value(host))) AS host FROM web_docs GROUP BY doc_id),
d AS (SELECT h.host, f.doc_id, f.filtered_words FROM ftoks f JOIN hosts h USING (doc_id)),
per_host AS (SELECT host, count(*) AS documents, sum(len(filtered_words)) AS filtered_tokens FROM d GROUP BY host),
voc AS (SELECT host, count(DISTINCT term) AS v FROM (SELECT host, unnest(filtered_words) AS term FROM d)
        WHERE length(term) >= 2 GROUP BY host)
SELECT p.host, p.documents::BIGINT AS documents, p.filtered_tokens::BIGINT AS filtered_tokens,
       coalesce(v.v, 0)::BIGINT AS vocabulary_size,
       p.documents / (SELECT count(*) FROM corpus)::DOUBLE AS share
FROM per_host p LEFT JOIN voc v ON p.host IS NOT DISTINCT FROM v.host"""

TOP_TERMS_PER_HOST_SQL = f"""WITH {CORPUS_TOKENS_CTE},
hosts AS (SELECT doc_id, lower(trim(any_value(host))) AS host FROM web_docs GROUP BY doc_id),
c AS (SELECT host, term, count(*) AS term_count
      FROM (SELECT h.host, unnest(f.filtered_words) AS term FROM ftoks f JOIN hosts h USING (doc_id)
            WHERE h.host IS NOT NULL)
      GROUP BY host, term),
r AS (SELECT host, row_number() OVER (PARTITION BY host ORDER BY term_count DESC, term) AS rank, term, term_count FROM c)
SELECT host, rank::INTEGER AS rank, term, term_count::BIGINT AS term_count FROM r WHERE rank <= 10"""

EXACT_DUPLICATE_TEXTS_SQL = """WITH corpus AS (SELECT doc_id, any_value(text) AS text FROM web_docs GROUP BY doc_id)
SELECT min(doc_id) AS keep_id, count(*)::BIGINT AS copies, list_sort(list(doc_id)) AS doc_ids,
       length(text)::INTEGER AS n_chars
FROM corpus WHERE text IS NOT NULL AND trim(regexp_replace(text, '\\s+', '', 'g')) <> ''
GROUP BY text HAVING count(*) >= 2"""

TOKENIZER_COMPARISON_SQL = f"""WITH {CORPUS_TOKENS_CTE},
ws AS (SELECT list_filter(string_split_regex(regexp_replace(lower(text), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]'),
                          lambda w: NOT list_contains({STOP_WORDS_SQL_LIST}, w)) AS w FROM corpus)
SELECT 'regex' AS tokenizer, count(DISTINCT term)::BIGINT AS vocabulary_size
FROM (SELECT unnest(filtered_words) AS term FROM ftoks) WHERE length(term) >= 2
UNION ALL
SELECT 'whitespace', count(DISTINCT term)::BIGINT FROM (SELECT unnest(w) AS term FROM ws) WHERE length(term) >= 2"""
