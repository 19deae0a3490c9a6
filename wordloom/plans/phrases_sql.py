"""DuckDB SQL restating the phrase job."""

from __future__ import annotations

from wordloom.functions.sql_text import CORPUS_TOKENS_CTE

CORPUS_PHRASES_SQL = f"""WITH {CORPUS_TOKENS_CTE},
occ AS (SELECT doc_id, unnest(list_zip(filtered_words[:-2], filtered_words[2:])) AS p FROM ftoks WHERE len(filtered_words) > 1),
pairs AS (SELECT p[1] AS first_term, p[2] AS second_term, count(*) AS pair_count, count(DISTINCT doc_id) AS doc_freq FROM occ GROUP BY 1, 2),
f AS (SELECT first_term, sum(pair_count) AS f FROM pairs GROUP BY 1),
s AS (SELECT second_term, sum(pair_count) AS s FROM pairs GROUP BY 1)
SELECT first_term, second_term, pair_count, doc_freq,
       ln(pair_count::DOUBLE * (SELECT sum(pair_count) FROM pairs) / (f::DOUBLE * s)) AS association
FROM pairs JOIN f USING (first_term) JOIN s USING (second_term) WHERE doc_freq >= 2"""
