"""DuckDB SQL restating the corpus-wide pair jobs by brute force."""

from __future__ import annotations

from wordloom.functions.sql_text import featurize_ctes

_BASE = f"""corpus AS (SELECT doc_id, coalesce(any_value(text), '') AS text FROM web_docs GROUP BY doc_id),
{featurize_ctes('c', 'corpus')},
nz AS (SELECT * FROM c_unit WHERE weight <> 0),
dots AS (SELECT a.doc_id AS doc_id_a, b.doc_id AS doc_id_b, sum(a.weight * b.weight) AS score
         FROM nz a JOIN nz b USING (feature) WHERE a.doc_id <> b.doc_id GROUP BY 1, 2)"""

NEAR_DUPLICATE_PAIRS_SQL = f"""WITH {_BASE}
SELECT doc_id_a, doc_id_b, score AS cosine_similarity FROM dots WHERE doc_id_a < doc_id_b AND score >= 0.9"""

ALL_DOCUMENTS_TOP10_SQL = f"""WITH {_BASE},
allc AS (SELECT a.doc_id, b.doc_id AS neighbor_id, coalesce(d.score, 0.0) AS score
         FROM corpus a JOIN corpus b ON a.doc_id <> b.doc_id
         LEFT JOIN dots d ON d.doc_id_a = a.doc_id AND d.doc_id_b = b.doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, neighbor_id) AS rank
           FROM allc)
SELECT doc_id, rank::INTEGER AS rank, neighbor_id, score AS cosine_similarity FROM ranked WHERE rank <= 10"""

NEAR_DUPLICATE_CLUSTERS_SQL = f"""WITH RECURSIVE {_BASE.replace("corpus AS", "corpus AS", 1)},
edges AS (SELECT doc_id_a AS s, doc_id_b AS t FROM dots WHERE score >= 0.9),
reach(s, t) AS (SELECT s, t FROM edges UNION SELECT r.s, e.t FROM reach r JOIN edges e ON r.t = e.s),
comp AS (SELECT s AS doc_id, least(s, min(t)) AS cluster_id FROM reach GROUP BY s)
SELECT doc_id, cluster_id, (count(*) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_size FROM comp"""

NEAR_DUPLICATE_HOSTS_SQL = f"""WITH {_BASE},
hosts AS (SELECT doc_id, lower(trim(any_value(host))) AS host FROM web_docs GROUP BY doc_id),
crossing AS (SELECT DISTINCT d.doc_id_a AS doc_id FROM dots d
             JOIN hosts ha ON ha.doc_id = d.doc_id_a JOIN hosts hb ON hb.doc_id = d.doc_id_b
             WHERE d.score >= 0.9 AND ha.host <> hb.host)
SELECT h.host, count(*)::BIGINT AS documents, count(c.doc_id)::BIGINT AS cross_host_duplicates,
       count(c.doc_id) / count(*)::DOUBLE AS duplicate_share
FROM hosts h LEFT JOIN crossing c USING (doc_id) WHERE h.host IS NOT NULL GROUP BY h.host"""
