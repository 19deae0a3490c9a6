"""DuckDB SQL restating the refit: the revised corpus featurized from scratch."""

from __future__ import annotations

from wordloom.functions.sql_text import featurize_ctes

REFIT_AFTER_REVISIONS_SQL = f"""WITH corpus AS (SELECT doc_id, any_value(text) AS text FROM web_docs GROUP BY doc_id),
latest AS (SELECT doc_id, arg_max(lower(trim(op)), (revised_at, revision_id)) AS op,
                  arg_max(coalesce(text, ''), (revised_at, revision_id)) AS text
           FROM doc_revisions WHERE lower(trim(op)) IN ('upsert', 'delete') GROUP BY doc_id),
revised AS (SELECT doc_id, text FROM corpus WHERE doc_id NOT IN (SELECT doc_id FROM latest)
            UNION ALL SELECT doc_id, text FROM latest WHERE op = 'upsert'),
{featurize_ctes('r', 'revised')}
SELECT doc_id, feature::INTEGER AS feature, weight FROM r_unit"""
