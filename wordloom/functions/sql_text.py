"""DuckDB SQL fragments that restate the text features outside Spark.

They serve as independent cross-checks of the Spark jobs: the same corpus,
tokens, stop words and hash buckets written as plain SQL over the tables.
"""

from __future__ import annotations

from wordloom.functions.text import ASCII_WORD_RUN, DEFAULT_ENGLISH_STOP_WORDS

_M32 = "4294967295"


def _let(value: str, var: str, body: str) -> str:
    """``body`` with ``var`` bound to ``value`` (a one-element list transform)."""
    return f"(list_transform([{value}], lambda {var}: {body})[1])"


def _rotl(x: str, r: int) -> str:
    return f"((({x} << {r}) | ({x} >> {32 - r})) & {_M32})"


def _mix_k(k: str) -> str:
    return _let(f"(({k}) * 3432918353) & {_M32}", "mk", f"(({_rotl('mk', 15)} * 461845907) & {_M32})")


def _mix_h(h: str, k: str) -> str:
    return _let(f"xor({h}, {_mix_k(k)})", "mh", f"(({_rotl('mh', 13)} * 5 + 3864292196) & {_M32})")


def _byte(hexs: str, i: str) -> str:
    return f"(('0x' || substr({hexs}, 2 * ({i}) + 1, 2))::UBIGINT)"


def murmur3_bucket_sql(term: str, num_features: int) -> str:
    """SQL for the hashing bucket of ``term``: MurmurHash3 x86_32, seed 42, of
    the UTF-8 bytes, read as signed 32-bit, non-negative modulo ``num_features``."""
    block = (f"({_byte('hx', '4*i')} | ({_byte('hx', '4*i+1')} << 8) | "
             f"({_byte('hx', '4*i+2')} << 16) | ({_byte('hx', '4*i+3')} << 24))")
    blocks = f"list_transform(range(len(hx) // 8), lambda i: {block})"
    body = f"list_reduce(list_prepend(42::UBIGINT, {blocks}), lambda hh, kk: {_mix_h('hh', 'kk')})"
    tail = (f"list_reduce(list_prepend(0::UBIGINT, list_transform(range((len(hx) // 2) % 4), "
            f"lambda j: {_byte('hx', '(len(hx) // 8) * 4 + j')} << (8 * j))), lambda a, b: a | b)")
    h1 = f"xor(xor({body}, {_mix_k(tail)}), (len(hx) // 2)::UBIGINT)"
    f1 = _let(h1, "f1", f"xor(f1, f1 >> 16)")
    f2 = _let(f"({f1} * 2246822507) & {_M32}", "f2", "xor(f2, f2 >> 13)")
    f3 = _let(f"({f2} * 3266489909) & {_M32}", "f3", "xor(f3, f3 >> 16)")
    signed = _let(f3, "s", "(CASE WHEN s >= 2147483648 THEN s::BIGINT - 4294967296 ELSE s::BIGINT END)")
    return _let(f"hex(encode({term}))", "hx", f"((({signed} % {num_features}) + {num_features}) % {num_features})")


STOP_WORDS_SQL_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in DEFAULT_ENGLISH_STOP_WORDS) + "]"

# The corpus (one row per doc_id, null text as empty) with its regex tokens
# and filtered tokens, as common table expressions.
CORPUS_TOKENS_CTE = f"""
corpus AS (
  SELECT doc_id, coalesce(any_value(text), '') AS text FROM web_docs GROUP BY doc_id
),
toks AS (
  SELECT doc_id, text,
         regexp_extract_all(lower(text), '{ASCII_WORD_RUN}') AS words
  FROM corpus
),
ftoks AS (
  SELECT doc_id, text, words,
         list_filter(words, lambda w: NOT list_contains({STOP_WORDS_SQL_LIST}, w)) AS filtered_words
  FROM toks
)"""


def featurize_ctes(prefix: str, source: str, num_features: int = 20_000,
                   idf_from: str | None = None, n_docs_sql: str | None = None) -> str:
    """CTEs featurizing ``source(doc_id, text)`` into ``{prefix}_unit(doc_id,
    feature, weight)``, plus ``{prefix}_idf`` and ``{prefix}_raw``.

    With ``idf_from`` the IDF weights of that CTE are reused (buckets it
    lacks get ``ln(N + 1)`` with N from ``n_docs_sql``); otherwise they are
    fitted on ``source`` itself.
    """
    p = prefix
    stop = STOP_WORDS_SQL_LIST
    ctes = f"""{p}_occ AS (
  SELECT doc_id, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '{ASCII_WORD_RUN}'),
                                    lambda w: NOT list_contains({stop}, w))) AS term FROM {source}),
{p}_terms AS (SELECT DISTINCT term FROM {p}_occ),
{p}_buckets AS (SELECT term, {murmur3_bucket_sql('term', num_features)} AS feature FROM {p}_terms),
{p}_tf AS (SELECT o.doc_id, b.feature, count(*) AS cnt FROM {p}_occ o JOIN {p}_buckets b USING (term) GROUP BY 1, 2)"""
    if idf_from is None:
        ctes += f""",
{p}_idf AS (SELECT feature, count(*) AS doc_freq,
                   ln(((SELECT count(*) FROM {source}) + 1.0) / (count(*) + 1.0)) AS idf
            FROM {p}_tf GROUP BY feature)"""
        idf_expr, idf_join = "i.idf", f"JOIN {p}_idf i USING (feature)"
    else:
        ctes += f""",
{p}_idf AS (SELECT * FROM {idf_from})"""
        idf_expr = f"coalesce(i.idf, ln(({n_docs_sql}) + 1.0))"
        idf_join = f"LEFT JOIN {p}_idf i USING (feature)"
    ctes += f""",
{p}_raw AS (SELECT t.doc_id, t.feature, t.cnt, t.cnt * {idf_expr} AS w FROM {p}_tf t {idf_join}),
{p}_unit AS (SELECT doc_id, feature,
                    coalesce(w / nullif(sqrt(sum(w * w) OVER (PARTITION BY doc_id)), 0), 0.0) AS weight
             FROM {p}_raw)"""
    return ctes
