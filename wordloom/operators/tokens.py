"""Tokenizing and stop-word removal.

Two tokenizers are offered:

* ``regex``: lower-cased maximal runs of ASCII ``[a-z0-9_]`` (the ``\\W``
  split of a Java regex). ``You'll`` gives ``you, ll``; ``10.7`` gives
  ``10, 7``; ``café`` gives ``caf``.
* ``whitespace``: MLlib's ``Tokenizer``: lower-cased, split at every single
  ASCII whitespace character; empty tokens from leading or doubled
  whitespace stay, trailing ones are dropped.

Both are MLlib pipeline stages, so a fitted pipeline can be saved and
applied to new documents (batch or streaming) with the same tokenization.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import ASCII_WORD_RUN, regex_words, without_words

TOKENIZERS = ("regex", "whitespace")


def text_cleaner(input_col: str = "text", output_col: str = "body") -> SQLTransformer:
    """Stage that reads null text as empty (MLlib tokenizers reject null)."""
    return SQLTransformer(statement=(
        f"SELECT *, coalesce(`{input_col}`, '') AS `{output_col}` FROM __THIS__"))


def regex_tokenizer(input_col: str = "body", output_col: str = "words") -> SQLTransformer:
    """Stage producing lower-cased ASCII word runs, as a SQL expression."""
    return SQLTransformer(statement=(
        f"SELECT *, regexp_extract_all(lower(`{input_col}`), '{ASCII_WORD_RUN}', 0) "
        f"AS `{output_col}` FROM __THIS__"))


def tokenizer_stages(kind: str = "regex", input_col: str = "text",
                     output_col: str = "words") -> list[Transformer]:
    """Stages turning ``input_col`` into a token array ``output_col``."""
    if kind == "regex":
        return [text_cleaner(input_col, "_body"), regex_tokenizer("_body", output_col)]
    if kind == "whitespace":
        return [text_cleaner(input_col, "_body"), Tokenizer(inputCol="_body", outputCol=output_col)]
    raise ValueError(f"unknown tokenizer {kind!r}; expected one of {TOKENIZERS}")


def stop_word_stage(input_col: str = "words", output_col: str = "filtered_words",
                    stop_words=None) -> StopWordsRemover:
    """MLlib's case-insensitive stop-word remover (default English list)."""
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    return remover


def default_stop_words() -> list[str]:
    """Spark's default English stop words (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenize(df: DataFrame, kind: str = "regex", input_col: str = "text",
             output_col: str = "words") -> DataFrame:
    """Add a token array column; null text gives no tokens (regex)."""
    out = df
    for stage in tokenizer_stages(kind, input_col, output_col):
        out = stage.transform(out)
    return out.drop("_body")


def remove_stop_words(df: DataFrame, input_col: str = "words",
                      output_col: str = "filtered_words", stop_words=None) -> DataFrame:
    """Drop stop words from a token array, keeping order and repeats."""
    return stop_word_stage(input_col, output_col, stop_words).transform(df)


def filtered_words(text_col: str = "text"):
    """Column: regex tokens of the text without the default stop words.

    The same tokens as the pipeline stages, as one expression for
    relational statistics that never need vectors.
    """
    return without_words(regex_words(text_col), default_stop_words())


def remove_custom_stop_words(docs: DataFrame, stop_words: DataFrame,
                             input_col: str = "words",
                             output_col: str = "filtered_words") -> DataFrame:
    """Remove the words of a stop-word table from a token array.

    The list is a small dimension table (hundreds of words); its size is
    checked before it is turned into a constant set that every task holds.
    """
    words = [r["word"] for r in stop_words.limit(MAX_INLINE_STOP_WORDS + 1).collect()]
    if len(words) > MAX_INLINE_STOP_WORDS:
        return _remove_by_join(docs, stop_words, input_col, output_col)
    return docs.withColumn(output_col, without_words(F.col(input_col), words))


# Stop-word lists up to this size are shipped to the tasks as a constant set;
# longer lists are applied with a join on (document, token).
MAX_INLINE_STOP_WORDS = 100_000


def _remove_by_join(docs: DataFrame, stop_words: DataFrame, input_col: str,
                    output_col: str) -> DataFrame:
    """Stop-word removal for lists too long to hold in every task."""
    occ = docs.select("doc_id", F.posexplode(input_col).alias("pos", "word"))
    kept = occ.join(stop_words.select("word").distinct(), "word", "left_anti")
    rebuilt = (kept.groupBy("doc_id")
                   .agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("_w"))
                   .select("doc_id", F.col("_w.word").alias(output_col)))
    return (docs.join(rebuilt, "doc_id", "left")
                .withColumn(output_col, F.coalesce(F.col(output_col), F.array().cast("array<string>"))))
