"""Human-readable reports, written by Spark.

Reports are Spark output folders of text or JSON lines, written by the
executors in parallel; nothing is gathered on the driver. Previews can
hold line breaks, so backslashes, newlines and carriage returns are escaped
to keep exactly one record per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import text_preview

CORPUS_STATS_SCHEMA = ("documents bigint, vocabulary_size bigint, dimensions int, "
                       "density double, tfidf_norm double, unit_norm double")


def escape_lines(c: Column) -> Column:
    """Escape ``\\``, newline and carriage return so a value stays on one line."""
    c = F.regexp_replace(c, r"\\", r"\\\\")
    c = F.regexp_replace(c, "\n", r"\\n")
    return F.regexp_replace(c, "\r", r"\\r")


def write_feature_report(table: DataFrame, path: str) -> str:
    """One text line per document (tab-separated fields), in parallel."""
    line = F.concat_ws(
        "\t",
        F.col("doc_id").cast("string"),
        escape_lines(F.col("preview")),
        F.format_string("tokens=%d [%s]", "token_count", escape_lines(F.col("first_tokens"))),
        F.format_string("filtered=%d [%s]", "filtered_count", escape_lines(F.col("first_filtered"))),
        F.format_string("size=%d tfidf_nonzeros=%d tfidf_norm=%.6f unit_nonzeros=%d unit_norm=%.6f",
                        "size", "tfidf_nonzeros", "tfidf_norm", "unit_nonzeros", "unit_norm"),
    )
    table.select(line.alias("value")).write.text(path)
    return path


def write_similarity_report(query: DataFrame, hits: DataFrame, path: str) -> str:
    """Query preview (200 characters), then rank, id, score to 6 decimals and
    a 300-character preview per hit. Holds at most k + 1 lines."""
    head = query.select(F.lit(0).alias("_order"),
                        F.format_string("query doc_id=%d: %s", F.col("doc_id"),
                                        escape_lines(text_preview("text", 200))).alias("value"))
    rows = hits.select(F.col("rank").alias("_order"),
                       F.format_string("%d\t%d\t%.6f\t%s", F.col("rank"), F.col("doc_id"),
                                       F.col("cosine_similarity"),
                                       escape_lines(text_preview("text", 300))).alias("value"))
    head.unionByName(rows).coalesce(1).sortWithinPartitions("_order").select("value").write.text(path)
    return path


def write_corpus_stats(spark: SparkSession, stats: DataFrame, path: str) -> DataFrame:
    """Write the one-row statistics as one JSON record and read it back."""
    stats.coalesce(1).write.json(path)
    return spark.read.schema(CORPUS_STATS_SCHEMA).json(path)
