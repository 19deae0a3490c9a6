"""Reading the crawl corpus.

Tables are always read with a declared schema: no sampling pass for
inference, and a changed upstream layout fails loudly instead of silently
changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEB_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CRAWL_FEED_SCHEMA = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

DOC_REVISIONS_SCHEMA = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("revised_at", T.TimestampType()),
])

SEARCH_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

DOC_LABELS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("rater", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

SCHEMAS = {
    "web_docs": WEB_DOCS_SCHEMA,
    "crawl_feed": CRAWL_FEED_SCHEMA,
    "doc_revisions": DOC_REVISIONS_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "doc_labels": DOC_LABELS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}


#: More repeated records than this are not broadcast; the list takes 16 bytes for each.
BROADCAST_RECORDS = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_web_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crawl records, repeated deliveries included."""
    return read_table(spark, data_dir, "web_docs")


def _repeated_records(rows: DataFrame, place) -> DataFrame:
    """``(doc_id, _first)`` of records delivered more than once, and the place of the one to keep.

    Only ids and places are read. The list is broadcast if a count shows it
    to be short; a longer one is joined by ``doc_id``.
    """
    repeated = (rows.select("doc_id", place.alias("_place")).groupBy("doc_id")
                    .agg(F.min("_place").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n").persist())
    return F.broadcast(repeated) if repeated.limit(BROADCAST_RECORDS + 1).count() <= BROADCAST_RECORDS else repeated


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt to all cores if its files give work to fewer.

    A Parquet row group is read by one task, and what follows the scan stays
    in that task. Large corpora have more row groups than cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(2 * cores, "doc_id") if df.rdd.getNumPartitions() < cores else df


def load_corpus(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The corpus: one row per ``doc_id`` of ``web_docs``.

    ``columns`` prunes the scan; ``doc_id`` is always included. Text is kept
    as stored (null stays null); featurizers read null as empty. A
    re-delivered crawl record equals the first in every column, so any of its
    rows will do; the others are left out as they are read, without a shuffle.
    """
    rows = read_web_docs(spark, data_dir)
    names = [f.name for f in WEB_DOCS_SCHEMA] if columns is None else ["doc_id"] + [c for c in columns if c != "doc_id"]
    if names == ["doc_id"]:
        return rows.select("doc_id").distinct()
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    kept = (rows.select(*names, place.alias("_place")).join(_repeated_records(rows, place), "doc_id", "left")
                .filter("_first is null or _first = _place").select(*names))
    return spread(kept)


def texts_of(spark: SparkSession, data_dir: str, doc_ids) -> DataFrame:
    """``(doc_id, text)`` of a few documents (null text as empty).

    The ids are a short literal list, pushed to the Parquet scan as an
    ``IN`` filter, so row groups without them are skipped and only their
    copies are deduplicated.
    """
    ids = [int(i) for i in doc_ids]
    rows = read_web_docs(spark, data_dir).select("doc_id", "text")
    if not ids:
        return rows.limit(0)
    return (rows.filter(F.col("doc_id").isin(ids)).distinct()
                .select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")))


def read_json_corpus(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON Lines files (gzip included) with a declared schema.

    Defaults to the crawl layout ``text, timestamp, url`` as strings.
    """
    schema = schema or T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("url", T.StringType()),
    ])
    return spark.read.schema(schema).json(path)


def custom_stop_words(stop_words: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct custom stop words: trimmed, lower-cased, nulls dropped."""
    df = stop_words if list_name is None else stop_words.filter(F.col("list_name") == list_name)
    return (df.select(F.lower(F.regexp_replace("word", r"^\s+|\s+$", "")).alias("word"))
              .filter(F.col("word").isNotNull())
              .distinct())
