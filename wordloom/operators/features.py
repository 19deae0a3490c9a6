"""Hashed TF-IDF features.

The featurizer is an MLlib pipeline:

    null text as empty -> tokens -> stop words removed -> HashingTF
        -> IDF -> L2 Normalizer

``HashingTF`` buckets a token by MurmurHash3 x86_32 (seed 42) of its UTF-8
bytes, read as a signed int, non-negative modulo ``num_features``; colliding
tokens add up. ``IDF`` learns ``ln((N + 1) / (df + 1))`` per bucket, with N
counting every document (empty ones too). A zero vector stays zero.

Every stage is a per-row transformation, so featurizing needs no shuffle;
only the IDF fit aggregates, and it aggregates ``num_features`` counters per
partition in a tree, whatever the corpus size. The model is bounded by
``num_features`` and is the only state that reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.vectors import to_postings
from wordloom.operators.tokens import stop_word_stage, tokenizer_stages

NUM_FEATURES = 20_000


def hashing_tfidf_pipeline(num_features: int = NUM_FEATURES, tokenizer: str = "regex",
                           min_doc_freq: int = 0, stop_words=None,
                           input_col: str = "text") -> Pipeline:
    """The unfitted pipeline: ``words``, ``filtered_words``, ``tf_features``,
    ``raw_features`` (TF x IDF) and ``features`` (unit length)."""
    return Pipeline(stages=[
        *tokenizer_stages(tokenizer, input_col, "words"),
        stop_word_stage("words", "filtered_words", stop_words),
        HashingTF(inputCol="filtered_words", outputCol="tf_features", numFeatures=num_features),
        IDF(inputCol="tf_features", outputCol="raw_features", minDocFreq=min_doc_freq),
        Normalizer(inputCol="raw_features", outputCol="features", p=2.0),
    ])


@dataclass
class Featurized:
    """A fitted featurizer and the corpus it was fitted on, transformed."""

    model: PipelineModel
    docs: DataFrame
    cached: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached term counts once nothing lazy still needs them."""
        if self.cached is not None:
            self.cached.unpersist()

    @property
    def idf_model(self) -> IDFModel:
        return next(s for s in self.model.stages if isinstance(s, IDFModel))

    @property
    def num_features(self) -> int:
        return next(s for s in self.model.stages if isinstance(s, HashingTF)).getNumFeatures()

    def unit_postings(self) -> DataFrame:
        """``(doc_id, feature, weight)`` of the unit vectors."""
        return to_postings(self.docs, "features", "doc_id")

    def raw_postings(self) -> DataFrame:
        """``(doc_id, feature, count, weight)``: counts and TF x IDF.

        IDF keeps the sparse layout of the counts, so both vectors share
        their indices and one ``explode`` yields both values.
        """
        tf = F.unwrap_udt("tf_features")
        raw = F.unwrap_udt("raw_features")
        zipped = F.arrays_zip(tf["indices"].alias("i"), tf["values"].alias("c"),
                              raw["values"].alias("w"))
        return (self.docs.select("doc_id", F.explode(zipped).alias("_e"))
                    .select("doc_id", F.col("_e.i").cast("int").alias("feature"),
                            F.col("_e.c").cast("bigint").alias("count"),
                            F.col("_e.w").alias("weight")))

    def idf_weights(self, spark: SparkSession) -> DataFrame:
        return idf_weights(spark, self.idf_model)


def fit_hashing_tfidf(corpus: DataFrame, num_features: int = NUM_FEATURES,
                      tokenizer: str = "regex", min_doc_freq: int = 0,
                      stop_words=None, keep=("doc_id",), derive=None) -> Featurized:
    """Fit the hashed TF-IDF pipeline on ``corpus`` and transform it.

    Term counts are computed once: the ``keep`` columns and the hashed
    counts are persisted (memory, spilling to disk) between the IDF fit and
    the transform, so the text is read and tokenized a single time. A lost
    executor only recomputes its own partitions from the short lineage.
    ``derive`` maps names to columns computed from ``text``, ``words`` and
    ``filtered_words`` before caching (previews, counts), so small derived
    values are kept instead of whole texts.
    """
    pipeline = hashing_tfidf_pipeline(num_features, tokenizer, min_doc_freq, stop_words)
    stages = pipeline.getStages()
    counting, idf, normalizer = stages[:-2], stages[-2], stages[-1]
    tf = corpus
    for stage in counting:
        tf = stage.transform(tf)
    if derive:
        tf = tf.withColumns(dict(derive))
    cols = list(dict.fromkeys([*keep, *(derive or {}), "tf_features"]))
    tf = tf.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    idf_model = idf.fit(tf)
    docs = normalizer.transform(idf_model.transform(tf))
    return Featurized(PipelineModel(list(counting) + [idf_model, normalizer]), docs, tf)


def transform_with(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Apply a fitted featurizer to new documents; nothing is refitted."""
    return model.transform(docs).drop("_body")


def idf_weights(spark: SparkSession, idf_model: IDFModel) -> DataFrame:
    """``(feature, doc_freq, idf)`` for every bucket seen in the fit corpus.

    Built from the fitted model, which holds ``num_features`` entries; they
    travel as one row of two arrays and are exploded inside Spark.
    """
    arrays = spark.createDataFrame(
        [([int(d) for d in idf_model.docFreq], idf_model.idf.toArray().tolist())],
        "doc_freq array<bigint>, idf array<double>")
    return (arrays.select(F.posexplode(F.arrays_zip("doc_freq", "idf")).alias("feature", "e"))
                  .filter(F.col("e.doc_freq") > 0)
                  .select(F.col("feature").cast("int"), F.col("e.doc_freq").alias("doc_freq"),
                          F.col("e.idf").alias("idf")))


def term_buckets(terms: DataFrame, num_features: int = NUM_FEATURES,
                 term_col: str = "term", out_col: str = "feature") -> DataFrame:
    """Hash bucket of each term, exactly as ``HashingTF`` places it."""
    hasher = HashingTF(inputCol="_one", outputCol="_v", numFeatures=num_features)
    one = terms.withColumn("_one", F.array(F.col(term_col)))
    return (hasher.transform(one)
                  .withColumn(out_col, F.unwrap_udt("_v")["indices"][0].cast("int"))
                  .drop("_one", "_v"))


def hashed_counts(featurized_docs: DataFrame) -> DataFrame:
    """``(doc_id, feature, count)``: filtered tokens per bucket per document."""
    return (to_postings(featurized_docs, "tf_features", "doc_id", value_name="count")
            .withColumn("count", F.col("count").cast("bigint")))


def count_only(corpus: DataFrame, num_features: int = NUM_FEATURES,
               tokenizer: str = "regex") -> DataFrame:
    """Tokens, filtered tokens and hashed counts, without fitting IDF."""
    out = corpus
    for stage in tokenizer_stages(tokenizer, "text", "words"):
        out = stage.transform(out)
    out = stop_word_stage().transform(out)
    out = HashingTF(inputCol="filtered_words", outputCol="tf_features",
                    numFeatures=num_features).transform(out)
    return out.drop("_body")


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
