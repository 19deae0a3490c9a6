"""Can the classifiers be trusted, and which features serve them best?"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.plans.hashed import hashed_corpus
from wordloom.plans.models import keep_label_classifier, keep_labels
from wordloom.plans.vocab import vocabulary_features
from wordloom.sources.corpus import read_table
from wordloom.workspace import new_run_dir


def calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """``(bin, lower, upper, documents, mean_probability, keep_rate)``: what
    was predicted against what is true, by bins of the predicted probability.

    ``predictions`` has a ``probability`` and a ``label`` of 0 or 1 (null:
    left out). Bins include their lower end, the last one its upper too. Empty
    bins have no mean and no rate.
    """
    place = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    found = (predictions.filter("label is not null").groupBy(place.alias("bin"))
                        .agg(F.count("*").alias("documents"), F.avg("probability").alias("mean_probability"), F.avg("label").alias("keep_rate")))
    every = predictions.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return every.join(found, "bin", "left").select(
        "bin", (F.col("bin") / float(bins)).alias("lower"), ((F.col("bin") + 1) / float(bins)).alias("upper"),
        F.coalesce("documents", F.lit(0)).alias("documents"), "mean_probability", "keep_rate")


def keep_label_classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the keep-label classifier on the documents held out from its training."""
    return calibration(keep_label_classifier(spark, data_dir).filter("held_out"))


def cross_validated(docs: DataFrame, folds: int = 5, reg_param: float = 0.01) -> DataFrame:
    """``docs`` (``doc_id, features, label``), each with the ``prediction`` and
    ``rawPrediction`` of a logistic regression that was trained without it.

    Folds depend on the ``doc_id`` alone, so that different features are
    compared on the same ones.
    """
    dealt = docs.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds)))
    learner = LogisticRegression(regParam=reg_param, maxIter=15, tol=1e-3)
    parts = []
    for fold in range(folds):
        train = dealt.filter(F.col("fold") != fold)
        if train.limit(1).count():
            parts.append(learner.fit(train).transform(dealt.filter(F.col("fold") == fold)).select("doc_id", "label", "prediction", "rawPrediction"))
    return reduce(DataFrame.union, parts) if parts else docs.select("doc_id", "label", F.col("label").alias("prediction"), F.col("features").alias("rawPrediction"))


def rate_predictions(predictions: DataFrame) -> tuple[int, float | None, float | None, float | None]:
    """Documents, share of the commoner label, accuracy, and area under the ROC curve (None with one label only)."""
    n, ones, right = predictions.agg(F.count("*"), F.sum("label"), F.sum((F.col("prediction") == F.col("label")).cast("double"))).first()
    if not n:
        return 0, None, None, None
    area = BinaryClassificationEvaluator(numBins=0).evaluate(predictions) if 0 < ones < n else None
    return n, max(ones, n - ones) / n, right / n, area


def featurizer_choice_for_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well four ways to featurize the corpus predict the raters' keep label.

    Features are fitted on all documents; each judged one is predicted by a
    model that has not seen it.
    """
    labels = keep_labels(read_table(spark, data_dir, "doc_labels")).persist()
    run, rows = new_run_dir(spark, "featurizer_choice_for_labels"), []
    for name, tokenizer, size in (("hashed_20000", "regex", 20_000), ("hashed_1000", "regex", 1_000),
                                  ("whitespace_20000", "whitespace", 20_000), ("vocabulary_20000", None, 20_000)):
        fitted = hashed_corpus(spark, data_dir, size, tokenizer) if tokenizer else vocabulary_features(spark, data_dir, size)
        docs = fitted.docs if tokenizer else fitted.vectors().withColumnRenamed("count_normalized_features", "features")
        # judged documents are few: read back, they make as few tasks for each step of training
        docs.select("doc_id", "features").join(labels, "doc_id").write.parquet(f"{run}/{name}")
        fitted.release()
        predictions = cross_validated(spark.read.parquet(f"{run}/{name}")).persist()
        rows.append((name, *rate_predictions(predictions)))
        predictions.unpersist()
    labels.unpersist()
    return spark.createDataFrame(rows, "featurizer string, documents long, majority_rate double, accuracy double, area_under_roc double")
