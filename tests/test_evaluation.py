"""Topics, calibration and cross-validation on made-up documents."""

import random

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from wordloom.plans import evaluation
from wordloom.sources.corpus import WEB_DOCS_SCHEMA

FRUIT = "apple banana cherry mango papaya lemon".split()
BOATS = "harbour anchor sail rudder mast lantern".split()


def texts_of_both(rng):
    return " ".join(rng.choices(FRUIT + BOATS, k=40))


def test_calibration_bins(spark):
    rows = [(0.0, 0.0), (0.05, 1.0), (0.1, 0.0), (0.95, 1.0), (1.0, 1.0), (0.5, None)]
    found = {r.bin: r for r in evaluation.calibration(spark.createDataFrame(rows, "probability double, label double")).collect()}
    assert [found[b].documents for b in range(10)] == [2, 1, 0, 0, 0, 0, 0, 0, 0, 2]
    assert (found[0].keep_rate, found[9].mean_probability, found[3].keep_rate) == (0.5, pytest.approx(0.975), None)
    assert (found[3].lower, found[3].upper) == (pytest.approx(0.3), pytest.approx(0.4))


def test_no_document_is_predicted_by_a_model_that_saw_it(spark):
    # each document has a feature of its own, which tells its label only to a model trained on it
    n = 100
    rows = [(i, Vectors.sparse(n + 1, {i: 1.0}), float(i % 2)) for i in range(n)]
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType())])
    documents, majority, accuracy, area = evaluation.rate_predictions(evaluation.cross_validated(spark.createDataFrame(rows, schema)))
    assert (documents, majority) == (n, 0.5) and accuracy < 0.7 and area < 0.7
    shared = [(i, Vectors.sparse(n + 1, {n: float(i % 2)}), float(i % 2)) for i in range(n)]
    assert evaluation.rate_predictions(evaluation.cross_validated(spark.createDataFrame(shared, schema))) == (n, 0.5, 1.0, 1.0)


def test_rates_of_one_label_or_none(spark):
    schema = "doc_id long, label double, prediction double, rawPrediction double"
    assert evaluation.rate_predictions(spark.createDataFrame([(1, 1.0, 1.0, 0.3)], schema)) == (1, 1.0, 1.0, None)
    assert evaluation.rate_predictions(spark.createDataFrame([], schema)) == (0, None, None, None)
