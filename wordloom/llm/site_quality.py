"""Document quality from the text and from the site that it stands on.

A logistic classifier reads a text's make-up. Its answers are gathered by
site and by section of a site; each group's mean is shrunk towards the level
above it, the more the fewer documents it has. How much is estimated from
the spread between groups (empirical Bayes). A document's own evidence and
its section's standing then add up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_dir
from . import textblocks as tb

#: Characters whose share in a text tells prose from tables, code and shouting.
MARKS = "#*$%&|<>!?.,;:(){}[]=_/\\\"'-+@"

_KIND = np.full(256, len(MARKS) + 4, np.int64)
for _place, _mark in enumerate(MARKS):
    _KIND[ord(_mark)] = _place
_KIND[48:58] = len(MARKS)
_KIND[65:91] = len(MARKS) + 1
_KIND[[9, 10, 11, 12, 13, 32]] = len(MARKS) + 2
_KIND[128:] = len(MARKS) + 3
KINDS = len(MARKS) + 5


@dataclass(frozen=True)
class Settings:
    """Documents with a quality under ``keep_from`` are rejected."""

    keep_from: float = 0.2


def text_makeup(texts: tb.Texts) -> np.ndarray:
    """Square roots of the shares of each kind of character, and a word-length measure."""
    lengths = np.diff(texts.offsets)
    rows = np.repeat(np.arange(len(texts)), lengths)
    counts = np.bincount(rows * KINDS + _KIND[texts.data], minlength=len(texts) * KINDS).reshape(-1, KINDS)
    words = tb.find_words(texts).counts()
    return np.column_stack((np.sqrt(counts / np.maximum(lengths, 1)[:, None]), np.log1p(lengths / np.maximum(words, 1)),
                            np.ones(len(texts))))


def train_classifier(labelled: DataFrame) -> np.ndarray:
    """Weights of a logistic classifier for ``label`` 1 against 0, from all rows.

    The intercept stands for equally many documents of both. Each Newton step
    adds up what the tasks find in their texts' make-up.
    """
    size = KINDS + 2
    weights = np.zeros(size)

    def makeup(batches):
        for batch, texts in tb.text_slices(batches):
            rows = text_makeup(texts)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "x"])

    known = (labelled.select("text", F.col("label").cast("long").alias("label")).filter("text is not null and label in (0, 1)")
                     .mapInArrow(makeup, "label long, x binary").persist())
    counts = dict(known.groupBy("label").count().collect())
    if len(counts) == 2:
        balance = np.array([(counts[0] + counts[1]) / 2 / counts[label] for label in (0, 1)])

        def sums(batches):
            total = np.zeros((size + 1, size))
            for batch in batches:
                labels = batch.column("label").to_numpy()
                x = np.frombuffer(b"".join(batch.column("x").to_pylist()), float).reshape(-1, size)
                p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
                total[0] += x.T @ (balance[labels] * (p - labels))
                total[1:] += (x * (balance[labels] * p * (1 - p))[:, None]).T @ x
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["place", "value"])

        for _ in range(30):  # Newton steps with a small ridge
            found = known.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
            total = np.zeros((size + 1, size))
            total.reshape(-1)[found.column("place").to_numpy()] = found.column("value").to_numpy()
            change = np.linalg.solve(total[1:] + 0.1 * np.eye(size), total[0] + 0.1 * weights)
            weights = weights - change
            if np.abs(change).max() < 1e-9:
                break
    known.unpersist()
    return weights


def _prior_size(groups: DataFrame, mean: str) -> float:
    """Documents that the level above counts for, from how far group means
    spread beyond what documents within a group explain."""
    found = groups.agg(F.sum("n"), F.sum(F.expr(f"n * pow(total / n - {mean}, 2)")), F.sum("within"), F.count("*"),
                       F.sum(F.expr("n * n"))).first()
    n, between, within, count, squares = (float(v or 0) for v in found)
    if count < 2 or n <= count:
        return 10.0
    noise = within / (n - count)
    spread = max((between - (count - 1) * noise) / max(n - squares / n, 1), 1e-6)
    return float(np.clip(noise / spread, 1.0, 1000.0))


def judge_by_site(docs: DataFrame, weights: np.ndarray, places: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id, text, source, lang``).

    ``places`` has one row for each ``doc_id`` with a page: its ``host`` and
    the ``section`` there. Other documents stand under their source and
    language. Returns ``doc_id, site, section, text_quality`` (from the text alone),
    ``site_quality, section_quality`` (shrunk means) and ``quality``
    (double) and ``kept`` (boolean). Null names are groups of
    their own; null and empty texts are judged like any other, without
    marks.
    """
    def judge(batches):
        for batch, texts in tb.text_slices(batches):
            value = 1 / (1 + np.exp(-np.clip(text_makeup(texts) @ weights, -12, 12)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "lang")), pa.array(value)],
                                             ["doc_id", "source", "lang", "text_quality"])

    kind = dict(docs.dtypes)["doc_id"]
    path = new_run_dir(docs.sparkSession, "text_quality")
    named = docs.select("doc_id", "text", *(F.col(c).cast("string").alias(c) for c in ("source", "lang")))
    (named.mapInArrow(judge, f"doc_id {kind}, source string, lang string, text_quality double")
          .join(places.select("doc_id", "host", "section"), "doc_id", "left")
          .select("doc_id", F.coalesce("host", "source", F.lit("")).alias("site"),
                  F.coalesce(F.when(F.col("host").isNull(), F.col("lang")).otherwise(F.col("section")), F.lit("")).alias("section"),
                  "text_quality").write.parquet(path))
    judged = docs.sparkSession.read.parquet(path)

    sections = judged.groupBy("site", "section").agg(
        F.count("*").alias("n"), F.sum("text_quality").alias("total"),
        (F.var_pop("text_quality") * F.count("*")).alias("within"))
    sites = judged.groupBy("site").agg(
        F.count("*").alias("n"), F.sum("text_quality").alias("total"),
        (F.var_pop("text_quality") * F.count("*")).alias("within"))
    overall = float(judged.agg(F.avg("text_quality")).first()[0] or 0.5)
    weight = _prior_size(sites, str(overall))
    sites = sites.withColumn("site_quality", (F.col("total") + weight * overall) / (F.col("n") + weight))
    sections = sections.join(sites.select("site", "site_quality"), "site")
    weight = _prior_size(sections, "site_quality")
    standing = sections.select("site", "section", "site_quality",
                               ((F.col("total") + weight * F.col("site_quality")) / (F.col("n") + weight)).alias("section_quality"))
    odds = lambda p: F.log(p / (1 - p))
    evidence = odds(F.col("text_quality")) + odds(F.col("section_quality")) - F.lit(float(np.log(overall / (1 - overall))))
    return (judged.join(standing, ["site", "section"])
                  .withColumn("quality", 1 / (1 + F.exp(-evidence)))
                  .withColumn("kept", F.col("quality") >= settings.keep_from)
                  .select("doc_id", "site", "section", "text_quality", "site_quality", "section_quality", "quality", "kept"))
