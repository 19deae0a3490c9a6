"""Documents with their labels, for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_labels(docs: DataFrame, labels: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """All rows of ``docs`` that have a ``label`` of 0 or 1.

    ``labels`` has ``doc_id`` and ``label``; of repeated ids the largest
    label counts. Up to ``broadcast_rows`` labels go to where the texts lie, so
    that no text moves; more are joined by id.
    """
    known = (labels.filter("doc_id is not null and label is not null")
                   .groupBy("doc_id").agg(F.max("label").cast("int").alias("label")).filter("label in (0, 1)"))
    if known.limit(broadcast_rows + 1).count() <= broadcast_rows:
        known = F.broadcast(known)
    return docs.join(known, "doc_id")
