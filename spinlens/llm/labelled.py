"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classifiers are fitted on at most so many labelled documents.
MOST_LABELLED = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, value: Column, most: int = MOST_LABELLED, extra: Sequence[Column] = ()) -> DataFrame:
    """Texts of at most `most` labelled documents, with `value` of their label: columns text, value, and any extra ones of docs.

    Which documents are taken depends only on their doc_id, so reruns agree.
    Labels without an id or a value are left out.
    """
    chosen = (labels.select("doc_id", value.alias("value")).where("doc_id is not null and value is not null")
              .groupBy("doc_id").agg(F.max("value").alias("value"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"), *extra)
            .join(F.broadcast(chosen), "doc_id").drop("doc_id"))
