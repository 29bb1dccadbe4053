"""Bounded samples of labelled documents, on which classifiers are trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, id_column: str = "doc_id", balanced: bool = False) -> DataFrame:
    """At most ``limit`` documents with a 0/1 label; ``balanced``: at most half of them with either label.

    The choice depends on a hash of the id alone. The chosen ids are few, so they are
    broadcast and no text is shuffled. Null labels and null ids are passed over; of an id
    with several labels the highest counts. Leave out rows to hold back from ``labels``, so that they don't
    use up the limit. Returns ``docs`` with a column ``known_label``.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).cast("long").alias("labelled_id"))
        .agg(F.max(label).cast("int").alias("known_label"))
    )
    order = [F.xxhash64("labelled_id"), "labelled_id"]
    if balanced:
        halves = [known.where(F.col("known_label") == value).orderBy(*order).limit(limit // 2) for value in (0, 1)]
        picked = halves[0].union(halves[1])
    else:
        picked = known.orderBy(*order).limit(limit)
    docs = docs.drop("labelled_id", "known_label")
    return docs.join(F.broadcast(picked), docs[id_column].cast("long") == F.col("labelled_id")).drop("labelled_id")
