"""Bounded training samples and the split between rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the identifier as text, modulo folds; null for a null identifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple]:
    """At most per_label whole texts of each label, in an order fixed by the identifiers, as (label, text).

    labels: (doc_id, label). Rows with a null label or text are left out. An identifier counts once, with its least
    label and text if it has several.
    """
    order = F.xxhash64("doc_id")
    labels = labels.filter("label is not null and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    # Twice as many by lot as are wanted, so that ranking them is little work however many labels there are.
    drawn = (order / F.lit(2.0**64) + 0.5) * F.col("of_label") <= 2 * max(per_label, 100)
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("of_label"))
    chosen = (
        labels.join(counts, "label").filter(drawn)
        .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(order, "doc_id")))
        .filter(F.col("place") <= per_label)
        .select("doc_id", "label")
    )
    # at most per_label rows per label, so the list fits every task and the texts are read without a shuffle
    rows = (
        docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect()
    )
    return [(r["label"], r["text"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]
