"""Labelled training rows for classifiers, split by a hash of the document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, id_column: str, text_column: str, folds: int, held_out: int, rows: int
) -> DataFrame:
    """Texts with their 0/1 label, from at most ``rows`` labels outside the held-out fold.

    The labels are those with the smallest hash of the id, the same ones on every run. Their
    number bounds what is broadcast to find their texts. Returns ``text`` and ``label``.
    """
    usable = labels.where(F.col(label).isin(0, 1) & (fold(id_column, folds) != held_out))
    sample = (
        usable.select(F.col(id_column).alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(rows)
    )
    texts = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).cast("string").alias("text"))
    return texts.join(F.broadcast(sample), "labelled_id").select("text", "label")
