"""Text keys that differ only in Unicode form, outer spaces or case.

Normalization runs once per distinct stored code (values are deduplicated first), so
the Python step sees each spelling once however many rows hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.functions.text import normalized


def _spellings(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("code"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized_code", normalized("code"))
    )


def text_key_variants(df: DataFrame, column: str) -> DataFrame:
    """Normalized values reached by two or more distinct stored spellings.

    Columns: normalized_code, variants (stored spellings sorted by code point), n_rows.
    """
    return (
        _spellings(df, column)
        .groupBy("normalized_code")
        .agg(
            F.array_sort(F.collect_list("code")).alias("variants"),
            F.sum("rows").cast("long").alias("n_rows"),
        )
        .where(F.size("variants") > 1)
    )


def fixable_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Unmatched child codes and the stored parent codes they match once normalized.

    Columns: the child code as stored, normalized_code, child_rows, candidates (sorted,
    empty when none).
    """
    parents = _spellings(parent, parent_column)
    unmatched = (
        _spellings(child, column)
        .join(parents.select(F.col("code").alias("_p")), F.col("code") == F.col("_p"), "left_anti")
    )
    candidates = parents.groupBy(F.col("normalized_code").alias("_norm")).agg(
        F.array_sort(F.collect_list("code")).alias("candidates")
    )
    joined = unmatched.join(candidates, F.col("normalized_code") == F.col("_norm"), "left")
    return joined.select(
        F.col("code").alias(column),
        "normalized_code",
        F.col("rows").cast("long").alias("child_rows"),
        F.coalesce(F.col("candidates"), F.array().cast("array<string>")).alias("candidates"),
    )
