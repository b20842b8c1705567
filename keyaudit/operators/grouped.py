"""Key checks broken down by a grouping column (a month, a depot), and pair references.

Rows are first counted per (group, key value), so a hot key or a hot group reaches the
shuffle as one partial count per task, and the reference join then runs between value
tables, never between raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyaudit.operators.entity import GROUP_SIZE, any_null
from keyaudit.operators.referential import PARENT_ROWS, parent_value_counts


def grouped_key_audit(df: DataFrame, key: Sequence[str], group: Column) -> DataFrame:
    """Per group: n_rows, null_rows and excess_rows of the key within the group.

    Repeats count only inside one group: a key value in two groups costs nothing.
    """
    g = df.groupBy(group.alias("_g"), *key).agg(F.count(F.lit(1)).alias(GROUP_SIZE))
    n = F.col(GROUP_SIZE)
    return g.groupBy("_g").agg(
        F.sum(n).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(any_null(key), n)), F.lit(0)).cast("long").alias("null_rows"),
        F.sum(n - 1).cast("long").alias("excess_rows"),
    )


def grouped_reference_audit(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, group: Column
) -> DataFrame:
    """Per group of child rows: n_rows, orphan_rows (null or unmatched), ambiguous_rows."""
    c = child.groupBy(group.alias("_g"), F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    p = parent_value_counts(parent, parent_column)
    j = c.join(p, F.col("_v") == F.col("_pv"), "left")
    n = F.col("_c")
    return j.groupBy("_g").agg(
        F.sum(n).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(PARENT_ROWS).isNull(), n)), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col(PARENT_ROWS) > 1, n)), F.lit(0)).cast("long").alias("ambiguous_rows"),
    )


def pair_reference_audit(
    child: DataFrame, columns: Sequence[str], parent: DataFrame, parent_columns: Sequence[str]
) -> DataFrame:
    """A multi-column reference: a match needs every column equal.

    One row: child rows, orphan rows (a null part or no matching parent row), ambiguous
    rows (the tuple occurs in two or more parent rows) and unreferenced parent tuples
    (distinct complete parent tuples no child names). One full outer join of the two
    tuple-count tables.
    """
    keys = [f"_k{i}" for i in range(len(columns))]
    c = child.groupBy(*[F.col(col).alias(k) for col, k in zip(columns, keys)]).agg(
        F.count(F.lit(1)).alias("_c")
    )
    p = (
        parent.where(~any_null(parent_columns))
        .groupBy(*[F.col(col).alias(k) for col, k in zip(parent_columns, keys)])
        .agg(F.count(F.lit(1)).alias("_p"))
    )
    c = c.select(*[F.col(k).alias("c" + k) for k in keys], "_c")
    condition = F.lit(True)
    for k in keys:
        condition = condition & (F.col("c" + k) == F.col(k))
    j = c.join(p, condition, "full")
    n = F.col("_c")
    return j.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_p").isNull(), n)), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("_p") > 1, n)), F.lit(0)).cast("long").alias("ambiguous_rows"),
        F.count_if(F.col("_c").isNull()).cast("long").alias("unreferenced_parents"),
    )


def batch_key_check(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Check an arriving batch's key against the stored rows, before appending it.

    One row: batch_rows, null_key_rows, clash_rows (complete keys already stored) and
    excess_in_batch (repeats within the batch among complete keys).
    """
    keys = [f"_k{i}" for i in range(len(key))]
    b = batch.groupBy(*[F.col(c).alias(k) for c, k in zip(key, keys)]).agg(
        F.count(F.lit(1)).alias("_b")
    )
    s = (
        stored.where(~any_null(key))
        .select(*[F.col(c).alias("s" + k) for c, k in zip(key, keys)])
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    condition = F.lit(True)
    for k in keys:
        condition = condition & (F.col(k) == F.col("s" + k))
    j = b.join(s, condition, "left")
    n = F.col("_b")
    incomplete = any_null(keys)
    return j.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("batch_rows"),
        F.coalesce(F.sum(F.when(incomplete, n)), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(F.col("_stored"), n)), F.lit(0)).cast("long").alias("clash_rows"),
        F.coalesce(F.sum(F.when(~incomplete, n - 1)), F.lit(0)).cast("long").alias("excess_in_batch"),
    )


def self_reference_audit(df: DataFrame, key: str, reference: str) -> DataFrame:
    """A table's reference to its own key (staff to manager), one row.

    n_rows, root_rows (null reference), missing_rows (non-null and no such key),
    ambiguous_rows (the key occurs in two or more rows), self_rows (a row naming itself).
    """
    c = df.groupBy(
        F.col(reference).alias("_v"), (F.col(reference) == F.col(key)).alias("_self")
    ).agg(F.count(F.lit(1)).alias("_c"))
    p = parent_value_counts(df, key)
    j = c.join(p, F.col("_v") == F.col("_pv"), "left")
    n = F.col("_c")
    is_null = F.col("_v").isNull()

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")

    return j.agg(
        total(F.lit(True)).alias("n_rows"),
        total(is_null).alias("root_rows"),
        total(~is_null & F.col(PARENT_ROWS).isNull()).alias("missing_rows"),
        total(F.col(PARENT_ROWS) > 1).alias("ambiguous_rows"),
        total(F.col("_self")).alias("self_rows"),
    )
