"""Why a key repeats: whole-row copies versus rows whose other values conflict.

Both checks are two stacked aggregations with map-side combining. Exact copies of a
row collapse in the first one, so a key repeated by a reloaded batch costs one partial
row per task, not one per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.operators.entity import any_null


def exact_copy_profile(df: DataFrame, key: Sequence[str], ignore: Sequence[str] = ("row_id",)) -> DataFrame:
    """One row: n_rows, distinct_rows, copy_excess, key_excess, conflict_excess.

    Rows compare over all columns but ``ignore``, nulls equal. ``conflict_excess`` sums,
    over key groups (nulls equal), the number of distinct rows in the group minus one.
    """
    columns = [c for c in df.columns if c not in ignore]
    rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    groups = rows.groupBy(*key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return groups.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("key_excess"),
        F.coalesce(F.sum(F.col("_distinct") - 1), F.lit(0)).cast("long").alias("conflict_excess"),
    ).select(
        "n_rows", "distinct_rows", (F.col("n_rows") - F.col("distinct_rows")).alias("copy_excess"),
        "key_excess", "conflict_excess",
    )


def conflicting_columns(
    df: DataFrame, key: Sequence[str], ignore: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Per column outside the key: key values repeated with disagreeing values.

    A group of two or more rows with a complete key conflicts in a column unless all its
    rows hold the same value there (null equals null, and differs from any value). Per
    group this is decided from count, min and max, all combinable before the shuffle.
    Columns: column_name, conflicting_groups (zeros included).
    """
    columns = [c for c in df.columns if c not in key and c not in ignore]
    stats = []
    for i, c in enumerate(columns):
        stats += [
            F.count(F.col(c)).alias(f"_c{i}"),
            F.min(F.col(c)).alias(f"_lo{i}"),
            F.max(F.col(c)).alias(f"_hi{i}"),
        ]
    groups = (
        df.where(~any_null(key))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"), *stats)
        .where(F.col("_n") > 1)
    )
    flags = []
    for i, _ in enumerate(columns):
        mixed = (F.col(f"_c{i}") > 0) & (F.col(f"_c{i}") < F.col("_n"))
        differ = ~F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}"))
        flags.append(F.count_if(mixed | differ).cast("long").alias(f"_f{i}"))
    totals = groups.agg(*flags)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("conflicting_groups"))
                  for i, c in enumerate(columns)])
    )
    return totals.select(stacked.alias("_s")).select("_s.*")
