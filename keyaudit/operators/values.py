"""Value-level reports: which key values are repeated, missing or hot.

All of these work on one row per distinct value (already aggregated), never on raw
rows. Top-k lists use an ordered ``limit``, which keeps only k candidates per task
before merging, so a ranking over billions of values moves k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyaudit.operators.entity import GROUP_SIZE, any_null, key_groups
from keyaudit.operators.referential import value_counts


def as_text(column: str, df: DataFrame) -> Column:
    """A key part as text: integers in decimal, text as stored."""
    return F.col(column).cast("string")


def key_text(df: DataFrame, key: Sequence[str]) -> Column:
    """A key value as text, parts joined by '|'."""
    return F.concat_ws("|", *[as_text(k, df) for k in key])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their ``rank`` (1-based).

    The ordered limit keeps k rows per task; ranking the survivors is then trivial.
    """
    top = df.orderBy(*order).limit(k)
    # the window sees only the k survivors of the limit, so one partition is enough
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_duplicated_keys(df: DataFrame, key: Sequence[str], k: int = 10) -> DataFrame:
    """The k complete key values held by the most rows (two or more), ties by value.

    Columns: rank, key_value (text, parts joined by '|'), n.
    """
    groups = key_groups(df.where(~any_null(key)), key).where(F.col(GROUP_SIZE) > 1)
    order = [F.col(GROUP_SIZE).desc()] + [F.col(c).asc() for c in key]
    ranked = top_k(groups, order, k)
    return ranked.select("rank", key_text(ranked, key).alias("key_value"), F.col(GROUP_SIZE).alias("n"))


def missing_parent_values(values: DataFrame) -> DataFrame:
    """From per-value reference counts: non-null child values with no parent row."""
    return values.where(F.col("value").isNotNull() & (F.col("parent_rows") == 0))


def top_missing_values(values: DataFrame, k: int = 5) -> DataFrame:
    """The k missing parent values pointed at by the most child rows.

    ``values`` holds one reference's per-value counts (value, _num, child_rows,
    parent_rows); ties go to the smaller value, numbers compared numerically.
    """
    missing = missing_parent_values(values)
    order = [F.col("child_rows").desc(), F.col("_num").asc(), F.col("value").asc()]
    return top_k(missing, order, k)


def most_frequent_value(values: DataFrame) -> DataFrame:
    """The non-null child value held by the most rows, with its share of non-null rows.

    One aggregation: the winner is the smallest (-rows, number, text) triple, so ties go
    to the smaller value; nothing is sorted globally.
    """
    present = values.where(F.col("value").isNotNull())
    rank_key = F.struct(-F.col("child_rows"), F.col("_num"), F.col("value"))
    best = F.min_by(F.struct(F.col("value"), F.col("child_rows")), rank_key)
    return present.agg(best.alias("_best"), F.sum("child_rows").alias("_total")).where(
        F.col("_total").isNotNull()
    ).select(
        F.col("_best.value").alias("top_value"),
        F.col("_best.child_rows").cast("long").alias("top_rows"),
        F.col("_total").cast("long").alias("child_rows"),
        (F.col("_best.child_rows") / F.col("_total")).alias("top_share"),
    )


def unreferenced_parents(
    parent: DataFrame, parent_column: str, child: DataFrame, column: str
) -> DataFrame:
    """Non-null parent values no child row references, with the parent rows holding each."""
    parents = value_counts(parent.where(F.col(parent_column).isNotNull()), parent_column, parent_column, "n")
    referenced = child.where(F.col(column).isNotNull()).select(F.col(column).alias(parent_column)).distinct()
    return parents.join(referenced, parent_column, "left_anti")


def group_size_histogram(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Number of key values (nulls equal) held by exactly ``group_size`` rows, sizes >= 2."""
    return (
        key_groups(df, key)
        .where(F.col(GROUP_SIZE) > 1)
        .groupBy(F.col(GROUP_SIZE).cast("long").alias("group_size"))
        .agg(F.count(F.lit(1)).alias("groups"))
    )
