"""Row-level key checks: pull out the rows that break a key, for review or repair.

Per-key facts (group size, parent row count) are computed at value level first, where
hot keys are combined map-side. Only the values that break a rule are kept and stored, so
Spark knows their size: usually it is small, and they are broadcast to the rows, which then
need no shuffle. Otherwise ``skew.attach`` deals the rows of the heaviest keys over many
tasks, so no single one receives a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.operators.entity import GROUP_SIZE, any_null, key_groups
from keyaudit.operators.referential import CHILD_ROWS, PARENT_ROWS, VALUE, value_table
from keyaudit.operators.skew import attach, hot_keys
from keyaudit.sources.checkpoints import materialize


def null_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows with a null in at least one key column; repeated rows stay repeated."""
    return df.where(any_null(key))


def _shared_keys(df: DataFrame, key: Sequence[str], name: str) -> tuple[DataFrame, DataFrame]:
    """The key values (nulls equal) of two or more rows with their number, and the hot keys."""
    groups = key_groups(df, key).withColumnRenamed(GROUP_SIZE, name)
    hot = materialize(hot_keys(groups, key, name))
    return materialize(groups.where(F.col(name) > 1)), hot


def duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose complete key value is held by two or more rows, plus ``group_size``."""
    complete = df.where(~any_null(key))
    shared, hot = _shared_keys(complete, key, "group_size")
    return attach(complete, shared, key, hot).where(F.col("group_size").isNotNull())


def _broken_values(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str = PARENT_ROWS
) -> tuple[DataFrame, DataFrame]:
    """The non-null child values without exactly one parent row, with their number of parent
    rows, and the hot child values. Both come from one aggregation of child and parent values.
    """
    values = value_table(child, column, parent, parent_column).where(
        (F.col(CHILD_ROWS) > 0) & F.col(VALUE).isNotNull()
    ).withColumnRenamed(VALUE, column)
    hot = materialize(hot_keys(values, [column], CHILD_ROWS))
    broken = values.where(F.col(PARENT_ROWS) != 1).select(column, F.col(PARENT_ROWS).alias(name))
    return materialize(broken), hot


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose value is null or equals no parent value; all child columns."""
    broken, hot = _broken_values(child, column, parent, parent_column)
    orphans = broken.where(F.col(PARENT_ROWS) == 0)
    tagged = attach(child, orphans, [column], hot)
    return tagged.where(F.col(column).isNull() | F.col(PARENT_ROWS).isNotNull()).drop(PARENT_ROWS)


def ambiguous_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose value occurs in two or more parent rows, plus ``parent_rows``."""
    broken, hot = _broken_values(child, column, parent, parent_column)
    known = child.where(F.col(column).isNotNull())
    return attach(known, broken.where(F.col(PARENT_ROWS) > 1), [column], hot).where(F.col(PARENT_ROWS).isNotNull())


def quarantine_reasons(
    df: DataFrame,
    key: Sequence[str],
    references: Sequence[tuple[str, DataFrame, str, str]],
) -> DataFrame:
    """Every row with ``reasons``: the key rules it breaks, in a fixed order.

    'null_key', 'duplicate_key' (nulls equal), then per reference ``(column, parent,
    parent_column, name)``: 'orphan_<name>' and 'ambiguous_<name>'. Clean rows get an
    empty list.
    """
    shared, hot = _shared_keys(df, key, "_dup")
    tagged = attach(df, shared, key, hot, nulls_equal=True)
    reasons = [
        F.when(any_null(key), F.lit("null_key")),
        F.when(F.col("_dup").isNotNull(), F.lit("duplicate_key")),
    ]
    helpers = ["_dup"]
    for i, (column, parent, parent_column, name) in enumerate(references):
        broken, hot_values = _broken_values(df, column, parent, parent_column, f"_p{i}")
        tagged = attach(tagged, broken, [column], hot_values)
        reasons += [
            F.when(F.col(column).isNull() | (F.col(f"_p{i}") == 0), F.lit(f"orphan_{name}")),
            F.when(F.col(f"_p{i}") > 1, F.lit(f"ambiguous_{name}")),
        ]
        helpers.append(f"_p{i}")
    return tagged.withColumn("reasons", F.array_compact(F.array(*reasons))).drop(*helpers)


def keep_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per non-null ``key``: the row with the smallest ``order`` value.

    An aggregation, not a window: each task keeps one candidate per key before the
    shuffle, so a key repeated a billion times costs no more than one repeated twice.
    """
    others = [c for c in df.columns if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(*[F.col(f"_row.{c}").alias(c) if c != key else F.col(key) for c in df.columns])
    )


def keep_last(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per non-null ``key``: the row with the largest ``order`` value."""
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(*[F.col(f"_row.{c}").alias(c) if c != key else F.col(key) for c in df.columns])
    )
