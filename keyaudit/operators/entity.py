"""Primary key checks: null keys, repeated keys and the one-pass key profile.

Every check is an aggregation. Grouping by the key puts equal values together with
NULL equal to NULL (Spark's grouping semantics), which is how repeated null keys are
charged. Partial aggregation runs before the shuffle, so a key held by a third of the
rows is combined map-side and never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_SIZE = "_n"


def any_null(columns: Sequence[str]) -> Column:
    """True when at least one of the columns is null (False for no columns)."""
    condition = F.lit(False)
    for c in columns:
        condition = condition | F.col(c).isNull()
    return condition


def values_as_text(columns: Iterable[str]) -> Column:
    """The values of a row's columns as one text, different for different values.

    A null stays apart from any text, and integers of all widths read the same.
    """
    return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))


def key_scan(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The key columns of every row, unchanged: nulls and repeats are kept."""
    return df.select(*[F.col(c) for c in key])


def key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per distinct key value (nulls equal) with its number of rows ``_n``."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(GROUP_SIZE))


def row_count(df: DataFrame) -> DataFrame:
    """Exact row count, as ``n_rows``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def pk_null_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows with a null in any key column, each row counted once, as ``null_rows``."""
    return df.agg(F.count_if(any_null(key)).cast("long").alias("null_rows"))


def pk_duplicate_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values (nulls equal) held by two or more rows, with their row count ``n``."""
    return (
        key_groups(df, key)
        .where(F.col(GROUP_SIZE) > 1)
        .select(*key, F.col(GROUP_SIZE).alias("n"))
    )


def pk_duplicate_excess(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Surplus rows of repeated key values, ``sum(n - 1)``, as ``excess_rows``; 0 if none."""
    return key_groups(df, key).agg(
        F.coalesce(F.sum(F.col(GROUP_SIZE) - 1), F.lit(0)).cast("long").alias("excess_rows")
    )


def key_profile(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One-pass profile of a key, one row.

    ``n_rows``, ``null_rows``, ``excess_rows`` (nulls equal), ``distinct_keys`` and
    ``duplicate_groups`` (values without a null part) and ``max_group_size`` (0 when no
    complete value exists). With an empty key only ``n_rows`` is known and the key
    columns are null.
    """
    if not key:
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(None).cast("long").alias("null_rows"),
            F.lit(None).cast("long").alias("excess_rows"),
            F.lit(None).cast("long").alias("distinct_keys"),
            F.lit(None).cast("long").alias("duplicate_groups"),
            F.lit(None).cast("long").alias("max_group_size"),
        )
    n = F.col(GROUP_SIZE)
    has_null = any_null(key)
    return key_groups(df, key).agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(has_null, n)), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("excess_rows"),
        F.count_if(~has_null).cast("long").alias("distinct_keys"),
        F.count_if(~has_null & (n > 1)).cast("long").alias("duplicate_groups"),
        F.coalesce(F.max(F.when(~has_null, n)), F.lit(0)).cast("long").alias("max_group_size"),
    )


def group_size_histogram(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Number of key values (nulls equal) per group size of two or more."""
    return (
        key_groups(df, key)
        .where(F.col(GROUP_SIZE) > 1)
        .groupBy(F.col(GROUP_SIZE).alias("group_size"))
        .agg(F.count(F.lit(1)).alias("groups"))
    )


KEY_PROFILE_COLUMNS = (
    "n_rows", "null_rows", "excess_rows", "distinct_keys", "duplicate_groups", "max_group_size",
)
INTEGRAL = ("byte", "short", "integer", "long")


def key_profiles(items: Sequence[tuple[DataFrame, Sequence[str], Sequence[tuple[str, object]]]]) -> DataFrame:
    """``key_profile`` of many tables, one row each, with literal tags first.

    ``items`` holds (table, key columns, tags). Single-column keys of one type family are
    counted together: each table contributes its key values tagged with its position,
    one aggregation keyed by (table, value) counts them all, and a second folds each
    table's counts. Composite and empty keys get their own ``key_profile``.
    """
    families: dict[str, list[int]] = {}
    frames = []
    for i, (df, key, tags) in enumerate(items):
        family = None
        if len(key) == 1:
            kind = df.schema[key[0]].dataType
            family = "bigint" if kind.typeName() in INTEGRAL else kind.simpleString()
        if family is None:
            frames.append(key_profile(df, key).select(*[F.lit(v).alias(n) for n, v in tags], *KEY_PROFILE_COLUMNS))
        else:
            families.setdefault(family, []).append(i)
    for family, members in families.items():
        branches = [
            items[i][0].select(F.lit(i).alias("_t"), F.col(items[i][1][0]).cast(family).alias("_k"))
            for i in members
        ]
        tagged = branches[0]
        for branch in branches[1:]:
            tagged = tagged.unionByName(branch)
        groups = tagged.groupBy("_t", "_k").agg(F.count(F.lit(1)).alias(GROUP_SIZE))
        # a zero-count placeholder per member, so an empty table still gets a row
        spark = items[members[0]][0].sparkSession
        placeholders = spark.range(len(members)).select(
            F.element_at(F.array(*[F.lit(i) for i in members]), (F.col("id") + 1).cast("int")).alias("_t"),
            F.lit(None).cast(family).alias("_k"), F.lit(0).cast("long").alias(GROUP_SIZE),
        )
        groups = groups.unionByName(placeholders)
        n = F.col(GROUP_SIZE)
        real = n > 0
        has_null = F.col("_k").isNull()
        complete = groups.groupBy("_t").agg(
            F.sum(n).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(has_null, n)), F.lit(0)).cast("long").alias("null_rows"),
            F.coalesce(F.sum(F.when(real, n - 1)), F.lit(0)).cast("long").alias("excess_rows"),
            F.count_if(real & ~has_null).cast("long").alias("distinct_keys"),
            F.count_if(real & ~has_null & (n > 1)).cast("long").alias("duplicate_groups"),
            F.coalesce(F.max(F.when(real & ~has_null, n)), F.lit(0)).cast("long").alias("max_group_size"),
        )
        names = [n for n, _ in items[members[0]][2]]
        tag_values = {i: dict(items[i][2]) for i in members}
        tag_columns = [
            _choose(F.col("_t"), {i: tag_values[i][name] for i in members}).alias(name) for name in names
        ]
        frames.append(complete.select(
            *tag_columns, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in KEY_PROFILE_COLUMNS]
        ))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _choose(index: Column, values: dict) -> Column:
    """The literal for ``index`` among ``values`` (a small CASE expression)."""
    expression = None
    for i, value in values.items():
        expression = (F.when(index == i, F.lit(value)) if expression is None
                      else expression.when(index == i, F.lit(value)))
    return expression
