"""Discovering keys the data actually has, to repair stale declarations.

Candidate keys: one scan finds the null-free columns, and only these and pairs of those that
are not keys alone are checked for repeats. Most sets already repeat within a small part of
their values. The others are counted whole, a bounded number of sets with one scan and one
shuffle, so a row is expanded at most that many times per pass however wide the table is.

Foreign keys by inclusion: every column of a type family is turned into one long table
of (column, value, rows); a single join on the value matches every child column with
every parent column at once. The join runs on distinct values, so a popular value
meets at most one entry per column on each side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.sources.checkpoints import materialize

INTEGRAL = ("byte", "short", "integer", "long")
#: Parts that values are dealt into by hash; one of them is searched for repeats first.
PARTS = 64
#: Column values that one task compares with each other.
VALUES_PER_TASK = 1 << 19
GROUPABLE = INTEGRAL + ("string", "boolean", "date", "timestamp", "timestamp_ntz", "float", "double", "decimal")


def _without_early_repeat(df: DataFrame, sets: Sequence[Sequence[str]]) -> list[Sequence[str]]:
    """The sets that one part of their values, chosen by hash, does not show to repeat already.

    All rows of a value are in the same part, so a repeat found there rules the set out for
    certain, and only the others need all their values counted.
    """
    parts = [
        df.where(F.pmod(F.xxhash64(*names), F.lit(PARTS)) == 0).groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.max("_n").alias("_max")).select(F.lit(k).alias("_set"), "_max")
        for k, names in enumerate(sets)
    ]
    repeated = {row["_set"] for row in reduce(DataFrame.union, parts).collect() if (row["_max"] or 0) > 1} if parts else set()
    return [names for k, names in enumerate(sets) if k not in repeated]


def _unique_sets(df: DataFrame, sets: Sequence[Sequence[str]]) -> list[list[str]]:
    """The sets of null-free columns whose values never repeat, in the given order."""
    sets = _without_early_repeat(df, sets)
    if not sets:
        return []
    chosen = list(dict.fromkeys(c for names in sets for c in names))
    # The n-th bit from the left of a grouping's number tells that column n is not part of it.
    numbers = [sum(1 << (len(chosen) - 1 - k) for k, c in enumerate(chosen) if c not in names) for names in sets]
    grouped = df.groupingSets([list(names) for names in sets], *chosen).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("_n")
    )
    most = {row["_gid"]: row["_max"] for row in grouped.groupBy("_gid").agg(F.max("_n").alias("_max")).collect()}
    return [list(names) for names, number in zip(sets, numbers) if most.get(number) == 1]


def candidate_keys(
    df: DataFrame, ignore: Sequence[str] = ("row_id",), sets_per_pass: int = 16
) -> DataFrame:
    """``find_candidate_keys`` as a DataFrame with one ``key_columns`` row per key."""
    keys = find_candidate_keys(df, ignore, sets_per_pass)
    return df.sparkSession.createDataFrame([(k,) for k in keys], "key_columns array<string>")


def find_candidate_keys(
    df: DataFrame, ignore: Sequence[str] = ("row_id",), sets_per_pass: int = 16
) -> list[list[str]]:
    """Single columns and column pairs that identify every row (no nulls, no repeats).

    A pair is listed only when neither of its columns is a key alone, and only null-free
    columns are paired. Pairs are checked ``sets_per_pass`` at a time, so each pass
    expands a row at most that many times however wide the table is. Column:
    key_columns, an array of names in table order.
    """
    columns = [
        f.name for f in df.schema.fields
        if f.name not in ignore and f.dataType.typeName() in GROUPABLE
    ]
    if not columns:
        return []
    counts = df.agg(F.count(F.lit(1)), *[F.count(F.col(c)) for c in columns]).first()
    null_free = [c for c, n in zip(columns, counts[1:]) if n == counts[0] > 0]
    keys = []
    for start in range(0, len(null_free), sets_per_pass):
        keys += _unique_sets(df, [(c,) for c in null_free[start:start + sets_per_pass]])
    pairs = list(combinations([c for c in null_free if [c] not in keys], 2))
    for start in range(0, len(pairs), sets_per_pass):
        keys += _unique_sets(df, pairs[start:start + sets_per_pass])
    return keys


def _family(dtype: str) -> str | None:
    if dtype in INTEGRAL:
        return "integer"
    if dtype == "string":
        return "string"
    return None


def inclusion_dependencies(
    tables: Mapping[str, DataFrame], min_coverage: float = 0.95, ignore: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Column pairs of one type family where child values mostly occur in the parent.

    Integers compare by value across int and bigint; text compares exactly. Columns:
    child_table, child_column, parent_table, parent_column, child_rows, covered_rows,
    coverage; only pairs with child_rows > 0 and coverage >= ``min_coverage``.
    """
    frames = {"integer": [], "string": []}
    for name, df in tables.items():
        for field in df.schema.fields:
            family = _family(field.dataType.typeName())
            if family is None or field.name in ignore:
                continue
            value = F.col(field.name).cast("long" if family == "integer" else "string")
            frames[family].append(
                df.where(F.col(field.name).isNotNull())
                .groupBy(value.alias("v"))
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("t"), F.lit(field.name).alias("c"), "v", "n")
            )
    results = []
    for family in ("integer", "string"):
        if not frames[family]:
            continue
        values = frames[family][0]
        for more in frames[family][1:]:
            values = values.unionByName(more)
        values = materialize(values)
        # As many partitions as the values need, so that a task's share does not grow with them.
        dealt = values.repartition(1 + values.count() // VALUES_PER_TASK, "v")
        totals = values.groupBy("t", "c").agg(F.sum("n").alias("child_rows"))
        child = dealt.select(F.col("t").alias("ct"), F.col("c").alias("cc"), "v", "n")
        parent = dealt.select(F.col("t").alias("pt"), F.col("c").alias("pc"), "v")
        matched = child.join(parent, "v").where((F.col("ct") != F.col("pt")) | (F.col("cc") != F.col("pc")))
        covered = matched.groupBy("ct", "cc", "pt", "pc").agg(F.sum("n").alias("covered_rows"))
        scored = covered.join(
            totals.select(F.col("t").alias("ct"), F.col("c").alias("cc"), "child_rows"), ["ct", "cc"]
        ).select(
            F.col("ct").alias("child_table"), F.col("cc").alias("child_column"),
            F.col("pt").alias("parent_table"), F.col("pc").alias("parent_column"),
            F.col("child_rows").cast("long"), F.col("covered_rows").cast("long"),
            (F.col("covered_rows") / F.col("child_rows")).alias("coverage"),
        )
        results.append(scored.where(F.col("coverage") >= min_coverage))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
