"""Foreign key checks: orphan and ambiguous references.

Both sides are first reduced to one row per distinct value with its row count, and only
those value tables are joined. The join then cannot multiply rows, its inputs shrink by
map-side partial aggregation before any shuffle, and a child value held by a third of
all rows (a hub depot, a sentinel, NULL) is one row of the join, not a skewed task.

Semantics: a NULL child value is an orphan; NULL parent values match nothing; a child
row whose value occurs in two or more parent rows is ambiguous and costs 1 however many
copies the parent holds. Orphan and ambiguous exclude each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE = "_v"
CHILD_ROWS = "child_rows"
PARENT_ROWS = "parent_rows"


def value_counts(df: DataFrame, column: str, name: str = VALUE, count: str = "n") -> DataFrame:
    """One row per distinct value of ``column`` (null included) with its row count."""
    return df.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias(count))


def parent_value_counts(parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null parent values with the number of parent rows holding each."""
    return value_counts(parent.where(F.col(parent_column).isNotNull()), parent_column, "_pv", PARENT_ROWS)


INTEGRAL = ("byte", "short", "integer", "long")


def _comparable(df: DataFrame, column: str, other: DataFrame, other_column: str):
    """Both columns in one type, so values compare exactly (integers by value)."""
    left = df.schema[column].dataType.typeName()
    right = other.schema[other_column].dataType.typeName()
    if left in INTEGRAL and right in INTEGRAL:
        return F.col(column).cast("long"), F.col(other_column).cast("long")
    return F.col(column), F.col(other_column)


def value_table(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Per distinct value of either side: ``child_rows`` and ``parent_rows``.

    Child values are tagged as child rows and parent values as parent rows (a null parent
    value counts as none, since it matches nothing); one aggregation counts both, combining
    map-side before its single shuffle.
    """
    c_value, p_value = _comparable(child, column, parent, parent_column)
    tagged = child.select(c_value.alias(VALUE), F.lit(1).alias("_c"), F.lit(0).alias("_p")).unionByName(
        parent.select(
            p_value.alias(VALUE), F.lit(0).alias("_c"), F.when(p_value.isNotNull(), 1).otherwise(0).alias("_p")
        )
    )
    return tagged.groupBy(VALUE).agg(
        F.sum("_c").cast("long").alias(CHILD_ROWS), F.sum("_p").cast("long").alias(PARENT_ROWS)
    )


def reference_values(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Per distinct child value: ``_v``, ``child_rows`` and ``parent_rows`` (0 if none).

    One aggregation, no join (see ``value_table``); values only the parent holds are
    dropped. The null child value, when present, is one row with ``parent_rows`` 0.
    """
    return value_table(child, column, parent, parent_column).where(F.col(CHILD_ROWS) > 0)


def join_value_counts(child_counts: DataFrame, parent_counts: DataFrame) -> DataFrame:
    """Join child value counts (``_v``, ``child_rows``) with non-null parent value counts
    (``_pv``, ``parent_rows``); both hold each value once, so nothing multiplies."""
    joined = child_counts.join(parent_counts, F.col(VALUE) == F.col("_pv"), "left")
    return joined.select(
        F.col(VALUE),
        F.col(CHILD_ROWS),
        F.coalesce(F.col(PARENT_ROWS), F.lit(0)).cast("long").alias(PARENT_ROWS),
    )


def profile_values(values: DataFrame) -> DataFrame:
    """Aggregate per-value counts into the one-row reference profile.

    Values the parent alone holds (``child_rows`` 0) add nothing to any column.
    """
    n = F.col(CHILD_ROWS)
    p = F.col(PARENT_ROWS)
    is_null = F.col(VALUE).isNull()
    present = n > 0
    unmatched = ~is_null & (p == 0)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")

    return values.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("child_rows"),
        total(is_null).alias("null_fk_rows"),
        total(unmatched).alias("unmatched_rows"),
        total(~is_null & (p > 1)).alias("ambiguous_rows"),
        total(~is_null & (p == 1)).alias("matched_rows"),
        F.count_if(present & ~is_null).cast("long").alias("distinct_values"),
        F.count_if(present & unmatched).cast("long").alias("distinct_unmatched"),
        total(is_null | unmatched).alias("orphan_rows"),
    )


def reference_profile(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """One row: child_rows, null_fk_rows, unmatched_rows, ambiguous_rows, matched_rows,
    distinct_values, distinct_unmatched and orphan_rows (null plus unmatched)."""
    return profile_values(value_table(child, column, parent, parent_column))


def fk_orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose value is null or matches no parent value, as ``orphan_rows``."""
    return reference_profile(child, column, parent, parent_column).select("orphan_rows")


def fk_ambiguous_count(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose value occurs in two or more parent rows, as ``ambiguous_rows``."""
    return reference_profile(child, column, parent, parent_column).select("ambiguous_rows")


PROFILE_COLUMNS = (
    "child_rows", "null_fk_rows", "unmatched_rows", "ambiguous_rows", "matched_rows",
    "distinct_values", "distinct_unmatched", "orphan_rows",
)


@dataclass(frozen=True)
class Reference:
    """One reference to profile, with literal ``tags`` to carry into its result row."""

    child: DataFrame
    column: str
    parent: DataFrame
    parent_column: str
    tags: tuple[tuple[str, object], ...] = ()


def _family(ref: Reference) -> str | None:
    left = ref.child.schema[ref.column].dataType
    right = ref.parent.schema[ref.parent_column].dataType
    if left.typeName() in INTEGRAL and right.typeName() in INTEGRAL:
        return "bigint"
    if left == right:
        return left.simpleString()
    return None


def _tagged(ref: Reference) -> list[Column]:
    return [F.lit(value).alias(name) for name, value in ref.tags]


def reference_profiles(references: Sequence[Reference]) -> DataFrame:
    """The reference profile of many references, one row each, in few stages.

    References whose two columns share a type family are counted together: every child
    column contributes its values with a count column of its own, every distinct parent
    column (however many references target it) contributes its values once, and one
    aggregation keyed by (target, value) counts them all, combining map-side before its
    one shuffle. One global aggregation then yields every profile. Columns: the tags,
    then ``PROFILE_COLUMNS``.
    """
    families: dict[str | None, list[Reference]] = {}
    for ref in references:
        families.setdefault(_family(ref), []).append(ref)
    frames = []
    for family, refs in families.items():
        if family is None:
            for ref in refs:
                profile = profile_values(value_table(ref.child, ref.column, ref.parent, ref.parent_column))
                frames.append(profile.select(*_tagged(ref), *PROFILE_COLUMNS))
        else:
            frames.append(_family_profiles(family, refs))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _family_profiles(family: str, refs: Sequence[Reference], batch: int = 16) -> DataFrame:
    """Profiles of references of one type family, at most ``batch`` per aggregation."""
    frames = [_batch_profiles(family, refs[i:i + batch]) for i in range(0, len(refs), batch)]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _batch_profiles(family: str, refs: Sequence[Reference]) -> DataFrame:
    k = len(refs)
    targets: dict[tuple[int, str], int] = {}
    parents: list[tuple[DataFrame, str]] = []
    for ref in refs:
        key = (id(ref.parent), ref.parent_column)
        if key not in targets:
            targets[key] = len(targets)
            parents.append((ref.parent, ref.parent_column))

    def value(column: str) -> Column:
        return F.col(column).cast(family)

    zeros = [F.lit(0).alias(f"_c{j}") for j in range(k)]
    branches = [
        ref.child.select(
            F.lit(targets[(id(ref.parent), ref.parent_column)]).alias("_t"), value(ref.column).alias(VALUE),
            *[F.lit(1 if j == i else 0).alias(f"_c{j}") for j in range(k)], F.lit(0).alias("_p"),
        )
        for i, ref in enumerate(refs)
    ]
    branches += [
        parent.select(
            F.lit(t).alias("_t"), value(column).alias(VALUE), *zeros,
            F.when(F.col(column).isNotNull(), 1).otherwise(0).alias("_p"),
        )
        for t, (parent, column) in enumerate(parents)
    ]
    tagged = branches[0]
    for branch in branches[1:]:
        tagged = tagged.unionByName(branch)
    counted = tagged.groupBy("_t", VALUE).agg(
        *[F.sum(f"_c{j}").cast("long").alias(f"_c{j}") for j in range(k)],
        F.sum("_p").cast("long").alias("_p"),
    )
    # one row per (value, reference holding it): a value is held by few references
    per_reference = F.filter(
        F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"_c{j}").alias("n")) for j in range(k)]),
        lambda entry: entry["n"] > 0,
    )
    long = counted.select(VALUE, "_p", F.explode(per_reference).alias("_e")).select(
        VALUE, "_p", F.col("_e.j").alias("_j"), F.col("_e.n").alias("_n")
    )
    # a zero-count row per reference, so one whose child table is empty still gets a row
    spark = refs[0].child.sparkSession
    placeholders = spark.range(k).select(
        F.lit(None).cast(family).alias(VALUE), F.lit(0).cast("long").alias("_p"),
        F.col("id").cast("int").alias("_j"), F.lit(0).cast("long").alias("_n"),
    )
    long = long.unionByName(placeholders)
    n, p = F.col("_n"), F.col("_p")
    is_null = F.col(VALUE).isNull()
    unmatched = ~is_null & (p == 0)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")

    folded = long.groupBy("_j").agg(
        total(F.lit(True)).alias("child_rows"),
        total(is_null).alias("null_fk_rows"),
        total(unmatched).alias("unmatched_rows"),
        total(~is_null & (p > 1)).alias("ambiguous_rows"),
        total(~is_null & (p == 1)).alias("matched_rows"),
        F.count_if(~is_null & (n > 0)).cast("long").alias("distinct_values"),
        F.count_if(unmatched & (n > 0)).cast("long").alias("distinct_unmatched"),
        total(is_null | unmatched).alias("orphan_rows"),
    )
    tag_names = [name for name, _ in refs[0].tags]
    tags = [_choose(F.col("_j"), {j: dict(ref.tags)[name] for j, ref in enumerate(refs)}).alias(name)
            for name in tag_names]
    return folded.select(*tags, *PROFILE_COLUMNS)


def _choose(index: Column, values: dict) -> Column:
    """The literal for ``index`` among ``values`` (a small CASE expression)."""
    expression = None
    for i, value in values.items():
        expression = (F.when(index == i, F.lit(value)) if expression is None
                      else expression.when(index == i, F.lit(value)))
    return expression
