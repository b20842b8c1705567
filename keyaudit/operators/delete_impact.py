"""What would go with each row of a table if its deletion followed every reference.

Every deletion is followed at once: a row carries the set of root values whose deletion
reaches it. A parent value's set is the union over all parent rows that hold it, and a child
row's set the union over the values it refers to. Tables come parents first, so each is
visited once; only where a table refers to itself do sets travel step by step, and then only
those reached in the step before.

Rows that agree in all reference columns are one class with a count, so a table is grouped
before anything is joined. A set holds at most as many values as the root column has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyaudit.operators.skew import attach, hot_keys
from keyaudit.sources.checkpoints import materialize
from keyaudit.spec import ForeignKey, TableSpec


def parents_first(specs: Sequence[TableSpec]) -> list[TableSpec]:
    """The tables in an order in which each follows those it refers to, itself aside."""
    order: list[TableSpec] = []
    pending = list(specs)
    while pending:
        left = {spec.name for spec in pending}
        ready = [s for s in pending if not any(fk.parent in left and fk.parent != s.name for fk in s.foreign_keys)]
        if not ready:
            raise ValueError(f"references form a cycle between the tables {', '.join(sorted(left))}")
        order += ready
        pending = [spec for spec in pending if spec not in ready]
    return order


def _reached(specs: Sequence[TableSpec], root: str) -> list[TableSpec]:
    """The root table and all that refer to it directly or through others, without other references."""
    names, found = {root}, []
    for spec in parents_first(specs):
        names |= {spec.name} if any(fk.parent in names for fk in spec.foreign_keys) else set()
    for spec in parents_first(specs):
        if spec.name in names:
            found.append(TableSpec(spec.name, (), tuple(fk for fk in spec.foreign_keys if fk.parent in names)))
    return found


def _union(sets: list[Column]) -> Column:
    none = F.array().cast("array<long>")
    return F.array_distinct(F.flatten(F.array(none, *(F.coalesce(s, none) for s in sets))))


def _sets(pairs: DataFrame, column: str) -> DataFrame:
    """The roots of every value, from rows of a value and one of its roots."""
    return pairs.distinct().groupBy(column).agg(F.collect_list("root").alias("roots"))


def _with_sets(classes: DataFrame, fk: ForeignKey, sets: DataFrame, name: str) -> DataFrame:
    """Add the roots of the value that each class refers to."""
    counts = classes.where(F.col(fk.column).isNotNull()).groupBy(fk.column).agg(F.sum("rows").alias("held"))
    hot = materialize(hot_keys(counts, [fk.column], "held"))
    return attach(classes, sets.select(F.col(fk.parent_column).alias(fk.column), F.col("roots").alias(name)), [fk.column], hot)


def _follow_own(classes: DataFrame, fk: ForeignKey) -> DataFrame:
    """All pairs of a value and a root when deletions also follow a table's reference to itself."""
    value, parent = fk.parent_column, fk.column
    frontier = classes.where(F.col(value).isNotNull()).select(value, F.explode("roots").alias("root")).distinct()
    links = materialize(classes.where(F.col(value).isNotNull() & F.col(parent).isNotNull()).select(value, F.col(parent).alias("_parent")).distinct())
    pairs = frontier = materialize(frontier)
    while not frontier.isEmpty():
        step = frontier.withColumnRenamed(value, "_parent").join(links, "_parent").select(value, "root").distinct()
        frontier = materialize(step.join(pairs, [value, "root"], "left_anti"))
        pairs = pairs.union(frontier)
    return materialize(pairs)


def delete_impact(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], root: str, root_column: str) -> DataFrame:
    """Per value of the root column and table: how many rows its deletion takes along.

    Returns ``root``, ``tableName``, ``direct_rows`` (rows that refer to the root table by that
    value) and ``deleted_rows`` (with all that follows), for tables that lose rows. Root values
    are whole numbers. Only the references in ``specs`` count; tables may refer to themselves,
    but not to each other in a circle. Another parent row with the same value saves no child,
    and a null reference follows nothing.
    """
    specs = _reached(specs, root)
    referenced = {spec.name: sorted({fk.parent_column for s in specs for fk in s.foreign_keys if fk.parent == spec.name}) for spec in specs}
    sets: dict[tuple[str, str], DataFrame] = {}
    results = []
    for spec in specs:
        columns = sorted({fk.column for fk in spec.foreign_keys} | set(referenced[spec.name]))
        classes = tables[spec.name].groupBy(*columns).agg(F.count("*").alias("rows"))
        if spec.name == root:
            roots = F.col(root_column).cast("long")
            classes = classes.withColumn("roots", F.when(roots.isNotNull(), F.array(roots)))
        else:
            classes = materialize(classes)
            others = [fk for fk in spec.foreign_keys if fk.parent != spec.name]
            for number, fk in enumerate(others):
                classes = _with_sets(classes, fk, sets[fk.parent, fk.parent_column], f"roots_{number}")
            direct = [F.col(f"roots_{n}") for n, fk in enumerate(others) if fk.parent == root and fk.parent_column == root_column]
            every = [F.col(f"roots_{n}") for n in range(len(others))]
            classes = classes.select(*columns, "rows", _union(direct).alias("direct"), _union(every).alias("roots"))
            classes = materialize(classes)
            for fk in spec.foreign_keys:
                if fk.parent == spec.name:
                    own = _sets(_follow_own(classes, fk), fk.parent_column)
                    classes = _with_sets(classes, fk, own, "own").withColumn("roots", _union([F.col("roots"), F.col("own")])).drop("own")
                    classes = materialize(classes)
            held = classes.select("rows", "direct", F.explode("roots").alias("root"))
            results.append(
                held.groupBy("root").agg(
                    F.sum(F.when(F.array_contains("direct", F.col("root")), F.col("rows")).otherwise(0)).alias("direct_rows"),
                    F.sum("rows").alias("deleted_rows"),
                ).select("root", F.lit(spec.name).alias("tableName"), "direct_rows", "deleted_rows")
            )
        for column in referenced[spec.name]:
            pairs = classes.where(F.col(column).isNotNull()).select(column, F.explode("roots").alias("root"))
            sets[spec.name, column] = materialize(_sets(pairs, column))
    result = results[0]
    for more in results[1:]:
        result = result.union(more)
    return result
