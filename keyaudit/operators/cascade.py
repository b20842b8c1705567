"""Broken references that cascade down a chain of foreign keys.

A row is *live* when every one of its foreign key values is non-null and equals the
value of some live parent row; the live set is the largest such set. Starting from all
rows, each round drops rows whose references point only at dropped parents, until a
round changes nothing.

Rows never travel: each table is first reduced to one row per distinct combination of
its foreign key values and the values its children reference (``classes``, with a row
count), and rounds work on those classes and on distinct live parent values. Each
round's classes are checkpointed, so lineage stays one round long.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.operators.skew import attach, hot_keys
from keyaudit.sources.checkpoints import materialize
from keyaudit.spec import TableSpec


def _classes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        return df.agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 0)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))


def _topological(specs: Sequence[TableSpec]) -> list[TableSpec] | None:
    """Parents before children, or None when the references form a cycle."""
    order: list[TableSpec] = []
    placed: set[str] = set()
    pending = list(specs)
    while pending:
        ready = [s for s in pending if all(fk.parent in placed for fk in s.foreign_keys)]
        if not ready:
            return None
        for s in ready:
            order.append(s)
            placed.add(s.name)
        pending = [s for s in pending if s.name not in placed]
    return order


def cascading_orphans(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
) -> DataFrame:
    """Per table: n_rows, direct_orphan_rows (failing a reference against all parent rows)
    and dead_rows (not live, direct orphans included). ``specs`` lists each table's
    references; their keys are not used.

    When the references form no cycle, one pass with parents before children finds the
    largest live set; otherwise passes repeat until one changes nothing.
    """
    referenced: dict[str, set[str]] = {s.name: set() for s in specs}
    for s in specs:
        for fk in s.foreign_keys:
            referenced[fk.parent].add(fk.parent_column)
    columns = {
        s.name: sorted({fk.column for fk in s.foreign_keys} | referenced[s.name]) for s in specs
    }
    classes = {s.name: materialize(_classes(tables[s.name], columns[s.name])) for s in specs}
    hot = {}
    for s in specs:
        for fk in s.foreign_keys:
            counts = classes[s.name].where(F.col(fk.column).isNotNull()).groupBy(fk.column).agg(
                F.sum("_rows").alias("_n")
            )
            hot[(s.name, fk.column)] = materialize(hot_keys(counts, [fk.column], "_n"))

    def check(spec: TableSpec, parents: Mapping[str, DataFrame], flag: str) -> DataFrame:
        current = classes[spec.name]
        ok = F.lit(True)
        for i, fk in enumerate(spec.foreign_keys):
            parent_values = (
                parents[fk.parent].where(F.col(fk.parent_column).isNotNull())
                .select(F.col(fk.parent_column).alias(fk.column)).distinct()
                .withColumn(f"_ok{i}", F.lit(True))
            )
            current = attach(current, parent_values, [fk.column], hot[(spec.name, fk.column)])
            ok = ok & F.col(f"_ok{i}").isNotNull()
        helpers = [f"_ok{i}" for i in range(len(spec.foreign_keys))]
        return current.withColumn(flag, ok).drop(*helpers)

    direct = {s.name: materialize(check(s, classes, "_direct")) for s in specs}
    order = _topological(specs)
    live: dict[str, DataFrame] = {}
    if order is not None:
        for s in order:
            if not s.foreign_keys:
                live[s.name] = classes[s.name]
            else:
                live[s.name] = materialize(check(s, live, "_live").where(F.col("_live")).drop("_live"))
    else:
        live = {s.name: materialize(direct[s.name].where(F.col("_direct")).drop("_direct")) for s in specs}
        sizes = {n: df.agg(F.sum("_rows")).first()[0] or 0 for n, df in live.items()}
        while True:
            for s in specs:
                if s.foreign_keys:
                    live[s.name] = materialize(check(s, live, "_live").where(F.col("_live")).drop("_live"))
            new_sizes = {n: df.agg(F.sum("_rows")).first()[0] or 0 for n, df in live.items()}
            if new_sizes == sizes:
                break
            sizes = new_sizes

    frames = []
    for s in specs:
        counts = direct[s.name].agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(~F.col("_direct"), F.col("_rows"))), F.lit(0)).cast("long").alias(
                "direct_orphan_rows"
            ),
        )
        alive = live[s.name].agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("_alive"))
        frames.append(
            counts.join(alive, how="inner").select(
                F.lit(s.name).alias("tableName"), "n_rows", "direct_orphan_rows",
                (F.col("n_rows") - F.col("_alive")).alias("dead_rows"),
            )
        )
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
