"""Auditing new rows against counts kept of all earlier ones.

Whether a row breaks a key rule depends on how often its values occur, not on the rows that
hold them. So a store keeps, for every key and reference, how many rows hold each value, and
per table the errors counted so far. New rows are reduced to such counts, these meet the kept
counts of the same values only, and the difference in errors is added to the totals. No earlier
row is read again.

The store is two folders of Parquet files. ``counts`` has a partition for every run, and a
value's count is the sum over them. ``totals`` gets a run's few rows last, and only runs found
there count, so one that stopped midway is simply repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyaudit.audit import REPORT_COLUMNS, checked_references
from keyaudit.functions.rates import DEFAULT_THRESHOLD, score
from keyaudit.operators.entity import any_null, values_as_text
from keyaudit.sources.checkpoints import materialize
from keyaudit.sources.tables import read_stored
from keyaudit.spec import BoundTable, TableLookup, TableSpec, bind

TOTALS = ("n_rows", "null_rows", "excess_rows", "orphan_rows", "ambiguous_rows")


def _value_counts(tables: Mapping[str, DataFrame], bound: list[BoundTable]) -> DataFrame:
    """How many rows hold each value of every key, referenced column and reference.

    ``item`` names the key or the referenced column and ``child`` the reference, which is null
    for the rows of a key or of a parent. ``incomplete`` marks values with a null part.
    """
    lookup = TableLookup(tables)
    frames, parents = [], {}

    def add(df: DataFrame, item: str, columns: Iterable[str], child: str | None = None) -> None:
        frames.append(
            df.select(
                F.lit(item).alias("item"), values_as_text(columns).alias("value"), F.lit(child).cast("string").alias("child"),
                any_null(columns).alias("incomplete"),
            )
        )

    for table in bound:
        add(lookup[table.name], f"key {table.name}", table.key)
    for _, table, fk, child, parent in checked_references(bound, tables):
        target = f"reference {fk.parent}.{fk.parent_column}"
        parents[target] = (parent.where(F.col(fk.parent_column).isNotNull()), fk.parent_column)
        add(child, target, [fk.column], f"{table.name}.{fk.column}")
    for target, (parent, column) in parents.items():
        add(parent, target, [column])
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.union(frame)
    return rows.groupBy("item", "value", "child", "incomplete").agg(F.count("*").alias("n"))


def _key_changes(values: DataFrame) -> DataFrame:
    """Per table, what the new rows add to its rows, null keys and surplus rows."""
    old, new = F.col("old"), F.col("new")
    return (
        values.where("item like 'key %'")
        .groupBy(F.substring("item", 5, 1_000).alias("tableName"))
        .agg(
            F.sum(new).alias("n_rows"),
            F.sum(F.when(F.col("incomplete"), new).otherwise(0)).alias("null_rows"),
            F.sum(new - F.when((old == 0) & (new > 0), 1).otherwise(0)).alias("excess_rows"),
        )
    )


def _reference_changes(values: DataFrame) -> DataFrame:
    """Per table, what the new rows change in the errors of its references, by old and new rows."""
    values = values.where("item like 'reference %'")
    # A value has one entry for each reference that holds it, so its list stays short.
    held = values.groupBy("item", "value", "incomplete").agg(
        *(F.coalesce(F.sum(F.when(F.col("child").isNull(), F.col(age))), F.lit(0)).alias(f"{age}_parents") for age in ("old", "new")),
        F.collect_list(F.when(F.col("child").isNotNull(), F.struct("child", "old", "new"))).alias("children"),
    )
    before, after = F.col("old_parents"), F.col("old_parents") + F.col("new_parents")
    old, rows = F.col("old"), F.col("old") + F.col("new")

    def total(condition: Column, n: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    return (
        held.select("old_parents", "new_parents", F.inline("children"))
        .groupBy(F.substring_index("child", ".", 1).alias("tableName"))
        .agg(
            (total(after == 0, rows) - total(before == 0, old)).alias("orphan_rows"),
            (total(after > 1, rows) - total(before > 1, old)).alias("ambiguous_rows"),
            total((before == 0) & (after > 0), old).alias("healed_rows"),
            total((before < 2) & (after > 1), old).alias("newly_ambiguous_rows"),
        )
    )


def audit_batch(
    tables: Mapping[str, DataFrame],
    specs: Iterable[TableSpec],
    store: str,
    batch: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add a batch of new rows to the store and return the report over all rows so far.

    ``tables`` has the new rows of every declared table, an empty frame where there are none.
    Besides the report's columns there are ``new_rows``, ``healed_rows`` (earlier rows whose
    parent came with this batch) and ``newly_ambiguous_rows`` (earlier rows whose value is now
    held by two parent rows or more, but was not before). A batch that the store has already is
    refused.
    """
    spark = next(iter(tables.values())).sparkSession
    bound = bind(specs, tables)
    key = ["item", "value", "child", "incomplete"]
    counts, totals, run = f"{store}/counts", f"{store}/totals", uuid.uuid4().hex
    done = read_stored(spark, totals)
    runs = [] if done is None else done.select("run", "batch").distinct().collect()
    if batch in {row["batch"] for row in runs}:
        raise ValueError(f"{store} holds the batch {batch!r} already")
    _value_counts(tables, bound).write.parquet(f"{counts}/run={run}")
    new = spark.read.parquet(f"{counts}/run={run}").select(*key, F.lit(0).cast("long").alias("old"), F.col("n").alias("new"))
    if runs:
        # The new values choose what is read of the kept counts, whoever holds them there.
        touched = materialize(new.select("item", "value").distinct())
        kept = spark.read.parquet(counts).where(F.col("run").isin([row["run"] for row in runs]))
        kept = kept.join(touched, ["item", "value"], "left_semi")
        new = new.union(kept.select(*key, F.col("n").alias("old"), F.lit(0).cast("long").alias("new")))
    values = new.groupBy(*key).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    values = materialize(values)

    names = spark.createDataFrame(
        [(number, table.name, bool(table.key), table.n_fks) for number, table in enumerate(bound)],
        "_ordinal int, tableName string, keyed boolean, n_fks int",
    )
    changes = names.join(_key_changes(values), "tableName", "left").join(_reference_changes(values), "tableName", "left")
    changes = changes.select("tableName", *TOTALS, "healed_rows", "newly_ambiguous_rows").fillna(0)
    changes.withColumns({"run": F.lit(run), "batch": F.lit(batch)}).coalesce(1).write.mode("append").parquet(totals)
    stored = spark.read.parquet(totals)
    now = F.col("run") == run
    summed = stored.groupBy("tableName").agg(
        *(F.sum(name).alias(name) for name in TOTALS),
        F.sum(F.when(now, F.col("n_rows"))).alias("new_rows"),
        *(F.sum(F.when(now, F.col(name))).alias(name) for name in ("healed_rows", "newly_ambiguous_rows")),
    )
    errors = summed.withColumns(
        {"entity_errors": F.col("null_rows") + F.col("excess_rows"), "referential_errors": F.col("orphan_rows") + F.col("ambiguous_rows")}
    )
    report = errors.join(names, "tableName").withColumn("entity_errors", F.when(F.col("keyed"), F.col("entity_errors")))
    return report.select("tableName", *score(threshold=threshold), "new_rows", "healed_rows", "newly_ambiguous_rows").select(
        *REPORT_COLUMNS, "new_rows", "healed_rows", "newly_ambiguous_rows"
    )
