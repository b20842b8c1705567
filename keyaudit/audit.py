"""The key quality audit: per-table counts, per-key counts and the one-row-per-table report.

Plan shape, for T tables and F checked foreign keys: one grouped aggregation per table
(the key profile) and one join of two value tables per checked foreign key. The T + F
one-row results are unioned and folded by table, so the whole report is one lazy plan
and one action; only report rows reach the driver, and only when the caller asks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.functions.rates import (
    DEFAULT_THRESHOLD,
    entity_error_rate,
    exceeds,
    referential_denominator,
    referential_error_rate,
    score,
    threshold_literal,
    threshold_verdict,
    truncate_rate,
)
from keyaudit.operators.entity import key_profiles, row_count
from keyaudit.operators.referential import Reference, reference_profiles, reference_values
from keyaudit.spec import BoundTable, TableLookup, TableSpec, bind, check_comparable

REPORT_COLUMNS = ["tableName", "entityError", "referentialError", "OK"]


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result


def checked_references(bound: list[BoundTable], tables: Mapping[str, DataFrame]):
    """Yield (table ordinal, bound table, bound foreign key, child df, parent df)."""
    lookup = TableLookup(tables)
    for ordinal, table in enumerate(bound):
        child = lookup[table.name]
        for fk in table.checked:
            parent = lookup[fk.parent]
            check_comparable(child, fk.column, parent, fk.parent_column)
            yield ordinal, table, fk, child, parent


def foreign_key_counts(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec], bound: list[BoundTable] | None = None
) -> DataFrame:
    """One row per checked foreign key with its full reference profile.

    Columns: tableName, fk_column, parent_table, parent_column, child_rows, null_fk_rows,
    unmatched_rows, ambiguous_rows, matched_rows, distinct_values, distinct_unmatched,
    orphan_rows, and ``_ordinal`` (declaration order of the child table).
    """
    bound = bind(specs, tables) if bound is None else bound
    references = [
        Reference(
            child, fk.column, parent, fk.parent_column,
            (("_ordinal", ordinal), ("tableName", table.name), ("fk_column", fk.column),
             ("parent_table", fk.parent), ("parent_column", fk.parent_column)),
        )
        for ordinal, table, fk, child, parent in checked_references(bound, tables)
    ]
    frames = [reference_profiles(references)] if references else []
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame(
            [],
            "_ordinal int, tableName string, fk_column string, parent_table string, "
            "parent_column string, child_rows long, null_fk_rows long, unmatched_rows long, "
            "ambiguous_rows long, matched_rows long, distinct_values long, "
            "distinct_unmatched long, orphan_rows long",
        )
    return _union(frames)


def per_reference_values(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]
) -> list[tuple[BoundTable, object, DataFrame]]:
    """Per checked foreign key: (table, key, its per-value counts).

    The counts have one row per distinct child value: ``value`` as text (integers in
    decimal, text as stored; null for the null value), ``_num`` (the value as a number
    for integer keys, else null), ``child_rows`` and ``parent_rows`` (0 if none).
    """
    bound = bind(specs, tables)
    result = []
    for _, table, fk, child, parent in checked_references(bound, tables):
        integral = child.schema[fk.column].dataType.typeName() in ("byte", "short", "integer", "long")
        number = F.col("_v").cast("long") if integral else F.lit(None).cast("long")
        values = reference_values(child, fk.column, parent, fk.parent_column).select(
            F.col("_v").cast("string").alias("value"),
            number.alias("_num"),
            "child_rows",
            "parent_rows",
        )
        result.append((table, fk, values))
    return result


def per_reference(
    tables: Mapping[str, DataFrame],
    specs: Iterable[TableSpec],
    operator,
) -> DataFrame:
    """Apply ``operator`` to each checked key's per-value counts; tag with table and column."""
    frames = [
        operator(values).select(
            F.lit(table.name).alias("tableName"), F.lit(fk.column).alias("fk_column"), "*"
        )
        for table, fk, values in per_reference_values(tables, specs)
    ]
    return _union(frames)


def foreign_key_values(tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]) -> DataFrame:
    """Per checked foreign key and distinct child value: child_rows and parent_rows."""
    return per_reference(tables, specs, lambda values: values)


def _selected(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec], only: Iterable[str] | None
) -> list[BoundTable]:
    """The bound tables, or those named in ``only`` (in any case)."""
    names = None if only is None else {name.lower() for name in only}
    return [table for table in bind(specs, tables) if names is None or table.name.lower() in names]


def _key_counts(tables: Mapping[str, DataFrame], bound: list[BoundTable]) -> DataFrame:
    """Per table: n_rows, null_rows, excess_rows (both null without a key column) and n_fks."""
    lookup = TableLookup(tables)
    profiles = key_profiles([
        (lookup[table.name], table.key,
         (("_ordinal", ordinal), ("tableName", table.name), ("n_fks", table.n_fks)))
        for ordinal, table in enumerate(bound)
    ])
    return profiles.select("_ordinal", "tableName", "n_rows", "null_rows", "excess_rows", "n_fks")


def _row_counts(tables: Mapping[str, DataFrame], bound: list[BoundTable]) -> DataFrame:
    """Per table: n_rows and n_fks, without reading any key."""
    lookup = TableLookup(tables)
    return _union([
        row_count(lookup[table.name]).select(
            F.lit(ordinal).alias("_ordinal"), F.lit(table.name).alias("tableName"), "n_rows",
            F.lit(table.n_fks).alias("n_fks"),
        )
        for ordinal, table in enumerate(bound)
    ])


def _with_references(
    counts: DataFrame, tables: Mapping[str, DataFrame], specs: Iterable[TableSpec], bound: list[BoundTable]
) -> DataFrame:
    """Add each table's orphan_rows, ambiguous_rows and referential_errors to its counts."""
    references = foreign_key_counts(tables, specs, bound).select(
        "_ordinal", "tableName", "orphan_rows", "ambiguous_rows"
    )
    own = [c for c in counts.columns if c not in ("_ordinal", "tableName")]
    folded = _union([counts, references]).groupBy("_ordinal", "tableName").agg(
        *[F.max(c).alias(c) for c in own],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("orphan_rows", "ambiguous_rows")],
    )
    return folded.withColumn("referential_errors", F.col("orphan_rows") + F.col("ambiguous_rows"))


def table_counts(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec], only: Iterable[str] | None = None
) -> DataFrame:
    """Per declared table: the counts behind both error rates.

    Columns: tableName, n_rows, null_rows, excess_rows, entity_errors (these three null when
    no key column survives), n_fks, orphan_rows, ambiguous_rows, referential_errors. With
    ``only``, just the tables named there are audited; their parents are still read.
    """
    specs = list(specs)
    bound = _selected(tables, specs, only)
    return _with_references(_key_counts(tables, bound), tables, specs, bound).select(
        "tableName", "n_rows", "null_rows", "excess_rows", (F.col("null_rows") + F.col("excess_rows")).alias("entity_errors"),
        "n_fks", "orphan_rows", "ambiguous_rows", "referential_errors",
    )


def entity_errors(tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]) -> DataFrame:
    """Per table: tableName, n_rows, null_rows, excess_rows, entity_errors. Reads keys only."""
    return _key_counts(tables, bind(specs, tables)).select(
        "tableName", "n_rows", "null_rows", "excess_rows", (F.col("null_rows") + F.col("excess_rows")).alias("entity_errors")
    )


def referential_errors(tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]) -> DataFrame:
    """Per table: tableName, n_rows, n_fks, orphan_rows, ambiguous_rows, referential_errors.

    No key is checked for repeats or nulls.
    """
    specs = list(specs)
    bound = bind(specs, tables)
    return _with_references(_row_counts(tables, bound), tables, specs, bound).drop("_ordinal")


def entity_rates(tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]) -> DataFrame:
    """Per table: the untruncated entity_rate percentage."""
    return entity_errors(tables, specs).select(
        "tableName", entity_error_rate("entity_errors", "n_rows").alias("entity_rate")
    )


def referential_rates(tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]) -> DataFrame:
    """Per table: the untruncated referential_rate percentage."""
    return referential_errors(tables, specs).select(
        "tableName", referential_error_rate("referential_errors", "n_rows", "n_fks").alias("referential_rate")
    )


def truncated_rates(tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]) -> DataFrame:
    """Per table: entityError and referentialError as the report prints them."""
    return table_counts(tables, specs).select(
        "tableName",
        truncate_rate("entity_errors", "n_rows").alias("entityError"),
        truncate_rate(
            "referential_errors", referential_denominator("n_rows", "n_fks")
        ).alias("referentialError"),
    )


def verdicts(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec], thresholds: Iterable[float]
) -> DataFrame:
    """Per table and threshold: the pass/fail verdict, from one computation of the counts."""
    counts = table_counts(tables, specs)
    denominator = referential_denominator("n_rows", "n_fks")
    levels = F.array(*[threshold_literal(t) for t in thresholds])
    per_level = counts.select("*", F.explode(levels).alias("_t"))
    return per_level.select(
        "tableName",
        F.col("_t").cast("double").alias("threshold"),
        threshold_verdict(
            exceeds("entity_errors", "n_rows", F.col("_t")),
            exceeds("referential_errors", denominator, F.col("_t")),
        ).alias("OK"),
    )


def audit_counts(
    tables: Mapping[str, DataFrame],
    specs: Iterable[TableSpec],
    threshold: float = DEFAULT_THRESHOLD,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Counts and report columns together, one row per declared table."""
    return table_counts(tables, specs, only).select("*", *score(threshold=threshold))


def quality_report(
    tables: Mapping[str, DataFrame],
    specs: Iterable[TableSpec],
    threshold: float = DEFAULT_THRESHOLD,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """The report: tableName, entityError, referentialError, OK; one row per table.

    ``only`` limits it to the tables named. Lazy: building it binds the declarations (schemas only) and starts no job.
    """
    return audit_counts(tables, specs, threshold, only).select(*REPORT_COLUMNS)
