"""The key quality report with references of several columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.audit import REPORT_COLUMNS, table_counts
from keyaudit.functions.rates import DEFAULT_THRESHOLD, score
from keyaudit.operators.grouped import pair_reference_audit
from keyaudit.spec import TableLookup, TableSpec


@dataclass(frozen=True)
class CompositeReference:
    """Columns of a table that together name a row of its parent."""

    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


def composite_quality_report(
    tables: Mapping[str, DataFrame],
    specs: Iterable[TableSpec],
    references: Iterable[CompositeReference],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """The report of :func:`keyaudit.audit.quality_report`, with further references counted in.

    Each adds one to its table's number of references, and its orphan rows (a null in any
    column, or no such parent row) and ambiguous rows (several such parent rows) to the errors.
    """
    specs, lookup = list(specs), TableLookup(tables)
    names = {spec.name.lower(): spec.name for spec in specs}
    counts = table_counts(tables, specs).select("tableName", "n_rows", "entity_errors", "n_fks", "referential_errors")
    for reference in references:
        own = pair_reference_audit(
            lookup[reference.table], reference.columns, lookup[reference.parent], reference.parent_columns
        ).select(
            F.lit(names[reference.table.lower()]).alias("tableName"), F.lit(1).alias("n_fks"),
            (F.col("orphan_rows") + F.col("ambiguous_rows")).alias("referential_errors"),
        )
        counts = counts.unionByName(own, allowMissingColumns=True)
    summed = counts.groupBy("tableName").agg(
        F.max("n_rows").alias("n_rows"), F.max("entity_errors").alias("entity_errors"),
        F.sum("n_fks").alias("n_fks"), F.sum("referential_errors").alias("referential_errors"),
    )
    return summed.select("tableName", *score(threshold=threshold)).select(*REPORT_COLUMNS)
