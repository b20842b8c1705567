"""Jobs that find in the data what the declarations leave out: keys and references of any
width, columns that repeat others, and misspelled references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit.audit import per_reference_values
from keyaudit.operators import column_sets
from keyaudit.operators.column_references import composite_references
from keyaudit.operators.typing_errors import near_values
from keyaudit.plans.catalog import LOGISTICS_TABLES, union_all
from keyaudit.plans.removals import FOLLOWED_KEYS
from keyaudit.sources.checkpoints import materialize
from keyaudit.sources.tables import read_tables

#: Each reference's parent column, from which its candidates come.
_REFERENCES = [(spec.name, fk.column, fk.parent, fk.parent_column) for spec in FOLLOWED_KEYS for fk in spec.foreign_keys]

_SHORTER, _LONGER = "CASE WHEN length(v) < length(p) THEN v ELSE p END", "CASE WHEN length(v) < length(p) THEN p ELSE v END"

# Missing reference values that one insertion, deletion or replacement turns into a parent value.
MISTYPED_REFERENCES_SQL = f"""
WITH pairs AS ({" UNION ALL ".join(
    f"""
  SELECT '{child}' AS tableName, '{column}' AS fk_column, v, n, p FROM (
    SELECT CAST({column} AS VARCHAR) AS v, count(*) AS n FROM {child}
    WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY 1
  ) JOIN (SELECT DISTINCT CAST({key} AS VARCHAR) AS p FROM {parent} WHERE {key} IS NOT NULL) ON abs(length(p) - length(v)) < 2"""
    for child, column, parent, key in _REFERENCES
)}
),
near AS (
  SELECT *, {_SHORTER} AS shorter, {_LONGER} AS longer FROM pairs
)
SELECT tableName, fk_column, v AS missing_value, any_value(n) AS child_rows, list_sort(list(DISTINCT p)) AS candidates
FROM near
WHERE CASE WHEN length(v) = length(p) THEN len(list_filter(range(1, length(v) + 1), lambda i: v[i] <> p[i])) = 1
           ELSE list_contains(list_transform(range(1, length(longer) + 1), lambda i: longer[1:i - 1] || longer[i + 1:]), shorter) END
GROUP BY tableName, fk_column, v
"""


def _columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column != "row_id"]


def smallest_keys(spark: SparkSession, folder: str, share: float = 0.05) -> DataFrame:
    """Per table, the smallest sets of columns that would be keys with at most this share of errors."""
    found = [
        (name, list(key), errors)
        for name, df in read_tables(spark, folder, LOGISTICS_TABLES).items()
        for key, errors in column_sets.smallest_keys(df, _columns(df), share).items()
    ]
    return spark.createDataFrame(found, "tableName string, key_columns array<string>, errors long")


def column_dependencies(spark: SparkSession, folder: str, share: float = 0.1) -> DataFrame:
    """Per table and column, the smallest sets of other columns that determine it nearly always."""
    found = [
        (name, list(names), column, exceptions)
        for name, df in read_tables(spark, folder, LOGISTICS_TABLES).items()
        for (names, column), exceptions in column_sets.column_dependencies(df, _columns(df), share).items()
    ]
    return spark.createDataFrame(found, "tableName string, determining_columns array<string>, determined_column string, exceptions long")


def composite_reference_discovery(spark: SparkSession, folder: str, coverage: float = 0.9, parent_share: float = 0.1) -> DataFrame:
    """References of two or more columns between the tables that nearly all their rows keep."""
    found = [
        (r.child, r.child_columns, r.parent, r.parent_columns, matched, matched / rows, errors)
        for r, matched, rows, errors in composite_references(read_tables(spark, folder, LOGISTICS_TABLES), coverage, parent_share)
    ]
    schema = "child_table string, child_columns array<string>, parent_table string, parent_columns array<string>"
    return spark.createDataFrame(found, f"{schema}, matched_rows long, coverage double, parent_errors long")


def mistyped_references(spark: SparkSession, folder: str) -> DataFrame:
    """Reference values without a parent, with the parent values one typing error away."""
    tables = read_tables(spark, folder, LOGISTICS_TABLES)
    missing = union_all(
        values.where("value is not null and parent_rows = 0").select(
            F.lit(table.name).alias("tableName"), F.lit(fk.column).alias("fk_column"),
            F.lit(f"{fk.parent}.{fk.parent_column}").alias("parent"), "value", "child_rows",
        )
        for table, fk, values in per_reference_values(tables, FOLLOWED_KEYS)
    )
    missing = materialize(missing)
    parents = union_all(
        tables[parent].select(F.lit(f"{parent}.{column}").alias("parent"), F.col(column).cast("string").alias("value"))
        for parent, column in dict.fromkeys((parent, column) for _, _, parent, column in _REFERENCES)
    )
    return missing.join(near_values(missing, parents, "parent"), ["parent", "value"]).select(
        "tableName", "fk_column", F.col("value").alias("missing_value"), "child_rows", "candidates"
    )
