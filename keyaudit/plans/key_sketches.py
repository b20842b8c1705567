"""Jobs that check keys with bounded error instead of exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit import audit
from keyaudit.functions.rates import DEFAULT_THRESHOLD
from keyaudit.operators import samples, sketches
from keyaudit.operators.referential import Reference
from keyaudit.plans.catalog import declared, logistics, per_table, union_all
from keyaudit.spec import bind


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: exact rows and the estimated number of distinct complete key values."""
    specs, tables = logistics(spark, folder)
    return per_table(specs, tables, sketches.approx_distinct_keys)


def approx_top_fk_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference: values estimated to hold 5% or more of the non-null child rows."""
    specs, tables = logistics(spark, folder)
    return union_all(
        sketches.heavy_values(child, fk.column).select(
            F.lit(table.name).alias("tableName"), F.lit(fk.column).alias("fk_column"),
            "value", "child_rows", "est_rows",
        )
        for _, table, fk, child, _ in audit.checked_references(bind(specs, tables), tables)
    )


def approx_orphan_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference: exact child rows and the estimated orphan rows."""
    specs, tables = logistics(spark, folder)
    return sketches.approx_orphan_counts([
        Reference(child, fk.column, parent, fk.parent_column, (("tableName", table.name), ("fk_column", fk.column)))
        for _, table, fk, child, parent in audit.checked_references(bind(specs, tables), tables)
    ])


def sampled_audit(
    spark: SparkSession, folder: str, share: float = 0.1, seed: int = 1, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per declared table: bounds on both error rates from a sample, and whether they settle the verdict."""
    specs, tables = declared(spark, folder)
    return samples.sampled_audit(tables, specs, share, seed, threshold)
