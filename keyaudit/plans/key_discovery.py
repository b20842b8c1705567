"""Jobs that discover the keys the logistics tables actually have."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit.operators import discovery
from keyaudit.operators.entity import key_profile
from keyaudit.plans.catalog import LOGISTICS_TABLES, declared, union_all
from keyaudit.sources.tables import read_tables
from keyaudit.spec import bind

# Every column but row_id of each table, in table order.
_COLUMNS = (
    ("depots", ("depot_id", "depot_code", "depot_name", "region_code", "capacity", "opened_on")),
    ("carriers", ("carrier_code", "carrier_name", "active")),
    ("staff", ("staff_id", "manager_id", "depot_id", "full_name", "hired_at")),
    ("routes", ("route_no", "leg_no", "from_depot", "to_depot", "distance_km")),
    ("shipments", ("shipment_id", "depot_id", "carrier_code", "route_no", "staff_id", "created_at",
                   "status", "note")),
    ("parcels", ("shipment_id", "parcel_seq", "depot_id", "weight_g", "sealed_at")),
    ("parcel_scans", ("scan_id", "shipment_id", "parcel_seq", "depot_id", "scan_type", "event_time",
                      "ingest_time")),
)

_SINGLE_KEY = """
SELECT '{t}' AS tableName, ['{a}'] AS key_columns FROM {t}
HAVING count({a}) = count(*) AND count(DISTINCT {a}) = count(*) AND count(*) > 0"""

_PAIR_KEY = """
SELECT '{t}', ['{a}', '{b}'] FROM {t}
HAVING count({a}) = count(*) AND count({b}) = count(*)
   AND (SELECT count(*) FROM (SELECT DISTINCT {a}, {b} FROM {t})) = count(*)
   AND count(DISTINCT {a}) < count(*) AND count(DISTINCT {b}) < count(*) AND count(*) > 0"""

# Single columns and pairs that identify every row of each table.
CANDIDATE_KEY_DISCOVERY_SQL = "\nUNION ALL".join(
    [_SINGLE_KEY.format(t=t, a=a) for t, cols in _COLUMNS for a in cols]
    + [_PAIR_KEY.format(t=t, a=a, b=b) for t, cols in _COLUMNS for a, b in combinations(cols, 2)]
)

# Integer and text columns, by family, for inclusion between columns.
_INTEGER_COLUMNS = (
    ("depots", "depot_id"), ("depots", "capacity"), ("staff", "staff_id"), ("staff", "manager_id"),
    ("staff", "depot_id"), ("routes", "route_no"), ("routes", "leg_no"), ("routes", "from_depot"),
    ("routes", "to_depot"), ("shipments", "shipment_id"), ("shipments", "depot_id"),
    ("shipments", "route_no"), ("shipments", "staff_id"), ("parcels", "shipment_id"),
    ("parcels", "parcel_seq"), ("parcels", "depot_id"), ("parcels", "weight_g"),
    ("parcel_scans", "scan_id"), ("parcel_scans", "shipment_id"), ("parcel_scans", "parcel_seq"),
    ("parcel_scans", "depot_id"),
)
_TEXT_COLUMNS = (
    ("depots", "depot_code"), ("depots", "depot_name"), ("depots", "region_code"),
    ("carriers", "carrier_code"), ("carriers", "carrier_name"), ("staff", "full_name"),
    ("shipments", "carrier_code"), ("shipments", "status"), ("shipments", "note"),
    ("parcel_scans", "scan_type"),
)


def _values(columns, cast):
    return "\n  UNION ALL ".join(
        f"SELECT '{t}' AS t, '{c}' AS c, CAST({c} AS {cast}) AS v, count(*) AS n FROM {t} "
        f"WHERE {c} IS NOT NULL GROUP BY {c}"
        for t, c in columns
    )


# Column pairs whose child values occur in the parent column for at least 95% of rows.
FOREIGN_KEY_DISCOVERY_SQL = f"""
WITH iv AS ({_values(_INTEGER_COLUMNS, "BIGINT")}),
sv AS ({_values(_TEXT_COLUMNS, "VARCHAR")}),
pairs AS (
  SELECT a.t AS ct, a.c AS cc, b.t AS pt, b.c AS pc, sum(a.n) AS covered FROM iv a JOIN iv b
    ON a.v = b.v AND (a.t <> b.t OR a.c <> b.c) GROUP BY ALL
  UNION ALL
  SELECT a.t, a.c, b.t, b.c, sum(a.n) FROM sv a JOIN sv b
    ON a.v = b.v AND (a.t <> b.t OR a.c <> b.c) GROUP BY ALL
),
totals AS (SELECT t, c, sum(n) AS child_rows FROM iv GROUP BY ALL
           UNION ALL SELECT t, c, sum(n) FROM sv GROUP BY ALL)
SELECT ct AS child_table, cc AS child_column, pt AS parent_table, pc AS parent_column,
       CAST(child_rows AS BIGINT) AS child_rows, CAST(covered AS BIGINT) AS covered_rows,
       CAST(covered AS DOUBLE) / child_rows AS coverage
FROM pairs JOIN totals ON totals.t = pairs.ct AND totals.c = pairs.cc
WHERE CAST(covered AS DOUBLE) / child_rows >= 0.95
"""


def candidate_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: the single columns and column pairs that identify every row."""
    tables = read_tables(spark, folder, LOGISTICS_TABLES)
    return union_all(
        discovery.candidate_keys(tables[name]).select(F.lit(name).alias("tableName"), "key_columns")
        for name in LOGISTICS_TABLES
    )


def foreign_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Integer and text column pairs where at least 95% of child rows find their value."""
    tables = read_tables(spark, folder, LOGISTICS_TABLES)
    return discovery.inclusion_dependencies(tables)


def declared_vs_discovered_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared table: the declared key as bound, whether the data honours it, and the
    keys the data actually has, to guide repairs of stale declarations.

    Columns: tableName, declared_key (surviving key columns), declared_key_holds (no
    null and no repeated value; null when no key column survives), candidate_keys
    (single columns and pairs that identify every row), suggestion ('keep' when the
    declared key holds, else the first candidate key joined by '+', else 'none').
    """
    specs, tables = declared(spark, folder)
    frames = []
    for table in bind(specs, tables):
        df = tables[table.name]
        found = discovery.find_candidate_keys(df)
        candidates = F.array(*[F.array(*[F.lit(c) for c in k]) for k in found]).cast("array<array<string>>")
        fallback = "+".join(found[0]) if found else "none"
        if table.key:
            holds = (F.col("null_rows") == 0) & (F.col("excess_rows") == 0)
        else:
            holds = F.lit(None).cast("boolean")
        frames.append(
            key_profile(df, table.key).select(
                F.lit(table.name).alias("tableName"),
                F.array(*[F.lit(c) for c in table.key]).cast("array<string>").alias("declared_key"),
                holds.alias("declared_key_holds"),
                candidates.alias("candidate_keys"),
                F.when(holds, F.lit("keep")).otherwise(F.lit(fallback)).alias("suggestion"),
            )
        )
    return union_all(frames)
