"""Jobs that list key values worth a look: repeated, missing, ambiguous or hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit import audit
from keyaudit.operators import entity, values
from keyaudit.plans.catalog import logistics, per_table
from keyaudit.sources.tables import read_tables

# Number of key values (nulls equal) per table and group size of two or more.
DUPLICATE_GROUP_SIZE_HISTOGRAM_SQL = """
WITH g AS (
  SELECT 'depots' AS t, count(*) AS n FROM depots GROUP BY depot_id
  UNION ALL SELECT 'carriers', count(*) FROM carriers GROUP BY carrier_code
  UNION ALL SELECT 'staff', count(*) FROM staff GROUP BY staff_id
  UNION ALL SELECT 'routes', count(*) FROM routes GROUP BY route_no, leg_no
  UNION ALL SELECT 'shipments', count(*) FROM shipments GROUP BY shipment_id
  UNION ALL SELECT 'parcels', count(*) FROM parcels GROUP BY shipment_id, parcel_seq
  UNION ALL SELECT 'parcel_scans', count(*) FROM parcel_scans GROUP BY scan_id
)
SELECT t AS tableName, n AS group_size, count(*) AS groups FROM g WHERE n > 1 GROUP BY t, n
"""

# The ten complete key values held by the most rows, per table.
TOP_DUPLICATED_KEYS_SQL = """
WITH g AS (
  SELECT 'depots' AS t, CAST(depot_id AS VARCHAR) AS key_value, count(*) AS n,
         row_number() OVER (ORDER BY count(*) DESC, depot_id) AS rk
  FROM depots WHERE depot_id IS NOT NULL GROUP BY depot_id HAVING count(*) > 1
  UNION ALL
  SELECT 'carriers', carrier_code, count(*), row_number() OVER (ORDER BY count(*) DESC, carrier_code)
  FROM carriers WHERE carrier_code IS NOT NULL GROUP BY carrier_code HAVING count(*) > 1
  UNION ALL
  SELECT 'staff', CAST(staff_id AS VARCHAR), count(*), row_number() OVER (ORDER BY count(*) DESC, staff_id)
  FROM staff WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING count(*) > 1
  UNION ALL
  SELECT 'routes', CAST(route_no AS VARCHAR) || '|' || CAST(leg_no AS VARCHAR), count(*),
         row_number() OVER (ORDER BY count(*) DESC, route_no, leg_no)
  FROM routes WHERE route_no IS NOT NULL AND leg_no IS NOT NULL GROUP BY route_no, leg_no HAVING count(*) > 1
  UNION ALL
  SELECT 'shipments', CAST(shipment_id AS VARCHAR), count(*), row_number() OVER (ORDER BY count(*) DESC, shipment_id)
  FROM shipments WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1
  UNION ALL
  SELECT 'parcels', CAST(shipment_id AS VARCHAR) || '|' || CAST(parcel_seq AS VARCHAR), count(*),
         row_number() OVER (ORDER BY count(*) DESC, shipment_id, parcel_seq)
  FROM parcels WHERE shipment_id IS NOT NULL AND parcel_seq IS NOT NULL
  GROUP BY shipment_id, parcel_seq HAVING count(*) > 1
  UNION ALL
  SELECT 'parcel_scans', CAST(scan_id AS VARCHAR), count(*), row_number() OVER (ORDER BY count(*) DESC, scan_id)
  FROM parcel_scans WHERE scan_id IS NOT NULL GROUP BY scan_id HAVING count(*) > 1
)
SELECT t AS tableName, CAST(rk AS INTEGER) AS rank, key_value, n FROM g WHERE rk <= 10
"""

# One row per checked reference and distinct child value with its child and parent rows.
REFERENCE_VALUES_SQL = """
WITH pv_depots AS (SELECT depot_id AS v, count(*) AS n FROM depots WHERE depot_id IS NOT NULL GROUP BY 1),
pv_carriers AS (SELECT carrier_code AS v, count(*) AS n FROM carriers WHERE carrier_code IS NOT NULL GROUP BY 1),
pv_staff AS (SELECT staff_id AS v, count(*) AS n FROM staff WHERE staff_id IS NOT NULL GROUP BY 1),
pv_routes AS (SELECT route_no AS v, count(*) AS n FROM routes WHERE route_no IS NOT NULL GROUP BY 1),
pv_shipments AS (SELECT shipment_id AS v, count(*) AS n FROM shipments WHERE shipment_id IS NOT NULL GROUP BY 1),
cv AS (
  SELECT 'staff' AS tableName, 'manager_id' AS fk_column, CAST(manager_id AS VARCHAR) AS value,
         CAST(manager_id AS BIGINT) AS num, count(*) AS child_rows, any_value(p.n) AS parent_rows
  FROM staff c LEFT JOIN pv_staff p ON c.manager_id = p.v GROUP BY manager_id
  UNION ALL SELECT 'staff', 'depot_id', CAST(depot_id AS VARCHAR), depot_id, count(*), any_value(p.n)
  FROM staff c LEFT JOIN pv_depots p ON c.depot_id = p.v GROUP BY depot_id
  UNION ALL SELECT 'routes', 'from_depot', CAST(from_depot AS VARCHAR), from_depot, count(*), any_value(p.n)
  FROM routes c LEFT JOIN pv_depots p ON c.from_depot = p.v GROUP BY from_depot
  UNION ALL SELECT 'routes', 'to_depot', CAST(to_depot AS VARCHAR), to_depot, count(*), any_value(p.n)
  FROM routes c LEFT JOIN pv_depots p ON c.to_depot = p.v GROUP BY to_depot
  UNION ALL SELECT 'shipments', 'depot_id', CAST(depot_id AS VARCHAR), depot_id, count(*), any_value(p.n)
  FROM shipments c LEFT JOIN pv_depots p ON c.depot_id = p.v GROUP BY depot_id
  UNION ALL SELECT 'shipments', 'carrier_code', carrier_code, NULL, count(*), any_value(p.n)
  FROM shipments c LEFT JOIN pv_carriers p ON c.carrier_code = p.v GROUP BY carrier_code
  UNION ALL SELECT 'shipments', 'route_no', CAST(route_no AS VARCHAR), route_no, count(*), any_value(p.n)
  FROM shipments c LEFT JOIN pv_routes p ON c.route_no = p.v GROUP BY route_no
  UNION ALL SELECT 'shipments', 'staff_id', CAST(staff_id AS VARCHAR), staff_id, count(*), any_value(p.n)
  FROM shipments c LEFT JOIN pv_staff p ON c.staff_id = p.v GROUP BY staff_id
  UNION ALL SELECT 'parcels', 'shipment_id', CAST(shipment_id AS VARCHAR), shipment_id, count(*), any_value(p.n)
  FROM parcels c LEFT JOIN pv_shipments p ON c.shipment_id = p.v GROUP BY shipment_id
  UNION ALL SELECT 'parcels', 'depot_id', CAST(depot_id AS VARCHAR), depot_id, count(*), any_value(p.n)
  FROM parcels c LEFT JOIN pv_depots p ON c.depot_id = p.v GROUP BY depot_id
  UNION ALL SELECT 'parcel_scans', 'shipment_id', CAST(shipment_id AS VARCHAR), shipment_id, count(*), any_value(p.n)
  FROM parcel_scans c LEFT JOIN pv_shipments p ON c.shipment_id = p.v GROUP BY shipment_id
)
"""

# Distinct non-null child values with no parent, per reference, with their child rows.
MISSING_PARENT_VALUES_SQL = REFERENCE_VALUES_SQL + """
SELECT tableName, fk_column, value AS missing_value, child_rows FROM cv
WHERE value IS NOT NULL AND parent_rows IS NULL
"""

# The five missing values pointed at by the most child rows, per reference.
TOP_ORPHAN_VALUES_SQL = REFERENCE_VALUES_SQL + """
SELECT tableName, fk_column, CAST(rk AS INTEGER) AS rank, value AS missing_value, child_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY tableName, fk_column ORDER BY child_rows DESC, num, value) AS rk
  FROM cv WHERE value IS NOT NULL AND parent_rows IS NULL
) WHERE rk <= 5
"""

# Repeated parent values that children reference, per reference.
AMBIGUOUS_PARENT_KEYS_SQL = REFERENCE_VALUES_SQL + """
SELECT tableName, fk_column, value AS parent_value, parent_rows, child_rows FROM cv
WHERE value IS NOT NULL AND parent_rows > 1
"""

# The most frequent non-null child value per reference and its share.
FK_VALUE_SKEW_SQL = REFERENCE_VALUES_SQL + """
SELECT tableName, fk_column, value AS top_value, child_rows AS top_rows, total AS child_rows,
       CAST(child_rows AS DOUBLE) / total AS top_share FROM (
  SELECT *, row_number() OVER (PARTITION BY tableName, fk_column ORDER BY child_rows DESC, num, value) AS rk,
         sum(child_rows) OVER (PARTITION BY tableName, fk_column) AS total
  FROM cv WHERE value IS NOT NULL
) WHERE rk = 1
"""

# One-pass key profile per table.
KEY_PROFILE_SQL = """
WITH g AS (
  SELECT 0 AS o, 'depots' AS t, depot_id IS NULL AS has_null, count(*) AS n FROM depots GROUP BY depot_id
  UNION ALL SELECT 1, 'carriers', carrier_code IS NULL, count(*) FROM carriers GROUP BY carrier_code
  UNION ALL SELECT 2, 'staff', staff_id IS NULL, count(*) FROM staff GROUP BY staff_id
  UNION ALL SELECT 3, 'routes', route_no IS NULL OR leg_no IS NULL, count(*) FROM routes GROUP BY route_no, leg_no
  UNION ALL SELECT 4, 'shipments', shipment_id IS NULL, count(*) FROM shipments GROUP BY shipment_id
  UNION ALL SELECT 5, 'parcels', shipment_id IS NULL OR parcel_seq IS NULL, count(*) FROM parcels
            GROUP BY shipment_id, parcel_seq
  UNION ALL SELECT 6, 'parcel_scans', scan_id IS NULL, count(*) FROM parcel_scans GROUP BY scan_id
)
SELECT t AS tableName, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_rows,
       CAST(sum(n - 1) AS BIGINT) AS excess_rows,
       CAST(count(*) FILTER (WHERE NOT has_null) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE NOT has_null AND n > 1) AS BIGINT) AS duplicate_groups,
       CAST(coalesce(max(n) FILTER (WHERE NOT has_null), 0) AS BIGINT) AS max_group_size
FROM g GROUP BY o, t ORDER BY o
"""

# parcels key values held by two or more rows, nulls equal.
PK_DUPLICATE_GROUPS_SQL = """
SELECT shipment_id, parcel_seq, count(*) AS n FROM parcels GROUP BY shipment_id, parcel_seq HAVING count(*) > 1
"""

# parcels' declared key columns, every row.
KEY_SCAN_SQL = "SELECT shipment_id, parcel_seq FROM parcels"

# Shipments no parcel references.
UNREFERENCED_PARENTS_SQL = """
SELECT shipment_id, count(*) AS shipment_rows FROM shipments
WHERE shipment_id IS NOT NULL AND shipment_id NOT IN (SELECT shipment_id FROM parcels WHERE shipment_id IS NOT NULL)
GROUP BY shipment_id
"""


def duplicate_group_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and group size of two or more: how many key values repeat that often."""
    specs, tables = logistics(spark, folder)
    return per_table(specs, tables, values.group_size_histogram)


def top_duplicated_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per table: the k most repeated complete key values, as text, with their rows."""
    specs, tables = logistics(spark, folder)
    return per_table(specs, tables, lambda df, key: values.top_duplicated_keys(df, key, k))


def top_orphan_values(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per reference: the k missing parent values the most child rows point to."""
    specs, tables = logistics(spark, folder)
    return audit.per_reference(
        tables, specs, lambda v: values.top_missing_values(v, k)
    ).select(
        "tableName", "fk_column", "rank", F.col("value").alias("missing_value"), "child_rows"
    )


def missing_parent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference: each distinct non-null child value without a parent, with its rows."""
    specs, tables = logistics(spark, folder)
    return audit.per_reference(tables, specs, values.missing_parent_values).select(
        "tableName", "fk_column", F.col("value").alias("missing_value"), "child_rows"
    )


def ambiguous_parent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference: each repeated parent value children use, with parent and child rows."""
    specs, tables = logistics(spark, folder)
    return audit.per_reference(
        tables, specs, lambda v: v.where(F.col("value").isNotNull() & (F.col("parent_rows") > 1))
    ).select(
        "tableName", "fk_column", F.col("value").alias("parent_value"), "parent_rows", "child_rows"
    )


def fk_value_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference: the most frequent child value and its share of non-null rows."""
    specs, tables = logistics(spark, folder)
    return audit.per_reference(tables, specs, values.most_frequent_value)


def key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, null keys, excess rows, distinct and repeated keys, largest group."""
    specs, tables = logistics(spark, folder)
    return per_table(specs, tables, entity.key_profile)


def pk_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """parcels key values (nulls equal) held by two or more rows, with their rows."""
    parcels = read_tables(spark, folder, ["parcels"])["parcels"]
    return entity.pk_duplicate_groups(parcels, ["shipment_id", "parcel_seq"])


def key_scan(spark: SparkSession, folder: str) -> DataFrame:
    """parcels' declared key columns, every row kept."""
    parcels = read_tables(spark, folder, ["parcels"])["parcels"]
    return entity.key_scan(parcels, ["shipment_id", "parcel_seq"])


def unreferenced_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments no parcel references, with the shipments rows holding each id."""
    t = read_tables(spark, folder, ["shipments", "parcels"])
    return values.unreferenced_parents(t["shipments"], "shipment_id", t["parcels"], "shipment_id").select(
        "shipment_id", F.col("n").alias("shipment_rows")
    )
