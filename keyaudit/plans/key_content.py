"""Jobs on what repeated keys hold and on text keys that are spelled differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyaudit.operators import copies, textkeys
from keyaudit.plans.catalog import logistics, per_table
from keyaudit.sources.tables import read_tables

# Whole-row copies and conflicting repeats of one table's key (row_id ignored).
_COPY_PROFILE_OF_TABLE = """
SELECT '{t}' AS tableName, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM {t}))
         AS copy_excess,
       (SELECT CAST(sum(n - 1) AS BIGINT) FROM (SELECT count(*) AS n FROM {t} GROUP BY {k})) AS key_excess,
       (SELECT CAST(sum(d - 1) AS BIGINT) FROM (SELECT count(*) AS d FROM
          (SELECT DISTINCT * EXCLUDE (row_id) FROM {t}) GROUP BY {k})) AS conflict_excess
"""

_LOGISTICS_KEY_TEXT = (
    ("depots", "depot_id"), ("carriers", "carrier_code"), ("staff", "staff_id"),
    ("routes", "route_no, leg_no"), ("shipments", "shipment_id"),
    ("parcels", "shipment_id, parcel_seq"),
)

# Copy profile per table; parcel_scans has no row_id, so all its columns count.
EXACT_COPY_PROFILE_SQL = "\nUNION ALL\n".join(
    [_COPY_PROFILE_OF_TABLE.format(t=t, k=k) for t, k in _LOGISTICS_KEY_TEXT]
    + ["""
SELECT 'parcel_scans', (SELECT count(*) FROM parcel_scans),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM parcel_scans)),
       (SELECT count(*) FROM parcel_scans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM parcel_scans)),
       (SELECT CAST(sum(n - 1) AS BIGINT) FROM (SELECT count(*) AS n FROM parcel_scans GROUP BY scan_id)),
       (SELECT CAST(sum(d - 1) AS BIGINT) FROM (SELECT count(*) AS d FROM
          (SELECT DISTINCT * FROM parcel_scans) GROUP BY scan_id))
"""]
)

# Repeated complete key values of one table disagreeing in one column.
_CONFLICTS_OF_COLUMN = """
SELECT '{t}' AS tableName, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS conflicting_groups FROM (
  SELECT 1 FROM {t} WHERE {complete} GROUP BY {k}
  HAVING count(*) > 1 AND count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1
)
"""

_CONFLICT_COLUMNS = (
    ("depots", "depot_id", "depot_id IS NOT NULL",
     ("depot_code", "depot_name", "region_code", "capacity", "opened_on")),
    ("carriers", "carrier_code", "carrier_code IS NOT NULL", ("carrier_name", "active")),
    ("staff", "staff_id", "staff_id IS NOT NULL", ("manager_id", "depot_id", "full_name", "hired_at")),
    ("routes", "route_no, leg_no", "route_no IS NOT NULL AND leg_no IS NOT NULL",
     ("from_depot", "to_depot", "distance_km")),
    ("shipments", "shipment_id", "shipment_id IS NOT NULL",
     ("depot_id", "carrier_code", "route_no", "staff_id", "created_at", "status", "note")),
    ("parcels", "shipment_id, parcel_seq", "shipment_id IS NOT NULL AND parcel_seq IS NOT NULL",
     ("depot_id", "weight_g", "sealed_at")),
    ("parcel_scans", "scan_id", "scan_id IS NOT NULL",
     ("shipment_id", "parcel_seq", "depot_id", "scan_type", "event_time", "ingest_time")),
)

# Conflicting repeated keys per table and non-key column.
DUPLICATE_CONFLICT_COLUMNS_SQL = "\nUNION ALL\n".join(
    _CONFLICTS_OF_COLUMN.format(t=t, k=k, complete=complete, c=c)
    for t, k, complete, cols in _CONFLICT_COLUMNS
    for c in cols
)


def exact_copy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: whole-row copies versus key repeats whose other values conflict."""
    specs, tables = logistics(spark, folder)
    return per_table(specs, tables, copies.exact_copy_profile)


def duplicate_conflict_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and non-key column: repeated key values that disagree in that column."""
    specs, tables = logistics(spark, folder)
    return per_table(specs, tables, copies.conflicting_columns)


def text_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier codes distinct as stored that collide once normalized."""
    carriers = read_tables(spark, folder, ["carriers"])["carriers"]
    return textkeys.text_key_variants(carriers, "carrier_code")


def orphans_fixable_by_normalizing(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments' unmatched carrier codes with the carrier codes they match normalized."""
    t = read_tables(spark, folder, ["shipments", "carriers"])
    return textkeys.fixable_orphans(t["shipments"], "carrier_code", t["carriers"], "carrier_code")
