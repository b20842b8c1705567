"""Jobs over what has to go: rows that follow a deleted depot, and rows that fit in no
consistent copy of the store."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit.operators.consistent import KEPT, MISSING_PARENT, NULL_KEY, REASON, REPEATED_KEY, export_consistent
from keyaudit.operators.delete_impact import delete_impact
from keyaudit.plans.catalog import LOGISTICS_KEYS, LOGISTICS_TABLES
from keyaudit.sources.report_store import default_target
from keyaudit.sources.tables import read_tables
from keyaudit.spec import ForeignKey, TableSpec

#: The store's keys with those references that name a parent row.
FOLLOWED_KEYS = (
    *(spec for spec in LOGISTICS_KEYS if spec.name != "parcel_scans"),
    TableSpec("parcel_scans", ("scan_id",), (ForeignKey("shipment_id", "shipments", "shipment_id"),)),
)

# For every depot, the rows of each table that its deletion reaches through all references.
CASCADE_DELETE_IMPACT_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT depot_id AS d FROM depots WHERE depot_id IS NOT NULL),
staff_v(d, v) AS (
  SELECT depot_id, staff_id FROM staff WHERE depot_id IN (SELECT d FROM d)
  UNION
  SELECT s.d, c.staff_id FROM staff_v s JOIN staff c ON c.manager_id = s.v
),
st AS MATERIALIZED (SELECT row_number() OVER () AS i, * FROM staff),
ro AS MATERIALIZED (SELECT row_number() OVER () AS i, * FROM routes),
sh AS MATERIALIZED (SELECT row_number() OVER () AS i, * FROM shipments),
pa AS MATERIALIZED (SELECT row_number() OVER () AS i, * FROM parcels),
ro_del AS (SELECT d, i, route_no AS v FROM ro JOIN d ON d IN (from_depot, to_depot)),
sh_del AS (
  SELECT d, i, shipment_id AS v FROM sh JOIN d ON d = depot_id
  UNION SELECT r.d, sh.i, shipment_id FROM sh JOIN ro_del r ON route_no = r.v
  UNION SELECT s.d, sh.i, shipment_id FROM sh JOIN staff_v s ON staff_id = s.v
),
sh_v AS (SELECT DISTINCT d, v FROM sh_del),
deleted AS (
  SELECT 'staff' AS t, d, i FROM st JOIN d ON d = depot_id
  UNION SELECT 'staff', s.d, i FROM st JOIN staff_v s ON manager_id = s.v
  UNION SELECT 'routes', d, i FROM ro_del
  UNION SELECT 'shipments', d, i FROM sh_del
  UNION SELECT 'parcels', d, i FROM pa JOIN d ON d = depot_id
  UNION SELECT 'parcels', s.d, i FROM pa JOIN sh_v s ON shipment_id = s.v
),
direct AS (
  SELECT 'staff' AS t, depot_id AS d, count(*) AS n FROM staff GROUP BY ALL
  UNION ALL SELECT 'routes', d, count(*) FROM ro_del GROUP BY ALL
  UNION ALL SELECT 'shipments', depot_id, count(*) FROM shipments GROUP BY ALL
  UNION ALL SELECT 'parcels', depot_id, count(*) FROM parcels GROUP BY ALL
),
total AS (
  SELECT t, d, count(*) AS n FROM deleted GROUP BY ALL
  UNION ALL SELECT 'parcel_scans', s.d, count(*) FROM parcel_scans JOIN sh_v s ON shipment_id = s.v GROUP BY ALL
)
SELECT total.d, total.t, coalesce(direct.n, 0), total.n FROM total LEFT JOIN direct ON total.t = direct.t AND total.d = direct.d
"""

_FIRST = "SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"

# Rows rejected at each stage. Each key but the routes' is one column, so after the second stage
# its values have one row each, and a manager is gone exactly if that row is.
CONSISTENT_EXPORT_SQL = f"""
WITH RECURSIVE
depots_1 AS ({_FIRST.format(table="depots", key="depot_id", order="row_id")}),
carriers_1 AS ({_FIRST.format(table="carriers", key="carrier_code", order="row_id")}),
staff_1 AS MATERIALIZED ({_FIRST.format(table="staff", key="staff_id", order="row_id")}),
shipments_1 AS MATERIALIZED ({_FIRST.format(table="shipments", key="shipment_id", order="row_id")}),
scans_1 AS ({_FIRST.format(table="parcel_scans", key="scan_id", order="ingest_time")}),
routes_1 AS (SELECT * FROM routes WHERE route_no IS NOT NULL AND leg_no IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY route_no, leg_no ORDER BY row_id) = 1),
parcels_1 AS (SELECT * FROM parcels WHERE shipment_id IS NOT NULL AND parcel_seq IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY shipment_id, parcel_seq ORDER BY row_id) = 1),
gone(v) AS (
  SELECT staff_id FROM staff_1
  WHERE (depot_id IS NOT NULL AND depot_id NOT IN (SELECT depot_id FROM depots_1))
     OR (manager_id IS NOT NULL AND manager_id NOT IN (SELECT staff_id FROM staff_1))
  UNION
  SELECT s.staff_id FROM staff_1 s JOIN gone ON s.manager_id = gone.v
),
staff_2 AS (SELECT * FROM staff_1 WHERE staff_id NOT IN (SELECT v FROM gone)),
routes_2 AS (SELECT * FROM routes_1 WHERE (from_depot IS NULL OR from_depot IN (SELECT depot_id FROM depots_1))
                                      AND (to_depot IS NULL OR to_depot IN (SELECT depot_id FROM depots_1))),
shipments_2 AS (
  SELECT * FROM shipments_1 WHERE (depot_id IS NULL OR depot_id IN (SELECT depot_id FROM depots_1))
    AND (carrier_code IS NULL OR carrier_code IN (SELECT carrier_code FROM carriers_1))
    AND (route_no IS NULL OR route_no IN (SELECT route_no FROM routes_2))
    AND (staff_id IS NULL OR staff_id IN (SELECT staff_id FROM staff_2))
),
parcels_2 AS (SELECT * FROM parcels_1 WHERE (depot_id IS NULL OR depot_id IN (SELECT depot_id FROM depots_1))
                                        AND shipment_id IN (SELECT shipment_id FROM shipments_2)),
scans_2 AS (SELECT * FROM scans_1 WHERE shipment_id IS NULL OR shipment_id IN (SELECT shipment_id FROM shipments_2)),
sizes AS (
  SELECT 'depots' AS t, count(*) AS n, count_if(depot_id IS NULL) AS nulls, (SELECT count(*) FROM depots_1) AS one, (SELECT count(*) FROM depots_1) AS kept FROM depots
  UNION ALL SELECT 'carriers', count(*), count_if(carrier_code IS NULL), (SELECT count(*) FROM carriers_1), (SELECT count(*) FROM carriers_1) FROM carriers
  UNION ALL SELECT 'staff', count(*), count_if(staff_id IS NULL), (SELECT count(*) FROM staff_1), (SELECT count(*) FROM staff_2) FROM staff
  UNION ALL SELECT 'routes', count(*), count_if(route_no IS NULL OR leg_no IS NULL), (SELECT count(*) FROM routes_1), (SELECT count(*) FROM routes_2) FROM routes
  UNION ALL SELECT 'shipments', count(*), count_if(shipment_id IS NULL), (SELECT count(*) FROM shipments_1), (SELECT count(*) FROM shipments_2) FROM shipments
  UNION ALL SELECT 'parcels', count(*), count_if(shipment_id IS NULL OR parcel_seq IS NULL), (SELECT count(*) FROM parcels_1), (SELECT count(*) FROM parcels_2) FROM parcels
  UNION ALL SELECT 'parcel_scans', count(*), count_if(scan_id IS NULL), (SELECT count(*) FROM scans_1), (SELECT count(*) FROM scans_2) FROM parcel_scans
)
SELECT t, n, nulls, n - nulls - one, one - kept, kept FROM sizes
"""


def cascade_delete_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per depot, how many rows of each table would go with it."""
    tables = read_tables(spark, folder, LOGISTICS_TABLES)
    impact = delete_impact(tables, FOLLOWED_KEYS, "depots", "depot_id")
    return impact.select(F.col("root").cast("int").alias("depot_id"), "tableName", "direct_rows", "deleted_rows")


def consistent_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a consistent copy of the store with the rejected rows beside it, and count both.

    Of rows with the same key, the one stored first stays, and the first delivery of a scan.
    """
    order = {name: ["ingest_time"] if name == "parcel_scans" else ["row_id"] for name in LOGISTICS_TABLES}
    target = target or default_target(spark, f"consistent-{uuid.uuid4().hex}")
    written = export_consistent(read_tables(spark, folder, LOGISTICS_TABLES), FOLLOWED_KEYS, order, target)
    reasons = None
    for name, rows in written.items():
        own = rows.select(F.lit(name).alias("tableName"), REASON)
        reasons = own if reasons is None else reasons.union(own)

    def count(reason: str, name: str) -> Column:
        return F.count_if(F.col(REASON) == reason).alias(name)

    counted = reasons.groupBy("tableName").agg(
        F.count("*").alias("n_rows"), count(NULL_KEY, "null_key_rows"), count(REPEATED_KEY, "repeated_key_rows"),
        count(MISSING_PARENT, "missing_parent_rows"), count(KEPT, "kept_rows"),
    )
    names = spark.createDataFrame([(name,) for name in written], "tableName string")
    return names.join(counted, "tableName", "left").fillna(0)
