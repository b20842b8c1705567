"""Jobs over staff's management hierarchy and over references that break in a chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit.operators import cascade, graph
from keyaudit.sources.tables import read_tables
from keyaudit.spec import ForeignKey, TableSpec

# The references whose breakage cascades to the rows below them.
CASCADE_KEYS = (
    TableSpec("depots"),
    TableSpec("carriers"),
    TableSpec("staff", (), (ForeignKey("depot_id", "depots", "depot_id"),)),
    TableSpec(
        "routes", (),
        (ForeignKey("from_depot", "depots", "depot_id"), ForeignKey("to_depot", "depots", "depot_id")),
    ),
    TableSpec(
        "shipments", (),
        (
            ForeignKey("depot_id", "depots", "depot_id"),
            ForeignKey("carrier_code", "carriers", "carrier_code"),
            ForeignKey("route_no", "routes", "route_no"),
            ForeignKey("staff_id", "staff", "staff_id"),
        ),
    ),
    TableSpec(
        "parcels", (),
        (ForeignKey("shipment_id", "shipments", "shipment_id"), ForeignKey("depot_id", "depots", "depot_id")),
    ),
    TableSpec("parcel_scans", (), (ForeignKey("shipment_id", "shipments", "shipment_id"),)),
)

# Depth below the top of the hierarchy and the top reached, per staff_id.
MANAGER_CHAIN_DEPTH_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT staff_id AS node FROM staff WHERE staff_id IS NOT NULL),
edges AS (SELECT DISTINCT staff_id AS node, manager_id AS up FROM staff
          WHERE staff_id IS NOT NULL AND manager_id IN (SELECT node FROM nodes)),
tops AS (SELECT node FROM nodes WHERE node NOT IN (SELECT node FROM edges)),
walk(node, depth, root_id) AS (
  SELECT node, 0, node FROM tops
  UNION
  SELECT e.node, w.depth + 1, w.root_id FROM edges e JOIN walk w ON e.up = w.node
  WHERE w.depth < (SELECT count(*) FROM nodes)
),
best AS (SELECT node, min(depth) AS depth FROM walk GROUP BY node)
SELECT n.node AS staff_id, CAST(b.depth AS INTEGER) AS depth,
       (SELECT min(w.root_id) FROM walk w WHERE w.node = b.node AND w.depth = b.depth) AS root_id
FROM nodes n LEFT JOIN best b ON n.node = b.node
"""

# Staff on reporting cycles, grouped by mutual reachability.
MANAGER_CYCLES_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT staff_id AS node FROM staff WHERE staff_id IS NOT NULL),
edges AS (SELECT DISTINCT staff_id AS node, manager_id AS up FROM staff
          WHERE staff_id IS NOT NULL AND manager_id IN (SELECT node FROM nodes)),
reach(src, dst) AS (
  SELECT node, up FROM edges
  UNION
  SELECT r.src, e.up FROM reach r JOIN edges e ON e.node = r.dst
),
oncycle AS (SELECT src AS node FROM reach WHERE src = dst),
grp AS (
  SELECT a.node, min(b.node) AS cycle_id, count(DISTINCT b.node) AS cycle_size
  FROM oncycle a JOIN oncycle b
    ON a.node = b.node OR (EXISTS (SELECT 1 FROM reach r WHERE r.src = a.node AND r.dst = b.node)
                           AND EXISTS (SELECT 1 FROM reach r WHERE r.src = b.node AND r.dst = a.node))
  GROUP BY a.node
)
SELECT node AS staff_id, cycle_id, CAST(cycle_size AS INTEGER) AS cycle_size FROM grp
"""

# Live rows down the reference chain depots/carriers -> staff, routes -> shipments -> parcels, scans.
CASCADING_ORPHANS_SQL = """
WITH dv AS (SELECT DISTINCT depot_id AS v FROM depots WHERE depot_id IS NOT NULL),
cv AS (SELECT DISTINCT carrier_code AS v FROM carriers WHERE carrier_code IS NOT NULL),
staff_x AS (SELECT *, depot_id IN (SELECT v FROM dv) AS ok FROM staff),
routes_x AS (SELECT *, from_depot IN (SELECT v FROM dv) AND to_depot IN (SELECT v FROM dv) AS ok FROM routes),
ship_x AS (
  SELECT *,
    coalesce(depot_id IN (SELECT v FROM dv), false) AND coalesce(carrier_code IN (SELECT v FROM cv), false)
    AND coalesce(route_no IN (SELECT route_no FROM routes WHERE route_no IS NOT NULL), false)
    AND coalesce(staff_id IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL), false) AS direct_ok,
    coalesce(depot_id IN (SELECT v FROM dv), false) AND coalesce(carrier_code IN (SELECT v FROM cv), false)
    AND coalesce(route_no IN (SELECT route_no FROM routes_x WHERE ok AND route_no IS NOT NULL), false)
    AND coalesce(staff_id IN (SELECT staff_id FROM staff_x WHERE ok AND staff_id IS NOT NULL), false) AS live
  FROM shipments
),
parcels_x AS (
  SELECT *,
    coalesce(shipment_id IN (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL), false)
    AND coalesce(depot_id IN (SELECT v FROM dv), false) AS direct_ok,
    coalesce(shipment_id IN (SELECT shipment_id FROM ship_x WHERE live AND shipment_id IS NOT NULL), false)
    AND coalesce(depot_id IN (SELECT v FROM dv), false) AS live
  FROM parcels
),
scans_x AS (
  SELECT *,
    coalesce(shipment_id IN (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL), false) AS direct_ok,
    coalesce(shipment_id IN (SELECT shipment_id FROM ship_x WHERE live AND shipment_id IS NOT NULL), false) AS live
  FROM parcel_scans
)
SELECT 'depots' AS tableName, count(*) AS n_rows, CAST(0 AS BIGINT) AS direct_orphan_rows,
       CAST(0 AS BIGINT) AS dead_rows FROM depots
UNION ALL SELECT 'carriers', count(*), 0, 0 FROM carriers
UNION ALL SELECT 'staff', count(*), count_if(NOT coalesce(ok, false)), count_if(NOT coalesce(ok, false)) FROM staff_x
UNION ALL SELECT 'routes', count(*), count_if(NOT coalesce(ok, false)), count_if(NOT coalesce(ok, false)) FROM routes_x
UNION ALL SELECT 'shipments', count(*), count_if(NOT direct_ok), count_if(NOT live) FROM ship_x
UNION ALL SELECT 'parcels', count(*), count_if(NOT direct_ok), count_if(NOT live) FROM parcels_x
UNION ALL SELECT 'parcel_scans', count(*), count_if(NOT direct_ok), count_if(NOT live) FROM scans_x
"""


def manager_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per staff_id: depth in the management hierarchy and the top manager reached."""
    staff = read_tables(spark, folder, ["staff"])["staff"]
    result = graph.chain_depth(staff, "staff_id", "manager_id")
    return result.select(
        F.col(graph.NODE).alias("staff_id"), F.col("depth").cast("int"), F.col("root_id").cast("long")
    )


def manager_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Staff caught in reporting cycles, with the cycle's smallest staff_id and size."""
    staff = read_tables(spark, folder, ["staff"])["staff"]
    return graph.strongly_connected(staff, "staff_id", "manager_id").select(
        F.col(graph.NODE).alias("staff_id"), "cycle_id", "cycle_size"
    )


def cascading_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, direct orphans, and rows dead through missing ancestors."""
    tables = read_tables(spark, folder, [s.name for s in CASCADE_KEYS])
    return cascade.cascading_orphans(tables, CASCADE_KEYS)
