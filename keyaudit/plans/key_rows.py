"""Jobs that extract rows breaking a key, split or deduplicate tables, and break the
audit down by month, depot or batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit.functions import rates
from keyaudit.functions.dates import utc_month
from keyaudit.operators import grouped, rows
from keyaudit.operators.skew import attach, hot_keys
from keyaudit.plans.catalog import logistics, union_all
from keyaudit.sources.report_store import default_target
from keyaudit.sources.tables import read_tables

PARCEL_KEY = ("shipment_id", "parcel_seq")

# Rows with a null key column, by table and stored row id.
NULL_KEY_ROWS_SQL = """
SELECT 'depots' AS tableName, row_id FROM depots WHERE depot_id IS NULL
UNION ALL SELECT 'carriers', row_id FROM carriers WHERE carrier_code IS NULL
UNION ALL SELECT 'staff', row_id FROM staff WHERE staff_id IS NULL
UNION ALL SELECT 'routes', row_id FROM routes WHERE route_no IS NULL OR leg_no IS NULL
UNION ALL SELECT 'shipments', row_id FROM shipments WHERE shipment_id IS NULL
UNION ALL SELECT 'parcels', row_id FROM parcels WHERE shipment_id IS NULL OR parcel_seq IS NULL
"""

# shipments rows sharing a non-null shipment_id, with their group size.
DUPLICATE_KEY_ROWS_SQL = """
SELECT s.*, g.n AS group_size FROM shipments s
JOIN (SELECT shipment_id, count(*) AS n FROM shipments WHERE shipment_id IS NOT NULL
      GROUP BY shipment_id HAVING count(*) > 1) g USING (shipment_id)
"""

# parcels rows whose shipment is null or does not exist.
ORPHAN_ROWS_SQL = """
SELECT * FROM parcels p
WHERE p.shipment_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shipments s WHERE s.shipment_id = p.shipment_id)
"""

# parcels rows whose shipment_id is held by two or more shipments rows.
AMBIGUOUS_ROWS_SQL = """
SELECT p.*, g.n AS parent_rows FROM parcels p
JOIN (SELECT shipment_id, count(*) AS n FROM shipments WHERE shipment_id IS NOT NULL
      GROUP BY shipment_id HAVING count(*) > 1) g USING (shipment_id)
"""

# Every parcels row with the key rules it breaks, in a fixed order.
ROW_QUARANTINE_SQL = """
WITH dup AS (SELECT shipment_id, parcel_seq, count(*) AS n FROM parcels GROUP BY ALL HAVING count(*) > 1),
s AS (SELECT shipment_id, count(*) AS n FROM shipments WHERE shipment_id IS NOT NULL GROUP BY 1),
d AS (SELECT depot_id, count(*) AS n FROM depots WHERE depot_id IS NOT NULL GROUP BY 1)
SELECT p.*, list_filter([
    CASE WHEN p.shipment_id IS NULL OR p.parcel_seq IS NULL THEN 'null_key' END,
    CASE WHEN dup.n IS NOT NULL THEN 'duplicate_key' END,
    CASE WHEN s.n IS NULL THEN 'orphan_shipment' END,
    CASE WHEN s.n > 1 THEN 'ambiguous_shipment' END,
    CASE WHEN d.n IS NULL THEN 'orphan_depot' END,
    CASE WHEN d.n > 1 THEN 'ambiguous_depot' END], lambda x: x IS NOT NULL) AS reasons
FROM parcels p
LEFT JOIN dup ON p.shipment_id IS NOT DISTINCT FROM dup.shipment_id
             AND p.parcel_seq IS NOT DISTINCT FROM dup.parcel_seq
LEFT JOIN s ON p.shipment_id = s.shipment_id
LEFT JOIN d ON p.depot_id = d.depot_id
"""

# One shipments row per non-null shipment_id: the one with the smallest row_id.
DEDUP_KEEP_FIRST_SQL = """
SELECT DISTINCT * FROM shipments s
WHERE shipment_id IS NOT NULL
  AND row_id = (SELECT min(row_id) FROM shipments t WHERE t.shipment_id = s.shipment_id)
"""

# Scans recorded before their shipment's first registration.
LATE_PARENT_REFERENCES_SQL = """
SELECT DISTINCT c.scan_id, c.shipment_id, c.event_time, f.first_created AS shipment_created_at
FROM parcel_scans c
JOIN (SELECT shipment_id, min(created_at) AS first_created FROM shipments
      WHERE shipment_id IS NOT NULL GROUP BY 1) f ON c.shipment_id = f.shipment_id
WHERE c.event_time < f.first_created
"""

# Null and repeated shipment_id per calendar month of creation.
ENTITY_ERROR_BY_MONTH_SQL = """
SELECT month, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE shipment_id IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(sum(n - 1) AS BIGINT) AS excess_rows,
       CAST(((coalesce(sum(n) FILTER (WHERE shipment_id IS NULL), 0) + sum(n - 1)) * 1000) // sum(n) AS DOUBLE) / 10
         AS entityError
FROM (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, shipment_id, count(*) AS n
      FROM shipments GROUP BY ALL)
GROUP BY month ORDER BY month
"""

# Orphan and ambiguous scans per calendar month of the scan.
REFERENTIAL_ERROR_BY_MONTH_SQL = """
WITH p AS (SELECT shipment_id, count(*) AS n FROM shipments WHERE shipment_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', c.event_time) AS DATE) AS month, count(*) AS n_rows,
       count_if(p.n IS NULL) AS orphan_rows, count_if(coalesce(p.n, 0) > 1) AS ambiguous_rows,
       CAST(((count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1)) * 1000) // count(*) AS DOUBLE) / 10 AS referentialError
FROM parcel_scans c LEFT JOIN p ON c.shipment_id = p.shipment_id
GROUP BY 1 ORDER BY 1
"""

# Broken shipment references of parcels per depot.
ORPHAN_RATE_BY_DEPOT_SQL = """
WITH p AS (SELECT shipment_id, count(*) AS n FROM shipments WHERE shipment_id IS NOT NULL GROUP BY 1)
SELECT c.depot_id, count(*) AS n_rows, count_if(p.n IS NULL) AS orphan_rows,
       count_if(coalesce(p.n, 0) > 1) AS ambiguous_rows,
       CAST(count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1) AS DOUBLE) / count(*) AS bad_share
FROM parcels c LEFT JOIN p ON c.shipment_id = p.shipment_id
GROUP BY c.depot_id
"""

# Scans against parcels on the two-column parcel key.
COMPOSITE_REFERENCE_ORPHANS_SQL = """
WITH p AS (SELECT shipment_id, parcel_seq, count(*) AS n FROM parcels
           WHERE shipment_id IS NOT NULL AND parcel_seq IS NOT NULL GROUP BY ALL)
SELECT (SELECT count(*) FROM parcel_scans) AS scan_rows,
       (SELECT count_if(p.n IS NULL) FROM parcel_scans c LEFT JOIN p
          ON c.shipment_id = p.shipment_id AND c.parcel_seq = p.parcel_seq) AS orphan_rows,
       (SELECT count_if(coalesce(p.n, 0) > 1) FROM parcel_scans c LEFT JOIN p
          ON c.shipment_id = p.shipment_id AND c.parcel_seq = p.parcel_seq) AS ambiguous_rows,
       (SELECT count(*) FROM p WHERE NOT EXISTS (SELECT 1 FROM parcel_scans c
          WHERE c.shipment_id = p.shipment_id AND c.parcel_seq = p.parcel_seq)) AS unscanned_parcels
"""

# The parcels sealed from June 2026 on, checked against those sealed before.
INCREMENTAL_KEY_CHECK_SQL = """
WITH stored AS (SELECT DISTINCT shipment_id, parcel_seq FROM parcels
                WHERE sealed_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
                  AND shipment_id IS NOT NULL AND parcel_seq IS NOT NULL),
batch AS (SELECT * FROM parcels WHERE sealed_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'),
g AS (SELECT shipment_id, parcel_seq, count(*) AS n FROM batch GROUP BY ALL)
SELECT (SELECT count(*) FROM batch) AS batch_rows,
       (SELECT count(*) FROM batch WHERE shipment_id IS NULL OR parcel_seq IS NULL) AS null_key_rows,
       (SELECT count(*) FROM batch b JOIN stored s USING (shipment_id, parcel_seq)) AS clash_rows,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM g
        WHERE shipment_id IS NOT NULL AND parcel_seq IS NOT NULL) AS excess_in_batch
"""

# staff's reference to its own key.
SELF_REFERENCE_AUDIT_SQL = """
WITH p AS (SELECT staff_id, count(*) AS n FROM staff WHERE staff_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS n_rows, count_if(c.manager_id IS NULL) AS root_rows,
       count_if(c.manager_id IS NOT NULL AND p.n IS NULL) AS missing_manager_rows,
       count_if(coalesce(p.n, 0) > 1) AS ambiguous_manager_rows,
       count_if(coalesce(c.manager_id = c.staff_id, false)) AS self_managed_rows,
       CAST(((count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1)) * 1000) // count(*) AS DOUBLE) / 10 AS referentialError
FROM staff c LEFT JOIN p ON c.manager_id = p.staff_id
"""


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored row ids of rows with a null key column, per table (parcel_scans has none)."""
    specs, tables = logistics(spark, folder)
    return union_all(
        rows.null_key_rows(tables[s.name], s.primary_key).select(
            F.lit(s.name).alias("tableName"), "row_id"
        )
        for s in specs
        if "row_id" in tables[s.name].columns
    )


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """shipments rows sharing their non-null shipment_id with another row, for review."""
    shipments = read_tables(spark, folder, ["shipments"])["shipments"]
    return rows.duplicate_key_rows(shipments, ["shipment_id"])


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """parcels rows whose shipment does not exist (null shipment included), to fix."""
    t = read_tables(spark, folder, ["parcels", "shipments"])
    return rows.orphan_rows(t["parcels"], "shipment_id", t["shipments"], "shipment_id")


def ambiguous_rows(spark: SparkSession, folder: str) -> DataFrame:
    """parcels rows whose shipment_id matches several shipments rows, with how many."""
    t = read_tables(spark, folder, ["parcels", "shipments"])
    return rows.ambiguous_rows(t["parcels"], "shipment_id", t["shipments"], "shipment_id")


def quarantine_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Every parcels row with the key rules it breaks (empty for clean rows)."""
    t = read_tables(spark, folder, ["parcels", "shipments", "depots"])
    references = [
        ("shipment_id", t["shipments"], "shipment_id", "shipment"),
        ("depot_id", t["depots"], "depot_id", "depot"),
    ]
    return rows.quarantine_reasons(t["parcels"], PARCEL_KEY, references)


def row_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Split parcels into a clean table and a quarantine table, and read both back.

    One write partitioned by ``quarantined``: ``<target>/quarantined=false`` holds the
    clean rows, ``<target>/quarantined=true`` the others with their reasons. Together
    they hold every input row once.
    """
    target = target or default_target(spark, "parcels_quarantine")
    tagged = quarantine_parcels(spark, folder)
    tagged.withColumn("quarantined", F.size("reasons") > 0).write.mode("overwrite").partitionBy(
        "quarantined"
    ).parquet(target)
    return spark.read.schema(tagged.schema).parquet(target).select(*tagged.columns)


def dedup_keep_first(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write shipments with one row per shipment_id, the earliest stored, and read it back."""
    target = target or default_target(spark, "shipments_dedup")
    shipments = read_tables(spark, folder, ["shipments"])["shipments"]
    rows.keep_first(shipments, "shipment_id", "row_id").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def late_parent_references(spark: SparkSession, folder: str) -> DataFrame:
    """Scans whose event precedes the first registration of their (existing) shipment."""
    t = read_tables(spark, folder, ["parcel_scans", "shipments"])
    scans = t["parcel_scans"].where(F.col("shipment_id").isNotNull())
    first = (
        t["shipments"].where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(F.min("created_at").alias("shipment_created_at"))
    )
    counts = scans.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("_n"))
    hot = hot_keys(counts, ["shipment_id"], "_n")
    joined = attach(scans.select("scan_id", "shipment_id", "event_time"), first, ["shipment_id"], hot)
    return joined.where(F.col("event_time") < F.col("shipment_created_at")).distinct()


def entity_error_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """shipments' null and repeated shipment_id per calendar month (UTC) of creation."""
    shipments = read_tables(spark, folder, ["shipments"])["shipments"]
    month = utc_month("created_at")
    g = grouped.grouped_key_audit(shipments, ["shipment_id"], month)
    return g.select(
        F.col("_g").alias("month"), "n_rows", "null_rows", "excess_rows",
        rates.truncate_rate(F.col("null_rows") + F.col("excess_rows"), "n_rows").alias("entityError"),
    )


def referential_error_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """parcel_scans' orphan and ambiguous shipment references per month (UTC) of the scan."""
    t = read_tables(spark, folder, ["parcel_scans", "shipments"])
    month = utc_month("event_time")
    g = grouped.grouped_reference_audit(t["parcel_scans"], "shipment_id", t["shipments"], "shipment_id", month)
    return g.select(
        F.col("_g").alias("month"), "n_rows", "orphan_rows", "ambiguous_rows",
        rates.truncate_rate(F.col("orphan_rows") + F.col("ambiguous_rows"), "n_rows").alias("referentialError"),
    )


def orphan_rate_by_depot(spark: SparkSession, folder: str) -> DataFrame:
    """parcels' broken shipment references per depot_id (null depot one group)."""
    t = read_tables(spark, folder, ["parcels", "shipments"])
    g = grouped.grouped_reference_audit(
        t["parcels"], "shipment_id", t["shipments"], "shipment_id", F.col("depot_id")
    )
    return g.select(
        F.col("_g").alias("depot_id"), "n_rows", "orphan_rows", "ambiguous_rows",
        ((F.col("orphan_rows") + F.col("ambiguous_rows")) / F.col("n_rows")).alias("bad_share"),
    )


def composite_reference_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """parcel_scans against parcels on (shipment_id, parcel_seq), plus unscanned parcels."""
    t = read_tables(spark, folder, ["parcel_scans", "parcels"])
    a = grouped.pair_reference_audit(t["parcel_scans"], PARCEL_KEY, t["parcels"], PARCEL_KEY)
    return a.select(
        F.col("child_rows").alias("scan_rows"), "orphan_rows", "ambiguous_rows",
        F.col("unreferenced_parents").alias("unscanned_parcels"),
    )


def incremental_key_check(
    spark: SparkSession, folder: str, batch_from: str = "2026-06-01 00:00:00"
) -> DataFrame:
    """Check parcels sealed from ``batch_from`` (UTC) on against those sealed before."""
    parcels = read_tables(spark, folder, ["parcels"])["parcels"]
    cut = F.lit(f"{batch_from}+00:00").cast("timestamp")
    stored = parcels.where(F.col("sealed_at") < cut)
    batch = parcels.where(F.col("sealed_at") >= cut)
    return grouped.batch_key_check(stored, batch, PARCEL_KEY)


def self_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """staff.manager_id against staff.staff_id: roots, missing, ambiguous, self-managed."""
    staff = read_tables(spark, folder, ["staff"])["staff"]
    a = grouped.self_reference_audit(staff, "staff_id", "manager_id")
    errors = F.col("root_rows") + F.col("missing_rows") + F.col("ambiguous_rows")
    return a.select(
        "n_rows", "root_rows", F.col("missing_rows").alias("missing_manager_rows"),
        F.col("ambiguous_rows").alias("ambiguous_manager_rows"),
        F.col("self_rows").alias("self_managed_rows"),
        rates.truncate_rate(errors, "n_rows").alias("referentialError"),
    )


