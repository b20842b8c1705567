"""Jobs that audit the logistics store's declared keys and store or return the report.

Each job takes a SparkSession and the folder holding the store's Parquet tables. The
``*_SQL`` constants state, in DuckDB SQL over the same tables, what the jobs return; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit import audit
from keyaudit.functions import rates
from keyaudit.functions.rates import DEFAULT_THRESHOLD
from keyaudit.operators import entity
from keyaudit.plans.catalog import declared, logistics, per_table
from keyaudit.sources.report_store import REPORT_TABLE, default_target, save_report_table, upsert_report, write_report
from keyaudit.sources.tables import read_database, read_tables
from keyaudit.spec import ForeignKey, TableSpec, bind

# Per-table counts behind both rates for the logistics store: rows, null keys, excess
# duplicate rows (null equal to null), counted foreign keys, orphan and ambiguous rows.
FIXED_COUNTS = """counts AS (
  SELECT kp.ord, kp.tableName, CAST(coalesce(kp.n_rows, 0) AS BIGINT) AS n_rows,
         CAST(coalesce(kp.null_rows, 0) AS BIGINT) AS null_rows,
         CAST(coalesce(kp.excess_rows, 0) AS BIGINT) AS excess_rows, kp.n_fks,
         CAST(coalesce(sum(fk.null_fk_rows + fk.unmatched_rows), 0) AS BIGINT) AS orphan_rows,
         CAST(coalesce(sum(fk.ambiguous_rows), 0) AS BIGINT) AS ambiguous_rows
  FROM kp LEFT JOIN fk ON kp.tableName = fk.tableName
  GROUP BY kp.ord, kp.tableName, kp.n_rows, kp.null_rows, kp.excess_rows, kp.n_fks
)
"""

DECLARED_COUNTS = """declared_fk AS (
  SELECT DISTINCT lower(table_name) AS t, lower(column_name) AS c, lower(parent_table) AS pt,
         lower(parent_column) AS pc
  FROM key_declarations WHERE key_role = 'fk'
),
counted_fk AS (
  SELECT f.t, count(*) AS n FROM declared_fk f
  JOIN information_schema.columns ic ON lower(ic.table_name) = f.t AND lower(ic.column_name) = f.c
  GROUP BY f.t
),
checked AS (
  SELECT fk.* FROM fk JOIN declared_fk f
    ON f.t = fk.tableName AND f.c = fk.fk_column AND f.pt = fk.parent_table AND f.pc = fk.parent_column
),
counts AS (
  SELECT kp.ord, kp.tableName, CAST(coalesce(kp.n_rows, 0) AS BIGINT) AS n_rows,
         CAST(coalesce(kp.null_rows, 0) AS BIGINT) AS null_rows,
         CAST(coalesce(kp.excess_rows, 0) AS BIGINT) AS excess_rows,
         coalesce((SELECT n FROM counted_fk WHERE counted_fk.t = kp.tableName), 0) AS n_fks,
         CAST(coalesce(sum(checked.null_fk_rows + checked.unmatched_rows), 0) AS BIGINT) AS orphan_rows,
         CAST(coalesce(sum(checked.ambiguous_rows), 0) AS BIGINT) AS ambiguous_rows
  FROM kp LEFT JOIN checked ON kp.tableName = checked.tableName
  GROUP BY kp.ord, kp.tableName, kp.n_rows, kp.null_rows, kp.excess_rows
)
"""

_COUNTS_TEMPLATE = """
WITH kp AS (
  SELECT 0 AS ord, 'depots' AS tableName, 0 AS n_fks, sum(n) AS n_rows,
         sum(CASE WHEN depot_id IS NULL THEN n ELSE 0 END) AS null_rows, sum(n - 1) AS excess_rows
  FROM (SELECT depot_id, count(*) AS n FROM depots GROUP BY depot_id)
  UNION ALL
  SELECT 1, 'carriers', 0, sum(n), sum(CASE WHEN carrier_code IS NULL THEN n ELSE 0 END), sum(n - 1)
  FROM (SELECT carrier_code, count(*) AS n FROM carriers GROUP BY carrier_code)
  UNION ALL
  SELECT 2, 'staff', 2, sum(n), sum(CASE WHEN staff_id IS NULL THEN n ELSE 0 END), sum(n - 1)
  FROM (SELECT staff_id, count(*) AS n FROM staff GROUP BY staff_id)
  UNION ALL
  SELECT 3, 'routes', 2, sum(n), sum(CASE WHEN route_no IS NULL OR leg_no IS NULL THEN n ELSE 0 END), sum(n - 1)
  FROM (SELECT route_no, leg_no, count(*) AS n FROM routes GROUP BY route_no, leg_no)
  UNION ALL
  SELECT 4, 'shipments', 4, sum(n), sum(CASE WHEN shipment_id IS NULL THEN n ELSE 0 END), sum(n - 1)
  FROM (SELECT shipment_id, count(*) AS n FROM shipments GROUP BY shipment_id)
  UNION ALL
  SELECT 5, 'parcels', 2, sum(n), sum(CASE WHEN shipment_id IS NULL OR parcel_seq IS NULL THEN n ELSE 0 END), sum(n - 1)
  FROM (SELECT shipment_id, parcel_seq, count(*) AS n FROM parcels GROUP BY shipment_id, parcel_seq)
  UNION ALL
  SELECT 6, 'parcel_scans', 2, sum(n), sum(CASE WHEN scan_id IS NULL THEN n ELSE 0 END), sum(n - 1)
  FROM (SELECT scan_id, count(*) AS n FROM parcel_scans GROUP BY scan_id)
),
pv_depots AS (SELECT depot_id AS v, count(*) AS n FROM depots WHERE depot_id IS NOT NULL GROUP BY 1),
pv_carriers AS (SELECT carrier_code AS v, count(*) AS n FROM carriers WHERE carrier_code IS NOT NULL GROUP BY 1),
pv_staff AS (SELECT staff_id AS v, count(*) AS n FROM staff WHERE staff_id IS NOT NULL GROUP BY 1),
pv_routes AS (SELECT route_no AS v, count(*) AS n FROM routes WHERE route_no IS NOT NULL GROUP BY 1),
pv_shipments AS (SELECT shipment_id AS v, count(*) AS n FROM shipments WHERE shipment_id IS NOT NULL GROUP BY 1),
fk AS (
  SELECT 'staff' AS tableName, 'manager_id' AS fk_column, 'staff' AS parent_table, 'staff_id' AS parent_column,
         count(*) AS child_rows, count_if(c.manager_id IS NULL) AS null_fk_rows,
         count_if(c.manager_id IS NOT NULL AND p.n IS NULL) AS unmatched_rows,
         count_if(coalesce(p.n, 0) > 1) AS ambiguous_rows, count_if(coalesce(p.n, 0) = 1) AS matched_rows,
         count(DISTINCT c.manager_id) AS distinct_values,
         count(DISTINCT CASE WHEN p.n IS NULL THEN c.manager_id END) AS distinct_unmatched
  FROM staff c LEFT JOIN pv_staff p ON c.manager_id = p.v
  UNION ALL
  SELECT 'staff', 'depot_id', 'depots', 'depot_id', count(*), count_if(c.depot_id IS NULL),
         count_if(c.depot_id IS NOT NULL AND p.n IS NULL), count_if(coalesce(p.n, 0) > 1), count_if(coalesce(p.n, 0) = 1),
         count(DISTINCT c.depot_id), count(DISTINCT CASE WHEN p.n IS NULL THEN c.depot_id END)
  FROM staff c LEFT JOIN pv_depots p ON c.depot_id = p.v
  UNION ALL
  SELECT 'routes', 'from_depot', 'depots', 'depot_id', count(*), count_if(c.from_depot IS NULL),
         count_if(c.from_depot IS NOT NULL AND p.n IS NULL), count_if(coalesce(p.n, 0) > 1), count_if(coalesce(p.n, 0) = 1),
         count(DISTINCT c.from_depot), count(DISTINCT CASE WHEN p.n IS NULL THEN c.from_depot END)
  FROM routes c LEFT JOIN pv_depots p ON c.from_depot = p.v
  UNION ALL
  SELECT 'routes', 'to_depot', 'depots', 'depot_id', count(*), count_if(c.to_depot IS NULL),
         count_if(c.to_depot IS NOT NULL AND p.n IS NULL), count_if(coalesce(p.n, 0) > 1), count_if(coalesce(p.n, 0) = 1),
         count(DISTINCT c.to_depot), count(DISTINCT CASE WHEN p.n IS NULL THEN c.to_depot END)
  FROM routes c LEFT JOIN pv_depots p ON c.to_depot = p.v
  UNION ALL
  SELECT 'shipments', 'depot_id', 'depots', 'depot_id', count(*), count_if(c.depot_id IS NULL),
         count_if(c.depot_id IS NOT NULL AND p.n IS NULL), count_if(coalesce(p.n, 0) > 1), count_if(coalesce(p.n, 0) = 1),
         count(DISTINCT c.depot_id), count(DISTINCT CASE WHEN p.n IS NULL THEN c.depot_id END)
  FROM shipments c LEFT JOIN pv_depots p ON c.depot_id = p.v
  UNION ALL
  SELECT 'shipments', 'carrier_code', 'carriers', 'carrier_code', count(*), count_if(c.carrier_code IS NULL),
         count_if(c.carrier_code IS NOT NULL AND p.n IS NULL), count_if(coalesce(p.n, 0) > 1), count_if(coalesce(p.n, 0) = 1),
         count(DISTINCT c.carrier_code), count(DISTINCT CASE WHEN p.n IS NULL THEN c.carrier_code END)
  FROM shipments c LEFT JOIN pv_carriers p ON c.carrier_code = p.v
  UNION ALL
  SELECT 'shipments', 'route_no', 'routes', 'route_no', count(*), count_if(c.route_no IS NULL),
         count_if(c.route_no IS NOT NULL AND p.n IS NULL), count_if(coalesce(p.n, 0) > 1), count_if(coalesce(p.n, 0) = 1),
         count(DISTINCT c.route_no), count(DISTINCT CASE WHEN p.n IS NULL THEN c.route_no END)
  FROM shipments c LEFT JOIN pv_routes p ON c.route_no = p.v
  UNION ALL
  SELECT 'shipments', 'staff_id', 'staff', 'staff_id', count(*), count_if(c.staff_id IS NULL),
         count_if(c.staff_id IS NOT NULL AND p.n IS NULL), count_if(coalesce(p.n, 0) > 1), count_if(coalesce(p.n, 0) = 1),
         count(DISTINCT c.staff_id), count(DISTINCT CASE WHEN p.n IS NULL THEN c.staff_id END)
  FROM shipments c LEFT JOIN pv_staff p ON c.staff_id = p.v
  UNION ALL
  SELECT 'parcels', 'shipment_id', 'shipments', 'shipment_id', count(*), count_if(c.shipment_id IS NULL),
         count_if(c.shipment_id IS NOT NULL AND p.n IS NULL), count_if(coalesce(p.n, 0) > 1), count_if(coalesce(p.n, 0) = 1),
         count(DISTINCT c.shipment_id), count(DISTINCT CASE WHEN p.n IS NULL THEN c.shipment_id END)
  FROM parcels c LEFT JOIN pv_shipments p ON c.shipment_id = p.v
  UNION ALL
  SELECT 'parcels', 'depot_id', 'depots', 'depot_id', count(*), count_if(c.depot_id IS NULL),
         count_if(c.depot_id IS NOT NULL AND p.n IS NULL), count_if(coalesce(p.n, 0) > 1), count_if(coalesce(p.n, 0) = 1),
         count(DISTINCT c.depot_id), count(DISTINCT CASE WHEN p.n IS NULL THEN c.depot_id END)
  FROM parcels c LEFT JOIN pv_depots p ON c.depot_id = p.v
  UNION ALL
  SELECT 'parcel_scans', 'shipment_id', 'shipments', 'shipment_id', count(*), count_if(c.shipment_id IS NULL),
         count_if(c.shipment_id IS NOT NULL AND p.n IS NULL), count_if(coalesce(p.n, 0) > 1), count_if(coalesce(p.n, 0) = 1),
         count(DISTINCT c.shipment_id), count(DISTINCT CASE WHEN p.n IS NULL THEN c.shipment_id END)
  FROM parcel_scans c LEFT JOIN pv_shipments p ON c.shipment_id = p.v
),
{counts}"""

# Per-table counts with the store's keys given as values.
LOGISTICS_COUNTS_SQL = _COUNTS_TEMPLATE.format(counts=FIXED_COUNTS)

# Per-table counts with references and their number taken from key_declarations: a
# reference counts in n_fks when its column exists, and adds errors when it is checked.
DECLARED_COUNTS_SQL = _COUNTS_TEMPLATE.format(counts=DECLARED_COUNTS)

# The stored report at a threshold of {pct} percent: rates cut toward zero to one
# decimal with integer division, verdict compared exactly on the untruncated fractions.
REPORT_AT_PERCENT_SQL = DECLARED_COUNTS_SQL + """
SELECT tableName,
       CASE WHEN n_rows = 0 THEN 0.0
            ELSE CAST(((null_rows + excess_rows) * 1000) // n_rows AS DOUBLE) / 10 END AS entityError,
       CASE WHEN n_rows = 0 THEN 0.0
            ELSE CAST(((orphan_rows + ambiguous_rows) * 1000) // (n_rows * greatest(n_fks, 1)) AS DOUBLE) / 10
       END AS referentialError,
       CASE WHEN (null_rows + excess_rows) * 100 > {pct} * n_rows
              OR (orphan_rows + ambiguous_rows) * 100 > {pct} * n_rows * greatest(n_fks, 1)
            THEN 'N' ELSE 'Y' END AS OK
FROM counts ORDER BY ord
"""

# The report at the default 1% threshold.
KEY_AUDIT_REPORT_SQL = REPORT_AT_PERCENT_SQL.format(pct=1)

# The report from the store's keys given as values, at 1%.
QUALITY_REPORT_SQL = (LOGISTICS_COUNTS_SQL + REPORT_AT_PERCENT_SQL[len(DECLARED_COUNTS_SQL):]).format(pct=1)

# The report at a 5% threshold.
KEY_AUDIT_REPORT_AT_5_PERCENT_SQL = REPORT_AT_PERCENT_SQL.format(pct=5)

# The 1% report with parcels and parcel_scans judged again at 5%.
REPORT_UPSERT_SQL = DECLARED_COUNTS_SQL + """
SELECT tableName,
       CAST(((null_rows + excess_rows) * 1000) // n_rows AS DOUBLE) / 10 AS entityError,
       CAST(((orphan_rows + ambiguous_rows) * 1000) // (n_rows * greatest(n_fks, 1)) AS DOUBLE) / 10
         AS referentialError,
       CASE WHEN (null_rows + excess_rows) * 100 > pct * n_rows
              OR (orphan_rows + ambiguous_rows) * 100 > pct * n_rows * greatest(n_fks, 1)
            THEN 'N' ELSE 'Y' END AS OK
FROM (SELECT *, CASE WHEN tableName IN ('parcels', 'parcel_scans') THEN 5 ELSE 1 END AS pct FROM counts)
ORDER BY ord
"""

# Verdicts at thresholds of 1, 5, 10 and 25 percent.
THRESHOLD_VERDICT_SQL = DECLARED_COUNTS_SQL + """
SELECT tableName, CAST(t.pct AS DOUBLE) / 100 AS threshold,
       CASE WHEN (null_rows + excess_rows) * 100 > t.pct * n_rows
              OR (orphan_rows + ambiguous_rows) * 100 > t.pct * n_rows * greatest(n_fks, 1)
            THEN 'N' ELSE 'Y' END AS OK
FROM counts, (VALUES (1), (5), (10), (25)) AS t(pct)
ORDER BY ord, threshold
"""

# Entity error counts per table.
ENTITY_ERRORS_SQL = LOGISTICS_COUNTS_SQL + """
SELECT tableName, n_rows, null_rows, excess_rows, null_rows + excess_rows AS entity_errors
FROM counts ORDER BY ord
"""

# Referential error counts per table.
REFERENTIAL_ERRORS_SQL = DECLARED_COUNTS_SQL + """
SELECT tableName, CAST(n_fks AS INTEGER) AS n_fks, orphan_rows, ambiguous_rows,
       orphan_rows + ambiguous_rows AS referential_errors
FROM counts ORDER BY ord
"""

# Untruncated entity error percentage per table.
ENTITY_ERROR_RATE_SQL = LOGISTICS_COUNTS_SQL + """
SELECT tableName,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE 100.0 * (null_rows + excess_rows) / n_rows END AS entity_rate
FROM counts ORDER BY ord
"""

# Untruncated referential error percentage per table.
REFERENTIAL_ERROR_RATE_SQL = DECLARED_COUNTS_SQL + """
SELECT tableName,
       CASE WHEN n_rows = 0 THEN 0.0
            ELSE 100.0 * (orphan_rows + ambiguous_rows) / (n_rows * greatest(n_fks, 1)) END AS referential_rate
FROM counts ORDER BY ord
"""

# Both percentages cut toward zero to one decimal.
TRUNCATE_RATE_SQL = DECLARED_COUNTS_SQL + """
SELECT tableName,
       CASE WHEN n_rows = 0 THEN 0.0
            ELSE CAST(((null_rows + excess_rows) * 1000) // n_rows AS DOUBLE) / 10 END AS entityError,
       CASE WHEN n_rows = 0 THEN 0.0
            ELSE CAST(((orphan_rows + ambiguous_rows) * 1000) // (n_rows * greatest(n_fks, 1)) AS DOUBLE) / 10
       END AS referentialError
FROM counts ORDER BY ord
"""

# Row count per table.
ROW_COUNT_SQL = LOGISTICS_COUNTS_SQL + "SELECT tableName, n_rows FROM counts ORDER BY ord"

# Rows with a null key column per table.
PK_NULL_COUNT_SQL = LOGISTICS_COUNTS_SQL + "SELECT tableName, null_rows FROM counts ORDER BY ord"

# Surplus rows of repeated keys per table.
PK_DUPLICATE_EXCESS_SQL = LOGISTICS_COUNTS_SQL + "SELECT tableName, excess_rows FROM counts ORDER BY ord"

# Orphan rows per checked foreign key.
FK_ORPHAN_COUNT_SQL = LOGISTICS_COUNTS_SQL + """
SELECT tableName, fk_column, parent_table, parent_column,
       CAST(null_fk_rows + unmatched_rows AS BIGINT) AS orphan_rows
FROM fk
"""

# Ambiguous rows per checked foreign key.
FK_AMBIGUOUS_COUNT_SQL = LOGISTICS_COUNTS_SQL + """
SELECT tableName, fk_column, parent_table, parent_column, CAST(ambiguous_rows AS BIGINT) AS ambiguous_rows
FROM fk
"""

# Full profile of each checked foreign key.
FK_PROFILE_SQL = LOGISTICS_COUNTS_SQL + """
SELECT tableName, fk_column, CAST(child_rows AS BIGINT) AS child_rows,
       CAST(null_fk_rows AS BIGINT) AS null_fk_rows, CAST(unmatched_rows AS BIGINT) AS unmatched_rows,
       CAST(ambiguous_rows AS BIGINT) AS ambiguous_rows, CAST(matched_rows AS BIGINT) AS matched_rows,
       CAST(distinct_values AS BIGINT) AS distinct_values,
       CAST(distinct_unmatched AS BIGINT) AS distinct_unmatched
FROM fk
"""

# Declared tables missing some declared key columns: depots and shipments.
AUDIT_MISSING_COLUMNS_SQL = DECLARED_COUNTS_SQL + """
SELECT tableName,
       CASE tableName WHEN 'depots' THEN 2 ELSE 1 END AS declared_key_columns,
       1 AS used_key_columns,
       CASE tableName WHEN 'depots' THEN 0 ELSE 5 END AS declared_fks,
       CAST(n_fks AS INTEGER) AS used_fks,
       CAST(((null_rows + excess_rows) * 1000) // n_rows AS DOUBLE) / 10 AS entityError,
       CAST(((orphan_rows + ambiguous_rows) * 1000) // (n_rows * greatest(n_fks, 1)) AS DOUBLE) / 10
         AS referentialError,
       CASE WHEN (null_rows + excess_rows) * 100 > n_rows
              OR (orphan_rows + ambiguous_rows) * 100 > n_rows * greatest(n_fks, 1)
            THEN 'N' ELSE 'Y' END AS OK
FROM counts WHERE tableName IN ('depots', 'shipments') ORDER BY ord
"""

# parcel_scans with a checked and an unchecked reference.
AUDIT_NON_KEY_REFERENCE_SQL = LOGISTICS_COUNTS_SQL + """
SELECT tableName, CAST(n_fks AS INTEGER) AS n_fks, orphan_rows + ambiguous_rows AS referential_errors,
       CAST(((orphan_rows + ambiguous_rows) * 1000) // (n_rows * 2) AS DOUBLE) / 10 AS referentialError,
       CASE WHEN (null_rows + excess_rows) * 100 > n_rows
              OR (orphan_rows + ambiguous_rows) * 100 > n_rows * 2
            THEN 'N' ELSE 'Y' END AS OK
FROM counts WHERE tableName = 'parcel_scans'
"""

# How each key declaration binds to the stored schemas, names compared ignoring case.
DECLARATION_BINDING_SQL = """
WITH cols AS (SELECT lower(table_name) AS t, lower(column_name) AS c FROM information_schema.columns),
d AS (SELECT * FROM key_declarations WHERE key_role IN ('pk', 'fk')),
used_pk AS (
  SELECT lower(d.table_name) AS t, lower(d.column_name) AS c FROM d
  JOIN cols ON cols.t = lower(d.table_name) AND cols.c = lower(d.column_name)
  WHERE d.key_role = 'pk'
)
SELECT decl_id, table_name, column_name, key_role,
       CASE WHEN key_role = 'pk' THEN
              CASE WHEN EXISTS (SELECT 1 FROM cols WHERE cols.t = lower(d.table_name) AND cols.c = lower(d.column_name))
                   THEN 'pk_used' ELSE 'pk_missing' END
            WHEN NOT EXISTS (SELECT 1 FROM cols WHERE cols.t = lower(d.table_name) AND cols.c = lower(d.column_name))
              THEN 'fk_missing'
            WHEN EXISTS (SELECT 1 FROM used_pk WHERE used_pk.t = lower(d.parent_table) AND used_pk.c = lower(d.parent_column))
              THEN 'fk_checked'
            ELSE 'fk_unchecked' END AS status,
       CASE WHEN key_role = 'pk' THEN NULL
            ELSE EXISTS (SELECT 1 FROM cols WHERE cols.t = lower(d.table_name) AND cols.c = lower(d.column_name))
       END AS counts_in_rate
FROM d ORDER BY decl_id
"""


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target if target is not None else default_target(spark, name)


def key_audit_report(
    spark: SparkSession,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
    target: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Audit every table named in ``key_declarations`` and store the report.

    The report (tableName, entityError, referentialError, OK; one row per declared
    table as spelled) replaces whatever the folder ``target`` or the catalog table ``table``
    held; the stored rows are returned.
    """
    specs, tables = declared(spark, folder)
    report = audit.quality_report(tables, specs, threshold)
    return save_report_table(report, table) if table else write_report(report, _target(spark, target, "key_audit_report"))


def database_audit(
    spark: SparkSession, database: str, threshold: float = DEFAULT_THRESHOLD, report_table: str = REPORT_TABLE
) -> DataFrame:
    """Audit a database's declared tables and keep the report there, in place of the former one.

    The database has ``key_declarations`` and the tables it names. If one of these is missing,
    the job fails before it changes anything.
    """
    specs, tables = read_database(spark, database)
    return save_report_table(audit.quality_report(tables, specs, threshold), f"{database}.{report_table}")


def key_audit_report_threshold(
    spark: SparkSession, folder: str, threshold: float = 0.05, target: str | None = None
) -> DataFrame:
    """The declared-key audit at a lenient threshold (5% unless given), stored."""
    return key_audit_report(
        spark, folder, threshold, _target(spark, target, "key_audit_report_threshold")
    )


def report_overwrite(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the 1% report, replacing any earlier one, and return the rows read back."""
    return key_audit_report(spark, folder, DEFAULT_THRESHOLD, _target(spark, target, "report_overwrite"))


def report_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    retables: tuple[str, ...] = ("parcels", "parcel_scans"),
    threshold: float = 0.05,
) -> DataFrame:
    """Store the full 1% report, then re-audit ``retables`` at ``threshold`` and merge.

    Re-audited rows replace their tables' rows in the stored report; the others stay.
    Repeating the merge leaves the stored report unchanged.
    """
    target = _target(spark, target, "report_upsert")
    specs, tables = declared(spark, folder)
    write_report(audit.quality_report(tables, specs, DEFAULT_THRESHOLD), target)
    return upsert_report(audit.quality_report(tables, specs, threshold, only=retables), target)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report built from the store's keys given as values, not written anywhere."""
    specs, tables = logistics(spark, folder)
    return audit.quality_report(tables, specs)


def declaration_binding(spark: SparkSession, folder: str) -> DataFrame:
    """How each declared key column binds to the stored schemas.

    One row per key declaration: status 'pk_used' or 'pk_missing' for key columns;
    'fk_checked', 'fk_unchecked' or 'fk_missing' for references; ``counts_in_rate`` tells
    whether a reference enters its table's referential denominator (null for key
    columns). Fails, naming it, when a reference targets an undeclared table.
    """
    specs, tables = declared(spark, folder)
    bound = {b.name.lower(): b for b in bind(specs, tables)}
    rows = (
        read_tables(spark, folder, ["key_declarations"])["key_declarations"]
        .where(F.col("key_role").isin("pk", "fk"))
        .orderBy("decl_id")
        .collect()
    )
    out = []
    for r in rows:
        table = bound[r["table_name"].lower()]
        columns = {c.lower() for c in tables[table.name].columns}
        exists = r["column_name"].lower() in columns
        if r["key_role"] == "pk":
            out.append((r["decl_id"], r["table_name"], r["column_name"], "pk",
                        "pk_used" if exists else "pk_missing", None))
            continue
        parent_key = {c.lower() for c in bound[r["parent_table"].lower()].key}
        if not exists:
            status = "fk_missing"
        elif r["parent_column"].lower() in parent_key:
            status = "fk_checked"
        else:
            status = "fk_unchecked"
        out.append((r["decl_id"], r["table_name"], r["column_name"], "fk", status,
                    status != "fk_missing"))
    return spark.createDataFrame(
        out,
        "decl_id int, table_name string, column_name string, key_role string, "
        "status string, counts_in_rate boolean",
    )


def audit_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Audit depots and shipments, whose declarations name columns that do not exist.

    Besides the report columns: how many key columns and references were declared and
    how many survive binding.
    """
    specs, tables = declared(spark, folder)
    bound = bind(specs, tables)
    shape = spark.createDataFrame(
        [
            (b.name, len(b.spec.primary_key), len(b.key), len(b.spec.foreign_keys), b.n_fks)
            for b in bound
            if b.name.lower() in ("depots", "shipments")
        ],
        "tableName string, declared_key_columns int, used_key_columns int, "
        "declared_fks int, used_fks int",
    )
    report = audit.quality_report(tables, specs, only=("depots", "shipments"))
    return F.broadcast(shape).join(report, "tableName").select(
        "tableName", "declared_key_columns", "used_key_columns", "declared_fks", "used_fks",
        "entityError", "referentialError", "OK",
    )


def audit_non_key_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Audit parcel_scans, whose depot_id reference targets a non-key column of depots.

    That reference adds no errors but doubles the denominator of the referential rate.
    """
    specs = [
        TableSpec(
            "parcel_scans",
            ("scan_id",),
            (
                ForeignKey("shipment_id", "shipments", "shipment_id"),
                ForeignKey("depot_id", "depots", "depot_code"),
            ),
        ),
        TableSpec("shipments", ("shipment_id",)),
        TableSpec("depots", ("depot_id",)),
    ]
    tables = read_tables(spark, folder, ["parcel_scans", "shipments", "depots"])
    counts = audit.audit_counts(tables, specs, only=["parcel_scans"])
    return counts.select(
        "tableName",
        "n_fks",
        "referential_errors",
        rates.truncate_rate(
            "referential_errors", rates.referential_denominator("n_rows", "n_fks")
        ).alias("referentialError"),
        "OK",
    )


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows of each table of the store: tableName, n_rows."""
    specs, tables = logistics(spark, folder)
    return per_table(specs, tables, lambda table, key: entity.row_count(table))


def pk_null_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a null in any key column, per table: tableName, null_rows."""
    specs, tables = logistics(spark, folder)
    return per_table(specs, tables, entity.pk_null_count)


def pk_duplicate_excess(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows of repeated key values per table: tableName, excess_rows."""
    specs, tables = logistics(spark, folder)
    return per_table(specs, tables, entity.pk_duplicate_excess)


def entity_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Null-key plus excess rows per table, with the counts behind them."""
    specs, tables = logistics(spark, folder)
    return audit.entity_errors(tables, specs)


def referential_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan plus ambiguous rows per declared table, over its checked references."""
    specs, tables = declared(spark, folder)
    return audit.referential_errors(tables, specs).drop("n_rows")


def entity_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Untruncated entity error percentage per table: tableName, entity_rate."""
    specs, tables = logistics(spark, folder)
    return audit.entity_rates(tables, specs)


def referential_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Untruncated referential error percentage per declared table."""
    specs, tables = declared(spark, folder)
    return audit.referential_rates(tables, specs)


def truncate_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Both percentages per declared table, cut toward zero to one decimal."""
    specs, tables = declared(spark, folder)
    return audit.truncated_rates(tables, specs)


def threshold_verdict(
    spark: SparkSession, folder: str, thresholds: tuple[float, ...] = (0.01, 0.05, 0.10, 0.25)
) -> DataFrame:
    """Pass/fail per declared table at each threshold: tableName, threshold, OK."""
    specs, tables = declared(spark, folder)
    return audit.verdicts(tables, specs, thresholds)


def fk_orphan_count(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan child rows (null or unmatched) per checked reference."""
    specs, tables = logistics(spark, folder)
    return audit.foreign_key_counts(tables, specs).select(
        "tableName", "fk_column", "parent_table", "parent_column", "orphan_rows"
    )


def fk_ambiguous_count(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose value occurs in two or more parent rows, per checked reference."""
    specs, tables = logistics(spark, folder)
    return audit.foreign_key_counts(tables, specs).select(
        "tableName", "fk_column", "parent_table", "parent_column", "ambiguous_rows"
    )


def fk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null, unmatched, ambiguous and matched child rows and distinct values per reference."""
    specs, tables = logistics(spark, folder)
    return audit.foreign_key_counts(tables, specs).select(
        "tableName", "fk_column", "child_rows", "null_fk_rows", "unmatched_rows",
        "ambiguous_rows", "matched_rows", "distinct_values", "distinct_unmatched",
    )
