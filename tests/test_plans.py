"""Plan shape: only key columns are read, no Python runs, hot-key broadcasts are bounded."""

import os

from keyaudit import audit
from keyaudit.plans.catalog import LOGISTICS_KEYS, LOGISTICS_TABLES
from keyaudit.sources.tables import read_tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_reads_only_key_columns(spark, data_dir):
    tables = read_tables(spark, os.path.join(data_dir, "sf0.001"), LOGISTICS_TABLES)
    plan = plan_text(audit.quality_report(tables, LOGISTICS_KEYS))
    for wide in ("note", "full_name", "depot_name", "weight_g", "sealed_at", "scan_type", "distance_km"):
        assert wide not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_audit_has_no_cross_join(spark, data_dir):
    tables = read_tables(spark, os.path.join(data_dir, "sf0.001"), LOGISTICS_TABLES)
    plan = plan_text(audit.quality_report(tables, LOGISTICS_KEYS))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
