"""Table names in another case, and months and days that do not follow the session's zone."""

import os

import pytest

from keyaudit.functions.dates import utc_date, utc_month
from keyaudit.plans import key_audit, key_rows
from keyaudit.sources.tables import read_table


def test_table_names_match_ignoring_case(spark, scratch):
    spark.range(3).write.parquet(os.path.join(scratch, "parcels.parquet"))
    assert read_table(spark, scratch, "Parcels").count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, scratch, "crates")


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_dates_are_utc_in_any_session(spark, zone, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    jobs = (key_rows.incremental_key_check, key_rows.entity_error_by_month, key_rows.referential_error_by_month)
    expected = [sorted(job(spark, folder).collect()) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT timestamp '2026-05-01 00:30:00+00:00' AS t, timestamp '1969-12-31 23:00:00+00:00' AS old")
        got = row.select(utc_date("t").cast("string"), utc_month("t").cast("string"), utc_date("old").cast("string")).first()
        assert tuple(got) == ("2026-05-01", "2026-05-01", "1969-12-31")
        assert [sorted(job(spark, folder).collect()) for job in jobs] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_row_count_reads_each_table_once(spark, data_dir):
    plan = key_audit.row_count(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 7 and "hashpartitioning" not in plan
