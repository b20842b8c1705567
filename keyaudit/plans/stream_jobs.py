"""Jobs that audit the logistics tables as streams of arriving rows.

Each job streams its table from ``folder`` until all stored rows have arrived, keeping
progress and state in ``checkpoint`` and results in ``target`` (new folders under the
session's checkpoint folder unless given), and returns the stored result. Calling a job
again with the same ``checkpoint`` and ``target`` resumes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from keyaudit.sources.checkpoints import checkpoint_folder
from keyaudit.sources.streams import read_stream
from keyaudit.sources.tables import read_table
from keyaudit.streaming import scans

# Once every stored scan has arrived: rows, null and repeated scan ids, rate and verdict.
STREAM_KEY_AUDIT_SQL = """
WITH a AS (SELECT count(*) AS n_rows, count_if(scan_id IS NULL) AS null_rows,
                  count(*) - (SELECT count(*) FROM (SELECT DISTINCT scan_id FROM parcel_scans)) AS excess_rows
           FROM parcel_scans)
SELECT n_rows, null_rows, excess_rows,
       CAST(((null_rows + excess_rows) * 1000) // n_rows AS DOUBLE) / 10 AS entityError,
       CASE WHEN (null_rows + excess_rows) * 100 > n_rows THEN 'N' ELSE 'Y' END AS OK
FROM a
"""

# Each scan_id once: its delivery with the earliest ingest_time.
STREAM_SCAN_DEDUP_SQL = """
SELECT DISTINCT * FROM parcel_scans s
WHERE ingest_time = (SELECT min(ingest_time) FROM parcel_scans t WHERE t.scan_id = s.scan_id)
"""

# Arriving scans naming no existing shipment.
STREAM_ORPHAN_SCANS_SQL = """
SELECT scan_id, shipment_id, event_time, ingest_time FROM parcel_scans
WHERE shipment_id IS NULL OR shipment_id NOT IN (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL)
"""

# Lateness per UTC day of the scan.
STREAM_LATE_SCANS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS n_rows,
       count_if(epoch_us(ingest_time) - epoch_us(event_time) > 3600000000) AS late_rows,
       max((epoch_us(ingest_time) - epoch_us(event_time)) // 1000000) AS max_delay_seconds
FROM parcel_scans GROUP BY 1
"""

# Per UTC day of the scan: rows, repeated scan ids, scans of unknown shipments.
STREAM_WINDOWED_KEY_AUDIT_SQL = """
SELECT CAST(date_trunc('day', event_time) AS TIMESTAMPTZ) AS window_start, count(*) AS n_rows,
       count(*) - count(DISTINCT scan_id) - max(CASE WHEN scan_id IS NULL THEN 1 ELSE 0 END) AS excess_rows,
       count_if(shipment_id IS NULL OR shipment_id NOT IN
                (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL)) AS orphan_rows
FROM parcel_scans GROUP BY 1
"""

# The current shipments table: per shipment_id the row with the largest row_id.
STREAM_SHIPMENT_UPSERT_SQL = """
SELECT DISTINCT * FROM shipments s
WHERE shipment_id IS NOT NULL AND row_id = (SELECT max(row_id) FROM shipments t WHERE t.shipment_id = s.shipment_id)
"""


def _folders(spark: SparkSession, name: str, checkpoint: str | None, target: str | None) -> tuple[str, str]:
    if checkpoint is None or target is None:
        run = f"{checkpoint_folder(spark).rstrip('/')}/keyaudit-streams/{name}-{uuid.uuid4().hex}"
        checkpoint = checkpoint or f"{run}/checkpoint"
        target = target or f"{run}/target"
    return checkpoint, target


def stream_key_audit(
    spark: SparkSession, folder: str, checkpoint: str | None = None, target: str | None = None
) -> DataFrame:
    """Running null and repeated scan_id counts of the scan stream, with rate and verdict."""
    checkpoint, target = _folders(spark, "stream_key_audit", checkpoint, target)
    scans.stream_key_audit(read_stream(spark, folder, "parcel_scans"), ["scan_id"], checkpoint, target)
    return scans.read_key_audit(spark, target)


def stream_scan_dedup(
    spark: SparkSession, folder: str, checkpoint: str | None = None, target: str | None = None
) -> DataFrame:
    """The scan stream with each scan_id once: its earliest-ingested delivery."""
    checkpoint, target = _folders(spark, "stream_scan_dedup", checkpoint, target)
    stream = read_stream(spark, folder, "parcel_scans")
    scans.stream_arrivals(stream, "scan_id", checkpoint, target)
    return scans.read_first_deliveries(spark, target, stream.schema, "scan_id", "ingest_time")


def stream_orphan_scans(
    spark: SparkSession, folder: str, checkpoint: str | None = None, target: str | None = None
) -> DataFrame:
    """Arriving scans naming no shipment (or none), quarantined as they land."""
    checkpoint, target = _folders(spark, "stream_orphan_scans", checkpoint, target)
    stream = read_stream(spark, folder, "parcel_scans").select(
        "scan_id", "shipment_id", "event_time", "ingest_time"
    )
    shipments = read_table(spark, folder, "shipments")
    scans.stream_orphans(stream, "shipment_id", shipments, "shipment_id", checkpoint, target)
    return scans.read_orphans(spark, target, stream.schema)


def stream_late_scans(
    spark: SparkSession, folder: str, checkpoint: str | None = None, target: str | None = None
) -> DataFrame:
    """Per UTC day of the scan: rows, rows over an hour late, and the largest delay."""
    checkpoint, target = _folders(spark, "stream_late_scans", checkpoint, target)
    stream = read_stream(spark, folder, "parcel_scans")
    scans.stream_lateness(stream, "event_time", "ingest_time", checkpoint, target)
    return spark.read.parquet(target).select("event_date", "n_rows", "late_rows", "max_delay_seconds")


def stream_windowed_key_audit(
    spark: SparkSession, folder: str, checkpoint: str | None = None, target: str | None = None
) -> DataFrame:
    """Per UTC day of the scan: rows, repeated scan ids and scans of unknown shipments."""
    checkpoint, target = _folders(spark, "stream_windowed_key_audit", checkpoint, target)
    stream = read_stream(spark, folder, "parcel_scans")
    shipments = read_table(spark, folder, "shipments")
    scans.stream_windowed_key_audit(
        stream, "scan_id", "shipment_id", shipments, "shipment_id", "event_time", checkpoint, target
    )
    return scans.read_windowed_key_audit(spark, target)


def stream_watermark_drops(
    spark: SparkSession, folder: str, checkpoint: str | None = None, target: str | None = None,
    lateness: str = "12 hours", max_files_per_trigger: int | None = None, shipments_folder: str | None = None,
) -> DataFrame:
    """The audit per UTC day of the scan within an allowance of ``lateness``, and rows dropped."""
    checkpoint, target = _folders(spark, "stream_watermark_drops", checkpoint, target)
    stream = read_stream(spark, folder, "parcel_scans", max_files_per_trigger)
    shipments = read_table(spark, shipments_folder or folder, "shipments")
    scans.stream_watermark_drops(
        stream, "scan_id", "shipment_id", shipments, "shipment_id", "event_time", checkpoint, target, lateness
    )
    return scans.read_watermark_drops(spark, target)


def stream_shipment_upsert(
    spark: SparkSession, folder: str, checkpoint: str | None = None, target: str | None = None
) -> DataFrame:
    """A current shipments table: arriving records merged by shipment_id, largest row_id wins."""
    checkpoint, target = _folders(spark, "stream_shipment_upsert", checkpoint, target)
    stream = read_stream(spark, folder, "shipments")
    scans.stream_arrivals(stream, "shipment_id", checkpoint, target)
    return scans.read_upserted(spark, target, stream.schema, "shipment_id", "row_id")
