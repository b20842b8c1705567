"""Stream audits: results equal the batch audit whatever the batch split, across restarts."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql.types import StructType

from keyaudit.sources.streams import read_stream
from keyaudit.streaming import scans

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "scan_id long, shipment_id long, event_time timestamp, ingest_time timestamp"


def hours(h):
    return T0 + dt.timedelta(hours=h)


# Made-up scan deliveries in three arrival files: retries, an exact copy, a null
# shipment, an unknown shipment and a scan arriving two days late.
FILES = [
    [(1, 10, hours(0), hours(1)), (2, 11, hours(1), hours(1)), (2, 11, hours(1), hours(1)), (3, None, hours(2), hours(2))],
    [(2, 11, hours(1), hours(5)), (4, 77, hours(30), hours(30)), (5, 10, hours(31), hours(31))],
    [(6, 12, hours(3), hours(51)), (1, 10, hours(0), hours(60)), (7, 11, hours(60), hours(61))],
]
SHIPMENTS = [(10,), (11,), (11,), (12,)]


def write_file(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, "scans.parquet"))


def all_rows():
    return [r for f in FILES for r in f]


def test_key_audit_survives_restart(spark, scratch):
    data = os.path.join(scratch, "data")
    for rows in FILES[:2]:
        write_file(spark, data, rows)
    ckpt, target = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    scans.stream_key_audit(read_stream(spark, data, "scans", 1), ["scan_id"], ckpt, target)
    first = scans.read_key_audit(spark, target).first()
    assert (first.n_rows, first.excess_rows) == (7, 2)
    write_file(spark, data, FILES[2])
    scans.stream_key_audit(read_stream(spark, data, "scans", 1), ["scan_id"], ckpt, target)
    final = scans.read_key_audit(spark, target).first()
    rows = all_rows()
    assert (final.n_rows, final.null_rows, final.excess_rows) == (len(rows), 0, len(rows) - len({r[0] for r in rows}))


def test_first_deliveries_once_each(spark, scratch):
    data = os.path.join(scratch, "data")
    for rows in FILES:
        write_file(spark, data, rows)
    ckpt, target = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    scans.stream_arrivals(read_stream(spark, data, "scans", 1), "scan_id", ckpt, target)
    got = scans.read_first_deliveries(spark, target, StructType.fromDDL(SCHEMA), "scan_id", "ingest_time")
    assert got.count() == got.select("scan_id").distinct().count() == 7
    expected = {}
    for r in all_rows():
        if r[0] not in expected or r[3] < expected[r[0]][3]:
            expected[r[0]] = r
    assert {(r.scan_id, r.ingest_time) for r in got.collect()} == {(k, v[3].replace(tzinfo=None)) for k, v in expected.items()}


def test_orphans_and_windows(spark, scratch):
    data = os.path.join(scratch, "data")
    for rows in FILES:
        write_file(spark, data, rows)
    shipments = spark.createDataFrame(SHIPMENTS, "shipment_id long")
    out = os.path.join(scratch, "orphans")
    scans.stream_orphans(read_stream(spark, data, "scans", 1), "shipment_id", shipments, "shipment_id",
                         os.path.join(scratch, "c1"), out)
    assert sorted(r.scan_id for r in spark.read.parquet(out).collect()) == [3, 4]
    win = os.path.join(scratch, "win")
    queries = scans.stream_windowed_key_audit(read_stream(spark, data, "scans", 1), "scan_id", "shipment_id", shipments,
                                              "shipment_id", "event_time", os.path.join(scratch, "c2"), win)
    assert {most_tasks(spark, q) for q in queries} == {int(spark.conf.get("spark.sql.shuffle.partitions"))}
    got = {r.window_start.date().day: (r.n_rows, r.excess_rows, r.orphan_rows)
           for r in scans.read_windowed_key_audit(spark, win).collect()}
    assert got == {1: (7, 3, 1), 2: (2, 0, 1), 3: (1, 0, 0)}


def test_lateness(spark, scratch):
    data = os.path.join(scratch, "data")
    for rows in FILES:
        write_file(spark, data, rows)
    late = os.path.join(scratch, "late")
    scans.stream_lateness(read_stream(spark, data, "scans", 1), "event_time", "ingest_time",
                          os.path.join(scratch, "c1"), late)
    got = {r.event_date.day: (r.n_rows, r.late_rows, r.max_delay_seconds) for r in spark.read.parquet(late).collect()}
    assert got == {1: (7, 3, 60 * 3600), 2: (2, 0, 0), 3: (1, 0, 3600)}


def most_tasks(spark, query):
    """The number of tasks of the query's widest stage."""
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    return max(tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds)


def test_lateness_is_aggregated_in_a_task_per_state_partition(spark, scratch):
    data = os.path.join(scratch, "data")
    write_file(spark, data, FILES[0])
    query = scans.stream_lateness(read_stream(spark, data, "scans"), "event_time", "ingest_time",
                                  os.path.join(scratch, "c"), os.path.join(scratch, "late"))
    assert most_tasks(spark, query) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_scans_beyond_the_allowance_are_counted_as_dropped(spark, scratch, capsys):
    data = os.path.join(scratch, "data")
    on_time = [(1, 10, hours(0), hours(0)), (1, 10, hours(1), hours(1)), (2, 99, hours(2), hours(2))]
    for rows in (on_time, [(3, 10, hours(60), hours(60))], [(4, None, hours(61), hours(61))], [(5, 10, hours(3), hours(62))]):
        write_file(spark, data, rows)
    drops = os.path.join(scratch, "drops")
    queries = scans.stream_watermark_drops(
        read_stream(spark, data, "scans", 1), "scan_id", "shipment_id", spark.createDataFrame(SHIPMENTS, "shipment_id long"),
        "shipment_id", "event_time", os.path.join(scratch, "c"), drops, lateness="1 hour",
    )
    queries[0].explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Join" not in plan  # a join would read all parents in every micro-batch
    got = {r.window_start.day: tuple(r)[1:] for r in scans.read_watermark_drops(spark, drops).collect()}
    assert got == {1: (4, 3, 1, 1, 1), 3: (2, 2, 0, 1, 0)}


def test_upsert_is_idempotent(spark, scratch):
    rows = [(1, 5, "a"), (2, 5, "b"), (3, 6, "c"), (4, None, "d"), (5, 6, "e"), (0, 7, "f")]
    schema = "row_id long, shipment_id long, status string"
    data = os.path.join(scratch, "data")
    for part in (rows[3:], rows[:3]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(os.path.join(data, "ships.parquet"))
    target = os.path.join(scratch, "current")
    for run in ("c1", "c2"):
        scans.stream_arrivals(read_stream(spark, data, "ships", 1), "shipment_id", os.path.join(scratch, run), target)
        current = scans.read_upserted(spark, target, StructType.fromDDL(schema), "shipment_id", "row_id")
        got = sorted((r.shipment_id, r.row_id) for r in current.collect())
        assert got == [(5, 2), (6, 5), (7, 0)]


def test_earlier_delivery_in_a_later_batch_wins(spark, scratch):
    data = os.path.join(scratch, "data")
    args = ("scan_id", os.path.join(scratch, "ckpt"), os.path.join(scratch, "out"))
    for hour in (5, 2, 9):
        write_file(spark, data, [(1, 10, hours(0), hours(hour))])
        scans.stream_arrivals(read_stream(spark, data, "scans"), *args)
    got = scans.read_first_deliveries(spark, args[2], StructType.fromDDL(SCHEMA), "scan_id", "ingest_time").collect()
    assert [r.ingest_time for r in got] == [hours(2).replace(tzinfo=None)]


def test_stored_deliveries_survive_a_stop(spark, scratch):
    data, target = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    args = ("scan_id", os.path.join(scratch, "ckpt"), target)

    def stored():
        rows = scans.read_first_deliveries(spark, target, StructType.fromDDL(SCHEMA), "scan_id", "ingest_time")
        return sorted((r.scan_id, r.ingest_time) for r in rows.collect())

    assert stored() == []
    write_file(spark, data, [(1, 10, hours(0), hours(5)), (None, 10, hours(0), hours(5))])
    scans.stream_arrivals(read_stream(spark, data, "scans"), *args)
    # Made up for the test: a file that a stopped micro-batch left half written.
    with open(os.path.join(target, "part-left.parquet"), "wb") as file:
        file.write(b"half a file")
    write_file(spark, data, [(1, 10, hours(0), hours(7)), (2, 10, hours(0), hours(6))])
    for _ in range(2):
        scans.stream_arrivals(read_stream(spark, data, "scans"), *args)
        assert stored() == [(1, hours(5).replace(tzinfo=None)), (2, hours(6).replace(tzinfo=None))]


def test_damaged_deliveries_are_not_taken_for_none(spark, scratch):
    data, target = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    write_file(spark, data, [(1, 10, hours(0), hours(5))])
    scans.stream_arrivals(read_stream(spark, data, "scans"), "scan_id", os.path.join(scratch, "c"), target)
    for part in glob.glob(f"{target}/*.parquet"):
        with open(part, "wb") as file:
            file.write(b"damaged for the test")
    for checksum in glob.glob(f"{target}/.*.crc"):
        os.remove(checksum)
    with pytest.raises(Exception, match="(?i)parquet|read"):
        scans.read_first_deliveries(spark, target, StructType.fromDDL(SCHEMA), "scan_id", "ingest_time").collect()


def test_no_orphans_read_back_as_no_rows(spark, scratch):
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    write_file(spark, data, [(1, 10, hours(0), hours(1))])
    stream = read_stream(spark, data, "scans")
    shipments = spark.createDataFrame(SHIPMENTS, "shipment_id long")
    scans.stream_orphans(stream, "shipment_id", shipments, "shipment_id", os.path.join(scratch, "c"), out)
    assert scans.read_orphans(spark, out, stream.schema).collect() == []
