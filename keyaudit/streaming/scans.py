"""Key audits over arriving rows with Structured Streaming.

Every job takes a streaming DataFrame, a checkpoint folder and a target folder. Progress
and operator state live in the checkpoint, so stopping a job and starting it again with
the same folders continues where it stopped, with no row lost or counted twice. Sinks
are idempotent: aggregates replace their target on every micro-batch, and other outputs
overwrite only the folder of their own micro-batch, so one replayed after a failure writes
the same result again. Tables with one row per key take every arriving row through Spark's
Parquet sink, which stores each micro-batch once, and choose the row of a key when read.

Running totals that need two stateful steps (rows seen, and distinct keys seen) run as
two queries on the same source, each with its own checkpoint, and are joined when read.
State grows with the distinct keys (no row is ever discarded as late), so large streams
should use the RocksDB state store provider.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyaudit.functions import rates
from keyaudit.functions.dates import utc_date
from keyaudit.operators.rows import keep_first, keep_last, orphan_rows
from keyaudit.sources.tables import read_stored


def _start(
    df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "update",
    trigger: dict | None = None,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _finish(queries: Sequence[StreamingQuery], wait: bool) -> None:
    if wait:
        for q in queries:
            q.awaitTermination()


def _replace(target: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that replaces ``target`` with the batch (a complete result).

    The few result rows are shuffled into one file. Merging the partitions without a shuffle
    would aggregate all state partitions in one task, which holds the memory of all at once.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch)).repartition(1).write.mode("overwrite").parquet(target)

    return handle


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stored rows; an empty table of the schema if nothing is stored yet."""
    stored = read_stored(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored


def read_orphans(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows that ``stream_orphans`` has set aside so far, possibly none."""
    stored = read_stored(spark, target)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.names)


def stream_key_audit(
    stream: DataFrame, key: Sequence[str], checkpoint: str, target: str,
    trigger: dict | None = None, wait: bool = True,
) -> list[StreamingQuery]:
    """Running null and repeat counts of ``key`` over every arriving row.

    Two queries: totals of rows and null-key rows, and the number of distinct key values
    (nulls equal). Read the result with ``read_key_audit``.
    """
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    totals = stream.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(null_key).cast("long").alias("null_rows")
    )
    distinct = stream.dropDuplicates(list(key)).agg(F.count(F.lit(1)).alias("distinct_keys"))
    queries = [
        _start(totals, os.path.join(checkpoint, "totals"), _replace(os.path.join(target, "totals")),
               "complete", trigger),
        _start(distinct, os.path.join(checkpoint, "distinct"), _replace(os.path.join(target, "distinct")),
               "complete", trigger),
    ]
    _finish(queries, wait)
    return queries


def read_key_audit(spark: SparkSession, target: str, threshold: float = rates.DEFAULT_THRESHOLD) -> DataFrame:
    """The latest totals of ``stream_key_audit``: one row with rate and verdict."""
    totals = _read(spark, os.path.join(target, "totals"), "n_rows long, null_rows long")
    distinct = _read(spark, os.path.join(target, "distinct"), "distinct_keys long")
    both = totals.select("n_rows", "null_rows").join(distinct.select("distinct_keys"), how="inner")
    errors = F.col("null_rows") + F.col("excess_rows")
    return both.select(
        "n_rows", "null_rows", (F.col("n_rows") - F.col("distinct_keys")).alias("excess_rows")
    ).select(
        "n_rows", "null_rows", "excess_rows",
        rates.truncate_rate(errors, "n_rows").alias("entityError"),
        rates.threshold_verdict(rates.exceeds(errors, "n_rows", threshold), F.lit(False)).alias("OK"),
    )


def stream_arrivals(
    stream: DataFrame, key: str, checkpoint: str, target: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Append every arriving row that has a ``key`` to ``target``, as it is.

    Read the target with ``read_first_deliveries`` or ``read_upserted``, which give one row per
    key. A target belongs to one checkpoint: under another one, Spark takes the first
    micro-batches for those it has stored already.
    """
    writer = stream.where(F.col(key).isNotNull()).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    query = writer.start(target)
    _finish([query], wait)
    return query


def _arrived(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All rows that ``stream_arrivals`` has stored so far, possibly none."""
    stored = read_stored(spark, target, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def read_first_deliveries(spark: SparkSession, target: str, schema: StructType, key: str, order: str) -> DataFrame:
    """Each key's stored row with the smallest ``order``, also if it arrived later than others."""
    return keep_first(_arrived(spark, target, schema), key, order)


def read_upserted(spark: SparkSession, target: str, schema: StructType, key: str, order: str) -> DataFrame:
    """Each key's stored row with the largest ``order``, whatever order they arrived in."""
    return keep_last(_arrived(spark, target, schema), key, order)


def stream_orphans(
    stream: DataFrame, column: str, parent: DataFrame, parent_column: str,
    checkpoint: str, target: str, trigger: dict | None = None, wait: bool = True,
) -> StreamingQuery:
    """Write arriving rows whose ``column`` is null or names no parent row to ``target``.

    Each micro-batch is checked against the parent table as it is then and written to its
    own ``batch=<id>`` partition, replaced if the batch is replayed.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        orphans = orphan_rows(batch, column, parent, parent_column).withColumn("batch", F.lit(epoch))
        (orphans.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(target))

    query = _start(stream, checkpoint, handle, "append", trigger)
    _finish([query], wait)
    return query


def stream_lateness(
    stream: DataFrame, event: str, ingest: str, checkpoint: str, target: str,
    late_seconds: int = 3600, trigger: dict | None = None, wait: bool = True,
) -> StreamingQuery:
    """Per UTC day of ``event``: rows, rows arriving more than ``late_seconds`` late, and
    the largest delay in whole seconds. No watermark: every row counts."""
    delay_us = F.unix_micros(F.col(ingest)) - F.unix_micros(F.col(event))
    daily = stream.groupBy(utc_date(event).alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay_us > F.lit(late_seconds * 1_000_000)).cast("long").alias("late_rows"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
    )
    query = _start(daily, checkpoint, _replace(target), "complete", trigger)
    _finish([query], wait)
    return query


def stream_windowed_key_audit(
    stream: DataFrame, key: str, column: str, parent: DataFrame, parent_column: str, event: str,
    checkpoint: str, target: str, window: str = "1 day",
    trigger: dict | None = None, wait: bool = True,
) -> list[StreamingQuery]:
    """Per tumbling window of ``event``: rows, repeated keys and orphan references.

    One query counts rows and orphans (a stream-static join with the parent's distinct
    values), one counts distinct keys per window; read with ``read_windowed_key_audit``.
    """
    start = F.window(F.col(event), window)["start"].alias("window_start")
    known = (
        parent.where(F.col(parent_column).isNotNull())
        .select(F.col(parent_column).alias(column)).distinct().withColumn("_known", F.lit(True))
    )
    flagged = stream.select(start, F.col(key), F.col(column)).join(known, column, "left")
    rows = flagged.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_known").isNull()).cast("long").alias("orphan_rows"),
    )
    distinct = (
        stream.select(start, F.col(key)).dropDuplicates(["window_start", key])
        .groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_keys"))
    )
    queries = [
        _start(rows, os.path.join(checkpoint, "rows"), _replace(os.path.join(target, "rows")),
               "complete", trigger),
        _start(distinct, os.path.join(checkpoint, "distinct"), _replace(os.path.join(target, "distinct")),
               "complete", trigger),
    ]
    _finish(queries, wait)
    return queries


def read_windowed_key_audit(spark: SparkSession, target: str) -> DataFrame:
    rows = _read(spark, os.path.join(target, "rows"), "window_start timestamp, n_rows long, orphan_rows long")
    distinct = _read(spark, os.path.join(target, "distinct"), "window_start timestamp, distinct_keys long")
    return rows.select("window_start", "n_rows", "orphan_rows").join(
        distinct.select("window_start", "distinct_keys"), "window_start"
    ).select(
        "window_start", "n_rows", (F.col("n_rows") - F.col("distinct_keys")).alias("excess_rows"),
        "orphan_rows",
    )


def _log(target: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler appending the batch's updated rows, tagged with the batch id.

    Readers keep each key's row from the latest batch, so a replayed batch (same id, same
    rows) changes nothing.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(target)

    return handle


def _latest(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], schema: str) -> DataFrame:
    log = _read(spark, path, f"{schema}, _epoch long")
    return log.groupBy(*keys).agg(*[F.max_by(c, "_epoch").alias(c) for c in columns])


def stream_watermark_drops(
    stream: DataFrame, key: str, column: str, parent: DataFrame, parent_column: str, event: str,
    checkpoint: str, target: str, lateness: str = "12 hours", window: str = "1 day",
    trigger: dict | None = None, wait: bool = True,
) -> list[StreamingQuery]:
    """The audit of ``stream_windowed_key_audit`` under a lateness allowance, and what it drops.

    One query counts rows per window, key and reference, with a watermark of ``lateness``:
    Spark discards a row whose window ended before the watermark in force before its
    micro-batch (the maximum event time seen two batches back, minus ``lateness``), and
    forgets the keys of such windows. One counts every row. Both append their per-batch
    updates to logs. The parent's values are stored beside them and looked up once when read
    with ``read_watermark_drops``, not in every micro-batch; a resumed run adds its own.
    """
    known = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias("reference")).distinct()
    known.write.mode("append").parquet(os.path.join(target, "known"))
    # grouping by the window itself (not a field of it) keeps the watermark attached
    bounded = (
        stream.withWatermark(event, lateness)
        .groupBy(F.window(F.col(event), window).alias("_window"), F.col(key).alias("key"), F.col(column).alias("reference"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("_window.start").alias("window_start"), "key", "reference", "n")
    )
    every = stream.groupBy(F.window(F.col(event), window)["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("arrived_rows")
    )
    queries = [
        _start(bounded, os.path.join(checkpoint, "counted"), _log(os.path.join(target, "counted")),
               "update", trigger),
        _start(every, os.path.join(checkpoint, "arrived"), _log(os.path.join(target, "arrived")),
               "update", trigger),
    ]
    _finish(queries, wait)
    return queries


def read_watermark_drops(spark: SparkSession, target: str) -> DataFrame:
    """Per window: arrived_rows, counted_rows, excess_rows (repeats of a key) and orphan_rows
    among those counted, and dropped_rows."""
    arrived = _latest(spark, os.path.join(target, "arrived"), ["window_start"], ["arrived_rows"],
                      "window_start timestamp, arrived_rows long")
    rows = _latest(spark, os.path.join(target, "counted"), ["window_start", "key", "reference"], ["n"],
                   "window_start timestamp, key long, reference long, n long")
    known = _read(spark, os.path.join(target, "known"), "reference long").distinct().withColumn("_known", F.lit(True))
    keys = rows.join(known, "reference", "left").groupBy("window_start", "key").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("orphans")
    )
    counted = keys.groupBy("window_start").agg(
        F.sum("n").alias("counted_rows"), F.sum(F.col("n") - 1).alias("excess_rows"), F.sum("orphans").alias("orphan_rows")
    )
    joined = arrived.join(counted, "window_start", "left").na.fill(0)
    return joined.select(
        "window_start", "arrived_rows", "counted_rows", "excess_rows", "orphan_rows",
        (F.col("arrived_rows") - F.col("counted_rows")).alias("dropped_rows"),
    )
