"""How long a stream must wait for late events.

Only counts travel: events are counted by arrival and event time, then by whole seconds of
lag. The running maximum of event times is taken within each hour of arrival, on top of one
maximum per earlier hour, so no task sees the whole stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyaudit.functions.rates import exceeds, threshold_literal

_HOUR = 3_600_000_000


def _latest_before(counted: DataFrame) -> DataFrame:
    """For every arrival time, the latest event time among strictly earlier arrivals."""
    arrivals = counted.where("arrival is not null").groupBy("arrival").agg(F.max("event").alias("latest"))
    arrivals = arrivals.withColumn("hour", F.floor(F.col("arrival") / _HOUR))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = arrivals.groupBy("hour").agg(F.max("latest").alias("latest"))
    hours = hours.select("hour", F.max("latest").over(earlier).alias("before"))
    within = Window.partitionBy("hour").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    return arrivals.join(hours, "hour").select(
        "arrival", F.greatest("before", F.max("latest").over(within)).alias("seen")
    )


def lateness_allowances(rows: DataFrame, event: str, arrival: str, shares: Iterable[float]) -> DataFrame:
    """Per share: the shortest allowance in seconds that drops at most that share of the rows.

    A row's lag is how far its event time lies behind the latest one that arrived before it.
    Rows with a longer lag than the allowance are dropped. Columns: drop_share,
    allowance_seconds, dropped_rows, n_rows. Rows without either time are never dropped; an
    empty table needs no allowance.
    """
    counted = rows.groupBy(F.unix_micros(arrival).alias("arrival"), F.unix_micros(event).alias("event")).agg(
        F.count("*").alias("n")
    )
    lag = F.coalesce(F.greatest(F.col("seen") - F.col("event"), F.lit(0)), F.lit(0))
    lagging = counted.join(_latest_before(counted), "arrival", "left").select(F.ceil(lag / 1_000_000).alias("seconds"), "n")
    none = rows.sparkSession.range(1).select(F.lit(0).cast("long").alias("seconds"), F.lit(0).cast("long").alias("n"))
    # One row for each second of lag that occurs.
    by_lag = lagging.union(none).groupBy("seconds").agg(F.sum("n").alias("n"))
    longer = Window.orderBy(F.desc("seconds")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("seconds")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dropped = by_lag.select(
        "seconds",
        F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("dropped_rows"),
        F.sum("n").over(everything).alias("n_rows"),
    )
    levels = dropped.select("*", F.explode(F.array(*[threshold_literal(s) for s in shares])).alias("share"))
    best = levels.where(~exceeds("dropped_rows", "n_rows", F.col("share"))).groupBy("share").agg(
        F.min(F.struct("seconds", "dropped_rows", "n_rows")).alias("best")
    )
    return best.select(
        F.col("share").cast("double").alias("drop_share"), F.col("best.seconds").alias("allowance_seconds"),
        "best.dropped_rows", "best.n_rows",
    )
