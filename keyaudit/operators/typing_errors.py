"""Parent values that a missing reference value may have been meant to be.

Two texts are one inserted, deleted or replaced character apart only if they become equal when
each loses at most one character. So both sides are listed with all their shortened forms, and
an equality join finds every candidate; their distance is then checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyaudit.sources.checkpoints import materialize


def shortened(value: str) -> Column:
    """The text and every text that it becomes by losing one character."""
    places = F.sequence(F.lit(1), F.length(value))
    without = F.transform(places, lambda k: F.concat(F.substring(value, F.lit(1), k - 1), F.substring(value, k + 1, F.length(value))))
    return F.array_distinct(F.concat(F.array(value), F.when(F.length(value) > 0, without).otherwise(F.array().cast("array<string>"))))


def near_values(missing: DataFrame, parents: DataFrame, group: str) -> DataFrame:
    """For each missing value, all parent values one typing error away, sorted.

    Both tables have the column ``group`` and texts in ``value``; only values of one group are
    compared. Returns ``group``, ``value`` and ``candidates``, for values that have any.
    """
    wanted = materialize(missing.select(group, F.col("value").alias("missing_value")).distinct())
    wanted = wanted.withColumn("form", F.explode(shortened("missing_value")))
    held = parents.where("value is not null").select(group, "value").distinct().withColumn("form", F.explode(shortened("value")))
    near = held.join(wanted, [group, "form"]).where(F.levenshtein("value", "missing_value") == 1)
    found = near.groupBy(group, "missing_value").agg(F.sort_array(F.collect_set("value")).alias("candidates"))
    return found.withColumnRenamed("missing_value", "value")
