"""Rows that two copies of a table don't hold equally often, without relying on a key.

Rows are dealt into a tree by a hash of all their values. A node's number of rows and sum of
hashes tell whether both copies hold the same rows there. Only rows below nodes that differ are
looked at again, and only those in differing leaves are shuffled and compared column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.sources.checkpoints import materialize

#: Bits of the hash that name a node, level by level: about a thousand nodes, then a million.
LEVELS = (10, 20)


def differing_rows(left: DataFrame, right: DataFrame, names: tuple[str, str], levels: Sequence[int] = LEVELS) -> DataFrame:
    """Each distinct row that one table holds more often, with how often each does.

    The tables have the same columns. Null equals null and nothing else. The two counts get the
    given names.
    """
    columns = left.columns
    present = [F.col(f"`{c}`").isNull() for c in columns]
    both = left.withColumn("_left", F.lit(1)).unionByName(right.withColumn("_left", F.lit(0)))
    rows = both.withColumn("_hash", F.xxhash64(*(F.col(f"`{c}`") for c in columns), *present))
    sign = F.when(F.col("_left") == 1, 1).otherwise(-1)
    for bits in levels:
        rows = rows.withColumn("_node", F.shiftrightunsigned("_hash", 64 - bits))
        nodes = rows.groupBy("_node").agg(
            F.sum(sign).alias("more"), F.sum(sign * F.col("_hash").cast("decimal(20,0)")).alias("sum")
        )
        differing = materialize(nodes.where("more <> 0 or sum <> 0").select("_node"))
        rows = rows.join(differing, "_node", "left_semi")
    counted = rows.groupBy(*(F.col(f"`{c}`") for c in columns)).agg(
        F.sum("_left").alias(names[0]), F.sum(1 - F.col("_left")).alias(names[1])
    )
    return counted.where(F.col(names[0]) != F.col(names[1]))
