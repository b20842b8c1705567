"""Bounded-error key checks for tables too large to count exactly.

* Distinct keys: HyperLogLog (``approx_count_distinct``), a fixed-size sketch per task
  merged once; relative error set by ``rsd``.
* Hot reference values: the frequent-items sketch behind ``approx_top_k``; each value's
  estimate is within ``3.5 / max_tracked`` of the row count.
* Orphans: a blocked Bloom filter of the parent's values, built by a ``bit_or``
  aggregation into 64-bit words and sized from a distinct-count sketch. Child rows are
  tested against the words of their blocks; a value absent from the filter is certainly
  unmatched, and the filter's measured false-positive rate corrects for unmatched values
  that test present. The filter holds about two bytes per distinct parent value and is
  stored, so Spark knows its size: while it can be broadcast, no child row is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyaudit.operators.entity import any_null
from keyaudit.operators.referential import Reference
from keyaudit.sources.checkpoints import materialize

INTEGRAL = ("byte", "short", "integer", "long")


def approx_distinct_keys(df: DataFrame, key: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """One row: n_rows exact and approx_distinct_keys over complete key values."""
    value = F.struct(*[F.col(k) for k in key]) if len(key) > 1 else F.col(key[0])
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.when(~any_null(key), value), rsd).cast("double").alias(
            "approx_distinct_keys"
        ),
    )


def heavy_values(
    df: DataFrame, column: str, min_share: float = 0.045, k: int = 25, max_tracked: int = 4096
) -> DataFrame:
    """Non-null values estimated to hold at least ``min_share`` of the non-null rows.

    Columns: value (as text), child_rows (exact non-null rows), est_rows. With the
    defaults every value holding 5% or more is listed and none under 4% is.
    """
    top = F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(max_tracked))
    summary = df.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("child_rows"), top.alias("_top")
    )
    return (
        summary.select("child_rows", F.explode("_top").alias("_item"))
        .select(
            F.col("_item.item").cast("string").alias("value"),
            F.col("child_rows").cast("long"),
            F.col("_item.count").cast("double").alias("est_rows"),
        )
        .where(F.col("est_rows") >= F.lit(min_share) * F.col("child_rows"))
    )


def _hashable(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType.typeName()
    return F.col(column).cast("long") if kind in INTEGRAL else F.col(column)


def _block_and_bits(value: Column, blocks: int, probes: int) -> tuple[Column, Column]:
    block = F.pmod(F.xxhash64(value), F.lit(blocks))
    bits = F.lit(0).cast("long")
    for i in range(probes):
        position = F.pmod(F.xxhash64(value, F.lit(i + 1)), F.lit(64)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    return block, bits


def approx_orphan_counts(references: Sequence[Reference], bits_per_value: int = 16, probes: int = 4) -> DataFrame:
    """Per reference, its tags, child_rows (exact) and est_orphan_rows (nulls counted exactly).

    The filters of all parent columns are built together, each column once, and all child rows
    are tested in one pass.
    """
    parents = list({(id(r.parent), r.parent_column): r for r in references}.values())
    number = {(id(r.parent), r.parent_column): i for i, r in enumerate(parents)}

    def union(frames: Iterable[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, frames)

    def known(r: Reference) -> DataFrame:
        return r.parent.where(F.col(r.parent_column).isNotNull())

    counted = union(known(r).agg(F.lit(i).alias("i"), F.approx_count_distinct(r.parent_column, 0.02).alias("n")) for i, r in enumerate(parents))
    blocks = {i: max(64, math.ceil(n * 1.1 * bits_per_value / 64)) for i, n in counted.collect()}

    def probe(rows: DataFrame, column: str, parent: int) -> DataFrame:
        block, bits = _block_and_bits(_hashable(rows, column), blocks[parent], probes)
        return rows.select(F.lit(parent).alias("parent"), block.alias("block"), bits.alias("bits"), F.col(column).isNull().alias("null"))

    words = union(probe(known(r), r.parent_column, i) for i, r in enumerate(parents))
    words = materialize(words.groupBy("parent", "block").agg(F.bit_or("bits").alias("word")))
    full = F.sum(F.pow(F.bit_count("word") / 64.0, F.lit(probes)))
    sizes = F.create_map(*[F.lit(x) for item in blocks.items() for x in item])
    wrong = words.groupBy("parent").agg(full.alias("full")).select("parent", (F.col("full") / sizes[F.col("parent")]).alias("wrong"))

    tested = union(
        probe(r.child, r.column, number[id(r.parent), r.parent_column]).withColumn("reference", F.lit(i)) for i, r in enumerate(references)
    ).join(words, ["parent", "block"], "left")
    present = F.coalesce(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False))
    totals = tested.groupBy("reference", "parent").agg(
        F.count("*").alias("child_rows"), F.count_if("null").alias("nulls"), F.count_if(~F.col("null") & ~present).alias("absent")
    )
    estimate = F.col("nulls") + F.col("absent") / (1 - F.coalesce("wrong", F.lit(0.0)))
    totals = totals.join(F.broadcast(wrong), "parent", "left").select("reference", "child_rows", estimate.alias("est_orphan_rows"))
    names = [name for name, _ in references[0].tags]
    labels = totals.sparkSession.createDataFrame([(i, *[v for _, v in r.tags]) for i, r in enumerate(references)], ["reference", *names])
    return labels.join(totals, "reference", "left").na.fill(0, ["child_rows", "est_orphan_rows"]).select(*names, "child_rows", "est_orphan_rows")
