"""Attaching per-key facts to rows when a few keys hold a large share of the rows.

Row-level checks (which parcel is an orphan, which row is a duplicate) must bring a
per-key fact back to every row. A plain shuffle join sends all rows of one key to one
task, so a key holding a third of the table (a hub depot, a sentinel, NULL) would make
one task do a third of the work. Here the rows of heavy keys are dealt over several tasks
each and their facts copied to all of these.

A key is hot if it holds at least one in ``PARTS`` of all rows, and is dealt over as many
tasks as it holds such parts. So at most ``PARTS`` keys can be hot, which bounds what is
broadcast at any size of the data, and no task gets more than about one part of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1_000

_TASKS = "_tasks"
_SALT = "_salt"


def hot_keys(counts: DataFrame, keys: Sequence[str], count: str, parts: int = PARTS) -> DataFrame:
    """The keys that hold at least one in ``parts`` of the rows that ``counts`` counts.

    ``_tasks`` is the number of tasks to deal each key's rows over.
    """
    total = counts.agg(F.sum(count)).scalar()
    held = F.col(count) * parts / total
    return counts.where(held >= 1).select(*keys, F.ceil(held).cast("int").alias(_TASKS))


def _null_safe(df: DataFrame, keys: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Add join columns on which NULL equals NULL: a null flag and a non-null value."""
    columns = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType.simpleString()
        zero = F.lit("") if dtype == "string" else F.lit(0).cast(dtype)
        df = df.withColumn(f"{prefix}n{i}", F.col(k).isNull()).withColumn(
            f"{prefix}v{i}", F.coalesce(F.col(k), zero)
        )
        columns += [f"{prefix}n{i}", f"{prefix}v{i}"]
    return df, columns


def attach(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None = None,
    nulls_equal: bool = False,
) -> DataFrame:
    """``rows LEFT JOIN facts`` on ``keys``, every row kept once, with salted hot keys.

    ``facts`` must hold each key value at most once; its other columns are appended
    (null where no fact matches). Without ``nulls_equal`` a null key part matches
    nothing, as in SQL, and such rows are dealt over all tasks; with it, null parts compare
    equal. ``hot`` is the result of ``hot_keys``.
    """
    fact_columns = [c for c in facts.columns if c not in keys]
    row_columns = list(rows.columns)
    facts = facts.select(*keys, *[F.col(c) for c in fact_columns])
    if nulls_equal:
        left, left_cols = _null_safe(rows, keys, "_l")
        right, right_cols = _null_safe(facts, keys, "_r")
        right = right.drop(*keys)
    else:
        left, left_cols = rows, list(keys)
        right = facts.where(~_any_null(keys))
        right = right.select(*[F.col(k).alias(f"_r{k}") for k in keys], *fact_columns)
        right_cols = [f"_r{k}" for k in keys]

    if hot is None:
        left = left.withColumn(_SALT, F.lit(0))
        right = right.withColumn(_SALT, F.lit(0))
    else:
        tag = hot.select(*keys, _TASKS)
        if nulls_equal:
            tag, tag_cols = _null_safe(tag, keys, "_l")
            tag = tag.select(*tag_cols, _TASKS)
            left = left.join(F.broadcast(tag), left_cols, "left")
            rtag = tag.select(*[F.col(c).alias("_r" + c[2:]) for c in tag_cols], _TASKS)
            right = right.join(F.broadcast(rtag), right_cols, "left")
        else:
            left = left.join(F.broadcast(tag), list(keys), "left")
            rtag = tag.select(*[F.col(k).alias(f"_r{k}") for k in keys], _TASKS)
            right = right.join(F.broadcast(rtag), right_cols, "left")
        tasks = F.coalesce(_TASKS, F.lit(1))
        dealt = tasks if nulls_equal else F.when(_any_null(keys), PARTS).otherwise(tasks)
        # Any salt finds the fact, since hot facts are copied to every salt; so a task
        # recomputed after a lost executor stays correct even if its rows get new salts.
        left = left.withColumn(_SALT, F.pmod(F.monotonically_increasing_id(), dealt).cast("int")).drop(_TASKS)
        right = right.withColumn(_SALT, F.explode(F.sequence(F.lit(0), tasks - 1))).drop(_TASKS)

    condition = F.col(_SALT + "_l") == F.col(_SALT + "_r")
    for lc, rc in zip(left_cols, right_cols):
        condition = condition & (F.col(lc) == F.col(rc))
    left = left.withColumnRenamed(_SALT, _SALT + "_l")
    right = right.withColumnRenamed(_SALT, _SALT + "_r")
    joined = left.join(right, condition, "left")
    return joined.select(*row_columns, *fact_columns)


def _any_null(keys: Sequence[str]) -> Column:
    condition = F.lit(False)
    for k in keys:
        condition = condition | F.col(k).isNull()
    return condition
