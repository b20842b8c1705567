"""Splitting dirty tables into a consistent set and the rows that don't fit in.

Tables come parents first. Of each, rows with a null key go first, then all but one row of
every repeated key, then rows that refer to a value no remaining parent row holds. Only rows
with a repeated key are brought together to choose among them; all others stay where they are.
Where a table refers to itself, a removed row can leave others without a parent: each round
then looks only at rows below those just removed.

Every table is written once, with all its columns and a partition for each reason, so what is
kept and what is rejected add up to the input by construction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.operators.delete_impact import parents_first
from keyaudit.operators.entity import any_null
from keyaudit.sources.checkpoints import materialize
from keyaudit.spec import ForeignKey, TableSpec

REASON = "reason"
KEPT, NULL_KEY, REPEATED_KEY, MISSING_PARENT = "kept", "null_key", "repeated_key", "missing_parent"


def one_row_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``reason``: null for the first row of every key value, else why the row is left out.

    The first row is the one with the smallest values in ``order``, any one of equal rows.
    """
    groups = df.where(~any_null(key)).groupBy(*key).agg(F.count("*").alias("_n"))
    repeated = materialize(groups.where("_n > 1").select(*key))
    complete = df.where(~any_null(key))
    several = materialize(complete.join(repeated, list(key), "left_semi").withColumn("_row", F.monotonically_increasing_id()))
    first = several.groupBy(*key).agg(F.min(F.struct(*order, "_row")).alias("_first")).select(F.col("_first._row").alias("_row"), F.lit(True).alias("_is_first"))
    chosen = several.join(first, "_row", "left").withColumn(REASON, F.when(F.col("_is_first").isNull(), REPEATED_KEY))
    frames = [
        complete.join(repeated, list(key), "left_anti").withColumn(REASON, F.lit(None).cast("string")),
        chosen,
        df.where(any_null(key)).withColumn(REASON, F.lit(NULL_KEY)),
    ]
    columns = [*df.columns, REASON]
    return frames[0].select(*columns).union(frames[1].select(*columns)).union(frames[2].select(*columns))


def _missing(children: DataFrame, fk: ForeignKey, parents: DataFrame) -> DataFrame:
    """The values of a reference that no parent row holds."""
    wanted = children.where(F.col(fk.column).isNotNull()).select(fk.column).distinct()
    held = parents.select(F.col(fk.parent_column).alias("_held")).distinct()
    return wanted.join(held, F.col(fk.column) == F.col("_held"), "left_anti")


def _missing_own(rows: DataFrame, fk: ForeignKey) -> DataFrame:
    """The values of a table's reference to itself that no row holds in the end."""
    own, parent = fk.parent_column, fk.column
    live = materialize(rows.select(own, parent).distinct())
    gone = missing = materialize(_missing(live, fk, live))
    while not gone.isEmpty():
        lost = live.join(gone, parent, "left_semi")
        live, lost = materialize(live.join(gone, parent, "left_anti")), materialize(lost.select(F.col(own).alias(parent)))
        # Only values that rows just removed have held can be missing now.
        gone = materialize(_missing(lost, fk, live).join(missing, parent, "left_anti"))
        missing = missing.union(gone)
    return missing


def export_consistent(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], order: Mapping[str, Sequence[str]], target: str
) -> dict[str, DataFrame]:
    """Write every table to the new folder ``target``/name, partitioned by ``reason``, and read it back.

    ``reason`` is ``kept`` for the consistent rows, whose keys are unique and whose references
    all have a parent among them; the others tell what was wrong first: ``null_key``,
    ``repeated_key`` or ``missing_parent``. ``order`` has the columns that choose among the rows
    of a repeated key. Null references stay. Tables may refer to themselves, but not to each
    other in a circle.
    """
    for spec in specs:
        if sum(fk.parent == spec.name for fk in spec.foreign_keys) > 1:
            raise ValueError(f"{spec.name} has several references to itself")
    written: dict[str, DataFrame] = {}
    for spec in parents_first(specs):
        df = tables[spec.name]
        rows = one_row_per_key(df, spec.primary_key, order[spec.name])
        left, checks = rows.where(F.col(REASON).isNull()), []
        # The reference to the table itself comes last, when the others have removed their rows.
        for fk in sorted(spec.foreign_keys, key=lambda fk: fk.parent == spec.name):
            if fk.parent == spec.name:
                missing = _missing_own(left, fk)
            else:
                missing = _missing(left, fk, written[fk.parent].where(F.col(REASON) == KEPT))
            missing = materialize(missing)
            left = left.join(missing, fk.column, "left_anti")
            checks.append((fk.column, missing))
        for number, (column, missing) in enumerate(checks):
            missing = missing.select(F.col(column).alias(f"_missing_{number}"))
            rows = rows.join(missing, F.col(column) == F.col(f"_missing_{number}"), "left")
        found = F.coalesce(F.lit(None), *(F.col(f"_missing_{number}").cast("string") for number in range(len(checks))))
        reason = F.coalesce(REASON, F.when(found.isNotNull(), MISSING_PARENT), F.lit(KEPT))
        result = rows.select(*df.columns, reason.alias(REASON))
        result.write.partitionBy(REASON).parquet(f"{target}/{spec.name}")
        written[spec.name] = df.sparkSession.read.schema(result.schema).parquet(f"{target}/{spec.name}")
    return {spec.name: written[spec.name] for spec in specs}
