"""The audit's error rates estimated from a sample of rows, with bounds that hold by proof.

Both rates are means over a table's rows. A row whose key value is held by ``g`` rows adds
``1 - 1/g`` to the repeats, so a table of ``N`` rows and ``k`` key values gets ``(N - k) / N``.
A row adds to the referential errors the share of its references that fail. Both lie between 0
and 1, so Chernoff's bound, which Hoeffding extended to such means and to draws without
replacement, encloses the true mean with at least the wanted probability at any sample size
and however rare or clustered the errors are. Rows and null keys are counted exactly.

Only the values of sampled rows are looked up in the table and in the parents. While they are
few, Spark broadcasts them: the tables are then read, but never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyaudit.audit import checked_references
from keyaudit.functions.rates import DEFAULT_THRESHOLD
from keyaudit.operators.entity import any_null
from keyaudit.sources.checkpoints import materialize
from keyaudit.spec import TableLookup, TableSpec, bind

#: Halvings of the interval that holds a bound.
STEPS = 40


def mean_bound(mean: Column, drawn: Column, edge: int, confidence: float = 0.95) -> Column:
    """The bound towards ``edge`` (0 or 1) on the mean of values from 0 to 1.

    ``mean`` is that of ``drawn`` of them. With probability ``confidence`` or more the true mean
    lies between the bounds of both edges. Without a draw the bound is the edge.
    """
    limit = F.lit(math.log(2 / (1 - confidence))) / F.greatest(drawn, F.lit(1))

    def divergence(other: Column) -> Column:
        hit = F.when(mean > 0, mean * F.ln(mean / other)).otherwise(0.0)
        return hit + F.when(mean < 1, (1 - mean) * F.ln((1 - mean) / (1 - other))).otherwise(0.0)

    def halve(ends: Column, _: Column) -> Column:
        middle = (ends["inside"] + ends["outside"]) / 2
        possible = divergence(middle) <= limit
        return F.struct(
            F.when(possible, middle).otherwise(ends["inside"]).alias("inside"),
            F.when(possible, ends["outside"]).otherwise(middle).alias("outside"),
        )

    start = F.struct(mean.alias("inside"), F.lit(float(edge)).alias("outside"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, halve, lambda ends: ends["outside"])
    return F.when((drawn == 0) | (mean == edge), F.lit(float(edge))).otherwise(found)


def _holders(drawn: DataFrame, values: list[str], table: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` drawn per value that ``table`` holds, and ``holders``, its rows with that value; nulls are equal."""
    counted = drawn.groupBy(*values).agg(F.count("*").alias("rows"))
    table = table.select(*[F.col(c).alias(f"t{i}") for i, c in enumerate(columns)])
    equal = F.lit(True)
    for i, value in enumerate(values):
        equal = equal & F.col(value).eqNullSafe(F.col(f"t{i}"))
    return table.join(counted, equal).groupBy(*values, "rows").agg(F.count("*").alias("holders"))


def sampled_audit(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec], share: float, seed: int, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per declared table: bounds on both error rates from about ``share`` of its rows.

    Columns: tableName, n_rows (exact), entity_low, entity_high, referential_low and
    referential_high (percentages; each pair encloses the true rate in 95 of 100 samples or
    more) and OK: 'N' if a rate surely exceeds ``threshold``, 'Y' if surely none does, null if
    only a full audit can tell. Without a surviving key column the entity bounds are null and
    OK rests on the references. An empty table has no errors. The same seed draws the same rows
    as long as the files and the session's settings stay the same. Samples are stored in the
    checkpoint folder.
    """
    bound = bind(specs, tables)
    lookup, references = TableLookup(tables), {}
    for ordinal, _, fk, _, parent in checked_references(bound, tables):
        references.setdefault(ordinal, []).append((fk, parent))
    parts = []
    for ordinal, table in enumerate(bound):
        rows, checked, key = lookup[table.name], references.get(ordinal, []), list(table.key)
        keys, values = [f"k{i}" for i in range(len(key))], [f"v{i}" for i in range(len(checked))]
        names = zip([*key, *[fk.column for fk, _ in checked]], [*keys, *values], strict=True)
        sample = materialize(rows.select(F.lit(1).alias("row"), *[F.col(c).alias(n) for c, n in names]).sample(share, seed))
        parts.append((ordinal, rows.agg(F.count("*").alias("n_rows"), F.count_if(any_null(key) if key else F.lit(False)).alias("nulls"))))
        parts.append((ordinal, sample.agg(F.count("*").alias("drawn"))))
        if key:
            repeats = F.sum(F.col("rows") * (1 - 1 / F.col("holders")))
            parts.append((ordinal, _holders(sample, keys, rows, key).agg(repeats.alias("repeats"))))
        for value, (fk, parent) in zip(values, checked, strict=True):
            known = sample.where(F.col(value).isNotNull())
            sound = F.sum(F.when(F.col("holders") == 1, F.col("rows")))
            parts.append((ordinal, _holders(known, [value], parent, [fk.parent_column]).agg(sound.alias("sound"))))
    union = None
    for ordinal, part in parts:
        part = part.withColumn("ordinal", F.lit(ordinal))
        union = part if union is None else union.unionByName(part, allowMissingColumns=True)
    facts = ["n_rows", "nulls", "drawn", "repeats", "sound"]
    for name in set(facts) - set(union.columns):
        union = union.withColumn(name, F.lit(0))
    sums = union.groupBy("ordinal").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in facts])
    declared = sums.sparkSession.createDataFrame(
        [(i, t.name, bool(t.key), len(references.get(i, [])), max(1, t.n_fks)) for i, t in enumerate(bound)],
        "ordinal int, tableName string, keyed boolean, n_checked int, n_fks int",
    )
    n, drawn = F.col("n_rows"), F.col("drawn")
    some = F.greatest(drawn, F.lit(1))
    means = sums.join(F.broadcast(declared), "ordinal").select(
        "*",
        (F.col("repeats") / some).alias("repeated"),
        ((F.col("n_checked") * drawn - F.col("sound")) / (some * F.greatest("n_checked", F.lit(1)))).alias("failing"),
    )

    def percent(mean: str, edge: int) -> Column:
        return F.when(drawn == n, F.col(mean)).otherwise(mean_bound(F.col(mean), drawn, edge)) * 100

    nulls = 100 * F.col("nulls") / F.greatest(n, F.lit(1))
    checked = F.col("n_checked") / F.col("n_fks")
    bounds = means.select(
        "tableName",
        n.cast("long").alias("n_rows"),
        *[F.when(F.col("keyed"), nulls + percent("repeated", edge)).alias(f"entity_{name}") for edge, name in enumerate(("low", "high"))],
        *[(checked * percent("failing", edge)).alias(f"referential_{name}") for edge, name in enumerate(("low", "high"))],
    )
    limit = 100 * threshold
    worst = [F.greatest(*[F.coalesce(f"{rate}_{end}", F.lit(0.0)) for rate in ("entity", "referential")]) for end in ("low", "high")]
    return bounds.select("*", F.when(worst[0] > limit, "N").when(worst[1] <= limit, "Y").alias("OK"))
