"""Error rates from samples: exact for a full draw, enclosed by their bounds otherwise."""

import numpy as np
from pyspark.sql import functions as F

from keyaudit import ForeignKey, TableSpec
from keyaudit.audit import table_counts
from keyaudit.operators.samples import mean_bound, sampled_audit

SPECS = [
    TableSpec("orders", ("a", "b"), (ForeignKey("ref", "people", "id"), ForeignKey("other", "people", "name"))),
    TableSpec("people", ("id",), (ForeignKey("boss", "people", "id"),)),
    TableSpec("nothing", ("id",)),
    TableSpec("keyless", ("gone",)),
]


def _tables(spark):
    # Made-up rows: a third of the orders share one key, some keys are null, some references fail.
    orders = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 != 1, F.col("id")).alias("a"),
        F.when(F.col("id") % 3 == 0, "x").otherwise("y").alias("b"),
        F.when(F.col("id") % 20 != 2, F.col("id") % 450).alias("ref"),
        F.lit("n").alias("other"),
    )
    people = spark.range(400).select(F.when(F.col("id") > 395, 1).otherwise(F.col("id")).alias("id"), F.lit(5).alias("boss"), F.lit("n").alias("name"))
    return {"orders": orders, "people": people, "nothing": people.where("id < 0"), "keyless": people}


def _exact(tables):
    return {
        r.tableName: (
            None if r.entity_errors is None else 100 * r.entity_errors / max(1, r.n_rows),
            100 * r.referential_errors / max(1, r.n_rows * max(1, r.n_fks)),
        )
        for r in table_counts(tables, SPECS).collect()
    }


def test_a_full_draw_gives_the_exact_rates(spark):
    tables = _tables(spark)
    exact = _exact(tables)
    found = {r.tableName: r for r in sampled_audit(tables, SPECS, 1.0, 3).collect()}
    for name, (entity, referential) in exact.items():
        row = found[name]
        assert row.n_rows == tables[name].count()
        assert np.allclose([row.referential_low, row.referential_high], referential)
        assert (row.entity_low is None) if entity is None else np.allclose([row.entity_low, row.entity_high], entity)
        assert row.OK == ("N" if max(entity or 0, referential) > 1 else "Y")
    assert tuple(found["nothing"])[1:] == (0, 0.0, 0.0, 0.0, 0.0, "Y")


def test_bounds_enclose_the_exact_rates_and_repeat_with_the_seed(spark):
    tables = _tables(spark)
    exact = _exact(tables)
    runs = [sampled_audit(tables, SPECS, 0.1, seed).orderBy("tableName").collect() for seed in (1, 2, 2)]
    assert runs[1] == runs[2] != runs[0]
    for row in runs[0] + runs[1]:
        entity, referential = exact[row.tableName]
        assert entity is None or row.entity_low <= entity + 1e-9 and entity <= row.entity_high + 1e-9
        assert row.referential_low <= referential + 1e-9 and referential <= row.referential_high + 1e-9
        assert row.n_rows == 0 or row.referential_high - row.referential_low <= 1000 / row.n_rows**0.5


def test_bounds_hold_in_95_of_100_draws(spark):
    pick, draws = np.random.default_rng(1), []
    for rate in (0.0, 0.0005, 0.01, 0.3, 0.5, 1.0):
        for drawn in (0, 5, 200, 3000):
            draws += [(rate, drawn, float(pick.binomial(drawn, rate)) / max(1, drawn)) for _ in range(200)]
    table = spark.createDataFrame(draws, "rate double, drawn long, mean double")
    low, high = (mean_bound(F.col("mean"), F.col("drawn"), edge) for edge in (0, 1))
    held = table.groupBy("rate", "drawn").agg(F.avg(F.col("rate").between(low, high).cast("int")).alias("held"))
    assert min(r.held for r in held.collect()) >= 0.95
