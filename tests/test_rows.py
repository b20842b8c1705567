"""Row-level extraction, including the salted path for keys holding many rows."""

from collections import Counter

from pyspark.sql import functions as F

from keyaudit.operators import rows
from keyaudit.operators.skew import attach, hot_keys

# Made-up parcels: shipment 1 is a hub holding a third of the rows; nulls and copies mixed in.
PARCELS = (
    [(i, 1, i % 4, 7) for i in range(30)]
    + [(100 + i, 2 + i % 20, i % 3, 8) for i in range(50)]
    + [(200, None, 1, None), (201, None, 1, 7), (202, 99, None, 7), (203, 99, None, 7)]
    + [(300 + i, 50, 1, 9) for i in range(6)]
)
SHIPMENTS = [(1,), (2,), (3,), (3,), (4,), (None,), (None,)] + [(k,) for k in range(5, 22)]


def frames(spark):
    parcels = spark.createDataFrame(PARCELS, "row_id long, shipment_id long, seq int, depot int")
    shipments = spark.createDataFrame(SHIPMENTS, "shipment_id long")
    return parcels, shipments


def held(values):
    return Counter(v for v in values if v is not None)


def test_attach_salted_equals_plain(spark):
    parcels, shipments = frames(spark)
    facts = shipments.where(F.col("shipment_id").isNotNull()).groupBy("shipment_id").agg(F.count("*").alias("n"))
    counts = parcels.groupBy("shipment_id").agg(F.count("*").alias("c"))
    salted = attach(parcels, facts, ["shipment_id"], hot_keys(counts.where("shipment_id is not null"), ["shipment_id"], "c", 20))
    plain = attach(parcels, facts, ["shipment_id"])
    assert sorted(salted.collect()) == sorted(plain.collect())
    assert salted.count() == len(PARCELS)


def test_attach_nulls_equal(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), (2, None), (2, 3)], "a int, b int")
    facts = df.groupBy("a", "b").agg(F.count("*").alias("n"))
    for hot in (None, hot_keys(facts, ["a", "b"], "n", 10)):
        got = sorted((tuple(r) for r in attach(df, facts, ["a", "b"], hot, nulls_equal=True).collect()), key=repr)
        assert got == sorted([(None, 1, 2), (None, 1, 2), (2, None, 1), (2, 3, 1)], key=repr)


def test_orphan_and_ambiguous_rows(spark):
    parcels, shipments = frames(spark)
    parent = held(s for (s,) in SHIPMENTS)
    orphans = sorted(r.row_id for r in rows.orphan_rows(parcels, "shipment_id", shipments, "shipment_id").collect())
    assert orphans == sorted(p[0] for p in PARCELS if p[1] is None or parent[p[1]] == 0)
    ambiguous = {(r.row_id, r.parent_rows) for r in rows.ambiguous_rows(parcels, "shipment_id", shipments, "shipment_id").collect()}
    assert ambiguous == {(p[0], parent[p[1]]) for p in PARCELS if p[1] is not None and parent[p[1]] > 1}


def test_duplicate_key_rows(spark):
    parcels, _ = frames(spark)
    sizes = held(p[1] for p in PARCELS)
    got = sorted((r.row_id, r.group_size) for r in rows.duplicate_key_rows(parcels, ["shipment_id"]).collect())
    assert got == sorted((p[0], sizes[p[1]]) for p in PARCELS if p[1] is not None and sizes[p[1]] > 1)


def test_quarantine_reasons(spark):
    parcels, shipments = frames(spark)
    depots = spark.createDataFrame([(7,), (8,), (8,)], "depot long")
    refs = [("shipment_id", shipments, "shipment_id", "shipment"), ("depot", depots, "depot", "depot")]
    keys = Counter((p[1], p[2]) for p in PARCELS)
    ship = held(s for (s,) in SHIPMENTS)
    dep = Counter([7, 8, 8])
    got = {r.row_id: r.reasons for r in rows.quarantine_reasons(parcels, ["shipment_id", "seq"], refs).collect()}
    assert len(got) == len(PARCELS)
    for row_id, shipment, seq, depot in PARCELS:
        expected = []
        if shipment is None or seq is None:
            expected.append("null_key")
        if keys[(shipment, seq)] > 1:
            expected.append("duplicate_key")
        if shipment is None or ship[shipment] == 0:
            expected.append("orphan_shipment")
        if shipment is not None and ship[shipment] > 1:
            expected.append("ambiguous_shipment")
        if depot is None or dep[depot] == 0:
            expected.append("orphan_depot")
        if depot is not None and dep[depot] > 1:
            expected.append("ambiguous_depot")
        assert got[row_id] == expected, row_id


def test_keep_first_and_last(spark):
    df = spark.createDataFrame([(3, 1, "c"), (1, 1, "a"), (2, 1, "b"), (5, None, "x"), (4, 2, "d")], "row_id long, k long, v string")
    assert sorted(tuple(r) for r in rows.keep_first(df, "k", "row_id").collect()) == [(1, 1, "a"), (4, 2, "d")]
    assert sorted(tuple(r) for r in rows.keep_last(df, "k", "row_id").collect()) == [(3, 1, "c"), (4, 2, "d")]


def test_hot_keys_and_nulls_are_spread_over_tasks(spark):
    # a made-up table: two keys and the null hold a quarter of the rows each
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 4 == 0, F.lit(-1)).when(F.col("id") % 4 == 1, F.lit(-2))
        .when(F.col("id") % 4 == 2, F.col("id")).alias("k"),
        F.col("id").alias("v"),
    )
    facts = rows.where("k is not null").groupBy("k").agg(F.count("*").alias("n"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = attach(rows, facts, ["k"], hot_keys(facts, ["k"], "n"))
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    assert sum(per_task) == 40_000 and len(per_task) == 4
    assert max(per_task) < 12_000


def test_at_most_one_hot_key_per_part(spark):
    counts = spark.range(1, 5_001).select(F.col("id").alias("k"), F.lit(3).alias("n"))
    assert hot_keys(counts, ["k"], "n").count() == 0
    assert hot_keys(counts.where("k <= 900"), ["k"], "n").count() == 900
