"""Key and reference counts against brute force, on random small tables with odd rows."""

from collections import Counter
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyaudit.functions import rates
from keyaudit.operators.entity import key_profile
from keyaudit.operators.referential import reference_profile

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
values = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))


def brute_key(rows):
    nulls = sum(1 for r in rows if None in r)
    groups = Counter(rows)
    complete = {k: n for k, n in groups.items() if None not in k}
    return {
        "n_rows": len(rows),
        "null_rows": nulls,
        "excess_rows": sum(n - 1 for n in groups.values()),
        "distinct_keys": len(complete),
        "duplicate_groups": sum(1 for n in complete.values() if n > 1),
        "max_group_size": max(complete.values(), default=0),
    }


@SETTINGS
@given(st.lists(st.tuples(values, values), max_size=25))
def test_key_profile_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int").repartition(3)
    got = key_profile(df, ["a", "b"]).first().asDict()
    assert got == brute_key(rows)


@SETTINGS
@given(st.lists(values, max_size=25), st.lists(values, max_size=25))
def test_reference_profile_matches_brute_force(spark, child, parent):
    c = spark.createDataFrame([(v,) for v in child], "f int")
    p = spark.createDataFrame([(v,) for v in parent], "p int")
    got = reference_profile(c, "f", p, "p").first().asDict()
    held = Counter(v for v in parent if v is not None)
    orphans = sum(1 for v in child if v is None or held[v] == 0)
    ambiguous = sum(1 for v in child if v is not None and held[v] > 1)
    assert (got["orphan_rows"], got["ambiguous_rows"]) == (orphans, ambiguous)
    assert got["null_fk_rows"] + got["unmatched_rows"] + got["ambiguous_rows"] + got["matched_rows"] == len(child)
    assert got["distinct_unmatched"] == len({v for v in child if v is not None and held[v] == 0})


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 4000)), min_size=1, max_size=20),
    st.sampled_from([0.01, 0.05, 0.1, 0.25, 0.29, 0.5]),
)
def test_truncation_and_verdict_are_exact(spark, pairs, threshold):
    df = spark.createDataFrame(pairs, "e long, n long")
    got = df.select(
        rates.truncate_rate("e", "n").alias("t"), rates.exceeds("e", "n", threshold).alias("x")
    ).collect()
    for (e, n), row in zip(pairs, got):
        fraction = Fraction(e, n)
        assert row.t == (e * 1000 // n) / 10
        assert row.x == (fraction > Fraction(str(threshold)))


def test_results_ignore_partitioning(spark):
    rows = [(i % 7 if i % 5 else None, i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int")
    one = key_profile(df.coalesce(1), ["a", "b"]).first()
    many = key_profile(df.repartition(13, F.rand(seed=3)), ["a", "b"]).first()
    assert one == many


@SETTINGS
@given(
    st.lists(st.tuples(values, values, st.sampled_from(["a", "b", "c", None])), max_size=20),
    st.lists(st.tuples(values, st.sampled_from(["a", "b", "b", None])), max_size=20),
)
def test_batched_profiles_equal_single_profiles(spark, child_rows, parent_rows):
    from keyaudit.operators.referential import Reference, reference_profiles

    child = spark.createDataFrame(child_rows, "x int, y long, s string")
    parent = spark.createDataFrame(parent_rows, "p long, q string")
    other = spark.createDataFrame([(1.5,), (2.0,)], "d double")
    doubles = spark.createDataFrame([(1.5,), (None,)], "e double")
    refs = [
        Reference(child, "x", parent, "p", (("name", "x"),)),
        Reference(child, "y", parent, "p", (("name", "y"),)),
        Reference(child, "s", parent, "q", (("name", "s"),)),
        Reference(doubles, "e", other, "d", (("name", "e"),)),
    ]
    batched = {r["name"]: r.asDict() for r in reference_profiles(refs).collect()}
    for ref in refs:
        single = reference_profile(ref.child, ref.column, ref.parent, ref.parent_column).first().asDict()
        got = {k: v for k, v in batched[ref.tags[0][1]].items() if k != "name"}
        assert got == single


def test_batched_key_profiles_equal_single_profiles(spark):
    from keyaudit.operators.entity import key_profiles

    a = spark.createDataFrame([(1,), (1,), (None,), (None,), (3,)], "k int")
    b = spark.createDataFrame([(5,), (6,), (6,), (6,)], "k long")
    empty = spark.createDataFrame([], "k long")
    text = spark.createDataFrame([("x",), ("x",), (None,)], "k string")
    pair = spark.createDataFrame([(1, None), (1, None), (2, 2)], "a int, b int")
    items = [(a, ["k"], (("t", "a"),)), (b, ["k"], (("t", "b"),)), (empty, ["k"], (("t", "empty"),)),
             (text, ["k"], (("t", "text"),)), (pair, ["a", "b"], (("t", "pair"),))]
    batched = {r["t"]: {k: v for k, v in r.asDict().items() if k != "t"} for r in key_profiles(items).collect()}
    for df, key, tags in items:
        assert batched[tags[0][1]] == key_profile(df, key).first().asDict()
