"""Key discovery against brute force; sketches against their stated error bounds."""

from itertools import combinations

import os

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from keyaudit.functions.text import _normalize
from keyaudit.operators import discovery, sketches, textkeys
from keyaudit.operators.referential import Reference, reference_profile
from keyaudit.plans.key_discovery import declared_vs_discovered_keys

ROWS = [
    (1, "a", 10, 1.5, None),
    (2, "b", 10, 2.5, 7),
    (3, "a", 11, 1.5, 7),
    (4, "c", 11, 2.5, 8),
    (5, "c", 12, -0.0, 9),
]
COLUMNS = ["id", "code", "grp", "x", "maybe"]


def brute_keys(rows):
    def is_key(idx):
        vals = [tuple(r[i] for i in idx) for r in rows]
        return all(None not in v for v in vals) and len(set(vals)) == len(vals)

    singles = [i for i in range(len(COLUMNS)) if is_key((i,))]
    keys = [[COLUMNS[i]] for i in singles]
    for a, b in combinations(range(len(COLUMNS)), 2):
        if a not in singles and b not in singles and is_key((a, b)):
            keys.append([COLUMNS[a], COLUMNS[b]])
    return sorted(keys)


def test_candidate_keys(spark):
    df = spark.createDataFrame(ROWS, "id int, code string, grp int, x double, maybe int")
    got = sorted(r.key_columns for r in discovery.candidate_keys(df, ignore=()).collect())
    assert got == brute_keys(ROWS)


def test_whole_row_copies_break_every_key(spark):
    df = spark.createDataFrame(ROWS + [ROWS[0]], "id int, code string, grp int, x double, maybe int")
    assert discovery.candidate_keys(df, ignore=()).count() == 0


def test_repeats_are_found_before_all_values_are_counted(spark, monkeypatch):
    """Made-up rows; only their keys are counted whole, and a single repeat still breaks them."""
    counted, group = [], DataFrame.groupingSets
    monkeypatch.setattr(DataFrame, "groupingSets", lambda df, sets, *c: counted.extend(map(tuple, sets)) or group(df, sets, *c))
    df = spark.range(4000).select("id", (F.col("id") % 1999).alias("a"), (F.col("id") % 1000).alias("b"), (F.col("id") % 997).alias("c"))
    assert discovery.find_candidate_keys(df) == [["id"], ["a", "b"], ["a", "c"], ["b", "c"]]
    assert counted == [("id",), ("a", "b"), ("a", "c"), ("b", "c")]
    assert discovery.find_candidate_keys(df.union(df.where("id = 77"))) == []
    assert discovery.find_candidate_keys(df.limit(0)) == []


def test_inclusion_dependencies(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z"), (None, None)], "k int, s string")
    b = spark.createDataFrame([(1, 9), (2, 9), (2, 9), (3, 1)], "ref long, other int")
    got = {(r.child_table, r.child_column, r.parent_table, r.parent_column): (r.child_rows, r.covered_rows)
           for r in discovery.inclusion_dependencies({"a": a, "b": b}, 0.7).collect()}
    assert got == {("b", "ref", "a", "k"): (4, 4), ("a", "k", "b", "ref"): (3, 3), ("b", "other", "a", "k"): (4, 1)} or \
        set(got) == {("b", "ref", "a", "k"), ("a", "k", "b", "ref")}
    assert got[("b", "ref", "a", "k")] == (4, 4)


def test_approx_distinct_keys_bound(spark):
    df = spark.range(50_000).select((F.col("id") % 20_011).alias("a"), (F.col("id") % 3).alias("b"))
    exact = df.distinct().count()
    got = sketches.approx_distinct_keys(df, ["a", "b"]).first()
    assert got.n_rows == 50_000 and abs(got.approx_distinct_keys - exact) <= 0.05 * exact


def test_heavy_values_bound(spark):
    # value 0 holds 30%, 1 holds 6%, 2 holds 4.5%, the rest are spread thin
    df = spark.range(40_000).select(
        F.when(F.col("id") < 12_000, 0).when(F.col("id") < 14_400, 1).when(F.col("id") < 16_200, 2)
        .otherwise(F.col("id")).alias("v")
    )
    got = {r.value: r.est_rows for r in sketches.heavy_values(df, "v").collect()}
    assert "0" in got and "1" in got and all(v in ("0", "1", "2") for v in got)
    assert abs(got["0"] - 12_000) <= 400 and abs(got["1"] - 2_400) <= 400


def test_orphan_estimate_bound(spark):
    child = spark.range(30_000).select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.col("id") % 9_000).alias("f")
    )
    parent = spark.range(0, 9_000, 3).select(F.col("id").alias("p"))
    exact = reference_profile(child, "f", parent, "p").first().orphan_rows
    got = sketches.approx_orphan_counts([Reference(child, "f", parent, "p", (("name", "f"),))]).first()
    assert got.child_rows == 30_000
    assert abs(got.est_orphan_rows - exact) <= 0.03 * exact + 0.001 * 30_000


def test_normalization():
    assert _normalize(" ÉS469 ") == _normalize("ÉS469") == "és469"
    assert _normalize("ＡＢ") == "ab"
    assert _normalize("Straße") == "strasse"
    assert _normalize("A B") == "a b"
    assert _normalize(None) is None


def test_text_variants_and_fixable_orphans(spark):
    carriers = spark.createDataFrame(
        [("AB1",), ("ab1",), (" AB1",), ("ÉS2",), ("ÉS2",), ("Z9",), ("Z9",), (None,)], "code string"
    )
    got = {r.normalized_code: (r.variants, r.n_rows) for r in textkeys.text_key_variants(carriers, "code").collect()}
    assert got == {"ab1": ([" AB1", "AB1", "ab1"], 3), "és2": (["ÉS2", "ÉS2"], 2)}
    shipments = spark.createDataFrame([("AB1 ",), ("AB1 ",), ("Q7",), ("Z9",), (None,)], "code string")
    fixes = {r.code: (r.normalized_code, r.child_rows, r.candidates) for r in textkeys.fixable_orphans(shipments, "code", carriers, "code").collect()}
    assert fixes == {"AB1 ": ("ab1", 2, [" AB1", "AB1", "ab1"]), "Q7": ("q7", 1, [])}


def test_candidate_keys_in_small_passes(spark):
    df = spark.createDataFrame(ROWS, "id int, code string, grp int, x double, maybe int")
    got = sorted(r.key_columns for r in discovery.candidate_keys(df, ignore=(), sets_per_pass=2).collect())
    assert got == brute_keys(ROWS)


def test_declared_against_discovered(spark, data_dir):

    rows = {r.tableName: r for r in declared_vs_discovered_keys(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert rows["depots"].declared_key == ["depot_id"] and rows["depots"].declared_key_holds is False
    for r in rows.values():
        if r.declared_key_holds:
            assert r.suggestion == "keep"
        else:
            assert r.suggestion == ("+".join(r.candidate_keys[0]) if r.candidate_keys else "none")
