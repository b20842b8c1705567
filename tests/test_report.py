"""The report on five tables with known defects, the edge cases of the rules, and binding."""

import pytest
from library_tables import EXPECTED_REPORT, SPECS, tables
from pyspark.sql import functions as F

from keyaudit import audit
from keyaudit.spec import ForeignKey, TableSpec, bind


def report_rows(df):
    return sorted(tuple(r) for r in df.collect())


def one(spark, rows, schema, specs, threshold=0.01, **more):
    data = {"t": spark.createDataFrame(rows, schema), **more}
    return {r.tableName: r for r in audit.audit_counts(data, specs, threshold).collect()}


def test_known_report(spark):
    assert report_rows(audit.quality_report(tables(spark), SPECS)) == EXPECTED_REPORT


def test_known_counts(spark):
    counts = {r.tableName: r for r in audit.table_counts(tables(spark), SPECS).collect()}
    assert (counts["books"].null_rows, counts["books"].excess_rows, counts["books"].orphan_rows) == (1, 1, 2)
    assert (counts["members"].null_rows, counts["members"].excess_rows) == (1, 2)
    loans = counts["loans"]
    assert (loans.n_rows, loans.excess_rows, loans.n_fks, loans.orphan_rows, loans.ambiguous_rows) == (7, 0, 1, 2, 2)
    assert (counts["ratings"].null_rows, counts["ratings"].excess_rows) == (3, 2)


def test_partial_audits_agree_with_the_whole(spark):
    data = tables(spark)
    whole = audit.table_counts(data, SPECS)
    for part in (audit.entity_errors(data, SPECS), audit.referential_errors(data, SPECS)):
        assert sorted(part.collect()) == sorted(whole.select(*part.columns).collect())
    some = audit.quality_report(data, SPECS, only=["Loans", "books"])
    assert report_rows(some) == [r for r in EXPECTED_REPORT if r[0] in ("loans", "books")]


def test_report_is_lazy(spark):
    data = tables(spark)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building the report")
    audit.quality_report(data, SPECS)
    assert tracker.getJobIdsForGroup("build-only") == []
    spark.sparkContext.setJobGroup("other", "other")


@pytest.mark.parametrize(
    "keys, expected_nulls, expected_excess, rate",
    [
        ([None, None, 1, 2], 2, 1, 75.0),          # repeated null keys are charged twice
        ([None, None, None], 3, 2, 166.6),          # so the entity rate can pass 100
        ([7, 7, 7, 8], 0, 2, 50.0),                 # a group of n costs n - 1
    ],
)
def test_entity_rules(spark, keys, expected_nulls, expected_excess, rate):
    r = one(spark, [(k,) for k in keys], "k int", [TableSpec("t", ("k",))])["t"]
    assert (r.null_rows, r.excess_rows, r.entityError) == (expected_nulls, expected_excess, rate)


def test_null_reference_is_orphan_and_ambiguity_costs_once(spark):
    parent = spark.createDataFrame([(v,) for v in [1, 2, 2, 2, None, None]], "p int")
    specs = [TableSpec("t", (), (ForeignKey("f", "parent", "p"),)), TableSpec("parent", ("p",))]
    r = one(spark, [(v,) for v in [1, 2, 2, 9, None, None]], "f int", specs, parent=parent)["t"]
    assert (r.orphan_rows, r.ambiguous_rows, r.referentialError) == (3, 2, 83.3)


def test_each_reference_counts_separately(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,), (4,)], "p int")
    specs = [
        TableSpec("t", ("id",), (ForeignKey("a", "parent", "p"), ForeignKey("b", "parent", "p"))),
        TableSpec("parent", ("p",)),
    ]
    rows = [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 9, 9)]
    r = one(spark, rows, "id int, a int, b int", specs, parent=parent)["t"]
    assert (r.referential_errors, r.n_fks, r.referentialError) == (2, 2, 25.0)


def test_reference_to_non_key_column_dilutes_only(spark):
    parent = spark.createDataFrame([(1, 5), (2, 6), (3, 7), (4, 8)], "p int, other int")
    specs = [
        TableSpec("t", ("id",), (ForeignKey("a", "parent", "p"), ForeignKey("b", "parent", "other"))),
        TableSpec("parent", ("p",)),
    ]
    rows = [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 9, 0)]
    r = one(spark, rows, "id int, a int, b int", specs, parent=parent)["t"]
    assert (r.referential_errors, r.n_fks, r.referentialError) == (1, 2, 12.5)


def test_missing_reference_column_leaves_the_rate(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,), (4,)], "p int")
    specs = [
        TableSpec("t", ("id",), (ForeignKey("gone", "parent", "p"), ForeignKey("b", "parent", "p"))),
        TableSpec("parent", ("p",)),
    ]
    rows = [(1, 1), (2, 2), (3, 3), (4, 9)]
    r = one(spark, rows, "id int, b int", specs, parent=parent)["t"]
    assert (r.referential_errors, r.n_fks, r.referentialError) == (1, 1, 25.0)


@pytest.mark.parametrize(
    "n_rows, excess, threshold, rate, verdict",
    [
        (100, 1, 0.01, 1.0, "Y"),      # exactly at the threshold passes
        (2000, 21, 0.01, 1.0, "N"),    # 1.05% prints as 1.0 but fails
        (100, 29, 0.29, 29.0, "Y"),    # exact comparison, no floating error
    ],
)
def test_threshold_is_strict_and_exact(spark, n_rows, excess, threshold, rate, verdict):
    keys = [(k,) for k in range(n_rows - excess)] + [(0,)] * excess
    r = one(spark, keys, "k int", [TableSpec("t", ("k",))], threshold)["t"]
    assert (r.entityError, r.OK) == (rate, verdict)


def test_empty_table(spark):
    r = one(spark, [], "k int", [TableSpec("t", ("k",))])["t"]
    assert (r.n_rows, r.entityError, r.referentialError, r.OK) == (0, 0.0, 0.0, "Y")


def test_reference_to_empty_parent(spark):
    parent = spark.createDataFrame([], "p int")
    specs = [TableSpec("t", (), (ForeignKey("f", "parent", "p"),)), TableSpec("parent", ("p",))]
    r = one(spark, [(1,), (2,)], "f int", specs, parent=parent)["t"]
    assert (r.orphan_rows, r.referentialError) == (2, 100.0)


def test_self_reference_does_not_cascade(spark):
    specs = [TableSpec("t", ("id",), (ForeignKey("boss", "t", "id"),))]
    r = one(spark, [(1, None), (2, 1), (3, 9), (4, 3)], "id int, boss int", specs)["t"]
    assert (r.orphan_rows, r.referentialError) == (2, 50.0)


def test_no_surviving_key_column(spark):
    r = one(spark, [(1,), (2,)], "x int", [TableSpec("t", ("gone",))])["t"]
    assert r.entityError is None and (r.referentialError, r.OK) == (0.0, "Y")


def test_reference_to_part_of_composite_key(spark):
    parent = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "a int, b int")
    specs = [TableSpec("t", (), (ForeignKey("f", "parent", "a"),)), TableSpec("parent", ("a", "b"))]
    rows = one(spark, [(1,), (2,)], "f int", specs, parent=parent)
    assert rows["parent"].entityError == 0.0
    assert rows["t"].referentialError == 50.0


def test_undeclared_parent_fails_before_any_job(spark):
    specs = [TableSpec("t", ("k",), (ForeignKey("k", "Nowhere", "k"),))]
    with pytest.raises(ValueError, match="Nowhere"):
        audit.quality_report({"t": spark.createDataFrame([(1,)], "k int")}, specs)


def test_names_bind_ignoring_case(spark):
    parent = spark.createDataFrame([(1,), (2,)], "Depot_ID int")
    child = spark.createDataFrame([(1, 1), (2, 5)], "ID int, depot int")
    specs = [TableSpec("Child", ("id",), (ForeignKey("DEPOT", "depots", "depot_id"),)), TableSpec("Depots", ("depot_id",))]
    bound = bind(specs, {"child": child, "depots": parent})
    assert bound[0].key == ("ID",) and bound[0].checked[0].column == "depot"
    report = sorted(audit.quality_report({"child": child, "depots": parent}, specs).collect())
    assert [r.tableName for r in report] == ["Child", "Depots"]
    assert report[0].referentialError == 50.0


def test_text_and_number_keys_do_not_mix(spark):
    parent = spark.createDataFrame([("1",)], "p string")
    specs = [TableSpec("t", (), (ForeignKey("f", "parent", "p"),)), TableSpec("parent", ("p",))]
    with pytest.raises(TypeError):
        audit.quality_report({"t": spark.createDataFrame([(1,)], "f int"), "parent": parent}, specs)


def test_text_keys_compare_exactly(spark):
    rows = [("AB",), ("ab",), ("AB ",), ("É",), ("É",), ("AB",)]
    r = one(spark, rows, "k string", [TableSpec("t", ("k",))])["t"]
    assert r.excess_rows == 1


def test_floating_keys_group_nan_and_signed_zero(spark):
    rows = [(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (1.5,)]
    r = one(spark, rows, "k double", [TableSpec("t", ("k",))])["t"]
    assert r.excess_rows == 2


def test_report_keeps_double_rates(spark):
    report = audit.quality_report(tables(spark), SPECS)
    assert dict(report.dtypes)["entityError"] == "double"
    assert report.where(F.col("tableName") == "loans").first().referentialError == 57.1
