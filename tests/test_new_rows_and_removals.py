"""Incremental audits, delete impact and consistent exports on small random tables made up for
the tests, against full audits and plain recounts."""

import os
import random
from collections import Counter

import pytest

from keyaudit import ForeignKey, TableSpec, quality_report
from keyaudit.operators.consistent import export_consistent
from keyaudit.operators.delete_impact import delete_impact
from keyaudit.operators.increments import audit_batch

SPECS = (
    TableSpec("team", ("name",)),
    TableSpec("person", ("id",), (ForeignKey("team", "team", "name"), ForeignKey("boss", "person", "id"))),
    TableSpec("task", ("person", "no"), (ForeignKey("person", "person", "id"),)),
    TableSpec("note"),
)
SCHEMAS = {
    "team": "row int, name string", "person": "row int, id long, team string, boss long", "task": "row int, person long, no int", "note": "row int",
}


def _rows(seed, count):
    pick = random.Random(seed)

    def one(values):
        return pick.choice([*values, None])

    return {
        "team": [(k, one("abcdefgh")) for k in range(count // 4)],
        "person": [(k, one(range(count)), one("abcdefghij"), one(range(count))) for k in range(count)],
        "task": [(k, one(range(count)), one(range(3))) for k in range(2 * count)],
        "note": [(k,) for k in range(count // 3)],
    }


def _tables(spark, rows):
    return {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in rows}


def test_batches_add_up_to_a_full_audit(spark, scratch):
    store, seen = os.path.join(scratch, "store"), {name: [] for name in SCHEMAS}
    for number, count in enumerate((12, 0, 20, 7)):
        new = _rows(number, count)
        parents = {name: Counter(r[1] for r in seen[name]) for name in ("team", "person")}
        earlier = seen
        seen = {name: seen[name] + new[name] for name in seen}
        now = {name: Counter(r[1] for r in seen[name]) for name in ("team", "person")}
        found = {r.tableName: r for r in audit_batch(_tables(spark, new), SPECS, store, f"day {number}").collect()}
        full = quality_report(_tables(spark, seen), SPECS).collect()
        assert {tuple(r) for r in full} == {tuple(r)[:4] for r in found.values()}
        references = [("person", 2, "team"), ("person", 3, "person"), ("task", 1, "person")]
        for name in SCHEMAS:
            values = [(r[k], parent) for child, k, parent in references if child == name for r in earlier[name] if r[k] is not None]
            assert found[name].new_rows == len(new[name])
            assert found[name].healed_rows == sum(not parents[p][v] and now[p][v] > 0 for v, p in values)
            assert found[name].newly_ambiguous_rows == sum(parents[p][v] < 2 <= now[p][v] for v, p in values)
    with pytest.raises(ValueError, match="day 2"):
        audit_batch(_tables(spark, new), SPECS, store, "day 2")


def test_runs_that_stopped_midway_do_not_count(spark, scratch):
    store, rows = os.path.join(scratch, "store"), _rows(5, 10)
    audit_batch(_tables(spark, rows), SPECS, store, "first")
    # Counts without totals, as a stopped run leaves them.
    left = spark.read.parquet(os.path.join(store, "counts")).drop("run")
    left.write.parquet(os.path.join(store, "counts", "run=stopped"))
    found = audit_batch(_tables(spark, _rows(6, 10)), SPECS, store, "second").collect()
    both = {name: rows[name] + more for name, more in _rows(6, 10).items()}
    assert {tuple(r)[:4] for r in found} == {tuple(r) for r in quality_report(_tables(spark, both), SPECS).collect()}


def test_delete_impact_equals_deleting_each_root(spark):
    rows = _rows(3, 30)
    wanted = set()
    for root in {name for _, name in rows["team"] if name}:
        people, direct = set(), {r[0] for r in rows["person"] if r[2] == root}
        more = direct
        while more - people:
            people |= more
            ids = {r[1] for r in rows["person"] if r[0] in people} - {None}
            more = {r[0] for r in rows["person"] if r[3] in ids}
        tasks = sum(r[1] in ids for r in rows["task"]) if people else 0
        wanted |= {(root, "person", len(direct), len(people))} if people else set()
        wanted |= {(root, "task", 0, tasks)} if tasks else set()
    number = {name: k for k, name in enumerate("abcdefghij")}
    tables = _tables(spark, rows)
    numbered = {"team": tables["team"].replace({k: str(v) for k, v in number.items()}, subset=["name"]), "task": tables["task"]}
    numbered["person"] = tables["person"].replace({k: str(v) for k, v in number.items()}, subset=["team"])
    found = delete_impact(numbered, SPECS, "team", "name").collect()
    assert {("abcdefghij"[r[0]], *r[1:]) for r in found} == wanted


def test_exported_rows_are_consistent_and_none_is_lost(spark, scratch):
    rows = _rows(8, 60)
    rows["person"] += rows["person"][:5]  # rows stored twice
    specs = SPECS[:3]
    order = {spec.name: ["row"] for spec in specs}
    written = export_consistent({n: df for n, df in _tables(spark, rows).items() if n != "note"}, specs, order, os.path.join(scratch, "out"))
    kept = {}
    for spec in specs:
        found = written[spec.name].collect()
        assert Counter(tuple(r)[:-1] for r in found) == Counter(rows[spec.name])
        kept[spec.name] = [r for r in found if r.reason == "kept"]
        keys = [tuple(r[c] for c in spec.primary_key) for r in kept[spec.name]]
        complete = {tuple(r[c] for c in spec.primary_key) for r in found} - {k for k in keys if None in k}
        assert len(set(keys)) == len(keys) and all(None not in k for k in keys) and set(keys) <= complete
    # The kept rows are as many as possible: removing by hand until nothing is missing leaves the same.
    left = {}
    for spec in specs:
        first = {}
        for r in sorted(written[spec.name].collect(), key=lambda r: r.row):
            key = tuple(r[c] for c in spec.primary_key)
            if None not in key:
                first.setdefault(key, r)
        left[spec.name] = list(first.values())
        before = None
        while before != len(left[spec.name]):
            before = len(left[spec.name])
            for fk in spec.foreign_keys:
                held = {r[fk.parent_column] for r in left[fk.parent]} | {None}
                left[spec.name] = [r for r in left[spec.name] if r[fk.column] in held]
        assert Counter(r.row for r in left[spec.name]) == Counter(r.row for r in kept[spec.name])


def test_references_in_a_circle_are_refused(spark):
    specs = (TableSpec("a", ("x",), (ForeignKey("y", "b", "x"),)), TableSpec("b", ("x",), (ForeignKey("y", "a", "x"),)))
    tables = {name: spark.createDataFrame([(1, 1)], "x int, y int") for name in "ab"}
    with pytest.raises(ValueError, match="cycle"):
        export_consistent(tables, specs, {"a": ["x"], "b": ["x"]}, "unused")
