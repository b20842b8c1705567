"""Keys, dependencies and references found in random small tables made up for the tests, against
trying every combination; typing errors and differences against plain recounts."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from keyaudit.operators import column_sets, discovery
from keyaudit.operators.column_references import composite_references
from keyaudit.operators.column_sets import column_dependencies, smallest_keys
from keyaudit.operators.differences import differing_rows
from keyaudit.operators.typing_errors import near_values

SCHEMA = "a int, b long, c string, d double, e int"


def _rows(seed, count=60):
    pick = random.Random(seed)
    rows = []
    for k in range(count):
        a, b = pick.randrange(12), pick.randrange(9)
        rows.append((a, b, pick.choice(["x", "X", "x ", None, "y"]), a / 2 if pick.random() < 0.9 else None, k if pick.random() < 0.97 else 3))
    return rows


def _errors(rows, places):
    values = [tuple(r[k] for k in places) for r in rows]
    return sum(None in v for v in values) + len(values) - len(set(values))


@pytest.mark.parametrize("seed, share", [(1, 0.05), (2, 0.3), (3, 0)])
def test_smallest_keys_equal_trying_all_sets(spark, seed, share):
    rows, wanted = _rows(seed), {}
    for places in (p for width in range(1, 6) for p in combinations(range(5), width)):
        if not any(set(p) < set(places) for p in wanted) and _errors(rows, places) <= share * len(rows):
            wanted[places] = _errors(rows, places)
    found = smallest_keys(spark.createDataFrame(rows, SCHEMA), list("abcde"), share)
    assert found == {tuple("abcde"[k] for k in places): n for places, n in wanted.items()}
    assert smallest_keys(spark.createDataFrame([], SCHEMA), list("abcde"), share) == {}


@pytest.mark.parametrize("seed, share", [(1, 0.1), (4, 0.4)])
def test_dependencies_equal_trying_all_sets(spark, seed, share):
    rows, wanted = _rows(seed), {}
    for column in range(5):
        others = [k for k in range(5) if k != column]
        for places in (p for width in range(5) for p in combinations(others, width)):
            groups = defaultdict(Counter)
            for r in rows:
                groups[tuple(r[k] for k in places)][r[column]] += 1
            left_out = len(rows) - sum(max(g.values()) for g in groups.values())
            if left_out <= share * len(rows) and not any(set(p) < set(places) for p, c in wanted if c == column):
                wanted[places, column] = left_out
    found = column_dependencies(spark.createDataFrame(rows, SCHEMA), list("abcde"), share)
    assert found == {(tuple("abcde"[k] for k in places), "abcde"[column]): n for (places, column), n in wanted.items()}
    assert column_dependencies(spark.createDataFrame([], SCHEMA), list("abcde"), share) == {}


def test_nearly_unique_sets_compare_only_repeating_rows(spark, monkeypatch):
    rows = [(k, k % 7) for k in range(300)] + [(5, 0), (5, 5), (None, 1), (None, 2)]
    compared = []

    def watched(df, names, columns, count):
        compared.append((names, df.count()))
        return counted(df, names, columns, count)

    counted = column_sets._exceptions_of
    monkeypatch.setattr(column_sets, "_exceptions_of", watched)
    found = column_dependencies(spark.createDataFrame(rows, "a int, b int"), ["a", "b"], 0.1)
    assert found == {(("a",), "b"): 2} and compared == [(("a",), 5)]


def test_references_of_several_columns_equal_trying_all_pairs(spark):
    pick = random.Random(6)
    parent = [(k // 4, k % 4, "pq"[k % 2]) for k in range(40)] + [(None, 1, "p")]
    child = [(*pick.choice(parent[:40])[::-1], pick.randrange(4)) for _ in range(50)] + [("p", None, 1, 2), ("z", 1, 1, 1)]
    schemas = {"parent": "x int, y int, z string", "child": "u string, v long, w int, t int"}
    rows, kinds = {"parent": parent, "child": child}, {"parent": "iis", "child": "siii"}
    names = {name: [c.split()[0] for c in schemas[name].split(", ")] for name in schemas}
    wanted = set()
    for c, p in ((c, p) for c in rows for p in rows):
        for width in (2, 3, 4):
            for own in combinations(range(len(names[c])), width):
                for other in permutations(range(len(names[p])), width):
                    same = [kinds[c][i] == kinds[p][j] and (c != p or i != j) for i, j in zip(own, other, strict=True)]
                    held = {tuple(r[j] for j in other) for r in rows[p]}
                    values = [tuple(r[i] for i in own) for r in rows[c]]
                    matched, errors = sum(None not in v and v in held for v in values), _errors(rows[p], other)
                    if all(same) and 10 * matched >= 9 * len(values) and 10 * errors <= len(rows[p]):
                        pairs = tuple((names[c][i], names[p][j]) for i, j in zip(own, other, strict=True))
                        wanted.add((c, p, pairs, matched, errors))
    tables = {name: spark.createDataFrame(rows[name], schemas[name]) for name in rows}
    found = composite_references(tables)
    assert {(*r, matched, errors) for r, matched, _, errors in found} == wanted and len(found) == len(wanted) > 1


def test_more_values_are_compared_in_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(discovery, "VALUES_PER_TASK", 10, raising=False)
    found = discovery.inclusion_dependencies({"t": spark.range(95).selectExpr("id AS a", "id + 1 AS b")})
    assert {(r.child_column, r.covered_rows) for r in found.collect()} == {("a", 94), ("b", 94)}
    found.explain()
    assert re.search(r"hashpartitioning\(v#\d+L, 20\)", capsys.readouterr().out)


def test_values_one_typing_error_away(spark):
    missing = ["abc", "a", "", "ab c", "é1", "zzzz", "bac"]
    parents = ["abc", "abd", "ab", "abcd", "xabc", "acb", "b", "", "abc ", "e1", "é", "é12", None, "abd"]

    def apart(x, y):
        if len(x) == len(y):
            return sum(a != b for a, b in zip(x, y, strict=True))
        short, long_ = sorted((x, y), key=len)
        return 1 if len(long_) - len(short) == 1 and any(long_[:k] + long_[k + 1 :] == short for k in range(len(long_))) else 9

    wanted = {m: sorted({p for p in parents if p is not None and apart(m, p) == 1}) for m in missing}
    found = near_values(
        spark.createDataFrame([("g", m) for m in missing], "g string, value string"),
        spark.createDataFrame([("g", p) for p in parents] + [("other", "zzz")], "g string, value string"), "g",
    )
    assert {r.value: r.candidates for r in found.collect()} == {m: c for m, c in wanted.items() if c}


@pytest.mark.parametrize("levels", [(10, 20), (1,), ()])
def test_differences_equal_counting_all_rows(spark, levels):
    left, right = _rows(1), _rows(1)[5:] + _rows(1)[10:14] + _rows(2)[:3]
    counts = Counter(left), Counter(right)
    wanted = {(*r, counts[0][r], counts[1][r]) for r in {*left, *right} if counts[0][r] != counts[1][r]}
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (left, right)]
    assert {tuple(r) for r in differing_rows(*tables, ("left_rows", "right_rows"), levels).collect()} == wanted
    assert differing_rows(tables[0], tables[0], ("left_rows", "right_rows"), levels).count() == 0
