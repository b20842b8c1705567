"""The smallest sets of columns, of any width, that identify a table's rows well enough or
determine another column.

The search goes from single columns to wider sets, and a set that does the job is not grown.
Most sets are far from it, which sketches of their distinct values show in one scan for many
sets, without a shuffle. Only the others are counted exactly, several of them in one grouping.

A key search also stops where nulls alone exceed the allowed errors, since a wider set has at
least as many rows with a null. For a column that others may determine, each further value
beside an equal set of values is an exception at least, so the difference of two distinct
counts is a lower bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.operators.entity import any_null
from keyaudit.sources.checkpoints import materialize

#: Sets counted in one grouping, which multiplies the rows read as often, and sets in one scan of sketches.
SETS_PER_PASS, SKETCHES_PER_SCAN = 8, 64
#: A sketch of 2**16 registers is off by 0.4 percent on average; ten times that is never seen.
_REGISTERS, _MARGIN = 16, 0.04
#: Shares of distinct values from which a set has many, and from which most occur once.
MANY_VALUES, MOSTLY_UNIQUE = 0.25, 0.8
#: Values that one task compares, which bounds its memory.
ENTRIES_PER_TASK = 1 << 18

ColumnSet = tuple[str, ...]


def _grouped(df: DataFrame, sets: Sequence[ColumnSet]) -> tuple[DataFrame, dict[ColumnSet, int]]:
    """The number of rows ``_n`` per value of every set, and the number that ``_set`` gives each."""
    columns = list(dict.fromkeys(c for names in sets for c in names))
    # The n-th bit from the left of a grouping's number tells that column n is not part of it.
    numbers = {names: sum(1 << (len(columns) - 1 - k) for k, c in enumerate(columns) if c not in names) for names in sets}
    groups = df.groupingSets([list(names) for names in sets], *columns)
    return groups.agg(F.grouping_id().alias("_set"), F.count("*").alias("_n")), numbers


def _sketched(df: DataFrame, sets: Sequence[ColumnSet]) -> dict[ColumnSet, tuple[int, int]]:
    """For each set, the rows with a null in it and about how many values it has."""
    sketched: dict[ColumnSet, tuple[int, int]] = {}
    for start in range(0, len(sets), SKETCHES_PER_SCAN):
        part = sets[start : start + SKETCHES_PER_SCAN]
        measures = []
        for k, names in enumerate(part):
            value = F.xxhash64(*names, *(F.col(c).isNull() for c in names))
            measures += [
                F.count_if(any_null(names)).alias(f"nulls_{k}"),
                F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(_REGISTERS))).alias(f"distinct_{k}"),
            ]
        found = df.agg(*measures).first()
        sketched |= {names: (found[f"nulls_{k}"], found[f"distinct_{k}"]) for k, names in enumerate(part)}
    return sketched


def _repeating_rows(df: DataFrame, names: ColumnSet) -> DataFrame:
    """The rows whose values of the set other rows have too, and by chance a few more.

    Only 40 bits of a value's hash are shuffled to find them. Rows with equal values have equal
    hashes, so none is missed.
    """
    place = F.shiftrightunsigned(F.xxhash64(*names), 24)
    repeated = df.groupBy(place.alias("_place")).agg(F.count("*").alias("_n")).where("_n > 1").select("_place")
    return df.withColumn("_place", place).join(materialize(repeated), "_place", "left_semi").drop("_place")


def key_errors(df: DataFrame, sets: Sequence[ColumnSet], rows: int, limit: int) -> dict[ColumnSet, int | None]:
    """The errors of the sets that have at most ``limit``; None where nulls alone are more.

    Errors are the rows with a null in the set plus the surplus rows of its repeated values.
    Each set is grouped by itself, as a task holds the values of all sets grouped together.
    """
    sketched, errors = _sketched(df, sets), {}
    for names, (nulls, distinct) in sketched.items():
        if nulls > limit:
            errors[names] = None
        elif nulls + rows - distinct * (1 + _MARGIN) <= limit:
            groups = _repeating_rows(df, names).groupBy(*names).agg((F.count("*") - 1).alias("_n"))
            found = nulls + (groups.agg(F.sum("_n")).first()[0] or 0)
            if found <= limit:
                errors[names] = found
    return errors


def wider_sets(open_: Iterable[ColumnSet], columns: Sequence[str]) -> list[ColumnSet]:
    """Sets one column wider of which every smaller part is open."""
    known, place = set(open_), {c: k for k, c in enumerate(columns)}
    grown = {(*names, c) for names in known for c in columns if not names or place[c] > place[names[-1]]}
    return sorted((s for s in grown if all(part in known for part in combinations(s, len(s) - 1))), key=lambda s: [place[c] for c in s])


def smallest_keys(df: DataFrame, columns: Sequence[str], share: float = 0.0) -> dict[ColumnSet, int]:
    """The keys of which no smaller part is a key, with their errors.

    A set of columns is a key if its errors (rows with a null in it, and surplus rows of
    repeated values, null equal to null) are at most ``share`` of all rows. An empty table has
    none. What reaches the driver is a few numbers for every set examined.
    """
    rows = df.count()
    limit = int(Fraction(str(share)) * rows)
    keys: dict[ColumnSet, int] = {}
    sets = [(c,) for c in columns] if rows else []
    while sets:
        errors = key_errors(df, sets, rows, limit)
        keys |= {names: n for names, n in errors.items() if n is not None}
        sets = wider_sets((names for names in sets if names not in errors), columns)
    return keys


def exceptions(df: DataFrame, pairs: Sequence[tuple[ColumnSet, str]]) -> dict[tuple[ColumnSet, str], int]:
    """For each set and column, the fewest rows to leave out so that the set determines the column."""
    counted: dict[tuple[ColumnSet, str], int] = {}
    wholes: dict[frozenset[str], list[tuple[ColumnSet, str]]] = {}
    for names, column in pairs:
        wholes.setdefault(frozenset((*names, column)), []).append((names, column))
    groups_of = list(wholes.values())
    for start in range(0, len(groups_of), SETS_PER_PASS):
        part = groups_of[start : start + SETS_PER_PASS]
        groups, number = _grouped(df, [(*members[0][0], members[0][1]) for members in part])
        columns = [c for c in groups.columns if c not in ("_set", "_n")]
        # A group counts once for each of its columns that the others may determine.
        asked, tasks = [], F.lit(None)
        for members in part:
            tasks = F.when(F.col("_set") == number[(*members[0][0], members[0][1])], F.array(*(F.lit(len(asked) + k) for k in range(len(members))))).otherwise(tasks)
            asked += members
        split = groups.withColumn("_pair", F.explode(tasks))
        for c in columns:
            split = split.withColumn(c, F.when(~F.col("_pair").isin([k for k, (_, column) in enumerate(asked) if column == c]), F.col(c)))
        left_out = split.groupBy("_pair", *columns).agg((F.sum("_n") - F.max("_n")).alias("_n")).groupBy("_pair").agg(F.sum("_n").alias("rows"))
        counted |= dict.fromkeys(asked, 0) | {asked[row["_pair"]]: row["rows"] for row in left_out.collect()}
    return counted


def _exceptions_of(df: DataFrame, names: ColumnSet, columns: Sequence[str], rows: int) -> dict[tuple[ColumnSet, str], int]:
    """``exceptions`` of one set with many values: its rows are shuffled once for all columns."""
    dealt = df.select(*names, *columns).repartition(1 + rows * len(columns) // ENTRIES_PER_TASK, *names)
    entries = [
        F.struct(F.lit(k).alias("_column"), *(F.when(F.lit(c == column), F.col(c)).alias(f"_{n}") for n, c in enumerate(columns)))
        for k, column in enumerate(columns)
    ]
    values = dealt.select(*names, F.inline(F.array(*entries)))
    groups = values.groupBy(*names, "_column", *(f"_{n}" for n in range(len(columns)))).agg(F.count("*").alias("_n"))
    left_out = groups.groupBy(*names, "_column").agg((F.sum("_n") - F.max("_n")).alias("_n")).groupBy("_column").agg(F.sum("_n").alias("rows"))
    return {(names, column): 0 for column in columns} | {(names, columns[row["_column"]]): row["rows"] for row in left_out.collect()}


def column_dependencies(df: DataFrame, columns: Sequence[str], share: float = 0.0) -> dict[tuple[ColumnSet, str], int]:
    """The smallest sets of columns that determine another column, with their exceptions.

    A set determines a column if at most ``share`` of all rows must be left out for rows equal
    in the set to be equal in the column, null equal to null. The empty set determines a column
    that nearly always has the same value. An empty table has no dependencies.
    """
    rows = df.count()
    limit = int(Fraction(str(share)) * rows)
    found: dict[tuple[ColumnSet, str], int] = {}
    values: dict[frozenset[str], int] = {frozenset(): 1}
    open_: dict[str, list[ColumnSet]] = {column: [()] for column in columns} if rows else {}
    while open_:
        wanted = {frozenset((*names, column)) for column, sets in open_.items() for names in sets} - set(values)
        sketched = _sketched(df, [tuple(c for c in columns if c in names) for names in wanted])
        values |= {frozenset(names): distinct for names, (_, distinct) in sketched.items()}
        likely = [
            (names, column) for column, sets in open_.items() for names in sets
            if values[frozenset((*names, column))] * (1 - _MARGIN) - values[frozenset(names)] * (1 + _MARGIN) <= limit
        ]
        # Few values are counted before they are shuffled. Where most values occur once, only the
        # rows of the others can be exceptions.
        many: dict[ColumnSet, list[str]] = {}
        for names, column in likely:
            if values[frozenset((*names, column))] >= MANY_VALUES * rows and names:
                many.setdefault(names, []).append(column)
        counted = exceptions(df, [(names, column) for names, column in likely if column not in many.get(names, ())])
        for names, others in many.items():
            unique = values[frozenset(names)] >= MOSTLY_UNIQUE * rows
            counted |= _exceptions_of(_repeating_rows(df, names) if unique else df, names, others, rows)
        determined = {pair: n for pair, n in counted.items() if n <= limit}
        found |= determined
        grown = {
            column: wider_sets((names for names in sets if (names, column) not in determined), [c for c in columns if c != column])
            for column, sets in open_.items()
        }
        open_ = {column: sets for column, sets in grown.items() if sets}
    return found
