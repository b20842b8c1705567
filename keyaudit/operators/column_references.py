"""References of several columns that tables turn out to have, found by their values.

A reference can only hold if each of its column pairs does: nearly all values of the child
column occur in the parent column. From these pairs wider references are put together, and
one that fails is not widened. Whether parent rows can be told apart by the parent columns is
checked before any value is compared, as few sets of columns can do that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.operators.column_sets import key_errors
from keyaudit.operators.discovery import inclusion_dependencies
from keyaudit.operators.entity import any_null, values_as_text


class ColumnReference(NamedTuple):
    """Columns of a child table and those of a parent table that they may refer to."""

    child: str
    parent: str
    pairs: tuple[tuple[str, str], ...]

    @property
    def child_columns(self) -> list[str]:
        return [column for column, _ in self.pairs]

    @property
    def parent_columns(self) -> list[str]:
        return [column for _, column in self.pairs]


def matched_rows(tables: Mapping[str, DataFrame], references: Sequence[ColumnReference]) -> dict[ColumnReference, int]:
    """The child rows of each reference whose values, all non-null, a parent row holds together.

    References are compared one by one, as a task holds all values that it reads for them.
    """
    found = {}
    for r in references:
        child, parent = (
            tables[name].where(~any_null(columns)).select(F.lit(is_child).alias("child"), values_as_text(columns).alias("value"))
            for name, columns, is_child in ((r.child, r.child_columns, True), (r.parent, r.parent_columns, False))
        )
        held = child.union(parent).groupBy("value").agg(F.count_if("child").alias("rows"), F.bool_or(~F.col("child")).alias("matched"))
        found[r] = held.where("matched").agg(F.sum("rows")).first()[0] or 0
    return found


def _wider(references: Sequence[ColumnReference], order: Mapping[str, Sequence[str]]) -> list[ColumnReference]:
    """References one pair wider of which every smaller part is given."""
    known = set(references)
    single = {}
    for reference in references:
        single.setdefault(reference[:2], set()).update(reference.pairs)
    grown = []
    for reference in references:
        places = {column: k for k, column in enumerate(order[reference.child])}
        for pair in single[reference[:2]]:
            if places[pair[0]] > places[reference.pairs[-1][0]] and pair[1] not in reference.parent_columns:
                wider = ColumnReference(*reference[:2], (*reference.pairs, pair))
                if all(ColumnReference(*reference[:2], part) in known for part in combinations(wider.pairs, len(wider.pairs) - 1)):
                    grown.append(wider)
    return sorted(set(grown))


def composite_references(
    tables: Mapping[str, DataFrame], coverage: float = 0.9, parent_share: float = 0.1, ignore: Sequence[str] = ("row_id",)
) -> list[tuple[ColumnReference, int, int, int]]:
    """References of two or more columns that hold for at least ``coverage`` of all child rows.

    The key errors of the parent columns (rows with a null, surplus rows of repeated values)
    are at most ``parent_share`` of the parent's rows. Integers refer to integers and text to
    text. Returns each reference with its matched rows, child rows and parent errors.
    """
    sizes = {name: df.count() for name, df in tables.items()}
    order = {name: [c for c in df.columns if c not in ignore] for name, df in tables.items()}
    least, most = Fraction(str(coverage)), Fraction(str(parent_share))
    single = inclusion_dependencies(tables, coverage, ignore).collect()
    open_ = [
        ColumnReference(row["child_table"], row["parent_table"], ((row["child_column"], row["parent_column"]),))
        for row in single if row["covered_rows"] >= least * sizes[row["child_table"]]
    ]
    errors: dict[tuple[str, tuple[str, ...]], int] = {}
    found = []
    while open_ := _wider(open_, order):
        for name, df in tables.items():
            sets = {tuple(c for c in order[name] if c in r.parent_columns) for r in open_ if r.parent == name}
            found_keys = key_errors(df, sorted(sets), sizes[name], int(most * sizes[name]))
            errors |= {(name, names): n for names, n in found_keys.items()}

        def parent_errors(r: ColumnReference) -> int | None:
            return errors.get((r.parent, tuple(c for c in order[r.parent] if c in r.parent_columns)))

        matched = matched_rows(tables, [r for r in open_ if parent_errors(r) is not None])
        holding = {r: n for r, n in matched.items() if n >= least * sizes[r.child]}
        found += [(r, n, sizes[r.child], parent_errors(r)) for r, n in holding.items()]
        # Where the parent columns are no key yet, wider ones may be.
        open_ = [r for r in open_ if r in holding or r not in matched]
    return found
