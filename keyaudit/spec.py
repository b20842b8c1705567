"""Declared keys and their binding to real table schemas.

A declaration names a table, its primary key columns and its foreign keys. Declarations
go stale: columns get renamed or dropped and names differ in case from the data. Binding
resolves each declared name against the schema of the DataFrame actually supplied,
ignoring case, and records what survives:

* primary key columns that do not exist are dropped; the rest is the key;
* a foreign key whose own column does not exist is dropped entirely (it neither adds
  errors nor counts in the rate's denominator);
* a foreign key whose column exists but whose target is not a surviving primary key
  column of the parent is *unchecked*: it adds no errors but still counts in the
  denominator;
* any other foreign key is *checked*.

Binding only reads schemas, so it starts no Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

CHECKED = "checked"
UNCHECKED = "unchecked"
MISSING = "missing"


@dataclass(frozen=True)
class ForeignKey:
    """One child column referencing one parent column."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's declared primary key (any number of columns) and foreign keys."""

    name: str
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "primary_key", tuple(self.primary_key))
        object.__setattr__(self, "foreign_keys", tuple(self.foreign_keys))


@dataclass(frozen=True)
class BoundForeignKey:
    """A declared foreign key after binding.

    ``column`` and ``parent_column`` carry the data's own spelling; ``parent_column`` is
    set only for a checked key. ``parent`` is the parent's declared table name.
    """

    declared: ForeignKey
    status: str
    column: str | None = None
    parent: str | None = None
    parent_column: str | None = None

    @property
    def counts_in_rate(self) -> bool:
        return self.status != MISSING


@dataclass(frozen=True)
class BoundTable:
    """A declared table bound to its DataFrame's schema."""

    spec: TableSpec
    key: tuple[str, ...]
    foreign_keys: tuple[BoundForeignKey, ...] = field(default_factory=tuple)
    key_status: tuple[tuple[str, bool], ...] = field(default_factory=tuple)

    @property
    def name(self) -> str:
        return self.spec.name

    @property
    def n_fks(self) -> int:
        """Declared foreign keys whose column exists: the rate's denominator factor."""
        return sum(1 for fk in self.foreign_keys if fk.counts_in_rate)

    @property
    def checked(self) -> tuple[BoundForeignKey, ...]:
        return tuple(fk for fk in self.foreign_keys if fk.status == CHECKED)


def _resolve(name: str, columns: Sequence[str]) -> str | None:
    lowered = name.lower()
    for column in columns:
        if column.lower() == lowered:
            return column
    return None


class TableLookup:
    """Case-insensitive access to named DataFrames."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = {name.lower(): df for name, df in tables.items()}

    def __contains__(self, name: str) -> bool:
        return name.lower() in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self._tables[name.lower()]
        except KeyError:
            raise ValueError(f"no data supplied for declared table {name!r}") from None


def bind(specs: Iterable[TableSpec], tables: Mapping[str, DataFrame]) -> list[BoundTable]:
    """Bind declarations to the supplied DataFrames' schemas, in declaration order.

    Raises ``ValueError`` naming the table when a foreign key targets a table that is not
    declared, or when a declared table has no DataFrame, before any Spark job runs.
    """
    specs = list(specs)
    lookup = TableLookup(tables)
    declared = {spec.name.lower(): spec for spec in specs}
    for spec in specs:
        for fk in spec.foreign_keys:
            if fk.parent.lower() not in declared:
                raise ValueError(
                    f"foreign key {spec.name}.{fk.column} references undeclared table {fk.parent!r}"
                )
    columns = {spec.name.lower(): list(lookup[spec.name].columns) for spec in specs}

    keys: dict[str, tuple[str, ...]] = {}
    key_status: dict[str, tuple[tuple[str, bool], ...]] = {}
    for spec in specs:
        resolved = [(_resolve(c, columns[spec.name.lower()]), c) for c in spec.primary_key]
        keys[spec.name.lower()] = tuple(dict.fromkeys(r for r, _ in resolved if r is not None))
        key_status[spec.name.lower()] = tuple((c, r is not None) for r, c in resolved)

    bound = []
    for spec in specs:
        fks = []
        for fk in spec.foreign_keys:
            column = _resolve(fk.column, columns[spec.name.lower()])
            parent = declared[fk.parent.lower()]
            if column is None:
                fks.append(BoundForeignKey(fk, MISSING))
                continue
            parent_key = keys[parent.name.lower()]
            target = _resolve(fk.parent_column, parent_key)
            if target is None:
                fks.append(BoundForeignKey(fk, UNCHECKED, column, parent.name))
            else:
                fks.append(BoundForeignKey(fk, CHECKED, column, parent.name, target))
        bound.append(
            BoundTable(spec, keys[spec.name.lower()], tuple(fks), key_status[spec.name.lower()])
        )
    return bound


def check_comparable(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> None:
    """Reject a reference between a text and a non-text column.

    Spark would cast one side implicitly and fail mid-job on values that do not parse;
    numeric widening (int to bigint) is allowed.
    """
    left = child.schema[column].dataType.typeName()
    right = parent.schema[parent_column].dataType.typeName()
    if (left == "string") != (right == "string"):
        raise TypeError(
            f"cannot compare {column} ({left}) with {parent_column} ({right}) exactly"
        )
