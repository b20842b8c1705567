"""Reading audited tables and key declarations.

Tables are read lazily from Parquet, one ``<name>.parquet`` file or folder per table in
a given folder. Only the columns a check selects are decoded (column pruning reaches the
scan), so a key audit of a wide table reads only its key columns.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyaudit.spec import ForeignKey, TableSpec


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where the folder holds a table; its name may be spelled in another case there."""
    path = os.path.join(folder, f"{name}.parquet")
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stored = [status.getPath().getName() for status in files.listStatus(root)]
    alike = [entry for entry in stored if entry.lower() == os.path.basename(path).lower()]
    if os.path.basename(path) in alike or len(alike) != 1:
        return path
    return os.path.join(folder, alike[0])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, lazily; names match ignoring case."""
    try:
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(table_path(spark, folder, name))


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet data stored at a path, or None if nothing is stored there yet.

    Any other failure to read is raised: taking it for an empty store would lose its rows.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The named tables of the folder, keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}


def specs_from_declarations(declarations: DataFrame) -> list[TableSpec]:
    """Turn a declarations table into table specs, in declaration order.

    The table has one row per declared column: ``decl_id``, ``table_name``,
    ``column_name``, ``col_pos``, ``key_role`` ('pk', 'fk' or null), ``parent_table`` and
    ``parent_column``. Tables come in the order of their first declaration, key columns
    by position; plain columns are ignored. Declarations are schema metadata, a few rows
    per table, so they are fetched to the driver to build the audit plan.
    """
    rows = declarations.select(
        "decl_id", "table_name", "column_name", "col_pos", "key_role", "parent_table", "parent_column"
    ).collect()
    first: dict[str, int] = {}
    for row in rows:
        first[row["table_name"]] = min(first.get(row["table_name"], row["decl_id"]), row["decl_id"])
    by_table: dict[str, list] = {name: [] for name in sorted(first, key=first.get)}
    for row in rows:
        if row["key_role"] in ("pk", "fk"):
            by_table[row["table_name"]].append(row)
    specs = []
    for name, decls in by_table.items():
        decls.sort(key=lambda r: (r["col_pos"], r["decl_id"]))
        pk = tuple(r["column_name"] for r in decls if r["key_role"] == "pk")
        fks = tuple(
            ForeignKey(r["column_name"], r["parent_table"], r["parent_column"])
            for r in decls
            if r["key_role"] == "fk"
        )
        specs.append(TableSpec(name, pk, fks))
    return specs


def read_declared(
    spark: SparkSession, folder: str, declarations: str = "key_declarations"
) -> tuple[list[TableSpec], dict[str, DataFrame]]:
    """Read the declarations table and every table it declares from one folder.

    Files, declarations and references may spell a table's name in different cases.
    """
    specs = specs_from_declarations(read_table(spark, folder, declarations))
    return specs, {spec.name: read_table(spark, folder, spec.name) for spec in specs}


def read_database(
    spark: SparkSession, database: str, declarations: str = "key_declarations"
) -> tuple[list[TableSpec], dict[str, DataFrame]]:
    """The declarations table of a catalog database and every table it declares.

    Names match ignoring case. A declared table that the database lacks is an error.
    """
    stored = {table.name.lower(): table.name for table in spark.catalog.listTables(database) if not table.isTemporary}
    specs = specs_from_declarations(spark.table(f"{database}.{declarations}"))
    missing = [spec.name for spec in specs if spec.name.lower() not in stored]
    if missing:
        raise ValueError(f"database {database} lacks the declared tables {', '.join(missing)}")
    return specs, {spec.name: spark.table(f"{database}.{stored[spec.name.lower()]}") for spec in specs}
