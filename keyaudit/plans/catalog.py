"""The logistics store's keys, given as values, and helpers shared by its jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit.sources.tables import read_declared, read_tables
from keyaudit.spec import ForeignKey, TableSpec

# The logistics store's declared primary keys and foreign keys. The parcel_scans.depot_id
# reference targets depots.depot_code, which is no key of depots: it is declared but
# never checked, and still counts in parcel_scans' referential denominator.
LOGISTICS_KEYS = (
    TableSpec("depots", ("depot_id",)),
    TableSpec("carriers", ("carrier_code",)),
    TableSpec(
        "staff",
        ("staff_id",),
        (ForeignKey("manager_id", "staff", "staff_id"), ForeignKey("depot_id", "depots", "depot_id")),
    ),
    TableSpec(
        "routes",
        ("route_no", "leg_no"),
        (ForeignKey("from_depot", "depots", "depot_id"), ForeignKey("to_depot", "depots", "depot_id")),
    ),
    TableSpec(
        "shipments",
        ("shipment_id",),
        (
            ForeignKey("depot_id", "depots", "depot_id"),
            ForeignKey("carrier_code", "carriers", "carrier_code"),
            ForeignKey("route_no", "routes", "route_no"),
            ForeignKey("staff_id", "staff", "staff_id"),
        ),
    ),
    TableSpec(
        "parcels",
        ("shipment_id", "parcel_seq"),
        (ForeignKey("shipment_id", "shipments", "shipment_id"), ForeignKey("depot_id", "depots", "depot_id")),
    ),
    TableSpec(
        "parcel_scans",
        ("scan_id",),
        (
            ForeignKey("shipment_id", "shipments", "shipment_id"),
            ForeignKey("depot_id", "depots", "depot_code"),
        ),
    ),
)

LOGISTICS_TABLES = tuple(spec.name for spec in LOGISTICS_KEYS)


def logistics(spark: SparkSession, folder: str) -> tuple[tuple[TableSpec, ...], dict[str, DataFrame]]:
    """The logistics keys given as values, with their tables read from ``folder``."""
    return LOGISTICS_KEYS, read_tables(spark, folder, LOGISTICS_TABLES)


def declared(spark: SparkSession, folder: str) -> tuple[list[TableSpec], dict[str, DataFrame]]:
    """The keys of the folder's ``key_declarations`` table, with the tables it declares."""
    return read_declared(spark, folder)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result


def per_table(
    specs: Iterable[TableSpec],
    tables: Mapping[str, DataFrame],
    operator: Callable[[DataFrame, tuple[str, ...]], DataFrame],
) -> DataFrame:
    """Apply a key operator to every declared table, tagging rows with ``tableName``."""
    return union_all(
        operator(tables[spec.name], spec.primary_key).select(
            F.lit(spec.name).alias("tableName"), "*"
        )
        for spec in specs
    )
