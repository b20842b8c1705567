"""Primary and foreign key auditing for Spark DataFrames.

Given tables and their declared keys, count null and repeated primary keys, foreign
keys with no parent and foreign keys pointing at a repeated parent, turn the counts
into entity and referential error rates, judge each table against a threshold and
return or store one report row per table. Everything runs as built-in DataFrame
operations planned by Catalyst.
"""

from keyaudit.audit import (
    audit_counts,
    entity_errors,
    foreign_key_counts,
    quality_report,
    referential_errors,
    table_counts,
)
from keyaudit.spec import BoundForeignKey, BoundTable, ForeignKey, TableSpec, bind

__all__ = [
    "BoundForeignKey",
    "BoundTable",
    "ForeignKey",
    "TableSpec",
    "audit_counts",
    "bind",
    "entity_errors",
    "foreign_key_counts",
    "quality_report",
    "referential_errors",
    "table_counts",
]
