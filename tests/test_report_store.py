"""Storing the report: create, replace, merge by table name."""

import os

import pytest
from keyaudit.plans.key_audit import database_audit


def test_a_database_is_audited_where_it_is(spark):
    # A made-up database; one table's name is spelled otherwise in the declarations.
    spark.sql("CREATE DATABASE library")
    rows = [(1, "Members", "id", 1, "pk", None, None), (2, "loans", "member", 1, "fk", "members", "id")]
    schema = "decl_id int, table_name string, column_name string, col_pos int, key_role string, parent_table string, parent_column string"
    declarations = spark.createDataFrame(rows, schema)
    declarations.write.saveAsTable("library.key_declarations")
    spark.createDataFrame([(1,), (2,), (2,)], "id int").write.saveAsTable("library.members")
    spark.createDataFrame([(1, None)], "id int, OK string").write.saveAsTable("library.qm")
    with pytest.raises(ValueError, match="loans"):
        database_audit(spark, "library")
    assert spark.table("library.QM").columns == ["id", "OK"]
    spark.sql("DROP TABLE library.qm")
    spark.createDataFrame([(1,), (2,), (3,), (None,)], "member int").write.saveAsTable("library.loans")
    for _ in range(2):
        database_audit(spark, "library")
        assert {tuple(r) for r in spark.table("library.QM").collect()} == {("Members", 33.3, 0.0, "N"), ("loans", None, 75.0, "N")}
