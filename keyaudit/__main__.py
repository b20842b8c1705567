"""Run the declared-key audit from the command line or ``spark-submit``.

    python -m keyaudit /data/store --threshold 0.01 --target /data/reports/keys
    python -m keyaudit --database warehouse
    spark-submit --py-files keyaudit.zip keyaudit/__main__.py /data/store --threshold 0.01

Reads ``key_declarations`` and every table it declares from the folder or the catalog database,
audits them, replaces the report (in a database, its table QM) and prints it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from keyaudit.functions.rates import DEFAULT_THRESHOLD
from keyaudit.plans.key_audit import database_audit, key_audit_report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyaudit", description=__doc__.splitlines()[0])
    parser.add_argument("folder", nargs="?", help="folder holding key_declarations.parquet and the declared tables")
    parser.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD,
                        help="largest error fraction that passes (default 0.01)")
    parser.add_argument("--target", default=None, help="folder for the report (default: under the warehouse)")
    parser.add_argument("--table", default=None, help="catalog table for the report, instead of a folder")
    parser.add_argument("--database", default=None, help="catalog database to audit, instead of a folder")
    args = parser.parse_args(argv)
    if (args.folder is None) == (args.database is None):
        parser.error("name either a folder or a database")
    spark = SparkSession.builder.appName("keyaudit").getOrCreate()
    if args.database:
        report = database_audit(spark, args.database, args.threshold)
    else:
        report = key_audit_report(spark, args.folder, args.threshold, args.target, args.table)
    report.show(truncate=False)


if __name__ == "__main__":
    main()
