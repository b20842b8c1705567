"""Jobs that audit the shared star-schema tables under their natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit import audit
from keyaudit.functions import rates
from keyaudit.operators.entity import key_profile
from keyaudit.sources.tables import read_tables
from keyaudit.spec import ForeignKey, TableSpec

# Natural keys of the shared star schema and the references between its tables.
SHARED_KEYS = (
    TableSpec("region", ("r_regionkey",)),
    TableSpec("nation", ("n_nationkey",), (ForeignKey("n_regionkey", "region", "r_regionkey"),)),
    TableSpec("supplier", ("s_suppkey",), (ForeignKey("s_nationkey", "nation", "n_nationkey"),)),
    TableSpec("part", ("p_partkey",)),
    TableSpec("customer", ("c_custkey",), (ForeignKey("c_nationkey", "nation", "n_nationkey"),)),
    TableSpec("orders", ("o_orderkey",), (ForeignKey("o_custkey", "customer", "c_custkey"),)),
    TableSpec(
        "lineitem",
        ("l_orderkey", "l_linenumber"),
        (
            ForeignKey("l_orderkey", "orders", "o_orderkey"),
            ForeignKey("l_partkey", "part", "p_partkey"),
            ForeignKey("l_suppkey", "supplier", "s_suppkey"),
        ),
    ),
    TableSpec("events", ("event_id",), (ForeignKey("user_id", "customer", "c_custkey"),)),
    TableSpec("documents", ("doc_id",)),
    TableSpec("labels", ("doc_id",), (ForeignKey("doc_id", "documents", "doc_id"),)),
    TableSpec("embeddings", ("vec_id",)),
    TableSpec("pages", ("page_id",)),
    TableSpec("benchmark", ("item_id",)),
    TableSpec("conversations", ("conv_id", "turn")),
)

# The shared tables' report at a 1% threshold.
SHARED_TABLES_KEY_AUDIT_SQL = """
WITH kp AS (
  SELECT 0 AS o, 'region' AS t, 0 AS f, sum(n) AS n_rows, sum(n) FILTER (WHERE h) AS nulls, sum(n - 1) AS excess
  FROM (SELECT r_regionkey IS NULL AS h, count(*) AS n FROM region GROUP BY r_regionkey)
  UNION ALL SELECT 1, 'nation', 1, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT n_nationkey IS NULL AS h, count(*) AS n FROM nation GROUP BY n_nationkey)
  UNION ALL SELECT 2, 'supplier', 1, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT s_suppkey IS NULL AS h, count(*) AS n FROM supplier GROUP BY s_suppkey)
  UNION ALL SELECT 3, 'part', 0, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT p_partkey IS NULL AS h, count(*) AS n FROM part GROUP BY p_partkey)
  UNION ALL SELECT 4, 'customer', 1, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT c_custkey IS NULL AS h, count(*) AS n FROM customer GROUP BY c_custkey)
  UNION ALL SELECT 5, 'orders', 1, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT o_orderkey IS NULL AS h, count(*) AS n FROM orders GROUP BY o_orderkey)
  UNION ALL SELECT 6, 'lineitem', 3, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT l_orderkey IS NULL OR l_linenumber IS NULL AS h, count(*) AS n FROM lineitem
        GROUP BY l_orderkey, l_linenumber)
  UNION ALL SELECT 7, 'events', 1, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT event_id IS NULL AS h, count(*) AS n FROM events GROUP BY event_id)
  UNION ALL SELECT 8, 'documents', 0, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT doc_id IS NULL AS h, count(*) AS n FROM documents GROUP BY doc_id)
  UNION ALL SELECT 9, 'labels', 1, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT doc_id IS NULL AS h, count(*) AS n FROM labels GROUP BY doc_id)
  UNION ALL SELECT 10, 'embeddings', 0, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT vec_id IS NULL AS h, count(*) AS n FROM embeddings GROUP BY vec_id)
  UNION ALL SELECT 11, 'pages', 0, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT page_id IS NULL AS h, count(*) AS n FROM pages GROUP BY page_id)
  UNION ALL SELECT 12, 'benchmark', 0, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT item_id IS NULL AS h, count(*) AS n FROM benchmark GROUP BY item_id)
  UNION ALL SELECT 13, 'conversations', 0, sum(n), sum(n) FILTER (WHERE h), sum(n - 1)
  FROM (SELECT conv_id IS NULL OR turn IS NULL AS h, count(*) AS n FROM conversations GROUP BY conv_id, turn)
),
fk AS (
  SELECT 'nation' AS t, count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1) AS bad FROM nation c
  LEFT JOIN (SELECT r_regionkey AS v, count(*) AS n FROM region WHERE r_regionkey IS NOT NULL GROUP BY 1) p
    ON c.n_regionkey = p.v
  UNION ALL SELECT 'supplier', count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1) FROM supplier c
  LEFT JOIN (SELECT n_nationkey AS v, count(*) AS n FROM nation WHERE n_nationkey IS NOT NULL GROUP BY 1) p
    ON c.s_nationkey = p.v
  UNION ALL SELECT 'customer', count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1) FROM customer c
  LEFT JOIN (SELECT n_nationkey AS v, count(*) AS n FROM nation WHERE n_nationkey IS NOT NULL GROUP BY 1) p
    ON c.c_nationkey = p.v
  UNION ALL SELECT 'orders', count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1) FROM orders c
  LEFT JOIN (SELECT c_custkey AS v, count(*) AS n FROM customer WHERE c_custkey IS NOT NULL GROUP BY 1) p
    ON c.o_custkey = p.v
  UNION ALL SELECT 'lineitem', count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1) FROM lineitem c
  LEFT JOIN (SELECT o_orderkey AS v, count(*) AS n FROM orders WHERE o_orderkey IS NOT NULL GROUP BY 1) p
    ON c.l_orderkey = p.v
  UNION ALL SELECT 'lineitem', count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1) FROM lineitem c
  LEFT JOIN (SELECT p_partkey AS v, count(*) AS n FROM part WHERE p_partkey IS NOT NULL GROUP BY 1) p
    ON c.l_partkey = p.v
  UNION ALL SELECT 'lineitem', count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1) FROM lineitem c
  LEFT JOIN (SELECT s_suppkey AS v, count(*) AS n FROM supplier WHERE s_suppkey IS NOT NULL GROUP BY 1) p
    ON c.l_suppkey = p.v
  UNION ALL SELECT 'events', count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1) FROM events c
  LEFT JOIN (SELECT c_custkey AS v, count(*) AS n FROM customer WHERE c_custkey IS NOT NULL GROUP BY 1) p
    ON c.user_id = p.v
  UNION ALL SELECT 'labels', count_if(p.n IS NULL) + count_if(coalesce(p.n, 0) > 1) FROM labels c
  LEFT JOIN (SELECT doc_id AS v, count(*) AS n FROM documents WHERE doc_id IS NOT NULL GROUP BY 1) p
    ON c.doc_id = p.v
),
c AS (
  SELECT kp.o, kp.t, kp.f, kp.n_rows, coalesce(kp.nulls, 0) + kp.excess AS e,
         coalesce((SELECT sum(bad) FROM fk WHERE fk.t = kp.t), 0) AS r
  FROM kp
)
SELECT t AS tableName,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE CAST((e * 1000) // n_rows AS DOUBLE) / 10 END AS entityError,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE CAST((r * 1000) // (n_rows * greatest(f, 1)) AS DOUBLE) / 10 END
         AS referentialError,
       CASE WHEN e * 100 > n_rows OR r * 100 > n_rows * greatest(f, 1) THEN 'N' ELSE 'Y' END AS OK
FROM c ORDER BY o
"""

# lineitem's key (l_orderkey, l_linenumber): rows, nulls, excess, rate and verdict.
LINEITEM_KEY_AUDIT_SQL = """
WITH g AS (SELECT l_orderkey IS NULL OR l_linenumber IS NULL AS h, count(*) AS n FROM lineitem
           GROUP BY l_orderkey, l_linenumber),
a AS (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
             CAST(coalesce(sum(n) FILTER (WHERE h), 0) AS BIGINT) AS null_rows,
             CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows FROM g)
SELECT n_rows, null_rows, excess_rows,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE CAST(((null_rows + excess_rows) * 1000) // n_rows AS DOUBLE) / 10 END
         AS entityError,
       CASE WHEN (null_rows + excess_rows) * 100 > n_rows THEN 'N' ELSE 'Y' END AS OK
FROM a
"""


def shared_tables_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The report for the shared tables under their natural keys (threshold 1%)."""
    tables = read_tables(spark, folder, [s.name for s in SHARED_KEYS])
    return audit.quality_report(tables, SHARED_KEYS)


def lineitem_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How badly lineitem breaks (l_orderkey, l_linenumber): one row of counts and verdict."""
    lineitem = read_tables(spark, folder, ["lineitem"])["lineitem"]
    profile = key_profile(lineitem, ["l_orderkey", "l_linenumber"])
    errors = F.col("null_rows") + F.col("excess_rows")
    return profile.select(
        "n_rows", "null_rows", "excess_rows",
        rates.truncate_rate(errors, "n_rows").alias("entityError"),
        rates.threshold_verdict(rates.exceeds(errors, "n_rows", rates.DEFAULT_THRESHOLD), F.lit(False)).alias("OK"),
    )
