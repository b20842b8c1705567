"""Cutting lineage in the session's shared checkpoint folder.

Iterative jobs (hierarchy walks, repeated pruning) and writers that replace what they
read materialize intermediate results as Parquet tables under the folder named by
``spark.checkpoint.dir``. That folder must be shared storage every executor reaches, so
a lost executor costs a recomputation of one step, never a wrong result. A written
table is computed once (a reliable RDD checkpoint computes its input twice unless
cached) and carries real size statistics for the planner's join choices.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new table in the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark).rstrip('/')}/keyaudit-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
