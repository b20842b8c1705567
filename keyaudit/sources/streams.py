"""Reading a stored table as a stream of arriving files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyaudit.sources.tables import table_path


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def read_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of ``folder`` as a streaming DataFrame with the stored schema.

    A table stored as a folder of files streams each new file as it lands; a table
    stored as one file streams that file.
    """
    path = table_path(spark, folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)
