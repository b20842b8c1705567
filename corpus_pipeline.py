"""From raw documents to packed training sequences, in stages written to storage.

Every stage takes the documents its predecessor kept and returns those that it keeps, with
the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit.llm.decontamination import without_leaks
from keyaudit.llm.near_duplicates import without_near_duplicates
from keyaudit.llm.packing import pack_documents
from keyaudit.llm.quality_model import score_quality
from keyaudit.llm.repeated_passages import without_repeats
from keyaudit.sources.checkpoints import materialize
from keyaudit.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return score_quality(whole, read_table(spark, folder, "labels")).where("predicted = 1").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group whose shingle sets overlap by 80 percent or more."""
    return without_near_duplicates(docs, percent=80)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of over 50 words that occur elsewhere as well.

    Hardly any 51 words have fewer than 150 bytes, so all shared strings of that length are
    looked for and those of too few words left in.
    """
    return without_repeats(docs, length=150, least_words=51)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item, not even with other values."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of equal length, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each on the stored result of the last."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
