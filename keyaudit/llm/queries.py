"""Ready jobs over a folder of Parquet tables; each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyaudit.llm.decontamination import find_leaks
from keyaudit.llm.html_text import extract_pages
from keyaudit.llm.near_duplicates import near_duplicates
from keyaudit.llm.packing import pack_documents
from keyaudit.llm.quality_model import score_quality
from keyaudit.llm.quality_rules import judge_quality
from keyaudit.llm.repeated_passages import remove_repeats
from keyaudit.llm.token_counts import count_tokens
from keyaudit.llm.toxicity import score_toxicity
from keyaudit.llm.url_rules import UrlRule, judge_urls
from keyaudit.llm.warc import archive_round_trip
from keyaudit.llm.whitening import whiten
from keyaudit.sources.tables import read_table

#: Hosts and paths that are allowed or blocked whatever the mined rules say.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from a WARC archive."""
    return archive_round_trip(read_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 400 bytes found elsewhere, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("kept_bytes") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("row_key")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, read_table(spark, folder, "labels")).select("doc_id", "held_out", "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, read_table(spark, folder, "labels")).select("doc_id", "held_out", "score", "predicted")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    return whiten(read_table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer).drop("text")
