"""WARC archives as a Spark data source.

``session.dataSource.register(WarcSource)`` makes the format ``warc`` known for reading and
writing. Every file is one partition. A reader parses a record's headers first; if they don't
meet the filters on record type and headers, or if payloads are not wanted, it passes over the
payload without reading it. Payloads are stored as gzip-encoded HTTP bodies, so record
boundaries and headers stay readable.

Files are opened through Arrow's file systems: a path is a URI that all executors reach.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage

from keyaudit.sources.checkpoints import checkpoint_folder

#: Columns and the record headers that hold them.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "WARC-Payload-Length",
}
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"
_ARROW = pa.schema([(name, pa.int64() if name == "payload_length" else pa.string()) for name in HEADERS] + [("payload", pa.binary())])
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _quoted(value: str) -> str:
    """A header value without line breaks, which would end it."""
    return value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _unquoted(value: str) -> str:
    return value.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def record_bytes(row: dict) -> bytes:
    """One record. A revisit has no payload of its own, only its digest and length."""
    payload = row["payload"] or b""
    lines = [f"{header}: {_quoted(str(row[name]))}" for name, header in HEADERS.items() if row[name] is not None]
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT}")
        block = f"{head}\r\n".encode()
    else:
        body = gzip.compress(payload, 6, mtime=0)
        block = f"{head}Content-Encoding: gzip\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_records(file: BinaryIO, wanted: dict[str, set[str]], payloads: bool) -> Iterator[dict]:
    """The records of an open archive whose headers have one of the ``wanted`` values."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {file.tell() - len(line)}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip(" \t\r\n")
        end = file.tell() + int(headers["content-length"])
        row = {name: _unquoted(headers[h.lower()]) if h.lower() in headers else None for name, h in HEADERS.items()}
        if all(row[name] in values for name, values in wanted.items()):
            row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
            row["payload"] = None
            if payloads and row["record_type"] != "revisit":
                encoded = False
                while (line := file.readline()).strip() and file.tell() < end:
                    encoded = encoded or line.lower().replace(b" ", b"").startswith(b"content-encoding:gzip")
                body = file.read(end - file.tell())
                row["payload"] = gzip.decompress(body) if encoded else body
            yield row
        file.seek(end)


class _File(InputPartition):
    def __init__(self, path: str) -> None:
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, uri: str, payloads: bool) -> None:
        self.uri, self.payloads, self.wanted = uri, payloads, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and membership tests on header columns."""
        for test in filters:
            values = {test.value} if isinstance(test, EqualTo) else set(test.value) if isinstance(test, In) else None
            name = test.attribute[0] if values is not None or isinstance(test, IsNotNull) else None
            if values is not None and name in HEADERS and name != "payload_length":
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.uri)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=False))
        return [_File(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith(".warc") and f.size] or [_File("")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.uri)
        rows, size = [], 0
        with store.open_input_file(partition.path) as file:
            for row in read_records(io.BufferedReader(file, 1 << 16), self.wanted, self.payloads):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


class _Written(WriterCommitMessage):
    def __init__(self, path: str | None) -> None:
        self.path = path


class WarcWriter(DataSourceWriter):
    """Writes one file per task. Files of failed or repeated attempts never get their final name."""

    def __init__(self, uri: str) -> None:
        self.uri = uri

    def write(self, iterator: Iterator) -> _Written:
        first = next(iterator, None)
        if first is None:
            return _Written(None)
        store, folder = fs.FileSystem.from_uri(self.uri)
        store.create_dir(folder, recursive=True)
        path = f"{folder}/{uuid.uuid4().hex}"
        with store.open_output_stream(f"{path}.part") as file:
            file.write(record_bytes(first.asDict()))
            for row in iterator:
                file.write(record_bytes(row.asDict()))
        return _Written(path)

    def commit(self, messages: list[_Written]) -> None:
        store, folder = fs.FileSystem.from_uri(self.uri)
        store.create_dir(folder, recursive=True)
        for message in messages:
            if message and message.path:
                store.move(f"{message.path}.part", f"{message.path}.warc")


class WarcSource(DataSource):
    """Options: ``path``, a folder's URI; ``payloads``, false to leave payloads null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def _enable(spark: SparkSession) -> None:
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def _name_of(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))


def _number_of(column: str) -> Column:
    return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_pages(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least: int = 100
) -> None:
    """Archive every page, equal payloads of ``least`` bytes or more only once.

    Of pages with equal payloads, the one with the smallest id is a response record and the
    others revisit it. Null HTML is an empty payload. Rows that repeat that smallest id are
    responses too, and so are pages without an id. Other columns are ignored.
    """
    _enable(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col(html_column).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_length": F.octet_length("payload").cast("long")})
    first = (
        rows.where(F.col("payload_length") >= least).groupBy("payload_digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    revisit = F.col("first").isNotNull() & (F.col("page") != F.col("first"))
    rows.join(first, "payload_digest", "left").select(
        _name_of("page").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, _name_of("first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), F.col("payload_digest")).alias("payload_digest"),
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(folder)


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of a folder of archives; filters on header columns reach the reader."""
    _enable(spark)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(folder)


def full_uri(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme and host that the cluster's default file system gives it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive the pages in the checkpoint folder and describe each from what is read back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``. Size and digest of a response come from its payload as read.
    """
    spark = pages.sparkSession
    folder = full_uri(spark, f"{checkpoint_folder(spark).rstrip('/')}/archive-{uuid.uuid4().hex}")
    write_pages(pages, folder)
    found = read_archive(spark, folder).where("record_type = 'response'").select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to"
    )
    again = read_archive(spark, folder, payloads=False).where("record_type = 'revisit'").select(
        "record_id", F.col("payload_length").alias("payload_bytes"), F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", "refers_to"
    )
    return found.union(again).select(
        _number_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", _number_of("refers_to").alias("refers_to")
    )
