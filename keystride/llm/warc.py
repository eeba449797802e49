"""Convert between WARC 1.1 files and DataFrames with one row per record.

Each record is stored in two binary columns. ``head`` holds the raw WARC header and the HTTP header, if any,
each including its terminating blank line. ``payload`` holds the rest of the record's content block.
"""

import gzip
import io
import re
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    get,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from keystride.llm.documents import map_batches
from keystride.llm.files import open_file, atomic_write
from keystride.llm.joins import salted_join
from keystride.llm.staging import stage
from keystride.session import eager_shuffle_cleanup
from keystride.sources.scratch import create_directory

PAGE_ID_FIELD = "WARC-Page-ID"
# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Headers are decoded as Latin-1 because it round-trips arbitrary bytes.
_RAW_BYTES_ENCODING = "ISO-8859-1"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 1 << 23


def build_response_records(pages: DataFrame, captured: datetime) -> DataFrame:
    """Build a response record for each ``page_id``, ``url`` and ``html`` row, with the UTF-8 HTML as payload.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. A non-null page ID is written to the ``PAGE_ID_FIELD`` header field. Record IDs are
    derived deterministically from the three columns, so duplicate rows produce identical records.
    """
    url = coalesce("url", lit("about:blank"))
    for char in "\t\n\r ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    df = pages.select(
        "page_id",
        url.alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    df = df.withColumns(
        {
            "sha1": F.sha1("payload"),
            "http": _build_header("HTTP/1.1 200 OK", http_fields),
        }
    )
    record_hash = md5(to_json(struct("page_id", "url", "sha1")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    warc_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": f"{captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": col("url"),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length("http") + length("payload"),
    }
    head = concat(_build_header("WARC/1.1", warc_fields), "http")
    return df.select(head.cast("binary").alias("head"), "payload")


def extract_header_field(name: str) -> Column:
    """Extract a WARC header field from ``head``, or null if absent. Non-ASCII bytes are decoded as Latin-1."""
    pattern = rf"(?i)\A(?:[^\r\n]++\r\n)+?{re.escape(name)}:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(decode("head", _RAW_BYTES_ENCODING), lit(pattern)), 0)


def build_revisit_header(refers_to: Column) -> Column:
    """Rewrite a response's ``head`` as a revisit header that references the record ID ``refers_to``."""
    parts = split(decode("head", _RAW_BYTES_ENCODING), _RECORD_TERMINATOR.decode(), 2)
    header = regexp_replace(
        parts[0], r"(?i)\r\n(WARC-Type|WARC-Block-Digest|Content-Length):[^\r]*", ""
    )
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "Content-Length": length(parts[1]),
    }
    return encode(concat(_build_header(header, fields), parts[1]), _RAW_BYTES_ENCODING)


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 1) -> None:
    """Write each non-empty partition to a ``.warc.gz`` file in a new directory, one gzip member per record."""
    uri = create_directory(records.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch["head"], batch["payload"]) for batch in batches
        )
        if first_row := next(rows, None):
            file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            with atomic_write(uri, file_name) as stream:
                for head, payload in chain([first_row], rows):
                    stream.write(
                        gzip.compress(
                            head.as_py() + payload.as_py() + _RECORD_TERMINATOR,
                            compression_level,
                            mtime=0,
                        )
                    )
            yield pa.record_batch({"file": [file_name]})

    with eager_shuffle_cleanup(records.sparkSession):
        map_batches(
            records.select("head", "payload"), write_partition, "file string"
        ).write.parquet(f"{output_dir}/_files")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped WARC files under ``path``. Files are streamed; a corrupt file fails the read."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            for head, payload in _iter_records(uri):
                records.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return map_batches(files, parse_files, "head binary, payload binary")


def extract_page_metadata(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per record.

    Length and digest (base32 SHA-1) are computed from the payload itself. A revisit takes its length, digest
    and ``refers_to`` page ID from the referenced record; all three are null if that record is not in the input.
    """
    record_metadata = struct(
        extract_header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("size"),
        F.sha1("payload").alias("sha1"),
    )
    parsed = stage(
        records.select(
            extract_header_field("WARC-Type").alias("record_type"),
            extract_header_field("WARC-Record-ID").alias("record_id"),
            extract_header_field("WARC-Refers-To").alias("original_id"),
            record_metadata.alias("own"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = parsed.filter(~is_revisit)
    originals = non_revisits.groupBy(col("record_id").alias("original_id")).agg(
        F.max("own").alias("full")
    )
    revisits = salted_join(parsed.filter(is_revisit), originals, "original_id", "left")
    return revisits.unionByName(non_revisits.withColumn("full", col("own"))).select(
        "own.page_id",
        col("full.size").alias("payload_bytes"),
        _hex_to_base32(col("full.sha1")).alias("payload_digest"),
        "record_type",
        when(is_revisit, col("full.page_id")).alias("refers_to"),
    )


def _build_header(
    leading_lines: Column | str, fields: dict[str, Column | str]
) -> Column:
    """Build a header from ``leading_lines``, one line per non-null field, and a terminating blank line."""
    field_lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(leading_lines), *field_lines, lit("\r\n"))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32. Every ten hex digits map to eight characters."""
    groups = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    digits = string.digits + string.ascii_uppercase[:22]
    return translate(concat(*groups), digits, string.ascii_uppercase + "234567")


def _iter_records(uri: str) -> Iterator[tuple[bytes, bytes]]:
    with open_file(uri) as file:
        is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        stream = io.BufferedReader(
            pa.CompressedInputStream(file, "gzip") if is_gzipped else file, 1 << 20
        )
        while header := _read_header(stream):
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            if (
                not header.startswith(b"WARC/")
                or not header.endswith(_RECORD_TERMINATOR)
                or not length_match
            ):
                raise ValueError(f"{uri} has a broken record header")
            block = stream.read(int(length_match[1]))
            if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
                raise ValueError(
                    f"{uri} has a record that does not end where its header says"
                )
            http_header, separator, payload = (
                block.partition(_RECORD_TERMINATOR)
                if _HTTP_CONTENT_TYPE_PATTERN.search(header)
                else (b"", b"", block)
            )
            yield header + http_header + separator, payload


def _read_header(stream: BinaryIO) -> bytes:
    """Read lines up to and including the next blank line."""
    header = bytearray()
    while not header.endswith(_RECORD_TERMINATOR) and (
        line := stream.readline(_MAX_HEADER_BYTES - len(header))
    ):
        header += line
    return bytes(header)
