"""Read plain or gzipped WARC files into one row per record."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.frames import map_partitions_in_arrow

_RECORD_SCHEMA = """
    file string, error string, record_id string, record_type string, concurrent_to array<string>, refers_to string,
    url string, date string, start_line string, fields array<struct<name: string, value: string>>,
    declared_digest string, payload_digest string, payload_bytes long, payload binary
"""
_SINGLE_VALUE_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
}
_BATCH_BYTES, _BYTES_PER_RECORD = 8 << 20, 1024
_MAX_BLOCK_BYTES = 2**31 - 1


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records at ``path``. Each file is streamed by a single task and is subject to Spark's 2 GB limit.

    An HTTP block is split into ``start_line``, ``fields`` (with lowercase names) and the raw ``payload`` as
    transferred. A ``warc-fields`` block has no payload, and any other block is treated entirely as payload.
    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) are computed from the bytes actually read.

    A corrupt file yields the records parsed before the error, then one row with only ``file`` and ``error`` set.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in _parse_records(content.as_py()):
                    pending.append({"file": file_path, **record})
                    pending_bytes += _BYTES_PER_RECORD + record.get("payload_bytes", 0)
                    if pending_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(pending, schema)
                        pending, pending_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, schema)

    return map_partitions_in_arrow(
        spark.read.format("binaryFile").load(path).select("path", "content"),
        parse_partition,
        _RECORD_SCHEMA,
    )


def _parse_records(content: bytes) -> Iterator[dict]:
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("Expected the start of a record")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


def _parse_record(stream: BinaryIO) -> dict:
    headers = _parse_fields(stream)
    headers_by_name = dict(headers)
    record = {
        column: headers_by_name.get(header)
        for column, header in _SINGLE_VALUE_HEADERS.items()
    }
    content_length = int(headers_by_name.get("content-length", -1))
    if not record["record_id"] or not 0 <= content_length <= _MAX_BLOCK_BYTES:
        raise ValueError("A record lacks its id or a valid length")
    content = stream.read(content_length)
    if len(content) < content_length:
        raise ValueError("The last record is cut off")

    block = io.BytesIO(content)
    content_type = headers_by_name.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        record["start_line"] = block.readline().decode(errors="replace").strip()
    if content_type.startswith(("application/http", "application/warc-fields")):
        record["fields"] = _parse_fields(block)
    payload = block.read()
    return record | {
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(
            hashlib.sha1(payload, usedforsecurity=False).digest()
        ).decode(),
    }


def _parse_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines up to the first empty line. Leading whitespace marks a continuation line."""
    fields: list[tuple[str, str]] = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.lower(), value.strip(" \t")))
    return fields
