"""Readers for ZIP archives that each contain a CSV file named after the archive.

Spark has no ZIP codec, so a small Python step decompresses each member as a stream and splits it into
blocks of records. The blocks are parsed by ``starloom.sources.csv_text``.
"""

import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import archive_member_name
from starloom.sources.csv_text import Dialect, repartition_blocks

OK = "ok"
DAMAGED = "damaged"
NO_MEMBER = "no_member"

_ZIP_FILES = {"pathGlobFilter": "*.zip", "recursiveFileLookup": True}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BLOCK_SCHEMA = "url string, status string, header string, block_no int, block string"
_ARROW_BLOCK_SCHEMA = pa.schema(
    {
        "url": "string",
        "status": "string",
        "header": "string",
        "block_no": "int32",
        "block": "string",
    }
)
_CHUNK_CHARACTERS = 4 * 1024 * 1024
_MAX_BUFFERED_CHUNKS = 16

# Errors that zipfile and its codecs raise on truncated, corrupt, encrypted or undecodable content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``url`` and ``content`` of every ZIP file at or under a path. Spark limits each file to 2 GB."""
    return spark.read.load(path, "binaryFile", **_ZIP_FILES).selectExpr(
        "path AS url", "content"
    )


def read_archive_stream(spark: SparkSession, directory: str) -> DataFrame:
    """Like ``read_archives``, but stream files as they arrive in a directory."""
    files_df = spark.readStream.load(
        directory, "binaryFile", _BINARY_FILE_SCHEMA, **_ZIP_FILES
    )
    return files_df.selectExpr("path AS url", "content")


def extract_archive_blocks(
    archives_df: DataFrame,
    dialect: Dialect,
    chunk_chars: int = _CHUNK_CHARACTERS,
    record_limit: int | None = None,
) -> DataFrame:
    """Extract archives into ``url``, ``status`` and blocks of records, with at least one row per archive.

    An unusable archive has no records and a ``status`` of ``damaged`` or ``no_member``.
    If ``record_limit`` is set, each archive's output stops after the block that reaches it.
    """
    patterns = (dialect.header_pattern, dialect.block_pattern)
    block_limit = record_limit and ceil(record_limit / dialect.block_records)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _unpack_all(batches, *patterns, chunk_chars, block_limit)
        )

    with_member_df = archives_df.selectExpr(
        "url", f"{archive_member_name('url')} AS member", "content"
    )
    return repartition_blocks(with_member_df.mapInArrow(unpack, _BLOCK_SCHEMA))


def _unpack_all(
    batches: Iterator[pa.RecordBatch],
    header_pattern: str,
    block_pattern: str,
    chunk_chars: int,
    block_limit: int | None,
) -> Iterator[dict]:
    for batch in batches:
        for url, member, content in zip(*batch.columns, strict=True):
            base_row = {"url": url.as_py(), "status": OK}
            try:
                chunks = _read_verified_chunks(
                    zipfile.ZipFile(io.BytesIO(content.as_py())),
                    member.as_py(),
                    chunk_chars,
                )
            except KeyError:
                yield base_row | {"status": NO_MEMBER}
            except _CORRUPT_ARCHIVE_ERRORS:
                yield base_row | {"status": DAMAGED}
            else:
                header, body = _split_header(chunks, header_pattern)
                blocks = islice(_iter_blocks(body, block_pattern), block_limit)
                for block_no, block in enumerate(chain([next(blocks, None)], blocks)):
                    yield base_row | {
                        "header": header,
                        "block_no": block_no,
                        "block": block,
                    }


def _read_verified_chunks(
    archive: zipfile.ZipFile, member: str, chunk_chars: int
) -> Iterator[str]:
    """Read a member in full before returning its chunks, since corruption may only be detected at the end.

    The member is decompressed a second time only if it is too large to buffer.
    """
    chunks = _pieces(archive, member, chunk_chars)
    buffered = list(islice(chunks, _MAX_BUFFERED_CHUNKS))
    return (
        _pieces(archive, member, chunk_chars)
        if sum(1 for _ in chunks)
        else iter(buffered)
    )


def _pieces(archive: zipfile.ZipFile, member: str, chunk_chars: int) -> Iterator[str]:
    with io.TextIOWrapper(archive.open(member), encoding="utf-8", newline="") as stream:
        while chunk := stream.read(chunk_chars):
            yield chunk


def _split_header(
    chunks: Iterator[str], header_pattern: str
) -> tuple[str, Iterator[str]]:
    """Return the header and the chunks of the remaining text."""
    text = ""
    for chunk in chunks:
        text += chunk
        if re.match(header_pattern, text).end() < len(text):
            break
    header_match = re.match(header_pattern, text)
    return header_match.group(1) or "", chain([text[header_match.end() :]], chunks)


def _iter_blocks(chunks: Iterator[str], block_pattern: str) -> Iterator[str]:
    """Yield blocks of records. A chunk may end mid-record, so its last block is carried over to the next chunk."""
    text = next(chunks)
    for chunk in chunks:
        text += chunk
        blocks = list(re.finditer(block_pattern, text))
        if blocks:
            yield from (block.group() for block in blocks[:-1])
            text = text[blocks[-1].start() :]
    yield from re.findall(block_pattern, text)


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        buffered_chars += len(row["url"]) + len(row.get("block") or "")
        if buffered_chars >= _CHUNK_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer, _ARROW_BLOCK_SCHEMA)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _ARROW_BLOCK_SCHEMA)


# Pickle this module's helpers by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
