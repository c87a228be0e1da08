"""Write pages as WARC transactions and assemble WARC records into one row per capture."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    get,
    isnull,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    size,
    sort_array,
    struct,
    substring,
    translate,
    when,
)

from starloom.llm.warc_records import read_records
from starloom.operators.checkpoints import checkpoint_as_parquet, checkpoint_with_size
from starloom.operators.joins import lookup_join, salted_join
from starloom.operators.ordered import first_per_key

PAGE_ID_FIELD = "page-id"

_CRLF = "\r\n"
_CAPTURE_TYPES = ("response", "revisit", "resource")
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    pages_per_file: int = 20_000,
) -> None:
    """Write request, response and metadata records for each (``page_id``, ``url``, ``html``) row to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (then URL) gets the
    response record, and the others get revisit records that refer to it. The page id is stored in the metadata
    record; null ids are omitted and sort last. Null HTML is written as empty, and a null or empty URL as
    ``about:blank``. Record ids are derived from the row, so duplicate rows produce duplicate records.
    Other columns are ignored.

    The gzipped files are written by Spark's text writer, so failed tasks leave no partial output.
    """
    payload = coalesce(col("html").cast("string"), lit(""))
    df = pages_df.select(
        col("page_id").cast("long"),
        _escape_url_whitespace().alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumns(
        {"digest": sha1("payload"), "page": struct(isnull("page_id"), "page_id", "url")}
    )
    duplicate_digests_df = (
        df.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.max("page").alias("latest"))
        .filter("original <> latest")
    )
    df = lookup_join(
        df,
        checkpoint_with_size(duplicate_digests_df.drop("latest")),
        ["digest"],
        "left",
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    options = {"maxRecordsPerFile": pages_per_file, "zlib.compress.level": "BEST_SPEED"}
    _format_page_records(df, warc_date).write.options(**options).text(
        path, compression="gzip", lineSep=2 * _CRLF
    )


def read_captures(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the captures at ``path`` (see ``assemble_captures``) and a (``file``, ``error``) row per corrupt file."""
    records_df = checkpoint_as_parquet(read_records(spark, path))
    return assemble_captures(records_df), records_df.filter("error IS NOT NULL").select(
        "file", "error"
    )


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record, joined to its requests and metadata across files.

    Two records are joined if either references the other in ``WARC-Concurrent-To``. The columns are ``capture_id``,
    ``record_type``, ``refers_to``, the ``response`` struct, the ``requests`` and ``metadata`` arrays, ``payload``,
    ``payload_bytes`` and ``payload_digest``. A revisit takes the payload of the record it refers to, or null if
    that record is missing. An orphaned request or metadata record produces a capture whose other columns are
    null. Records are deduplicated by id.
    """
    message = struct("record_id", "url", "date", "start_line", "fields")
    is_capture = col("record_type").isin(*_CAPTURE_TYPES)
    is_revisit = col("record_type") == "revisit"
    payload_key = (
        when(is_revisit, col("refers_to")).otherwise(col("record_id")).alias("holder")
    )
    capture_id = col("record_id").alias("capture_id")
    capture_cols = (
        capture_id,
        "record_type",
        "refers_to",
        message.alias("response"),
        payload_key,
    )
    captures_df = first_per_key(
        records_df.filter(is_capture).select(*capture_cols),
        ["capture_id"],
        ["response"],
    )
    payloads_df = records_df.filter(is_capture & ~is_revisit).select(
        payload_key, "payload", "payload_bytes", "payload_digest"
    )
    payloads_df = first_per_key(payloads_df, ["holder"], ["payload_digest"])
    resolved_df = salted_join(
        captures_df,
        payloads_df,
        ["holder"],
        "left",
        keys_from=records_df.filter(is_capture).select(payload_key),
    )

    concurrent_df = records_df.filter(col("record_type").isin("request", "metadata"))
    references_df = (
        records_df.filter(is_capture)
        .select(explode("concurrent_to").alias("record_id"), capture_id)
        .distinct()
    )
    fallback_ids = when(size("concurrent_to") > 0, col("concurrent_to")).otherwise(
        array("record_id")
    )
    capture_ids = when(col("capture_id").isNotNull(), array("capture_id")).otherwise(
        fallback_ids
    )
    linked_df = concurrent_df.join(references_df, "record_id", "left")
    linked_df = linked_df.select(
        explode(capture_ids).alias("capture_id"),
        "record_type",
        message.alias("message"),
    )
    record_types = {"requests": "request", "metadata": "metadata"}
    agg_exprs = (
        collect_set(when(col("record_type") == record_type, col("message")))
        for record_type in record_types.values()
    )
    messages_df = (
        linked_df.groupBy("capture_id")
        .agg(*map(sort_array, agg_exprs))
        .toDF("capture_id", *record_types)
    )
    assembled_df = resolved_df.drop("holder").join(messages_df, "capture_id", "full")
    return assembled_df.withColumns(
        {name: coalesce(name, array()) for name in record_types}
    )


def field_value(message: Column, name: str) -> Column:
    """Return the value of the first field in a record struct that matches the lowercase ``name``, or null."""
    return get(F.filter(message["fields"], lambda field: field["name"] == name), 0)[
        "value"
    ]


def _format_page_records(df: DataFrame, warc_date: str) -> DataFrame:
    """Serialize each page's three records into one string, omitting the two trailing CRLFs."""
    is_revisit = coalesce(col("original") != col("page"), lit(False))
    df = df.withColumns(
        {"response_id": _record_id("response", "page"), "is_revisit": is_revisit}
    )
    is_revisit = col("is_revisit")
    content_length = octet_length("payload")
    common_headers = {"WARC-Date": lit(warc_date), "WARC-Target-URI": col("url")}

    def format_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        id_headers = {
            "WARC-Type": lit(record_type),
            "WARC-Record-ID": _record_id(record_type, "page"),
        }
        return _format_record(
            {**id_headers, **common_headers, "WARC-Concurrent-To": col("response_id")},
            content_type,
            block,
        )

    host = regexp_extract("url", "^[^/]*//(?:[^/?#]*@)?([^/?#]*)", 1)
    request_target = regexp_extract("url", "^[^/]*//[^/?#]*/?([^#]*)", 1)
    request = concat(
        lit("GET /"),
        request_target,
        lit(f" HTTP/1.1{_CRLF}"),
        _format_field_lines({"Host": host}),
        lit(_CRLF),
    )
    entity_headers = _format_field_lines(
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": content_length,
        }
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    blocks = {
        "request": request,
        "response": concat(
            lit(f"HTTP/1.1 200 OK{_CRLF}"), entity_headers, lit(_CRLF), body
        ),
        "metadata": _format_field_lines({PAGE_ID_FIELD: col("page_id")}),
    }
    response_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("response_id"),
        **common_headers,
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32("digest")),
        "WARC-Refers-To": when(is_revisit, _record_id("response", "original")),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
    }
    records = (
        format_concurrent_record(
            "request", "application/http; msgtype=request", col("request")
        ),
        _format_record(
            response_headers, "application/http; msgtype=response", col("response")
        ),
        format_concurrent_record(
            "metadata", "application/warc-fields", col("metadata")
        ),
    )
    return df.withColumns(blocks).select(concat_ws(2 * _CRLF, *records))


def _format_record(
    headers: Mapping[str, Column], content_type: str, block: Column
) -> Column:
    content_headers = {
        "Content-Type": lit(content_type),
        "Content-Length": octet_length(block),
    }
    return concat(
        lit(f"WARC/1.1{_CRLF}"),
        _format_field_lines({**headers, **content_headers}),
        lit(_CRLF),
        block,
    )


def _format_field_lines(fields: Mapping[str, Column]) -> Column:
    """Format fields as ``name: value`` lines, skipping null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string"), lit(_CRLF))
        for name, value in fields.items()
    )
    return concat_ws("", *lines)


def _record_id(record_type: str, page_col: str) -> Column:
    """Build a name-based UUID from the record type, page id, URL and payload digest."""
    digest = md5(
        concat_ws(
            " ",
            lit(record_type),
            col(page_col)["page_id"],
            col(page_col)["url"],
            "digest",
        )
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1_hex: str) -> Column:
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _escape_url_whitespace() -> Column:
    """Percent-encode whitespace in the ``url`` column so that it cannot break a header."""
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url
