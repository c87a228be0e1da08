"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    floor,
    get,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    sort_array,
)

from starloom.llm.frames import text_or_empty
from starloom.llm.jaccard_join import near_duplicate_groups
from starloom.llm.licenses import scan_licenses
from starloom.llm.mixing import TemperatureWeights, sample_mixture, with_keyword_topics
from starloom.llm.pieces import decode, encode
from starloom.llm.quality_classifier import FeatureConfig, fit_quality_model
from starloom.llm.repetition import with_repetition_metrics
from starloom.llm.sharding import assign_shards
from starloom.llm.substring_dedup import remove_repeats
from starloom.llm.warc import PAGE_ID_FIELD, field_value, read_captures, write_warc
from starloom.operators.checkpoints import checkpoint_as_parquet
from starloom.operators.joins import salted_join
from starloom.sources.tables import read_table
from starloom.storage import new_temp_path

SHARDS = 8
MIX_TARGETS = {
    "source": TemperatureWeights(0.5),
    "lang": TemperatureWeights(0.7),
    "topic": TemperatureWeights(0.5),
}
MIX_TOKEN_SHARE = 0.6
QUALITY_THRESHOLD = 0.3
FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into eight byte-balanced shards and return each document's shard, slot and text checksum."""
    return assign_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources, languages and topics, returning each document's sampling probability and selection flag."""
    mixture = sample_mixture(
        with_keyword_topics(read_documents(spark, data_dir)),
        MIX_TARGETS,
        MIX_TOKEN_SHARE,
    )
    return mixture.select("doc_id", *MIX_TARGETS, "n_tokens", "probability", "selected")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    return with_repetition_metrics(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's piece ids and whether they decode back to the exact original text."""
    digest = sha2(text_or_empty(), 256)
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", digest.alias("text_sha256")
    )
    return decode(encode(docs, model_path), model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (digest == col("text_sha256")).alias("round_trip"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and return each document's removal counts and a hash of the rest."""
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it matches."""
    return near_duplicate_groups(read_documents(spark, data_dir)).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the labels of the ``held_out`` fold (one of five).

    Language and source are excluded from the features to avoid bias. The only metadata feature is a size class.
    """
    size_class = floor(log2(octet_length(text_or_empty()) + 1))
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", size_class.alias("size_class")
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    scored = fit_quality_model(
        docs, labels, FeatureConfig(metadata=["size_class"])
    ).score(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the word positions of its first and last base phrase matches."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection["pinned"])
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and summarize each page's capture."""
    warc_dir = new_temp_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, datetime.now(UTC))
    captures, read_errors = read_captures(spark, warc_dir)
    if first_error := read_errors.first():
        raise OSError(f"{first_error.file} cannot be read back: {first_error.error}")
    page_id = (
        field_value(get("metadata", 0), PAGE_ID_FIELD).cast("long").alias("page_id")
    )
    request_line = get("requests", 0)["start_line"].alias("request_line")
    record_cols = ("payload_bytes", "payload_digest", "record_type")
    key_cols = ("capture_id", "refers_to")
    pages = checkpoint_as_parquet(
        captures.select(page_id, *record_cols, *key_cols, "response.url", request_line)
    )
    originals = pages.selectExpr("capture_id AS refers_to", "page_id AS original")
    resolved = salted_join(pages, originals, ["refers_to"], "left")
    return resolved.selectExpr(
        "page_id", *record_cols, "original AS refers_to", "url", "request_line"
    )


def _is_held_out() -> Column:
    """Return whether a document is in the evaluation fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(0)
