"""Convert raw documents to token IDs for training: quality filtering, deduplication, mixing and tokenization.

Each stage takes a Spark session, the output of the previous stage, and the directory of the input tables.
All but the last return ``DOCUMENT_COLUMNS``; other columns are dropped, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.mixing import sample_mixture, with_keyword_topics
from starloom.llm.pieces import encode
from starloom.llm.queries import MIX_TARGETS, MIX_TOKEN_SHARE, read_documents
from starloom.llm.repetition import with_repetition_metrics
from starloom.llm.substring_dedup import remove_repeats
from starloom.operators.checkpoints import checkpoint_as_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the repetition rules or have null or empty text. Duplicate rows pass or fail together."""
    return with_repetition_metrics(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, with one row per ID. Texts without words never match."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated substring of 100 bytes or more.

    Rows left with only whitespace are dropped. Rows with nothing removed, including null texts, are unchanged.
    """
    is_unchanged = col("n_removed") == 0
    deduped_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS)).filter(
        is_unchanged | col("kept_text").rlike(r"\S")
    )
    text = when(is_unchanged, col("text")).otherwise(col("kept_text"))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("kept_text"))
    return deduped_df.withColumns({"text": text, "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and topics, treating null as its own category in each."""
    mixture_df = sample_mixture(with_keyword_topics(docs), MIX_TARGETS, MIX_TOKEN_SHARE)
    return mixture_df.filter("selected").select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids`` and token count. Null or empty text yields no tokens."""
    return encode(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", drop_repetitive),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir))
    return docs
