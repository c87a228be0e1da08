"""SentencePiece encoding and decoding, using a max-plus scan to distribute long texts across the cluster.

A long text is split into chunks at arbitrary positions. Each chunk produces a small transfer matrix of
best path weights from the states at its start boundary to those at its end boundary. Only these matrices
are grouped, and their product determines where the best path crosses each boundary. The chunks are then
encoded independently. A text that fits in one chunk has no boundaries to resolve and needs no shuffle.

The ids match those from encoding the whole text, regardless of chunking, with two exceptions: a unigram model
may break score ties differently, and a model without byte fallback may split a run of unknown characters.
"""

import os
from collections.abc import Iterator
from itertools import pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    expr,
    flatten,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from starloom.functions.syntax import quoted
from starloom.llm.arrays import rebatch_by_bytes
from starloom.llm.frames import (
    map_partitions_in_arrow,
    text_or_empty,
    with_kernel_columns,
)
from starloom.llm.piece_lattice import Lattice, viterbi_states
from starloom.operators.checkpoints import checkpoint_as_parquet, checkpoint_with_size
from starloom.operators.columns import unique_column_name
from starloom.operators.joins import lookup_join

DEFAULT_MODEL = "piece_bpe_32k.model"

_BATCH_BYTES = 4 << 20
_CHUNK_SCHEMA = "struct<text: string, start: int, end: int>"
_TRANSFER_SCHEMA = "row long, chunk int, matrix binary, overhangs array<int>"


def default_model_path() -> str:
    """Return the path of the default model in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise ValueError(
            f"Give the path of a model, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode(
    docs: DataFrame, model_path: str | None = None, chunk_chars: int = 16_384
) -> DataFrame:
    """Replace ``text`` with ``ids``, an array of piece ids without BOS or EOS tokens.

    Returns one row per input row, regardless of document id. Null or empty text yields an empty array. The model
    is read on the driver and serialized with the tasks. ``chunk_chars`` must be at least twice the maximum
    piece length.
    """
    model = _Model(model_path)
    if chunk_chars < 2 * Lattice(model.content).longest:
        raise ValueError("A chunk must be at least twice as long as the longest piece")
    docs = docs.drop("ids")
    is_long = length(text_or_empty()) > chunk_chars
    encoded_short_docs = with_kernel_columns(
        docs.filter(~is_long), model.trace_texts, "ids array<int>"
    ).drop("text")
    return encoded_short_docs.union(
        _encode_in_chunks(docs.filter(is_long), model, chunk_chars)
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. A null array decodes to an empty string.

    The result is the original text after model normalization, so U+2581 (the space marker) becomes a space.
    Control pieces and null or unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = col("ids").cast("array<int>")
    decoded = with_kernel_columns(
        df, _Model(model_path).spell, "text binary", text=lit(""), ids=ids
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _encode_in_chunks(docs: DataFrame, model: "_Model", chunk_chars: int) -> DataFrame:
    # Pack the passthrough columns into a struct, with a placeholder because Parquet cannot store empty structs.
    placeholder_col = unique_column_name(docs, "filler")
    passthrough = struct(
        lit(0).alias(placeholder_col), *map(quoted, docs.drop("text").columns)
    )
    indexed = docs.select(
        monotonically_increasing_id().alias("row"), passthrough.alias("others"), "text"
    )
    chunked = with_kernel_columns(
        indexed,
        lambda batch: model.split(batch, chunk_chars),
        f"chunks array<{_CHUNK_SCHEMA}>",
    )
    # Checkpoint to keep the generated row ids stable, since they distinguish duplicate rows.
    chunks = checkpoint_as_parquet(
        chunked.selectExpr("row", "others", "posexplode(chunks) AS (chunk, part)")
        .selectExpr("row", "chunk", "part.*", "IF(chunk = 0, others, NULL) AS others")
        .repartition("row", "chunk")
    )
    transfers = map_partitions_in_arrow(
        chunks.drop("others"), model.transfers, _TRANSFER_SCHEMA
    )
    boundaries = transfers.groupBy("row").applyInArrow(
        _resolve_chunk_overhangs, "row long, chunk int, skip int, overhang int"
    )
    segment = expr("substring(text, start + skip + 1, end + overhang - start - skip)")
    aligned = lookup_join(
        chunks, checkpoint_with_size(boundaries), ["row", "chunk"]
    ).withColumn("text", segment)
    encoded = with_kernel_columns(aligned, model.trace_stretches, "ids array<int>")
    sorted_parts = sort_array(collect_list(struct("chunk", "ids")))
    merged = encoded.groupBy("row").agg(
        any_value("others", True).alias("others"), sorted_parts.alias("parts")
    )
    return merged.select("others.*", flatten("parts.ids").alias("ids")).drop(
        placeholder_col
    )


def _resolve_chunk_overhangs(transfers: pa.Table) -> pa.Table:
    """For each chunk of one text, compute how far the best-path pieces extend past its start and end boundaries."""
    transfers = transfers.sort_by("chunk")
    candidates = transfers["overhangs"].to_pylist()
    packed = zip(transfers["matrix"].to_pylist(), candidates, strict=True)
    exit_states = viterbi_states(
        [np.frombuffer(matrix).reshape(-1, len(states)) for matrix, states in packed]
    )[1:]
    overhangs = pa.array(
        [
            0,
            *(
                states[state]
                for states, state in zip(candidates, exit_states, strict=True)
            ),
        ],
        pa.int32(),
    )
    boundaries = {"skip": overhangs[:-1], "overhang": overhangs[1:]}
    return pa.table(
        {"row": transfers["row"], "chunk": transfers["chunk"], **boundaries}
    )


class _Model:
    """Tokenizer kernels that run on executors. Each task builds its own lattice lazily."""

    def __init__(self, path: str | None) -> None:
        self.content = Path(path or default_model_path()).read_bytes()
        self._lattice: Lattice | None = None

    @property
    def lattice(self) -> Lattice:
        self._lattice = self._lattice or Lattice(self.content)
        return self._lattice

    def split(self, batch: pa.RecordBatch, chunk_chars: int) -> dict:
        """Split each text into evenly sized chunks, with one maximum piece length of context on each side.

        ``start`` and ``end`` locate the chunk within the text that includes this context.
        """
        margin, chunks = self.lattice.longest, []
        for text in self._normalized(batch):
            n_chunks = max(ceil(len(text) / chunk_chars), 1)
            chunks.append([])
            for start, end in pairwise(
                len(text) * i // n_chunks for i in range(n_chunks + 1)
            ):
                offset = max(start - margin, 0)
                chunks[-1].append(
                    (text[offset : end + margin], start - offset, end - offset)
                )
        return {"chunks": chunks}

    def transfers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            matrices, overhangs = [], []
            for chunk in batch.select(["text", "start", "end"]).to_pylist():
                matrices.append(self.lattice.transfer(**chunk).tobytes())
                overhangs.append(
                    [
                        end - chunk["end"]
                        for _, end in self.lattice.states(chunk["text"], chunk["end"])
                    ]
                )
            columns = {
                "matrix": matrices,
                "overhangs": pa.array(overhangs, pa.list_(pa.int32())),
            }
            yield pa.record_batch(
                {"row": batch["row"], "chunk": batch["chunk"], **columns}
            )

    def trace_texts(self, batch: pa.RecordBatch) -> dict:
        return {"ids": self.lattice.backtrace(self._normalized(batch))}

    def trace_stretches(self, batch: pa.RecordBatch) -> dict:
        return {"ids": self.lattice.backtrace(batch["text"].to_pylist())}

    def spell(self, batch: pa.RecordBatch) -> dict:
        return {"text": self.lattice.spell(batch["ids"])}

    def _normalized(self, batch: pa.RecordBatch) -> list[str]:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        return [self.lattice.normalize(text.decode(errors="replace")) for text in texts]
