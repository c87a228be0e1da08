"""Reliable checkpoints for intermediate results that must survive executor loss."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DateType, NumericType

from starloom.functions.syntax import quoted
from starloom.operators.columns import union_labelled
from starloom.storage import new_temp_path, get_shared_folder

BROADCAST_SETTING = "spark.starloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_CELL = 16


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame and its in-memory size, measured from the data rather than estimated from file statistics."""

    rows: DataFrame
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the ``spark.starloom.broadcastBytes`` threshold."""
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.bytes <= int(threshold)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint as Parquet, so downstream reads of a wide DataFrame benefit from column pruning."""
    spark = df.sparkSession
    path = new_temp_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_with_metric(df: DataFrame, aggregate_sql: str) -> tuple[DataFrame, Any]:
    """Checkpoint the DataFrame and compute one SQL aggregate over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, expr(f"{aggregate_sql} AS observed"))
    )
    return checkpointed_df, observation.get.get("observed")


def row_bytes(df: DataFrame) -> str:
    """Return a SQL expression for a row's size in a hash table, in bytes."""
    length_exprs = [
        f"coalesce(octet_length(CAST({quoted(field.name)} AS string)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType | DateType)
    ]
    return " + ".join([f"{_BYTES_PER_CELL * len(df.columns)}L", *length_exprs])


def checkpoint_with_size(df: DataFrame) -> SizedFrame:
    """Checkpoint the DataFrame and measure its size."""
    checkpointed_df, size_bytes = checkpoint_with_metric(df, f"sum({row_bytes(df)})")
    return SizedFrame(checkpointed_df, size_bytes or 0)


def measure_size(df: DataFrame) -> SizedFrame:
    """Measure the size of a DataFrame that is cheap to re-read, without checkpointing it."""
    return measure_sizes([df])[0]


def measure_sizes(dfs: Sequence[DataFrame]) -> list[SizedFrame]:
    """Like ``measure_size``, but for several DataFrames in one job."""
    size_dfs = {
        index: df.selectExpr(f"{row_bytes(df)} AS bytes")
        for index, df in enumerate(dfs)
    }
    sizes = (
        dict(
            union_labelled(size_dfs, "number").groupBy("number").sum("bytes").collect()
        )
        if size_dfs
        else {}
    )
    return [SizedFrame(df, sizes.get(index, 0)) for index, df in enumerate(dfs)]
