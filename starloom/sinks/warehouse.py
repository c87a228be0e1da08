"""A warehouse backed by a directory of Parquet tables."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.model import Field, Table
from starloom.operators.columns import conform_to_schema
from starloom.session import map_concurrently
from starloom.storage import (
    exists,
    new_temp_path,
    list_names,
    move,
    require_replaceable,
    touch,
)

BATCH_COLUMN = "batch"
# Marker type indicating that a load or batch is fully written.
LOADED_MARKER = "loaded"

_MARKS, _DRAFTS = "_marks", "_drafts"
_GUARD = "guard"
_PROTECTED = "protected"
_RELEASED = "released"

log = logging.getLogger(__name__)


class ProtectedTableError(RuntimeError):
    """A table cannot be replaced on its own, because it shares keys with other published tables."""


class Draft(NamedTuple):
    """Rows written to a temporary path, where they can be validated before being published to a table."""

    path: str
    rows: DataFrame


class Warehouse:
    """Stores each table in the directory ``<root>/<name>``, readable by any Parquet reader.

    Incrementally loaded tables are partitioned by ``batch``, so rewriting a batch overwrites it
    rather than duplicating it. Empty marker files in a table's directory track load progress;
    replacing the table clears them. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Without a ``root``, the warehouse is a new folder under ``spark.checkpoint.dir``."""
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_temp_path(spark, "warehouse")

    def path(self, table: Table | str, batch: str | None = None) -> str:
        """Return the path of a table or of one of its batch partitions."""
        table_path = f"{self.root}/{_validate_name(table.name if isinstance(table, Table) else table)}"
        return (
            table_path
            if batch is None
            else f"{table_path}/{BATCH_COLUMN}={_validate_name(batch)}"
        )

    def table_names(self) -> list[str]:
        """List the names of all entries under the warehouse root."""
        return list_names(self.spark, self.root)

    def exists(self, table: Table) -> bool:
        """Return whether the table's directory exists."""
        return exists(self.spark, self.path(table))

    def batches(self, table: Table) -> set[str]:
        """Return the names of a table's batches, including partially written ones."""
        entries = (
            name.partition("=") for name in list_names(self.spark, self.path(table))
        )
        return {batch for column, _, batch in entries if column == BATCH_COLUMN}

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return (
            self.spark.read.schema(f"{table.ddl}, {BATCH_COLUMN} string")
            .parquet(self.path(table))
            .drop(BATCH_COLUMN)
        )

    def read_batches(self, table: Table, batches: Iterable[str]) -> DataFrame:
        """Read only the given batches of a table."""
        paths = [self.path(table, batch) for batch in batches]
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else self._no_rows(table)
        )

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read several tables concurrently."""
        return map_concurrently(self.spark, self.read, tables)

    def replace(
        self, table: Table, data: DataFrame | Draft, batch: str | None = None
    ) -> None:
        """Overwrite a table's data and schema. ``batch`` is required for a draft, or if more batches will follow."""
        if self.marks(table, _GUARD) == {_PROTECTED}:
            raise ProtectedTableError(
                f"{table.name} belongs to a published star; load the whole star or use another folder"
            )
        require_replaceable(self.spark, self.path(table))
        if batch is None:
            _write(table, data, self.path(table))
            return
        if self.exists(table):
            empty_writer = (
                self._no_rows(table)
                .selectExpr("*", f"'' AS {BATCH_COLUMN}")
                .write.partitionBy(BATCH_COLUMN)
            )
            empty_writer.option("partitionOverwriteMode", "static").parquet(
                self.path(table), mode="overwrite"
            )
        self.write_batch(table, data, batch)

    def replace_all(
        self, tables: Mapping[Table, DataFrame], batch: str | None = None
    ) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(
            self.spark, lambda table: self.replace(table, tables[table], batch), tables
        )

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(table, df)
        return self.read(table)

    def write_batch(self, table: Table, data: DataFrame | Draft, batch: str) -> None:
        """Write a batch partition, overwriting any earlier complete or partial write of it."""
        _write(table, data, self.path(table, batch))

    def write_batches(self, tables: Mapping[Table, DataFrame], batch: str) -> None:
        """Write a batch to several tables concurrently."""
        map_concurrently(
            self.spark,
            lambda table: self.write_batch(table, tables[table], batch),
            tables,
        )

    def draft(self, table: Table, df: DataFrame) -> Draft:
        """Write a draft under the warehouse root. Publishing it as a new batch only takes a directory rename."""
        path = f"{self.root}/{_DRAFTS}/{uuid.uuid4().hex}"
        _write(table, df, path)
        return Draft(path, self.spark.read.schema(table.ddl).parquet(path))

    def drafts(
        self, table: Table, df: DataFrame, partition_field: Field, count: int
    ) -> list[Draft]:
        """Write ``count`` drafts in one pass. ``partition_field`` holds each row's zero-based draft index."""
        base_path = f"{self.root}/{_DRAFTS}/{uuid.uuid4().hex}"
        conform_to_schema(df, (*table.fields, partition_field)).write.partitionBy(
            partition_field.name
        ).parquet(base_path)
        paths = [
            f"{base_path}/{partition_field.name}={index}" for index in range(count)
        ]
        for path in paths:
            if not exists(self.spark, path):
                _write(table, self._no_rows(table), path)
        return [
            Draft(path, self.spark.read.schema(table.ddl).parquet(path))
            for path in paths
        ]

    def protect(self, table: Table) -> None:
        """Protect a table whose keys are in use, so that ``replace`` raises until it is released."""
        self.mark(table, _GUARD, _PROTECTED)

    def release(self, table: Table) -> None:
        """Allow a protected table to be replaced."""
        if self.exists(table):
            self.mark(table, _GUARD, _RELEASED)

    def mark(self, table: Table, marker_type: str, name: str) -> None:
        """Write a marker recording that the load or batch ``name`` has reached the state ``marker_type``."""
        touch(
            self.spark,
            f"{self.path(table)}/{_MARKS}/{marker_type}/{_validate_name(name)}",
        )

    def marks(self, table: Table, marker_type: str) -> set[str]:
        """Return the names of the ``marker_type`` markers written since the table was last replaced."""
        return set(list_names(self.spark, f"{self.path(table)}/{_MARKS}/{marker_type}"))

    def _no_rows(self, table: Table) -> DataFrame:
        return conform_to_schema(self.spark.range(0).drop("id"), table.fields)


def _write(table: Table, data: DataFrame | Draft, path: str) -> None:
    if isinstance(data, Draft):
        move(data.rows.sparkSession, data.path, path)
    else:
        data = conform_to_schema(data, table.fields)
        (data.hint("rebalance") if table.sparse else data).write.parquet(
            path, mode="overwrite"
        )
    log.info("Wrote %s", path)


def _validate_name(name: str) -> str:
    """Validate a name used as a path component, to prevent path traversal out of the warehouse."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits, '_', '.' and '-'"
        )
    return name
