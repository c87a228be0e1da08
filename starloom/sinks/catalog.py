"""Spark catalog tables that provide SQL access to the warehouse."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.syntax import literal, quoted
from starloom.model import ID, Field, Table
from starloom.operators.columns import conform_to_schema
from starloom.operators.keys import with_surrogate_keys
from starloom.storage import new_temp_path


class Namespace:
    """A database of Parquet tables in the session catalog, created if it does not exist."""

    def __init__(
        self, spark: SparkSession, name: str | None = None, location: str | None = None
    ) -> None:
        """Without a ``name``, this is a new database stored under ``spark.checkpoint.dir``."""
        if name is None:
            name = f"starloom_{uuid.uuid4().hex}"
            location = location or new_temp_path(spark, "namespace")
        self.spark, self.name = spark, name
        location_clause = f" LOCATION {literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location_clause}")

    def qualified(self, table_name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.name)}.{quoted(table_name)}"

    def read(self, table_name: str) -> DataFrame:
        """Read the current contents of a table."""
        return self.spark.table(self.qualified(table_name))

    def query(self, sql: str, **tables: str) -> DataFrame:
        """Run SQL, replacing each ``{placeholder}`` with the qualified name of the table passed for that keyword."""
        return self.spark.sql(
            sql.format(
                **{
                    key: self.qualified(table_name)
                    for key, table_name in tables.items()
                }
            )
        )

    def create(self, table: Table) -> None:
        """Create an empty table with its declared schema if it does not exist."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table.name)} ({table.ddl}) USING parquet"
        )

    def overwrite(self, table_name: str, df: DataFrame) -> None:
        """Overwrite a table's data and schema with ``df``."""
        df.write.saveAsTable(
            self.qualified(table_name), format="parquet", mode="overwrite"
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows by column name without deduplicating, creating the table if it does not exist.

        Columns missing from ``df`` are filled with null. Columns not in the table raise ``ValueError``.
        """
        self.create(table)
        target_fields = [
            Field(name, dtype) for name, dtype in self.read(table.name).dtypes
        ]
        if unknown_columns := sorted(
            set(df.columns) - {field.name for field in target_fields}
        ):
            raise ValueError(
                f"{table.name} has no columns named {', '.join(unknown_columns)}"
            )
        conform_to_schema(df, target_fields).write.insertInto(
            self.qualified(table.name)
        )

    def insert(self, table: Table, df: DataFrame) -> int:
        """Append rows with surrogate keys starting after the table's maximum id, and return that previous maximum."""
        self.create(table)
        max_id = self.read(table.name).agg(F.max(ID)).first()[0] or 0
        self.append(table, with_surrogate_keys(df, start=max_id + 1))
        return max_id
