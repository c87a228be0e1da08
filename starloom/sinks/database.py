"""JDBC access to tables in an external SQL database."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from starloom.model import ID, Field, Table
from starloom.operators.checkpoints import checkpoint_with_metric
from starloom.operators.columns import conform_to_schema
from starloom.storage import is_single_process, get_shared_folder

URL_SETTING = "spark.starloom.jdbcUrl"

_MAX_ATTEMPTS = 3
_WIDEST_NVARCHAR = 4000
_WIDEST_DERBY_VARCHAR = 32672

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``. The JDBC driver must be on the classpath.

    ``options``, such as credentials, are passed to Spark's JDBC source. Tables are stored in ``schema``,
    or the connection's default schema if unset. ``connections`` limits read and write parallelism.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    batch_rows: int = 1000
    connections: int = 8

    @classmethod
    def connect(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Return the database at ``url``, falling back to ``spark.starloom.jdbcUrl``.

        If neither is set, a local session uses a new embedded Derby database, which opens no port.
        On a cluster this raises ``RuntimeError``, because executors cannot reach an embedded database.
        """
        url = url or spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        log_path = f"{urlparse(get_shared_folder(spark)).path}/derby.log"
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.file", log_path
        )
        return cls(spark, f"jdbc:derby:memory:starloom_{uuid.uuid4().hex};create=true")

    def qualified(self, table_name: str) -> str:
        """Return the table name, qualified with the schema if one is set."""
        return f"{self.schema}.{table_name}" if self.schema else table_name

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self.options)
            .load()
        )

    def read(
        self, relation: str, partition_column: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        """Read a table or parenthesised subquery in parallel, range-partitioned on a numeric column.

        The bounds only determine the partition stride; rows outside them are still read.
        """
        properties = {"fetchsize": str(self.batch_rows), **self.options}
        return self.spark.read.jdbc(
            self.url,
            relation,
            partition_column,
            lower_bound,
            upper_bound,
            self.connections,
            properties=properties,
        )

    def read_table(self, table: Table) -> DataFrame:
        """Read a full table with its declared schema, partitioned on its first ``bigint`` column."""
        partition_column = next(
            column.name for column in table.fields if column.type == "bigint"
        )
        table_name = self.qualified(table.name)
        bounds_sql = f"MIN({self._identifier(partition_column)}) AS lowest, MAX({self._identifier(partition_column)}) AS highest"
        lower_bound, upper_bound = self.query(
            f"SELECT {bounds_sql} FROM {table_name}"
        ).first()
        return conform_to_schema(
            self.read(table_name, partition_column, lower_bound or 0, upper_bound or 0),
            table.fields,
        )

    def create_statement(self, table: Table) -> str:
        """Build the CREATE TABLE statement with the declared types, widths and NOT NULL constraints."""
        column_definitions = (
            f"{self._identifier(column.name)} {self._column_type(column)}{' NOT NULL' * column.required}"
            for column in table.fields
        )
        return f"CREATE TABLE {self.qualified(table.name)} ({', '.join(column_definitions)})"

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert rows in batches, creating the table with its declared schema if it does not exist.

        Unlike ``replace``, this does not detect duplicates caused by task retries.
        """
        if not self._exists(table):
            self._create(table)
        self._insert(table, conform_to_schema(df, table.fields))

    def replace(self, table: Table, df: DataFrame) -> int:
        """Recreate a table with its declared schema, load ``df`` into it and return the row count.

        Each task inserts in one transaction, but is retried if its executor is lost just after the commit,
        which duplicates rows. The row count is therefore verified, and the load retried on a mismatch.
        """
        df, expected_count = checkpoint_with_metric(
            conform_to_schema(df, table.fields), "count(*)"
        )
        for _ in range(_MAX_ATTEMPTS):
            self._drop(table)
            self._create(table)
            self._insert(table, df)
            actual_count = self.query(
                f"SELECT COUNT(*) AS stored_rows FROM {self.qualified(table.name)}"
            ).first()[0]
            if actual_count == (expected_count or 0):
                return actual_count
            log.warning(
                "%s holds %s rows instead of %s",
                table.name,
                actual_count,
                expected_count,
            )
        raise RuntimeError(
            f"{table.name} still has the wrong number of rows after {_MAX_ATTEMPTS} loads"
        )

    def publish(self, tables: Mapping[Table, DataFrame]) -> None:
        """Replace related tables and add their primary and foreign key constraints.

        Child tables are dropped first so their foreign keys don't block dropping the parents. The new
        constraints are added after the load, so the database validates them once rather than row by row.
        """
        child_tables = [table for table in tables if table.foreign_keys]
        for child in child_tables:
            self._drop(child)
        for table in sorted(tables, key=lambda table: table in child_tables):
            self.replace(table, tables[table])
        self._execute(self._constraints(tables))

    def _constraints(self, tables: Iterable[Table]) -> list[str]:
        quote = self._identifier
        primary_key_statements = []
        foreign_key_statements = []
        for table in tables:
            alter_prefix = f"ALTER TABLE {self.qualified(table.name)} ADD"
            if table.keyed:
                primary_key_statements.append(
                    f"{alter_prefix} PRIMARY KEY ({quote(ID)})"
                )
            for key in table.foreign_keys:
                parent_ref = f"{self.qualified(key.parent)} ({quote(ID)})"
                foreign_key_statements.append(
                    f"{alter_prefix} FOREIGN KEY ({quote(key.name)}) REFERENCES {parent_ref}"
                )
        return primary_key_statements + foreign_key_statements

    @property
    def _product(self) -> str:
        return self.url.split(":")[1].lower()

    @property
    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _identifier(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def _column_type(self, column: Field) -> str:
        """Return the column's SQL type, using Spark's JDBC dialect mapping unless a width is declared."""
        if column.width is None:
            jvm_sql = self.spark._jvm.org.apache.spark.sql
            data_type = jvm_sql.types.DataType.fromDDL(column.type)
            jdbc_utils = jvm_sql.execution.datasources.jdbc.JdbcUtils
            return jdbc_utils.getJdbcType(
                data_type, self._dialect
            ).databaseTypeDefinition()
        if self._product == "sqlserver":
            return f"NVARCHAR({column.width if column.width <= _WIDEST_NVARCHAR else 'MAX'})"
        # Widths are in code points, but Derby counts UTF-16 code units (up to two per code point).
        return f"VARCHAR({column.width * (2 if self._product == 'derby' else 1)})"

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _execute(self, statements: Iterable[str]) -> None:
        with self._connect() as connection:
            for sql in statements:
                with closing(connection.createStatement()) as jdbc_statement:
                    jdbc_statement.execute(sql)

    def _exists(self, table: Table) -> bool:
        """Return whether the table can be queried. Errors other than a missing table surface in the next statement."""
        try:
            self._execute([f"SELECT 1 FROM {self.qualified(table.name)} WHERE 1 = 0"])
        except Py4JJavaError:
            return False
        return True

    def _schemas(self) -> set[str]:
        schema_names = set()
        with self._connect() as connection:
            for fetch_metadata in (
                connection.getMetaData().getSchemas,
                connection.getMetaData().getCatalogs,
            ):
                with closing(fetch_metadata()) as result_set:
                    while result_set.next():
                        schema_names.add(result_set.getString(1).lower())
                if schema_names:
                    break
        return schema_names

    def _create(self, table: Table) -> None:
        if self.schema and self.schema.lower() not in self._schemas():
            self._execute([f"CREATE SCHEMA {self.schema}"])
        self._execute([self.create_statement(table)])

    def _drop(self, table: Table) -> None:
        if self._exists(table):
            self._execute([f"DROP TABLE {self.qualified(table.name)}"])

    def _insert(self, table: Table, df: DataFrame) -> None:
        if self._product == "derby" and any(column.width for column in table.fields):
            self._insert_through_unlimited_text(table, df)
        else:
            self._send(table, df)

    def _insert_through_unlimited_text(self, table: Table, df: DataFrame) -> None:
        """Load via a landing table and cast in Derby, since Spark binds null strings as CLOB, which VARCHAR rejects."""
        landing_table = Table(
            f"landing_{uuid.uuid4().hex}",
            tuple(replace(column, width=None) for column in table.fields),
        )
        select_exprs = (
            (
                f'CAST("{column.name}" AS VARCHAR({_WIDEST_DERBY_VARCHAR}))'
                if column.width
                else f'"{column.name}"'
            )
            for column in table.fields
        )
        select_sql = f"SELECT {', '.join(select_exprs)} FROM {self.qualified(landing_table.name)}"
        self._create(landing_table)
        try:
            self._send(landing_table, df)
            self._execute([f"INSERT INTO {self.qualified(table.name)} {select_sql}"])
        finally:
            self._drop(landing_table)

    def _send(self, table: Table, df: DataFrame) -> None:
        tuning_options = {
            "batchsize": self.batch_rows,
            "numPartitions": self.connections,
        }
        write_options = {
            "url": self.url,
            "dbtable": self.qualified(table.name),
            **tuning_options,
            **self.options,
        }
        df.write.save(format="jdbc", mode="append", **write_options)
