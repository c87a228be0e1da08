"""Projections, filters and unions that match columns by name."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.functions.casts import CellRule, assignment_cast
from starloom.functions.syntax import literal, quoted
from starloom.model import Field


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all missing columns, if there are any."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise ValueError(f"The input lacks these columns: {', '.join(missing_columns)}")


def constant_rows(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str | int]]
) -> DataFrame:
    """Build a small DataFrame from literals, such as labels a report must include even when its input is empty."""
    values = (
        ", ".join(literal(cell) if isinstance(cell, str) else str(cell) for cell in row)
        for row in rows
    )
    return spark.sql(f"VALUES {', '.join(f'({row})' for row in values)}").toDF(*columns)


def select_and_rename(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``renames``, which maps old names to new names."""
    require_columns(df, renames)
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in renames.items())
    )


def with_lower_case_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def split_table(
    df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Split a wide table into named projections, each preserving all rows and the original column order."""
    require_columns(
        df, (column for columns in columns_by_table.values() for column in columns)
    )
    return {
        table_name: df.selectExpr(
            *(quoted(column) for column in df.columns if column in columns)
        )
        for table_name, columns in columns_by_table.items()
    }


def apply_cell_rule(
    df: DataFrame, rule: CellRule, columns: Iterable[str] | None = None
) -> DataFrame:
    """Apply a cell rule to the given columns, or to all string columns by default."""
    target_columns = (
        {name for name, dtype in df.dtypes if dtype == "string"}
        if columns is None
        else set(columns)
    )
    require_columns(df, target_columns)
    return df.selectExpr(
        *(
            (
                f"{rule(quoted(name))} AS {quoted(name)}"
                if name in target_columns
                else quoted(name)
            )
            for name in df.columns
        )
    )


def add_missing_columns(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add a typed null column for each field missing from the DataFrame."""
    existing = set(df.columns)
    null_exprs = [
        f"CAST(NULL AS {field.type}) AS {quoted(field.name)}"
        for field in fields
        if field.name not in existing
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select and cast columns to match ``fields``. Missing columns become null; an invalid cast fails the job."""
    if df.dtypes == [(field.name, field.type) for field in fields]:
        return df
    df = add_missing_columns(df, fields)
    source_types = dict(df.dtypes)
    return df.selectExpr(
        *(
            f"{assignment_cast(quoted(field.name), source_types[field.name], field.type)} AS {quoted(field.name)}"
            for field in fields
        )
    )


def with_columns_evaluated_once(
    df: DataFrame, expressions: Mapping[str, str], where: str = "true"
) -> DataFrame:
    """Add expensive columns and filter by ``where``, evaluating each expression only once.

    Predicate pushdown inlines a projected expression at every reference to it, but the optimizer
    cannot inline the output of a generator. A generator also starts a new method in the generated
    code, which keeps methods below the JVM's size limit for JIT compilation.
    """
    struct_args = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr(
        "*", f"inline(IF({where}, array(named_struct({struct_args})), NULL))"
    )


def drop_rows_with_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where ``column`` equals ``value``. Unlike ``<>``, this keeps nulls."""
    return df.filter(~col(quoted(column)).eqNullSafe(value))


def drop_rows_with_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls.

    The analyzer revisits both sides of each union, so a balanced tree keeps analysis time near linear.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def union_labelled(dfs: Mapping[str | int, DataFrame], label_column: str) -> DataFrame:
    """Like ``union_by_name``, but prepend ``label_column`` containing each DataFrame's key in ``dfs``."""
    return union_by_name(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in range(len(existing) + 1)
        if (name := f"_{prefix}{suffix}") not in existing
    )
