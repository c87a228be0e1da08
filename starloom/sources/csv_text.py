"""Parse CSV files stored as text in a DataFrame, using each file's own header.

Spark's CSV reader applies one header to all files and maps cells by position, which silently shifts
values when headers drift. This module first splits each file into blocks of complete records. The
blocks are shuffled to avoid skew from large files, then parsed into cells and mapped to the requested
columns by header name. Parsing uses only built-in Spark expressions.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.numbers import parse_integer, parse_number
from starloom.functions.syntax import array_of, first_matching_label, literal, quoted
from starloom.functions.text import MISSING_MARKERS, null_if_missing
from starloom.operators.checkpoints import checkpoint
from starloom.operators.columns import with_columns_evaluated_once
from starloom.operators.staging import MALFORMED

_BLOCK_COLUMNS = ("header", "block_no", "block")
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches a quoted cell; an unterminated quote extends to the end of the text. All quantifiers are
# possessive, so matching takes linear time and constant stack space in both Java and Python.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?+'
_LINE_ENDS_PATTERN = r"(?:\r?\n)*+"


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Double-quoted cells may contain separators, line breaks and doubled quotes."""

    separator: str = ","
    markers: tuple[str, ...] = MISSING_MARKERS
    block_records: int = 1000

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or self.separator in '"\r\n'
            or not self.separator.isascii()
        ):
            raise ValueError(
                "The separator must be one ASCII character other than a quote or line break"
            )

    @property
    def _separator(self) -> str:
        return rf"\x{ord(self.separator):02x}"

    @property
    def record_pattern(self) -> str:
        """Regex for one non-empty record. A quote is an opening quote only at the start of a cell."""
        return rf'(?:[^"\r\n]++|(?<![^{self._separator}\n{_BYTE_ORDER_MARK}]){_QUOTED_PATTERN}|"|\r(?!\n))++'

    @property
    def closed_line_pattern(self) -> str:
        """Regex for a full line with no unterminated quote, assuming the line starts a record."""
        return rf'\A(?:[^"]++|(?<![^{self._separator}])"(?:[^"]++|"")*+"|(?<=[^{self._separator}])")*+\z'

    @property
    def header_pattern(self) -> str:
        """Regex for the start of a file, capturing the header in group 1."""
        return rf"\A{_BYTE_ORDER_MARK}?+{_LINE_ENDS_PATTERN}({self.record_pattern})?+"

    @property
    def block_pattern(self) -> str:
        """Regex for a block of up to ``block_records`` records."""
        return (
            f"(?:{self.record_pattern}{_LINE_ENDS_PATTERN}){{1,{self.block_records}}}+"
        )

    def cells(self, record: str) -> str:
        """Return a SQL expression that splits a record into an array of unquoted cells."""
        cell_pattern = literal(
            f"((?:{_QUOTED_PATTERN})?+[^{self._separator}]*+){self._separator}"
        )
        raw_cells = f"regexp_extract_all(concat({record}, {literal(self.separator)}), {cell_pattern}, 1)"
        unquoted_cells = f"transform({raw_cells}, cell -> {_unquote('cell')})"
        # Java's split has a fast path for a single literal character, avoiding a regex compile per record.
        simple_split = f"split({record}, {literal(re.escape(self.separator))}, -1)"
        return f"""IF(contains({record}, '"'), {unquoted_cells}, {simple_split})"""

    def values(self, cells: str) -> str:
        """Return a SQL expression that replaces missing values in an array of cells with null."""
        return f"transform({cells}, text -> {null_if_missing('text', self.markers)})"


def _unquote(cell: str) -> str:
    inner = f"""replace(substr({cell}, 2, char_length({cell}) - 2), '""', '"')"""
    return f"""IF(startswith({cell}, '"') AND endswith({cell}, '"'), {inner}, {cell})"""


def split_text_blocks(
    files_df: DataFrame, text_column: str, dialect: Dialect
) -> DataFrame:
    """Split each file's text into ``header``, ``block_no`` and ``block``. Every file yields at least one row."""
    text_expr = quoted(text_column)
    header_pattern = literal(dialect.header_pattern)
    blocks_expr = f"regexp_extract_all(regexp_replace({text_expr}, {header_pattern}, ''), {literal(dialect.block_pattern)}, 0)"
    origin_columns = [quoted(name) for name in files_df.columns if name != text_column]
    with_header_df = files_df.selectExpr(
        "*", f"regexp_extract({text_expr}, {header_pattern}, 1) AS header"
    )
    return repartition_blocks(
        with_header_df.selectExpr(
            *origin_columns,
            "header",
            f"posexplode_outer({blocks_expr}) AS (block_no, block)",
        )
    )


def repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    """Distribute blocks evenly across partitions. Shuffling a block is much cheaper than parsing it."""
    return blocks_df.repartition(*_origin(blocks_df), "block_no")


def _origin(blocks_df: DataFrame) -> list[str]:
    return [quoted(name) for name in blocks_df.columns if name not in _BLOCK_COLUMNS]


def _with_header_names(blocks_df: DataFrame, dialect: Dialect) -> DataFrame:
    return with_columns_evaluated_once(
        blocks_df, {"names": f"IF(header = '', array(), {dialect.cells('header')})"}
    )


def _explode_records(blocks_df: DataFrame, dialect: Dialect) -> DataFrame:
    records_expr = f"regexp_extract_all(block, {literal(dialect.record_pattern)}, 0)"
    numbered_df = blocks_df.selectExpr(
        "*", f"posexplode_outer({records_expr}) AS (_place, record)"
    ).selectExpr(
        *_origin(blocks_df),
        f"block_no * {dialect.block_records}L + _place + 1 AS record_no",
        "record",
    )
    return with_columns_evaluated_once(numbered_df, {"cells": dialect.cells("record")})


def split_records(blocks_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per record, with the header ``names``, 1-based ``record_no``, ``record`` and ``cells``.

    A file with no records yields one row in which the last three columns are null.
    """
    return _explode_records(_with_header_names(blocks_df, dialect), dialect)


def collect_header_names(blocks_df: DataFrame, dialect: Dialect) -> list[str]:
    """Return the distinct header names across all files, ordered by their earliest column position."""
    names_df = _with_header_names(
        blocks_df.select("header").distinct(), dialect
    ).selectExpr("posexplode(names) AS (place, name)")
    return [
        name
        for _, name in sorted(
            row[::-1] for row in names_df.groupBy("name").min("place").collect()
        )
    ]


class CsvScan:
    """A multi-file CSV scan that maps cells to ``columns`` by name and parses once for all consumers.

    Missing values, columns absent from a file and cells absent from a short record are all null.
    Extra input columns, such as the file name, are passed through to each record. To rename columns,
    pass a mapping from header name to output column name.
    """

    def __init__(
        self,
        blocks_df: DataFrame,
        columns: Sequence[str] | Mapping[str, str],
        dialect: Dialect,
    ) -> None:
        self._origin = _origin(blocks_df)
        output_columns = columns.values() if isinstance(columns, Mapping) else columns
        requested_names = array_of(map(literal, columns))
        layouts_df = with_columns_evaluated_once(
            _with_header_names(blocks_df, dialect),
            {
                "_places": f"transform({requested_names}, name -> int(array_position(names, name)) - 1)",
                "_width": "size(names)",
                "absent_columns": f"array_except({requested_names}, names)",
            },
        )
        records_df = _explode_records(layouts_df.drop("names"), dialect)
        mapped_df = records_df.withColumn(
            "_values",
            expr(dialect.values("transform(_places, place -> get(cells, place))")),
        )
        self._rows = checkpoint(
            mapped_df.selectExpr(
                *self._origin,
                "record_no",
                *(
                    f"_values[{index}] AS {quoted(name)}"
                    for index, name in enumerate(output_columns)
                ),
                f"IF(size(cells) > _width, record, NULL) AS {MALFORMED}",
                "absent_columns",
            )
        )

    @property
    def files(self) -> DataFrame:
        """One row per file, with any missing requested columns listed in ``absent_columns``."""
        return self._rows.where("coalesce(record_no, 1) = 1").selectExpr(
            *self._origin, "absent_columns"
        )

    @property
    def records(self) -> DataFrame:
        """All records. Those with more cells than their header have their raw text in ``malformed_record``."""
        return self._rows.where("record_no IS NOT NULL").drop("absent_columns")

    @property
    def malformed(self) -> DataFrame:
        """The origin columns and raw text of records with more cells than their header."""
        return self._rows.where(f"{MALFORMED} IS NOT NULL").selectExpr(
            *self._origin, "record_no", MALFORMED
        )

    def sound(self, complete_files_only: bool = False) -> DataFrame:
        """Return well-formed records, optionally only from files that contain every requested column."""
        df = (
            self._rows.where("size(absent_columns) = 0")
            if complete_files_only
            else self._rows
        )
        return df.where(f"record_no IS NOT NULL AND {MALFORMED} IS NULL").drop(
            MALFORMED, "absent_columns"
        )


def infer_column_types(blocks_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file.

    As in pandas, integer columns with missing values become double. Malformed records are ignored.
    """
    origin_columns = _origin(blocks_df)
    values_expr = dialect.values("slice(coalesce(cells, array()), 1, size(names))")
    named_cells_expr = f"zip_with(names, {values_expr}, (name, value) -> struct(name AS name, value AS value))"
    cell_type_conditions = {
        "missing": "cell.value IS NULL",
        "bigint": f"{parse_integer('cell.value')} IS NOT NULL",
        "double": f"{parse_number('cell.value')} IS NOT NULL",
        "string": "true",
    }
    column_type_conditions = {
        "string": "records = 0 OR texts > 0",
        "bigint": "integers = records",
        "double": "true",
    }
    group_keys = [*origin_columns, "column_no", "column_name"]
    return (
        split_records(blocks_df, dialect)
        .selectExpr(
            "*", "record_no IS NOT NULL AND size(cells) <= size(names) AS counts"
        )
        .selectExpr(
            *origin_columns,
            "counts",
            f"posexplode({named_cells_expr}) AS (place, cell)",
        )
        .selectExpr("*", "place + 1 AS column_no", "cell.name AS column_name")
        .selectExpr(
            *group_keys,
            f"IF(counts, {first_matching_label(cell_type_conditions.items())}, NULL) AS kind",
        )
        .groupBy(*group_keys)
        .agg(
            expr("count(kind) AS records"),
            expr("count_if(kind = 'missing') AS missing_cells"),
            expr("count_if(kind = 'bigint') AS integers"),
            expr("count_if(kind = 'string') AS texts"),
        )
        .selectExpr(
            *group_keys,
            "missing_cells",
            f"{first_matching_label(column_type_conditions.items())} AS inferred_type",
        )
    )
