"""Cleaning, parsing and validation of raw text rows, with a reason for every rejected row."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starloom.functions.casts import TEXT_PARSERS, CellRule
from starloom.functions.dates import parse_plain_date
from starloom.functions.numbers import parse_plain_digits
from starloom.functions.syntax import (
    any_of,
    array_of,
    first_matching_label,
    literal,
    none_of,
    quoted,
)
from starloom.functions.text import MISSING_MARKERS, unless_missing
from starloom.model import Field, Table
from starloom.operators.columns import with_columns_evaluated_once

# Raw column holding the text of a record with more cells than its header, and null otherwise.
MALFORMED = "malformed_record"
# Raw column holding the reason, set by readers that also detect other kinds of malformed records.
MALFORMED_REASON = "malformed_reason"

VALIDATION_ERRORS_FIELD = Field(
    "faults", "array<struct<column_name:string,reason:string,raw_value:string>>"
)

# Most cells are well formed and can be parsed directly, so only the rest are cleaned and fully parsed.
_FAST_PATH_PARSERS: dict[str, CellRule] = {
    "int": parse_plain_digits,
    "double": parse_plain_digits,
    "date": parse_plain_date,
}
# The JVM does not JIT-compile generated methods above 8,000 bytes, which parsing more cells at once can reach.
_CELLS_PER_STEP = 6
_MAX_MARKER_LENGTH = max(map(len, MISSING_MARKERS))


@dataclass(frozen=True)
class StagingRules:
    """Rules for converting raw text to the declared ``fields``.

    Missing values become null, ``repair`` is applied to all other cells, and non-string fields are
    parsed by their entry in ``parsers`` or the default parser for their type. A repair must neither
    lengthen a cell nor change a well-formed number or date.

    A row is rejected if a cell cannot be parsed, exceeds its width or is required but missing. Missing
    columns are treated as null, and a column that already has its declared type is passed through.
    """

    fields: tuple[Field, ...]
    repair: CellRule | None = None
    parsers: Mapping[str, CellRule] = field(default_factory=dict)

    def accepted(
        self, raw_df: DataFrame, lineage_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid rows: the unchanged ``lineage_cols`` followed by the typed fields."""
        cells = self._cells(raw_df)
        valid_df = raw_df.filter(none_of(_pre_parse_errors(raw_df, cells)))
        if cells_to_parse := [cell for cell in cells if cell.parser]:
            values = {cell.checked: cell.parsed for cell in cells_to_parse}
            is_parseable = none_of(cell.unreadable for cell in cells_to_parse)
            valid_df = with_columns_evaluated_once(
                _parse_cells(valid_df, cells_to_parse), values, where=is_parseable
            )
        return valid_df.selectExpr(
            *map(quoted, lineage_cols),
            *(f"{cell.staged} AS {cell.name}" for cell in cells),
        )

    def rejected(
        self, raw_df: DataFrame, lineage_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the invalid rows: ``lineage_cols``, the raw cells as strings, and the errors in ``faults``."""
        cells = self._cells(raw_df)
        cells_to_parse = [cell for cell in cells if cell.parser]
        is_invalid = any_of(
            [
                *_pre_parse_errors(raw_df, cells),
                *(cell.unreadable for cell in cells_to_parse),
            ]
        )
        errors = [
            _error_struct(literal(cell.field.name), cell.reason, cell.raw)
            for cell in cells
            if cell.reason
        ]
        if MALFORMED in raw_df.columns:
            reason = (
                MALFORMED_REASON
                if MALFORMED_REASON in raw_df.columns
                else "'too_many_cells'"
            )
            errors.append(
                _error_struct(
                    "NULL", f"IF({MALFORMED} IS NULL, NULL, {reason})", MALFORMED
                )
            )
        errors_sql = f"CAST({array_of(errors)} AS {VALIDATION_ERRORS_FIELD.type})"
        return with_columns_evaluated_once(
            _parse_cells(raw_df, cells_to_parse), {"_faulty": "true"}, where=is_invalid
        ).selectExpr(
            *map(quoted, lineage_cols),
            *(f"{cell.raw} AS {cell.name}" for cell in cells),
            f"filter({errors_sql}, fault -> fault.reason IS NOT NULL) AS {VALIDATION_ERRORS_FIELD.name}",
        )

    def table(self, name: str, lineage_fields: Sequence[Field] = ()) -> Table:
        """Return the table definition for ``accepted`` rows."""
        return Table(name, (*lineage_fields, *self.fields))

    def quarantine(self, name: str, lineage_fields: Sequence[Field] = ()) -> Table:
        """Return the table definition for ``rejected`` rows."""
        return Table(
            name,
            (
                *lineage_fields,
                *(Field(target_field.name) for target_field in self.fields),
                VALIDATION_ERRORS_FIELD,
            ),
            sparse=True,
        )

    def _cells(self, raw_df: DataFrame) -> list["_Cell"]:
        raw_types = dict(raw_df.dtypes)
        return [
            _Cell(self, target_field, index, raw_types.get(target_field.name))
            for index, target_field in enumerate(self.fields)
        ]


class _Cell:
    """SQL expressions for one field at each staging step. ``raw_type`` is ``None`` if the column is missing."""

    def __init__(
        self, rules: StagingRules, target_field: Field, place: int, raw_type: str | None
    ) -> None:
        self.field = target_field
        self.name = quoted(target_field.name)
        self.raw = (
            self.name
            if raw_type == "string"
            else f"CAST({self.name if raw_type else 'NULL'} AS string)"
        )
        self.repaired = rules.repair(self.raw) if rules.repair else self.raw
        already_typed = raw_type == target_field.type != "string"
        self.cleaned = (
            self.name if already_typed else unless_missing(self.raw, self.repaired)
        )

        self.parser: CellRule | None = None
        self.shortcut: CellRule | None = None
        if target_field.type != "string" and not already_typed:
            self.parser = (
                rules.parsers.get(target_field.name) or TEXT_PARSERS[target_field.type]
            )
            self.shortcut = (
                None
                if target_field.name in rules.parsers
                else _FAST_PATH_PARSERS.get(target_field.type)
            )

        # Intermediate columns for a field that has a parser, in evaluation order.
        self.plain = f"_plain_{place}"
        self.text = f"_text_{place}"
        self.parsed = f"_parsed_{place}"
        self.checked = f"_checked_{place}"

    @property
    def staged(self) -> str:
        return self.checked if self.parser else self.cleaned

    @property
    def unreadable(self) -> str:
        return (
            f"{self.parsed} IS NULL"
            if self.field.required
            else f"{self.parsed} IS NULL AND {self.text} <> ''"
        )

    @property
    def raw_faults(self) -> dict[str, str]:
        """Pre-parse error conditions by reason. Repairs never lengthen text, so raw byte length is a safe pre-check."""
        conditions = {}
        if self.field.required:
            conditions["missing"] = f"{self.cleaned} IS NULL"
        if (width := self.field.width) is not None:
            text = self.cleaned if width < _MAX_MARKER_LENGTH else self.repaired
            conditions["too_long"] = (
                f"octet_length({self.raw}) > {width} AND char_length({text}) > {width}"
            )
        return conditions

    @property
    def reason(self) -> str | None:
        """SQL for the cell's rejection reason, or ``None`` if it can never fail validation."""
        conditions = self.raw_faults
        if self.parser:
            conditions["bad_date" if self.field.type == "date" else "bad_number"] = (
                self.unreadable
            )
        return first_matching_label(conditions.items()) if conditions else None


def _pre_parse_errors(raw_df: DataFrame, cells: Sequence[_Cell]) -> list[str]:
    """Return the error conditions that need no parsing. They are cheap enough to evaluate at the scan."""
    conditions = [condition for cell in cells for condition in cell.raw_faults.values()]
    return (
        [*conditions, f"{MALFORMED} IS NOT NULL"]
        if MALFORMED in raw_df.columns
        else conditions
    )


def _parse_cells(df: DataFrame, cells: Sequence[_Cell]) -> DataFrame:
    """Add each cell's ``parsed`` value and, unless the fast path parsed it, its cleaned ``text``."""
    for start in range(0, len(cells), _CELLS_PER_STEP):
        chunk = cells[start : start + _CELLS_PER_STEP]
        df = (
            with_columns_evaluated_once(
                df,
                {
                    cell.plain: cell.shortcut(cell.raw) if cell.shortcut else "NULL"
                    for cell in chunk
                },
            )
            .selectExpr(
                "*",
                *(
                    f"IF({cell.plain} IS NULL, {cell.cleaned}, NULL) AS {cell.text}"
                    for cell in chunk
                ),
            )
            .selectExpr(
                "*",
                *(
                    f"coalesce({cell.plain}, {cell.parser(cell.text)}) AS {cell.parsed}"
                    for cell in chunk
                ),
            )
        )
    return df


def _error_struct(column_name: str, reason: str, raw_value: str) -> str:
    return f"named_struct('column_name', {column_name}, 'reason', {reason}, 'raw_value', {raw_value})"
