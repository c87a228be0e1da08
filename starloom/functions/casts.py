"""Assignment casts: the type conversions applied when a value is written to a typed column."""

from collections.abc import Callable

from starloom.functions.dates import parse_date
from starloom.functions.numbers import parse_bigint, parse_int, parse_number
from starloom.functions.syntax import literal

CellRule = Callable[[str], str]

TEXT_PARSERS: dict[str, CellRule] = {
    "int": parse_int,
    "bigint": parse_bigint,
    "double": parse_number,
    "date": parse_date,
}


def try_assignment_cast(cell: str, source_type: str, target_type: str) -> str:
    """Cast with INSERT semantics, returning null for invalid values.

    Fractions are truncated toward zero, 0 and 1 become booleans, and strings are parsed as numbers or dates.
    """
    if source_type == target_type:
        return cell
    if source_type == "string" and target_type in TEXT_PARSERS:
        return TEXT_PARSERS[target_type](cell)
    return f"try_cast({cell} AS {target_type})"


def fail_on_invalid_cast(cell: str, cast_expr: str) -> str:
    """Return ``cast_expr``, failing the job if it is null for a non-null ``cell``."""
    message = f"concat({literal(f'Cannot convert {cell}: ')}, CAST({cell} AS string))"
    return f"IF({cell} IS NULL, NULL, coalesce({cast_expr}, raise_error({message})))"


def assignment_cast(cell: str, source_type: str, target_type: str) -> str:
    """Cast with INSERT semantics, failing the job on invalid values."""
    if source_type == target_type:
        return cell
    return fail_on_invalid_cast(
        cell, try_assignment_cast(cell, source_type, target_type)
    )
