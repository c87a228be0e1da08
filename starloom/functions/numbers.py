"""Numeric parsing. Invalid strings parse to null.

Spark's built-in cast is too lenient for validation, since it accepts ``12d``, ``NaN`` and ``Infinity``,
so every cast is guarded by a regex.
"""

from starloom.functions.syntax import literal

_DECIMAL_PATTERN = literal(
    r"^ *+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = literal(r"^ *+[+-]?+[0-9]++ *+\z")
_DIGITS_PATTERN = literal(r"^[0-9]++\z")
_SHORT_DIGITS_PATTERN = literal(r"^[0-9]{1,9}+\z")


def parse_plain_digits(cell: str) -> str:
    """Parse a digits-only string of up to nine digits as an int. Several times faster than ``parse_number``."""
    return f"IF({cell} RLIKE {_SHORT_DIGITS_PATTERN}, try_cast({cell} AS int), NULL)"


def parse_number(cell: str) -> str:
    """Parse a finite number as a double, allowing a sign, decimal point, exponent and surrounding spaces.

    Adding zero normalizes ``-0`` to positive zero.
    """
    value = f"try_cast({cell} AS double)"
    return f"IF({cell} RLIKE {_DECIMAL_PATTERN} AND abs({value}) < double('inf'), {value} + 0D, NULL)"


def parse_integer(cell: str) -> str:
    """Parse an integer with optional sign and surrounding spaces as a bigint; null on 64-bit overflow."""
    return f"IF({cell} RLIKE {_INTEGER_PATTERN}, try_cast({cell} AS bigint), NULL)"


def parse_identifier(cell: str) -> str:
    """Parse a digits-only string as a bigint; null on 64-bit overflow."""
    return f"IF({cell} RLIKE {_DIGITS_PATTERN}, try_cast({cell} AS bigint), NULL)"


def _truncate_to_integer(cell: str, integer_type: str) -> str:
    return f"IF({cell} RLIKE {_DECIMAL_PATTERN}, try_cast(try_cast({cell} AS double) AS {integer_type}), NULL)"


def parse_int(cell: str) -> str:
    """Parse a decimal and truncate toward zero, so ``2015.0`` becomes 2015; null on 32-bit overflow."""
    return _truncate_to_integer(cell, "int")


def parse_bigint(cell: str) -> str:
    """Parse a decimal and truncate toward zero; null on 64-bit overflow. Integer strings keep full precision."""
    return f"IF({cell} RLIKE {_INTEGER_PATTERN}, try_cast({cell} AS bigint), {_truncate_to_integer(cell, 'bigint')})"


def parse_money(cell: str) -> str:
    """Parse a currency amount such as ``$1,250.00``."""
    return parse_number(f"replace(replace({cell}, '$', ''), ',', '')")


def parse_percent(cell: str) -> str:
    """Parse a percentage: ``96%`` becomes 96.0."""
    return parse_number(f"replace({cell}, '%', '')")
