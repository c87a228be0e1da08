"""Date parsing and formatting. Invalid dates parse to null.

Formats are explicit and never inferred, so ``03.04.2021`` is the third of April in every partition.
"""

import re
from collections.abc import Sequence

from starloom.functions.syntax import literal

_ISO_DATE_PATTERN = literal(r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)([0-9]{4})",
    **dict.fromkeys(("M", "d"), "([0-9]{1,2})"),
    **dict.fromkeys(("MM", "dd"), "([0-9]{2})"),
}
_PADDED_DOTTED_DATE_PATTERN = literal(r"^[0-9][0-9][.][0-9][0-9][.][1-9][0-9]{3}\z")


def parse_iso_date(cell: str) -> str:
    """Parse a ``yyyy-M-d`` date, with or without zero padding."""
    return f"IF({cell} RLIKE {_ISO_DATE_PATTERN}, try_cast({cell} AS date), NULL)"


def parse_dotted_date(cell: str) -> str:
    """Parse a ``d.M.yyyy`` date, with or without zero padding."""
    return parse_date(cell, ["d.M.yyyy"])


def parse_date(cell: str, formats: Sequence[str] = ("d.M.yyyy", "yyyy-M-d")) -> str:
    """Parse a date using the first format that yields a valid result.

    A format must contain ``yyyy``, ``M`` and ``d`` once each; other characters match literally. ``M`` and ``d``
    match one or two digits, and ``MM`` and ``dd`` exactly two.
    """
    return f"coalesce({', '.join(_parse_in_format(cell, fmt) for fmt in formats)})"


def _parse_in_format(cell: str, fmt: str) -> str:
    if fmt == "yyyy-M-d":
        return parse_iso_date(cell)
    tokens = re.split("(y+|M+|d+)", fmt)
    fields = [token[0] for token in tokens[1::2]]
    if sorted(fields) != sorted("yMd") or not set(tokens[1::2]) <= set(
        _FORMAT_TOKEN_PATTERNS
    ):
        raise ValueError(f"{fmt!r} is no date format of yyyy, M or MM, and d or dd")
    pattern = literal(
        rf"^{''.join(_FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens)}\z"
    )
    replacement = "-".join(f"${fields.index(field) + 1}" for field in "yMd")
    return f"IF({cell} RLIKE {pattern}, try_cast(regexp_replace({cell}, {pattern}, '{replacement}') AS date), NULL)"


def parse_plain_date(cell: str) -> str:
    """Parse a ``yyyy-M-d`` or ``dd.MM.yyyy`` date. Fixed offsets make this faster than ``parse_date``."""
    iso_string = (
        f"concat_ws('-', substr({cell}, 7), substr({cell}, 4, 2), left({cell}, 2))"
    )
    return f"IF({cell} RLIKE {_PADDED_DOTTED_DATE_PATTERN}, try_cast({iso_string} AS date), {parse_iso_date(cell)})"


def format_date(date: str) -> str:
    """Format a date as a zero-padded ``yyyy-MM-dd`` string."""
    return f"CAST({date} AS string)"


def date_parts(date: str) -> list[str]:
    """Extract ``day``, ``month`` and ``year`` as three aliased columns."""
    return [f"{part}({date}) AS {part}" for part in ("day", "month", "year")]


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def date_key(year: str = "year", month: str = "month", day: str = "day") -> str:
    """Build a date key from unpadded date parts, such as ``2011-8-5``."""
    return f"concat({year}, '-', {month}, '-', {day})"
