"""Missing-value handling, cleaning and validation for string columns."""

from collections.abc import Sequence

from starloom.functions.syntax import literal

# Missing-value markers that spreadsheet and DataFrame exports write to CSV files.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_ZERO_FRACTION_PATTERN = r"^(-?[0-9]+)[.]0\z"


def _is_missing_marker(cell: str, markers: Sequence[str]) -> str:
    """Check for an empty string or marker. The length check avoids hashing most values, including all long text."""
    missing_values = ["", *markers]
    max_bytes = max(len(value.encode()) for value in missing_values)
    return f"octet_length({cell}) <= {max_bytes} AND {cell} IN ({', '.join(map(literal, missing_values))})"


def unless_missing(
    cell: str, value: str, markers: Sequence[str] = MISSING_MARKERS
) -> str:
    """Return null if ``cell`` is empty or exactly matches a marker, otherwise ``value``."""
    return f"IF({_is_missing_marker(cell, markers)}, NULL, {value})"


def null_if_missing(cell: str, markers: Sequence[str] = MISSING_MARKERS) -> str:
    """Replace empty strings and exact marker matches with null."""
    return unless_missing(cell, cell, markers)


def replace_cell_value(cell: str, old: str = ".0", new: str = "") -> str:
    """Replace values equal to ``old`` with ``new``; substring matches are left unchanged."""
    return f"IF({cell} = {literal(old)}, {literal(new)}, {cell})"


def drop_zero_suffix(cell: str) -> str:
    """Strip the trailing ``.0`` from a code exported as a float: ``0510.0`` becomes ``0510``."""
    return f"regexp_replace({cell}, {literal(_ZERO_FRACTION_PATTERN)}, '$1')"


def strip_apostrophes(cell: str) -> str:
    """Remove all ASCII apostrophes, which some locales use as thousands separators."""
    apostrophe = literal("'")
    return f"replace({cell}, {apostrophe}, '')"


def comma_to_point(cell: str) -> str:
    """Replace every comma with a decimal point."""
    return f"replace({cell}, ',', '.')"


def flag_to_int(cell: str) -> str:
    """Return 1 for exactly ``t`` and 0 for anything else, including null."""
    return f"CAST({cell} <=> 't' AS int)"


def longer_than(cell: str, max_length: int) -> str:
    """Check whether the value has more than ``max_length`` code points.

    The byte length is available without scanning the string and short-circuits the check for nearly all values.
    """
    return (
        f"(octet_length({cell}) > {max_length} AND char_length({cell}) > {max_length})"
    )


def last_segment(path: str) -> str:
    """Extract the part of a path or URL after the last slash."""
    return f"substring_index({path}, '/', -1)"


def parent_folder(path: str) -> str:
    """Extract the part of a path or URL before the last slash."""
    return f"left({path}, char_length({path}) - char_length({last_segment(path)}) - 1)"


def archive_member_name(url: str) -> str:
    """Derive the name of the CSV file expected in an archive: ``a/b.zip`` gives ``b.csv``."""
    return f"replace({last_segment(url)}, '.zip', '.csv')"
