"""Helpers for quoting and composing Spark SQL fragments."""

from collections.abc import Iterable, Sequence


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def stack_of(rows: Iterable[Sequence[str | int]], columns: Sequence[str]) -> str:
    """Build a ``stack`` generator that expands each input row into ``rows`` of expressions, aliased as ``columns``."""
    row_exprs = [", ".join(map(str, row)) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(columns)})"


def first_matching_label(cases: Iterable[tuple[str, str]]) -> str:
    """Build a CASE expression over (label, condition) pairs that returns the first matching label, or null."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in cases
    )
    return f"CASE {branches} END" if branches else "CAST(NULL AS string)"


def any_of(conditions: Iterable[str]) -> str:
    """Build a predicate that is true if any condition is true and false otherwise; never null."""
    return f"(({' OR '.join(f'({condition})' for condition in conditions) or 'false'}) IS TRUE)"


def none_of(conditions: Iterable[str]) -> str:
    """Build the negation of ``any_of`` for use in filters.

    It is a conjunction because the optimizer propagates each conjunct of a filter through later aliases,
    at a cost that doubles with every column that a single conjunct references.
    """
    return (
        " AND ".join(f"({condition}) IS NOT TRUE" for condition in conditions) or "true"
    )
