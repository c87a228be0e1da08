"""Declarative schema definitions for warehouse tables.

A model is the single source of truth for names, types, widths and roles. Staging, key lookups,
constraint checks and publish order are all derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from starloom.functions.syntax import quoted

ID = "id"


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum text length in code points; ``parent`` makes it a foreign key."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False
    parent: str | None = None


ID_FIELD = Field(ID, "bigint", required=True)


def names(fields: Sequence[Field]) -> list[str]:
    """Return the field names in order."""
    return [field.name for field in fields]


@dataclass(frozen=True)
class Table:
    """A physical table. A ``keyed`` table has a surrogate primary key named ``id``.

    A ``sparse`` table, such as a quarantine table, usually receives only a few rows per task. Its
    partitions are consolidated before writing to avoid producing one small file per task.
    """

    name: str
    fields: tuple[Field, ...]
    keyed: bool = False
    sparse: bool = False

    @property
    def columns(self) -> list[str]:
        return names(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{quoted(field.name)} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


@dataclass(frozen=True)
class LookupDimension:
    """A dimension of the distinct tuples of ``fields``, referenced by child tables through the foreign key ``key``.

    If ``null_is_member`` is false, tuples containing a null are excluded and their rows have no matching key.
    ``large`` marks a dimension whose cardinality grows with the row count, so it is built in a separate job.
    """

    name: str
    key: str
    fields: tuple[Field, ...]
    null_is_member: bool = True
    large: bool = False

    @property
    def columns(self) -> list[str]:
        return names(self.fields)

    @property
    def table(self) -> Table:
        return Table(self.name, (ID_FIELD, *self.fields), keyed=True)


@dataclass(frozen=True)
class Calendar:
    """A date dimension for the ``source`` column, with one row per day in an inclusive date range."""

    name: str
    key: str
    source: str
    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"Calendar {self.name} ends before it starts")

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def table(self) -> Table:
        date_fields = (
            Field(part, "int", required=True) for part in ("day", "month", "year")
        )
        return Table(self.name, (ID_FIELD, *date_fields), keyed=True)

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether a date is within the calendar's range."""
        return f"({date_expr} >= DATE '{self.first_day}' AND {date_expr} <= DATE '{self.last_day}')"

    def id_of(self, date_expr: str) -> str:
        """Return a SQL expression for the surrogate key of an in-range date, starting at 1 for ``first_day``."""
        return f"CAST(datediff({date_expr}, DATE '{self.first_day}') + 1 AS bigint)"


@dataclass(frozen=True)
class StarSchema:
    """A central table with one row per staged row, together with its dimensions.

    ``parts`` lists the central table's columns in order: fields are copied and dimensions become foreign keys.
    ``keyed`` is false for a fact table and true for a snowflaked dimension. ``exclusions`` holds
    (reason, SQL condition) pairs. A staged row that matches a condition is excluded from the central table,
    but its values are still loaded into the dimensions.
    """

    name: str
    parts: tuple[Field | LookupDimension | Calendar, ...]
    keyed: bool = False
    exclusions: tuple[tuple[str, str], ...] = ()

    @property
    def lookups(self) -> list[LookupDimension]:
        return [part for part in self.parts if isinstance(part, LookupDimension)]

    @property
    def calendars(self) -> list[Calendar]:
        return [part for part in self.parts if isinstance(part, Calendar)]

    @property
    def source_columns(self) -> list[str]:
        """The staging columns required to build the star schema."""
        copied_columns = [part.name for part in self.parts if isinstance(part, Field)]
        lookup_columns = [
            name for dimension in self.lookups for name in dimension.columns
        ]
        return list(
            dict.fromkeys(
                [
                    *copied_columns,
                    *lookup_columns,
                    *(calendar.source for calendar in self.calendars),
                ]
            )
        )

    @property
    def table(self) -> Table:
        fields = tuple(
            (
                part
                if isinstance(part, Field)
                else Field(part.key, "bigint", required=True, parent=part.name)
            )
            for part in self.parts
        )
        return Table(
            self.name, (ID_FIELD, *fields) if self.keyed else fields, self.keyed
        )

    @property
    def tables(self) -> list[Table]:
        """The dimension tables, followed by the central table."""
        return [
            *(dimension.table for dimension in (*self.lookups, *self.calendars)),
            self.table,
        ]
