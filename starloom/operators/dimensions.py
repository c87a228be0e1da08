"""Lookup dimensions: distinct members with dense, deterministic surrogate keys."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, struct

from starloom.functions.syntax import any_of, quoted, stack_of
from starloom.model import ID, ID_FIELD, Field, LookupDimension, names
from starloom.operators.checkpoints import SizedFrame, checkpoint_with_size
from starloom.operators.checks import exceeds_width
from starloom.operators.columns import (
    add_missing_columns,
    union_by_name,
    drop_rows_with_nulls,
)
from starloom.operators.joins import equi_join, lookup_join
from starloom.operators.keys import number_rows_by_group, with_surrogate_keys
from starloom.session import map_concurrently


@dataclass(frozen=True)
class DimensionMembers(SizedFrame):
    """The dimension members referenced by staged data, with ``id`` and the lookup's columns."""

    highest_stored_id: int = 0

    @property
    def new_rows(self) -> DataFrame:
        """The members that are not yet in the stored dimension."""
        return self.rows.filter(f"{ID} > {self.highest_stored_id}")


def distinct_members(
    df: DataFrame, columns: Sequence[str], null_is_member: bool = True
) -> DataFrame:
    """Return the distinct tuples of ``columns``, keeping those with nulls only if ``null_is_member`` is set."""
    members_df = df.selectExpr(*map(quoted, columns))
    return (
        members_df if null_is_member else drop_rows_with_nulls(members_df, columns)
    ).distinct()


def build_lookups(
    staged_df: DataFrame, lookups: Sequence[LookupDimension]
) -> dict[LookupDimension, DimensionMembers]:
    """Extract each lookup's members and assign consecutive IDs in ascending order, nulls first.

    Values that exceed a declared width are excluded.
    """
    return find_members_in_batches(
        staged_df.sparkSession,
        lookups,
        lambda stack: stack.numbered(stack.distinct_tuples(staged_df)),
    )


def find_members_in_batches(
    spark: SparkSession,
    lookups: Sequence[LookupDimension],
    find_members: Callable[["Stack"], dict[LookupDimension, DimensionMembers]],
) -> dict[LookupDimension, DimensionMembers]:
    """Run ``find_members`` concurrently on one ``Stack`` for all small lookups and one for each large lookup."""
    small_batch = [dimension for dimension in lookups if not dimension.large]
    large_batches = ([dimension] for dimension in lookups if dimension.large)
    members = ChainMap(
        *map_concurrently(
            spark,
            find_members,
            (Stack(batch) for batch in (small_batch, *large_batches) if batch),
        ).values()
    )
    return {dimension: members[dimension] for dimension in lookups}


class Stack:
    """Several lookups unpivoted into one narrow table so they share a single scan, aggregation and sort.

    ``_lookup`` identifies a row's lookup, and there is one slot column per (position, type) pair.
    For example, lookups of (color) and (code int, name) produce rows such as ``(0, null, 'RED', null)``
    and ``(1, 12, null, 'EAST')``. Sorting by the slots sorts each lookup by its own columns.
    """

    def __init__(self, lookups: Sequence[LookupDimension]) -> None:
        self.lookups = lookups
        slot_keys = {
            (position, field.type)
            for dimension in lookups
            for position, field in enumerate(dimension.fields)
        }
        self.slots = {
            slot_key: f"_slot_{index}"
            for index, slot_key in enumerate(sorted(slot_keys))
        }
        self.fields = (
            Field("_lookup", "int"),
            *(Field(slot, dtype) for (_, dtype), slot in self.slots.items()),
        )
        self.columns = names(self.fields)

    def distinct_tuples(self, staged_df: DataFrame) -> DataFrame:
        """Return the distinct valid members in the staged data, without IDs."""
        member_exprs = (
            (
                f"IF({_is_invalid_member(dimension)}, NULL, {index})",
                *self._values(dimension),
            )
            for index, dimension in enumerate(self.lookups)
        )
        return (
            staged_df.selectExpr(stack_of(member_exprs, self.columns))
            .filter("_lookup IS NOT NULL")
            .distinct()
        )

    def stacked(self, dimension_dfs: Mapping[LookupDimension, DataFrame]) -> DataFrame:
        """Union the given dimension tables in the stacked schema, keeping their IDs."""
        return union_by_name(
            df.selectExpr(
                str(self.lookups.index(dimension)), *self._values(dimension), ID
            ).toDF(*self.columns, ID)
            for dimension, df in dimension_dfs.items()
        )

    def with_known_ids(self, members: SizedFrame, existing_df: DataFrame) -> DataFrame:
        """Add each member's existing ``id``, or null if the member is new.

        A small batch is matched against a large dimension without shuffling the dimension.
        """
        if members.fits_broadcast:
            # Each member matches at most one existing row, so the matches are also small enough to broadcast.
            existing_df = broadcast(
                lookup_join(existing_df, members, self.columns, null_safe=True)
            )
        return equi_join(
            members.rows, existing_df, self.columns, "left", null_safe=True
        )

    def numbered(
        self, members_df: DataFrame, max_ids: Sequence[int] = ()
    ) -> dict[LookupDimension, DimensionMembers]:
        """Return each lookup's members, keeping existing IDs and assigning new ones above its entry in ``max_ids``."""
        members_df = add_missing_columns(members_df, [ID_FIELD])
        # Null IDs sort first, so new members get consecutive positions starting at 1.
        groups = number_rows_by_group(
            members_df,
            "_lookup",
            len(self.lookups),
            [ID, *self.slots.values()],
            key="_position",
        )
        return {
            dimension: self._unstacked(dimension, group, max_id)
            for dimension, group, max_id in zip_longest(
                self.lookups, groups, max_ids, fillvalue=0
            )
        }

    def _slots_of(self, dimension: LookupDimension) -> dict[str, str]:
        """Map each slot used by the lookup to its quoted column name."""
        return {
            self.slots[position, field.type]: quoted(field.name)
            for position, field in enumerate(dimension.fields)
        }

    def _values(self, dimension: LookupDimension) -> list[str]:
        columns_by_slot = self._slots_of(dimension)
        return [
            f"CAST({columns_by_slot.get(slot, 'NULL')} AS {dtype})"
            for (_, dtype), slot in self.slots.items()
        ]

    def _unstacked(
        self, dimension: LookupDimension, members: SizedFrame, max_id: int
    ) -> DimensionMembers:
        column_exprs = (
            f"{slot} AS {name}" for slot, name in self._slots_of(dimension).items()
        )
        members_df = members.rows.selectExpr(
            f"coalesce({ID}, _position + {max_id}) AS {ID}", *column_exprs
        )
        return DimensionMembers(members_df, members.bytes, max_id)


def _is_invalid_member(dimension: LookupDimension) -> str:
    null_checks = (
        []
        if dimension.null_is_member
        else [f"{quoted(name)} IS NULL" for name in dimension.columns]
    )
    return any_of([exceeds_width(dimension.fields), *null_checks])


def _folded(columns: Sequence[str]) -> str:
    normalized_exprs = (
        f"rtrim(lower({quoted(name)})) AS {quoted(name)}" for name in columns
    )
    return f"struct({', '.join(normalized_exprs)}) AS _folded"


def build_case_insensitive_dimension(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build a dimension, emulating a database collation that ignores case and trailing spaces.

    Each member has an ``id``, the spelling variant that sorts first, and counts of its variants
    (``spellings``) and source rows (``row_count``).
    """
    variants_df = df.groupBy(*map(quoted, columns)).agg(count("*").alias("_rows"))
    members_df = variants_df.groupBy(expr(_folded(columns))).agg(
        F.min(struct(*map(quoted, columns))).alias("_spelling"),
        count("*").alias("spellings"),
        F.sum("_rows").alias("row_count"),
    )
    return with_surrogate_keys(
        members_df.select("_spelling.*", "spellings", "row_count"),
        [quoted(name) for name in columns],
    )


def lookup_case_insensitive(
    df: DataFrame, dimension_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Join to a dimension from ``build_case_insensitive_dimension`` and add the member ID as ``key``."""
    id_lookup = checkpoint_with_size(
        dimension_df.selectExpr(_folded(columns), f"{ID} AS {quoted(key)}")
    )
    return lookup_join(
        df.selectExpr("*", _folded(columns)), id_lookup, ["_folded"]
    ).drop("_folded")
