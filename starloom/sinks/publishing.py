"""Publish star schemas so that an interrupted load is detectable and can be recovered by rerunning it.

File storage has no multi-table transactions. Instead, each central table is marked stale before any of
its dimensions changes, and marked as loaded only after everything is written. ``read_star`` rejects
a star in between, when a foreign key could reference the wrong member. Published tables are
write-protected, so that no job can reassign the surrogate keys of one table in isolation.
"""

import logging
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame

from starloom.model import Field, LookupDimension, StarSchema, Table
from starloom.operators.checkpoints import checkpoint
from starloom.operators.columns import union_by_name, union_labelled
from starloom.operators.dimensions import DimensionMembers, build_lookups
from starloom.operators.integrity import enforce_constraints
from starloom.operators.star import build_fact_table, dimension_tables, star_join
from starloom.session import map_concurrently
from starloom.sinks.member_index import resolve_members
from starloom.sinks.warehouse import LOADED_MARKER, Draft, Warehouse
from starloom.storage import exists

FULL_LOAD = "full"

_STALE, _STARTED = "stale", "started"
_DELIVERY_FIELD = Field("draft_delivery_no", "int")

log = logging.getLogger(__name__)


class IncompleteLoadError(RuntimeError):
    """The stored tables are incomplete because a load is in progress, was interrupted or never ran."""


def publish(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    """Validate related tables and, only if all constraints hold, overwrite them, parents first."""
    enforce_constraints(tables)
    with _mark_replacement(warehouse, tables):
        warehouse.replace_all(
            {table: df for table, df in tables.items() if not table.foreign_keys}
        )
        warehouse.replace_all(
            {table: df for table, df in tables.items() if table.foreign_keys}
        )


def publish_star(
    warehouse: Warehouse,
    star: StarSchema,
    staged_df: DataFrame,
    deliveries: Iterable[str] = (),
) -> None:
    """Build a star from materialized staging rows, validate it, and overwrite the stored one.

    ``deliveries`` names the inputs that the rows came from, so that ``extend_star`` will not add them again.
    """
    publish_deliveries(warehouse, star, {FULL_LOAD: staged_df}, deliveries)


def publish_deliveries(
    warehouse: Warehouse,
    star: StarSchema,
    staged: Mapping[str, DataFrame],
    extra_deliveries: Iterable[str] = (),
) -> None:
    """Like ``publish_star``, but write one fact batch per delivery, so that each can be replaced later."""
    members = build_lookups(union_by_name(staged.values()), star.lookups)
    drafts = dict(
        zip(
            staged,
            _write_central_table_drafts(
                warehouse, star, list(staged.values()), members
            ),
            strict=True,
        )
    )
    _publish_batches(
        warehouse,
        star,
        {},
        dimension_tables(warehouse.spark, star, members),
        drafts,
        extra_deliveries,
    )


def _write_central_table_drafts(
    warehouse: Warehouse,
    star: StarSchema,
    staged: Sequence[DataFrame],
    members: Mapping[LookupDimension, DimensionMembers],
) -> list[Draft]:
    """Write one draft per delivery. All deliveries share one join, so a large dimension is shuffled only once."""
    if len(staged) == 1:
        return [warehouse.draft(star.table, build_fact_table(staged[0], star, members))]
    labelled_df = union_labelled(dict(enumerate(staged)), _DELIVERY_FIELD.name)
    central_df = build_fact_table(
        labelled_df, replace(star, parts=(*star.parts, _DELIVERY_FIELD)), members
    )
    return warehouse.drafts(star.table, central_df, _DELIVERY_FIELD, len(staged))


def revise_star(
    warehouse: Warehouse,
    star: StarSchema,
    dimensions: Mapping[Table, DataFrame],
    central_df: DataFrame,
) -> None:
    """Overwrite the central table and the given dimensions, provided that constraints hold across the whole star.

    Deliveries stay marked as loaded but are merged into one batch, so they can no longer be replaced individually.
    """
    stored = read_star(warehouse, star)
    deliveries = get_loaded_deliveries(warehouse, star)
    revised = {table: checkpoint(df) for table, df in dimensions.items()}
    _publish_batches(
        warehouse,
        star,
        stored,
        revised,
        {FULL_LOAD: warehouse.draft(star.table, central_df)},
        deliveries,
    )


def _publish_batches(
    warehouse: Warehouse,
    star: StarSchema,
    stored: Mapping[Table, DataFrame],
    dimensions: Mapping[Table, DataFrame],
    drafts: Mapping[str, Draft],
    deliveries: Iterable[str],
) -> None:
    """Validate and publish a star. Drafts are moved into place, so the central table is written only once."""
    enforce_constraints(
        {
            **stored,
            **dimensions,
            star.table: union_by_name(draft.rows for draft in drafts.values()),
        }
    )
    first_batch, *remaining_batches = drafts
    with _mark_replacement(
        warehouse, [*dimensions, star.table], {*drafts, *deliveries} - {FULL_LOAD}
    ):
        warehouse.replace_all(dimensions, FULL_LOAD)
        warehouse.replace(star.table, drafts[first_batch], first_batch)
        for batch in remaining_batches:
            warehouse.write_batch(star.table, drafts[batch], batch)


@contextmanager
def _mark_replacement(
    warehouse: Warehouse, tables: Collection[Table], deliveries: Iterable[str] = ()
) -> Iterator[None]:
    """Write status markers before and after an overwrite. On failure, the stale markers remain."""
    log.info("Replacing %d tables", len(tables))
    children = [table for table in tables if table.foreign_keys]
    parent_names = {key.parent for child in children for key in child.foreign_keys}
    related_tables = [
        *children,
        *(table for table in tables if table.name in parent_names),
    ]
    for child in children:
        warehouse.mark(child, _STALE, FULL_LOAD)
    map_concurrently(warehouse.spark, warehouse.release, related_tables)
    yield
    map_concurrently(warehouse.spark, warehouse.protect, related_tables)
    for name in (*deliveries, FULL_LOAD):
        for child in children:
            warehouse.mark(child, LOADED_MARKER, name)


def was_published(warehouse: Warehouse, star: StarSchema) -> bool:
    """Return whether the star's last full load finished, meaning its keys are in use and must be preserved."""
    return FULL_LOAD in warehouse.marks(
        star.table, LOADED_MARKER
    ) and not warehouse.marks(star.table, _STALE)


def get_loaded_deliveries(warehouse: Warehouse, star: StarSchema) -> set[str] | None:
    """Return the names of the loaded deliveries, or ``None`` if the star is incomplete."""
    is_complete = was_published(warehouse, star) and not get_incomplete_deliveries(
        warehouse, star
    )
    return (
        warehouse.marks(star.table, LOADED_MARKER) - {FULL_LOAD}
        if is_complete
        else None
    )


def get_incomplete_deliveries(warehouse: Warehouse, star: StarSchema) -> set[str]:
    """Return the names of the deliveries that started loading but did not finish."""
    return warehouse.marks(star.table, _STARTED) - warehouse.marks(
        star.table, LOADED_MARKER
    )


def read_star(warehouse: Warehouse, star: StarSchema) -> dict[Table, DataFrame]:
    """Read the tables of a star, raising if its last load did not finish."""
    if star.table.foreign_keys and get_loaded_deliveries(warehouse, star) is None:
        raise IncompleteLoadError(
            f"{star.name} in {warehouse.root} is not completely loaded"
        )
    return warehouse.read_all(star.tables)


def extend_star(
    warehouse: Warehouse,
    star: StarSchema,
    staged_df: DataFrame,
    delivery: str,
    replaces: str | None = None,
) -> bool:
    """Incrementally load a delivery into a fact table and its dimensions, and return whether it was new.

    Existing members keep their ids and existing rows are never rewritten. The star is created if it
    does not exist. An interrupted delivery must be retried before any other is loaded, since the
    ids it assigned are not final.

    For a corrected delivery, ``replaces`` names the original. The original's fact rows are removed before
    the new ones are written, and its dimension members are retained.
    """
    if star.keyed or delivery == FULL_LOAD:
        raise ValueError(
            f"Only a fact can be extended, by a delivery not named {FULL_LOAD!r}"
        )
    loaded = warehouse.marks(star.table, LOADED_MARKER)
    started = warehouse.marks(star.table, _STARTED)
    written_but_unmarked = (
        warehouse.exists(star.table) and not started and FULL_LOAD not in loaded
    )
    if written_but_unmarked or warehouse.marks(star.table, _STALE):
        raise IncompleteLoadError(f"Finish the full load of {star.name} first")
    if delivery in loaded:
        return False
    if incomplete := started - loaded - {delivery}:
        raise IncompleteLoadError(
            f"Offer {sorted(incomplete)} to {star.name} again first"
        )
    if (
        replaces is not None
        and delivery not in started
        and replaces not in warehouse.batches(star.table)
    ):
        raise ValueError(
            f"{star.name} has no batch {replaces!r} that could be replaced"
        )

    log.info("Adding %s to %s", delivery, star.name)
    warehouse.mark(star.table, _STARTED, delivery)
    members = (
        resolve_members(warehouse, star, staged_df)
        if FULL_LOAD in loaded
        else build_lookups(staged_df, star.lookups)
    )

    def write_new_members(dimension: LookupDimension) -> None:
        new_members_df = members[dimension].new_rows
        if (
            exists(warehouse.spark, warehouse.path(dimension.table, delivery))
            or not new_members_df.isEmpty()
        ):
            warehouse.write_batch(dimension.table, new_members_df, delivery)

    if FULL_LOAD in loaded:
        map_concurrently(warehouse.spark, write_new_members, members)
    else:
        map_concurrently(warehouse.spark, warehouse.release, star.tables[:-1])
        warehouse.replace_all(
            dimension_tables(warehouse.spark, star, members), FULL_LOAD
        )
        map_concurrently(warehouse.spark, warehouse.protect, star.tables)
    warehouse.write_batch(
        star.table, star_join(staged_df, star, members), replaces or delivery
    )
    for name in (FULL_LOAD, delivery):
        warehouse.mark(star.table, LOADED_MARKER, name)
    return True
