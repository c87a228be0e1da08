"""Surrogate key lookups whose cost scales with the size of the delivery rather than the stored star.

Dimensions are plain tables that gain one partition per delivery, so their members are also indexed in
keyed tables, which are compacted and support bucket pruning. The index is stored in a hidden directory
under the central table. Replacing the star drops it, and the next delivery rebuilds it.
"""

from pyspark.sql import DataFrame

from starloom.model import ID, ID_FIELD, LookupDimension, StarSchema, Table
from starloom.operators.checkpoints import checkpoint_with_size
from starloom.operators.dimensions import (
    DimensionMembers,
    Stack,
    find_members_in_batches,
)
from starloom.sinks.keyed import KeyedTable
from starloom.sinks.warehouse import LOADED_MARKER, Warehouse

_INDEXED, _HIGHEST = "indexed", "highest"


def resolve_members(
    warehouse: Warehouse, star: StarSchema, staged_df: DataFrame
) -> dict[LookupDimension, DimensionMembers]:
    """Resolve dimension members for staged rows. Loaded members keep their ids; new ids continue from the maximum."""
    loaded = warehouse.marks(star.table, LOADED_MARKER)
    index_warehouse = Warehouse(
        warehouse.spark, f"{warehouse.path(star.table)}/_members"
    )

    def resolve_stack(stack: Stack) -> dict[LookupDimension, DimensionMembers]:
        index = KeyedTable(
            index_warehouse,
            Table(stack.lookups[0].name, (*stack.fields, ID_FIELD), sparse=True),
            stack.columns,
        )
        _sync_index(index, stack, warehouse, loaded)
        max_ids = [
            max(map(int, index_warehouse.marks(dim.table, _HIGHEST)), default=0)
            for dim in stack.lookups
        ]
        tuples = checkpoint_with_size(stack.distinct_tuples(staged_df))
        return stack.numbered(
            stack.with_known_ids(tuples, index.read_around(tuples.rows, fold=False)),
            max_ids,
        )

    return find_members_in_batches(warehouse.spark, star.lookups, resolve_stack)


def _sync_index(
    index: KeyedTable, stack: Stack, warehouse: Warehouse, loaded: set[str]
) -> None:
    """Write the members of loaded but unindexed deliveries as the next version of the index.

    Each marker records the version that contains a delivery and takes effect only once that version is
    committed. Every member is therefore indexed exactly once, even if the job is interrupted.
    """
    index_warehouse = index.warehouse
    version = index.next_version()
    markers = (
        marker.split("-", 1) for marker in index_warehouse.marks(index.table, _INDEXED)
    )
    pending = loaded - {
        delivery
        for marker_version, delivery in markers
        if int(marker_version) < version
    }
    batches = {dim: pending & warehouse.batches(dim.table) for dim in stack.lookups}
    if not any(batches.values()):
        return
    members_df = stack.stacked(
        {
            dim: warehouse.read_batches(dim.table, names)
            for dim, names in batches.items()
            if names
        }
    )
    for position, max_id in members_df.groupBy("_lookup").max(ID).collect():
        index_warehouse.mark(stack.lookups[position].table, _HIGHEST, str(max_id))
    for delivery in pending:
        index_warehouse.mark(index.table, _INDEXED, f"{version}-{delivery}")
    index.write(members_df, version)
