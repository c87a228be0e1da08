"""Building a star schema from staged rows, and denormalizing it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.syntax import first_matching_label, none_of, quoted
from starloom.model import ID, Calendar, Field, LookupDimension, StarSchema, Table
from starloom.operators.calendars import (
    MEMBER_DATE_SQL,
    build_date_dimension,
    with_date_key,
)
from starloom.operators.checkpoints import SizedFrame, checkpoint, measure_sizes
from starloom.operators.columns import conform_to_schema
from starloom.operators.dimensions import build_lookups
from starloom.operators.joins import lookup_join
from starloom.operators.keys import with_surrogate_keys


def star_join(
    staged_df: DataFrame,
    star: StarSchema,
    lookups: Mapping[LookupDimension, SizedFrame],
) -> DataFrame:
    """Replace each staged row's attributes with dimension keys. Unmatched rows are dropped.

    Small dimensions are joined first, so any shuffle needed for a large one carries only their keys
    rather than their text attributes. The result has no ``id`` yet.
    """
    df = staged_df.filter(none_of(condition for _, condition in star.exclusions))
    for calendar in star.calendars:
        df = with_date_key(df, calendar)
    for dimension in sorted(
        star.lookups, key=lambda dimension: lookups[dimension].bytes
    ):
        lookup = lookups[dimension]
        keyed_lookup = SizedFrame(
            lookup.rows.withColumnRenamed(ID, dimension.key), lookup.bytes
        )
        df = lookup_join(
            df,
            keyed_lookup,
            dimension.columns,
            null_safe=dimension.null_is_member,
            keys_from=staged_df,
        )
    return conform_to_schema(
        df, star.table.fields[1:] if star.keyed else star.table.fields
    )


def excluded_rows(staged_df: DataFrame, star: StarSchema) -> DataFrame:
    """Return the staged rows that match an exclusion rule, each with the first matching ``reason``."""
    return staged_df.selectExpr(
        "*", f"{first_matching_label(star.exclusions)} AS reason"
    ).filter("reason IS NOT NULL")


def build_fact_table(
    staged_df: DataFrame,
    star: StarSchema,
    lookups: Mapping[LookupDimension, SizedFrame] | None = None,
) -> DataFrame:
    """Build the fact table of a star schema. The staged rows are read more than once, so persist them first."""
    fact_df = star_join(
        staged_df,
        star,
        build_lookups(staged_df, star.lookups) if lookups is None else lookups,
    )
    return with_surrogate_keys(fact_df) if star.keyed else fact_df


def build_star(staged_df: DataFrame, star: StarSchema) -> dict[Table, DataFrame]:
    """Compute every table of a star schema, ready for validation and publishing."""
    lookups = build_lookups(staged_df, star.lookups)
    fact_df = build_fact_table(staged_df, star, lookups)
    dimensions = dimension_tables(staged_df.sparkSession, star, lookups)
    return {**dimensions, star.table: fact_df if star.keyed else checkpoint(fact_df)}


def dimension_tables(
    spark: SparkSession, star: StarSchema, lookups: Mapping[LookupDimension, SizedFrame]
) -> dict[Table, DataFrame]:
    """Return the lookup and date dimensions of a star schema, keyed by table."""
    return {
        **{dimension.table: lookup.rows for dimension, lookup in lookups.items()},
        **{
            calendar.table: build_date_dimension(spark, calendar)
            for calendar in star.calendars
        },
    }


def denormalize_star(star: StarSchema, tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the fact table with each foreign key replaced by the original staged columns."""
    df = fact_df = tables[star.table]
    dimensions = [part for part in star.parts if not isinstance(part, Field)]
    lookups = measure_sizes(
        [
            _select_dimension_attributes(dimension, tables[dimension.table])
            for dimension in dimensions
        ]
    )
    # Join large dimensions first, while the rows to be shuffled still hold only keys.
    for lookup in sorted(lookups, key=lambda lookup: -lookup.bytes):
        df = lookup_join(df, lookup, lookup.rows.columns[:1], keys_from=fact_df)
    return df.drop(*(dimension.key for dimension in dimensions))


def _select_dimension_attributes(
    dimension: LookupDimension | Calendar, dimension_df: DataFrame
) -> DataFrame:
    """Select a dimension's id, aliased to the fact table's foreign key, followed by its staged columns."""
    if isinstance(dimension, Calendar):
        attributes = [f"{MEMBER_DATE_SQL} AS {quoted(dimension.source)}"]
    else:
        attributes = [quoted(name) for name in dimension.columns]
    return dimension_df.selectExpr(f"{ID} AS {quoted(dimension.key)}", *attributes)
