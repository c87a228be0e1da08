"""Vehicle history, deduplication and entity resolution over the staged registrations."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from starloom.functions.dates import month_start
from starloom.model import Field, Table
from starloom.operators.checkpoints import checkpoint, checkpoint_with_size
from starloom.operators.columns import union_by_name
from starloom.operators.components import connected_components
from starloom.operators.grouping import apply_per_key
from starloom.operators.joins import lookup_join, with_group_aggregates
from starloom.operators.ordered import first_per_key, with_previous
from starloom.operators.spelling import find_typos, with_canonical_spelling
from starloom.plans.registry.model import (
    COLUMNS,
    FIRST_REPORTED_DAY,
    HAS_FULL_VIN,
    HAS_REGION,
    LAST_REPORTED_DAY,
    LINE,
    IN_CALENDAR_RANGE,
    REGION,
    YEARS,
)
from starloom.plans.registry.staging import staged_registrations
from starloom.sinks.warehouse import Warehouse

TRACKED_COLUMNS = ("person", "reg_addr_koatuu", "color", "fuel", "n_reg_new")
HISTORY = Table(
    "vehicle_history",
    (
        Field("vin"),
        Field("version_no", "int"),
        *map(Field, TRACKED_COLUMNS),
        Field("valid_from", "date"),
        Field("valid_to", "date"),
    ),
)

# Columns that identify a vehicle when its VIN is missing or unreliable.
_MATCH_COLUMNS = ("n_reg_new", "brand", "model", "make_year")
_HAS_MATCH_COLUMNS = (
    "n_reg_new <> '' AND brand <> '' AND model <> '' AND make_year IS NOT NULL"
)

_MIN_FUZZY_MODEL_LENGTH = 5
_MIN_FUZZY_VIN_LENGTH = 16


def _read_identified_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_registrations(spark, data_dir).filter(
        f"{HAS_FULL_VIN} AND {IN_CALENDAR_RANGE}"
    )


def _get_latest_per_key(df: DataFrame, *key_columns: str) -> DataFrame:
    return first_per_key(df, key_columns, [desc(name) for name in ("d_reg", *LINE)])


def dedup_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate registrations on all 20 columns, recording the number of occurrences in ``copies``.

    Rows are compared after cleaning and across files, using null-safe equality. The row with the
    lowest line number in the earliest file is kept.
    """
    # Take a numeric minimum per year, because the minimum of a (year, line) struct would force a sort.
    min_line_exprs = ", ".join(
        f"min(IF(file_year = {year}, line_no, NULL))" for year in sorted(YEARS)
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*COLUMNS).agg(
            expr("min(file_year) AS file_year"),
            expr(f"coalesce({min_line_exprs}) AS line_no"),
            expr("count(*) AS copies"),
        )

    return apply_per_key(
        staged_registrations(spark, data_dir), COLUMNS, deduplicate
    ).select(*LINE, *COLUMNS, "copies")


def _vin_date_window() -> WindowSpec:
    return Window.partitionBy("vin").orderBy("d_reg")


def _read_vehicle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_identified_vehicles(spark, data_dir).select(
        *LINE, "vin", "d_reg", struct(*TRACKED_COLUMNS).alias("state")
    )


def _get_daily_vehicle_states(states_df: DataFrame) -> DataFrame:
    """Return the latest row per vehicle and day, flagging state changes in ``starts_version``."""
    is_unchanged = col("state").eqNullSafe(lag("state").over(_vin_date_window()))
    return _get_latest_per_key(states_df, "vin", "d_reg").withColumn(
        "starts_version", ~is_unchanged
    )


def vehicle_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 dimension with a version for each change of owner, colour, fuel or plate.

    Only the last row in file order is kept per vehicle and day, so the date range bounds the size of
    each window partition. A version is valid from ``valid_from`` (inclusive) to ``valid_to``
    (exclusive), which is null for the current version.
    """
    versions_df = (
        _get_daily_vehicle_states(_read_vehicle_states(spark, data_dir))
        .filter("starts_version")
        .select(
            "vin",
            row_number().over(_vin_date_window()).alias("version_no"),
            "state.*",
            col("d_reg").alias("valid_from"),
            lead("d_reg").over(_vin_date_window()).alias("valid_to"),
        )
    )
    return Warehouse(spark, output_dir).store(HISTORY, versions_df)


def registration_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ``vehicle_history`` version in effect at the end of each registration's day.

    Facts need this ``version_no`` to reference the slowly changing dimension. Assigning a version
    number to each day allows an equi-join on VIN and date. This avoids a range join, which would
    pair every row of a vehicle with every one of its versions.
    """
    states_df = checkpoint(_read_vehicle_states(spark, data_dir))
    version_no = count_if("starts_version").over(_vin_date_window()).cast("int")
    version_lookup = checkpoint_with_size(
        _get_daily_vehicle_states(states_df).select(
            "vin", "d_reg", version_no.alias("version_no")
        )
    )
    return lookup_join(states_df.drop("state"), version_lookup, ["vin", "d_reg"])


def region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle moves between regions across consecutive registrations.

    For each pair of regions, returns the number of ``moves``, the number of distinct ``vehicles`` and
    the ``mean_days`` between the two registrations. Only rows with a full VIN, a region and a date
    within the calendar range are included.
    """
    registrations_df = checkpoint(
        _read_identified_vehicles(spark, data_dir)
        .filter(HAS_REGION)
        .selectExpr("vin", "d_reg", *LINE, f"{REGION} AS region")
    )
    return (
        with_previous(registrations_df, ["vin"], ["d_reg", *LINE], ["region", "d_reg"])
        .filter("previous.region <> region")
        .groupBy(expr("previous.region AS from_region"), expr("region AS to_region"))
        .agg(
            expr("count(*) AS moves"),
            expr("count(DISTINCT vin) AS vehicles"),
            expr("avg(datediff(d_reg, previous.d_reg)) AS mean_days"),
        )
    )


def fleet_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all known vehicles by kind and fuel, using their latest registration as of each month end.

    Each vehicle state is valid for a range of months. Identical ranges are aggregated before being
    exploded into months, which avoids generating a row per vehicle per month.
    """
    first_month = f"DATE '{FIRST_REPORTED_DAY.replace(day=1)}'"
    last_month = f"DATE '{LAST_REPORTED_DAY.replace(day=1)}'"
    registrations_df = _read_identified_vehicles(spark, data_dir).selectExpr(
        "vin",
        "d_reg",
        *LINE,
        "kind",
        "fuel",
        f"greatest({month_start('d_reg')}, {first_month}) AS since",
    )
    next_start_expr = "lead(since) OVER (PARTITION BY vin ORDER BY since)"
    return (
        _get_latest_per_key(
            registrations_df.filter(f"since <= {last_month}"), "vin", "since"
        )
        .withColumn(
            "until", expr(f"coalesce(add_months({next_start_expr}, -1), {last_month})")
        )
        .groupBy("kind", "fuel", "since", "until")
        .count()
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(until, since)))) AS months"
        )
        .groupBy(
            expr("last_day(add_months(since, months)) AS month_end"), "kind", "fuel"
        )
        .agg(F.sum("count").alias("vehicles"))
    )


def backfill_missing_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a missing VIN when exactly one vehicle matches on plate, brand, model and year.

    Returns every staged row with a null VIN and its number of ``candidates``. ``filled_vin`` is null
    unless there is exactly one candidate, since dealer plates are shared by many vehicles.
    """
    staged_df = checkpoint(
        staged_registrations(spark, data_dir).select(*LINE, "vin", *_MATCH_COLUMNS)
    )
    candidates_df = (
        staged_df.filter(f"{HAS_FULL_VIN} AND {_HAS_MATCH_COLUMNS}")
        .select(*_MATCH_COLUMNS, "vin")
        .distinct()
        .groupBy(*_MATCH_COLUMNS)
        .agg(count("*").alias("vins"), F.min("vin").alias("donor"))
    )
    return lookup_join(
        staged_df.filter("vin IS NULL"),
        checkpoint_with_size(candidates_df),
        _MATCH_COLUMNS,
        "left",
    ).selectExpr(
        *LINE,
        "coalesce(vins, 0) AS candidates",
        "IF(vins = 1, donor, NULL) AS filled_vin",
    )


def vehicle_plate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of vehicles linked by shared plates.

    Each vehicle is linked to its plate's smallest VIN, so the edge count for a dealer plate is linear
    rather than quadratic. Returns every vehicle with its component's smallest VIN, ``group_vin``,
    and the component's vehicle and plate counts.
    """
    vin_plates_df = checkpoint(
        staged_registrations(spark, data_dir)
        .filter(HAS_FULL_VIN)
        .selectExpr("vin", "nullif(n_reg_new, '') AS plate")
        .distinct()
    )
    shared_plates_df = (
        vin_plates_df.filter("plate IS NOT NULL")
        .groupBy("plate")
        .agg(F.min("vin").alias("first_vin"), count("*").alias("vehicles"))
        .filter("vehicles > 1")
    )
    edges_df = checkpoint(
        lookup_join(vin_plates_df, checkpoint_with_size(shared_plates_df), ["plate"])
        .filter("vin <> first_vin")
        .select("vin", "first_vin")
    )
    # Count a shared plate only for its smallest VIN to avoid double counting.
    plate_count_deltas = [
        vin_plates_df.selectExpr("vin", "int(plate IS NOT NULL) AS plates"),
        edges_df.selectExpr("vin", "-1 AS plates"),
    ]
    vehicles_df = (
        union_by_name(plate_count_deltas)
        .groupBy("vin")
        .agg(F.sum("plates").alias("plates"))
    )
    component_lookup = checkpoint_with_size(
        connected_components(edges_df).toDF("vin", "component")
    )
    labelled_df = checkpoint(
        lookup_join(vehicles_df, component_lookup, ["vin"], "left")
    )
    # Most vehicles are singleton components, so handle them separately to avoid shuffling them again.
    singletons_df = labelled_df.filter("component IS NULL").selectExpr(
        "vin", "vin", "1L", "plates"
    )
    agg_exprs = (
        "min(vin) AS group_vin",
        "count(*) AS group_vehicles",
        "sum(plates) AS group_plates",
    )
    linked_df = with_group_aggregates(
        labelled_df.filter("component IS NOT NULL"),
        ["component"],
        *map(expr, agg_exprs),
    )
    return linked_df.drop("plates", "component").union(singletons_df)


def model_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar model spellings within a brand and map each cluster to its most frequent spelling.

    Spellings at edit distance 1 are linked transitively, except short ones, where one character usually
    indicates a different model. Returns every brand and model with its ``usual_model`` and ``group_size``.
    """
    model_counts_df = checkpoint(
        staged_registrations(spark, data_dir)
        .filter("brand IS NOT NULL AND model IS NOT NULL")
        .groupBy("brand", "model")
        .agg(count("*").alias("registrations"))
    )
    canonical_df = with_canonical_spelling(
        model_counts_df, "model", ["brand"], "registrations", _MIN_FUZZY_MODEL_LENGTH
    )
    return canonical_df.withColumnRenamed("usual", "usual_model")


def find_mistyped_vins(staged_df: DataFrame, dominance: float = 2.0) -> DataFrame:
    """Find likely VIN typos in a staged DataFrame. See ``mistyped_vins`` for details."""
    eligible_df = staged_df.filter(f"char_length(vin) >= {_MIN_FUZZY_VIN_LENGTH}")
    vin_counts_df = checkpoint(eligible_df.groupBy(*_MATCH_COLUMNS, "vin").count())
    matchable_df = vin_counts_df.filter(_HAS_MATCH_COLUMNS).drop("count")
    # Nearly every match key has a single VIN and can skip fuzzy matching.
    ambiguous_keys = checkpoint_with_size(
        matchable_df.groupBy(*_MATCH_COLUMNS).count().filter("count > 1").drop("count")
    )
    candidates_df = checkpoint(
        lookup_join(matchable_df, ambiguous_keys, _MATCH_COLUMNS, "semi")
    )
    candidate_counts_df = lookup_join(
        vin_counts_df,
        checkpoint_with_size(candidates_df.select("vin").distinct()),
        ["vin"],
        "semi",
    )
    registration_counts = checkpoint_with_size(
        candidate_counts_df.groupBy("vin").agg(F.sum("count").alias("registrations"))
    )
    return find_typos(
        lookup_join(candidates_df, registration_counts, ["vin"]),
        "vin",
        _MATCH_COLUMNS,
        "registrations",
        dominance,
    ).selectExpr(
        *_MATCH_COLUMNS,
        "vin",
        "registrations",
        "nearest AS nearest_vin",
        "IF(is_slip, 'slip', 'undecided') AS verdict",
        "IF(is_slip, nearest, NULL) AS usual_vin",
    )


def mistyped_vins(
    spark: SparkSession, data_dir: str, dominance: float = 2.0
) -> DataFrame:
    """List VINs at edit distance 1 from a more frequent VIN with the same plate, brand, model and year.

    A VIN is a typo (``slip``) of ``usual_vin`` if the latter has ``dominance`` times as many registrations across all plates.
    Closer counts are ``undecided`` and report only ``nearest_vin``. Sequential VINs within a fleet are excluded.
    """
    return find_mistyped_vins(staged_registrations(spark, data_dir), dominance)
