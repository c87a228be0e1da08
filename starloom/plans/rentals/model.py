"""Table definitions for the rentals warehouse and staging rules for hosts, listings and availability."""

from datetime import date

from starloom.functions.dates import parse_iso_date
from starloom.functions.numbers import parse_money, parse_percent
from starloom.functions.syntax import any_of
from starloom.functions.text import flag_to_int
from starloom.model import Calendar, Field, LookupDimension, StarSchema, Table
from starloom.operators.checks import exceeds_width
from starloom.operators.staging import StagingRules
from starloom.sources.csv_text import Dialect

RAW_HOSTS = "rental_hosts"
RAW_LISTINGS = "rental_listings"
RAW_CALENDAR = "rental_calendar"
RAW_EXPORT = "rental_export"
RAW_FILES = "rental_files"

CSV = Dialect(separator=",")

# Header columns of the hosts and listings files, in file order.
HOST_COLUMNS = """
    host_id host_url host_name host_since host_location host_about host_response_time
    host_response_rate host_acceptance_rate host_is_superhost host_thumbnail_url host_picture_url
    host_neighbourhood host_listings_count host_total_listings_count host_verifications
    host_has_profile_pic host_identity_verified
""".split()
LISTING_COLUMNS = """
    id listing_url scrape_id last_scraped name summary space description experiences_offered
    neighborhood_overview notes transit thumbnail_url medium_url picture_url xl_picture_url host_id
    street neighbourhood neighbourhood_cleansed neighbourhood_group_cleansed city state zipcode
    market smart_location country_code country latitude longitude is_location_exact property_type
    room_type accommodates bathrooms bedrooms beds bed_type amenities square_feet price weekly_price
    monthly_price security_deposit cleaning_fee guests_included extra_people minimum_nights
    maximum_nights calendar_updated has_availability availability_30 availability_60 availability_90
    availability_365 calendar_last_scraped number_of_reviews first_review last_review
    review_scores_rating review_scores_accuracy review_scores_cleanliness review_scores_checkin
    review_scores_communication review_scores_location review_scores_value requires_license license
    jurisdiction_names instant_bookable cancellation_policy require_guest_profile_picture
    require_guest_phone_verification calculated_host_listings_count reviews_per_month
""".split()

RATE_COLUMNS = ("host_response_rate", "host_acceptance_rate")
FLAG_COLUMNS = ("host_is_superhost", "host_has_profile_pic", "host_identity_verified")
AMOUNT_COLUMNS = (
    "price",
    "weekly_price",
    "monthly_price",
    "security_deposit",
    "cleaning_fee",
    "extra_people",
)
SIZE_COLUMNS = ("accommodates", "bathrooms", "bedrooms", "beds")
COORDINATE_COLUMNS = ("latitude", "longitude")
ID_COLUMNS = ("id", "host_id", "listing_id")

# Staging data types for all non-string columns.
_TYPES = {
    **dict.fromkeys((*ID_COLUMNS, "accommodates"), "bigint"),
    **dict.fromkeys(
        (*RATE_COLUMNS, "host_listings_count", "host_total_listings_count"), "double"
    ),
    **dict.fromkeys(
        (
            *AMOUNT_COLUMNS,
            *COORDINATE_COLUMNS,
            "bathrooms",
            "bedrooms",
            "beds",
            "square_feet",
        ),
        "double",
    ),
    **dict.fromkeys(FLAG_COLUMNS, "int"),
}
_PARSERS = {
    **dict.fromkeys(RATE_COLUMNS, parse_percent),
    **dict.fromkeys(FLAG_COLUMNS, flag_to_int),
    **dict.fromkeys(AMOUNT_COLUMNS, parse_money),
}
# Length limits of the warehouse's string columns. Staging does not enforce them.
WIDTHS = {
    "property_type": 30,
    "room_type": 30,
    "host_name": 130,
    "host_about": 5000,
    "host_neighbourhood": 100,
    "host_response_time": 100,
}


def _build_staging_rules(*columns: str) -> StagingRules:
    fields = (
        Field(name, _TYPES.get(name, "string"), required=name in ID_COLUMNS)
        for name in columns
    )
    return StagingRules(tuple(fields), parsers=_PARSERS)


HOST_RULES = _build_staging_rules(*HOST_COLUMNS)
LISTING_RULES = _build_staging_rules(*LISTING_COLUMNS)
CALENDAR_RULES = _build_staging_rules("listing_id", "date", "available")

STAGE_HOSTS = HOST_RULES.table("stage_hosts")
STAGE_LISTINGS = LISTING_RULES.table("stage_listings")
STAGE_CALENDAR = Table("stage_calendar", CALENDAR_RULES.fields[:2])


def get_length_limited_fields(columns: list[str]) -> list[Field]:
    """Return a field for each given column that has a length limit in the warehouse."""
    return [Field(name, width=WIDTHS[name]) for name in columns if name in WIDTHS]


def _lookup(name: str, column: str) -> LookupDimension:
    return LookupDimension(
        name,
        f"{column}_id",
        tuple(get_length_limited_fields([column])),
        null_is_member=False,
    )


def _build_typed_fields(data_type: str, *columns: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type) for name in columns)


PROPERTY_TYPE = _lookup("dim_property_type", "property_type")
ROOM_TYPE = _lookup("dim_room_type", "room_type")
NEIGHBOURHOOD = _lookup("dim_hosts_neighbourhood", "host_neighbourhood")
RESPONSE_TIME = _lookup("dim_hosts_response_time", "host_response_time")
HOSTS_SINCE = Calendar(
    "dim_hosts_since", "host_since_id", "host_since", date(2008, 1, 1), date(2016, 1, 1)
)

SIZE_OVERFLOW = any_of(
    f"{column} IS NOT NULL AND try_cast({column} AS int) IS NULL"
    for column in SIZE_COLUMNS
)

APARTMENT = StarSchema(
    "dim_apartment",
    (
        PROPERTY_TYPE,
        ROOM_TYPE,
        *_build_typed_fields("int", *SIZE_COLUMNS),
        Field("square_feet", "double"),
    ),
    keyed=True,
    exclusions=(
        ("no_property_type", "property_type IS NULL"),
        ("no_room_type", "room_type IS NULL"),
        ("too_long", exceeds_width(get_length_limited_fields(LISTING_COLUMNS))),
        ("size_overflow", SIZE_OVERFLOW),
    ),
)
HOSTS = StarSchema(
    "dim_hosts",
    (
        *get_length_limited_fields(["host_name"]),
        HOSTS_SINCE,
        RESPONSE_TIME,
        NEIGHBOURHOOD,
        *get_length_limited_fields(["host_about"]),
        *_build_typed_fields("double", *RATE_COLUMNS),
        *_build_typed_fields("boolean", *FLAG_COLUMNS),
    ),
    keyed=True,
    exclusions=(
        ("no_response_time", "host_response_time IS NULL"),
        ("no_neighbourhood", "host_neighbourhood IS NULL"),
        ("no_date", f"{parse_iso_date('host_since')} IS NULL"),
        ("outside_calendar", f"NOT {HOSTS_SINCE.covers(parse_iso_date('host_since'))}"),
        ("too_long", exceeds_width(get_length_limited_fields(HOST_COLUMNS))),
    ),
)
LISTING_PRICE = StarSchema(
    "dim_listing_price", _build_typed_fields("double", *AMOUNT_COLUMNS), keyed=True
)
LOCATION = StarSchema(
    "dim_location", _build_typed_fields("double", *COORDINATE_COLUMNS), keyed=True
)
LISTINGS = StarSchema("dim_listings", LOCATION.parts, keyed=True)

STARS = (APARTMENT, HOSTS, LISTING_PRICE, LOCATION, LISTINGS)
