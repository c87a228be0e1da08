"""Table definitions and staging rules for the registry warehouse."""

from datetime import date

from starloom.functions.text import (
    comma_to_point,
    replace_cell_value,
    strip_apostrophes,
)
from starloom.model import Calendar, Field, LookupDimension, StarSchema, names
from starloom.operators.staging import StagingRules
from starloom.sources.csv_text import Dialect

YEARS = (2020, 2021, 2022)
# The date range covered by the yearly files.
FIRST_REPORTED_DAY = date(2020, 1, 1)
LAST_REPORTED_DAY = date(2022, 8, 31)

CSV = Dialect(separator=";")

# The columns of a registration in file order, with their staged types and widths.
FIELDS = (
    Field("person", width=1),
    Field("reg_addr_koatuu", width=30),
    Field("oper_code", width=3),
    Field("oper_name", width=200),
    Field("d_reg", "date"),
    Field("dep_code", "int"),
    Field("dep", width=300),
    Field("brand", width=300),
    Field("model", width=300),
    Field("vin", width=50),
    Field("make_year", "int"),
    Field("color", width=50),
    Field("kind", width=50),
    Field("body", width=50),
    Field("purpose", width=50),
    Field("fuel", width=50),
    Field("capacity", "double"),
    Field("own_weight", "double"),
    Field("total_weight", "double"),
    Field("n_reg_new", width=16),
)
COLUMNS = names(FIELDS)
RAW_SCHEMA = ", ".join(["line_no bigint", *(f"{name} string" for name in COLUMNS)])
MEASUREMENTS = ("capacity", "own_weight", "total_weight")

# Lineage fields that trace a row to a line of a yearly file or a record of an archive.
LINE_FIELDS = (Field("file_year", "int"), Field("line_no", "bigint"))
RECORD_FIELDS = (Field("url"), Field("record_no", "bigint"))
LINE = names(LINE_FIELDS)
RECORD = names(RECORD_FIELDS)


def repair_cell(cell: str) -> str:
    """Return SQL that blanks a bare ``.0`` and normalizes localized numbers, e.g. ``1'200,5`` to ``1200.5``."""
    return comma_to_point(strip_apostrophes(replace_cell_value(cell)))


RULES = StagingRules(FIELDS, repair=repair_cell)

STAGE_REGISTRATIONS = RULES.table("stage_registrations", LINE_FIELDS)
REJECTED_ROWS = RULES.quarantine("rejected_rows", LINE_FIELDS)


def _get_fields(*columns: str) -> tuple[Field, ...]:
    return tuple(FIELDS[COLUMNS.index(column)] for column in columns)


CAR_INFO = LookupDimension(
    "dim_car_info",
    "car_info_id",
    _get_fields("vin", *MEASUREMENTS, "make_year"),
    large=True,
)
CAR_BRAND = LookupDimension(
    "dim_car_brand", "car_brand_id", _get_fields("brand", "model")
)
CAR_COLOR = LookupDimension("dim_car_color", "car_color_id", _get_fields("color"))
CAR_KIND = LookupDimension("dim_car_kind", "car_kind_id", _get_fields("kind"))
CAR_BODY = LookupDimension("dim_car_body", "car_body_id", _get_fields("body"))
CAR_PURPOSE = LookupDimension(
    "dim_car_purpose", "car_purpose_id", _get_fields("purpose")
)
CAR_FUEL = LookupDimension("dim_car_fuel", "car_fuel_id", _get_fields("fuel"))
OPERATION = LookupDimension(
    "dim_operation", "operation_id", _get_fields("oper_code", "oper_name")
)
CUSTOMER = LookupDimension(
    "dim_customer", "customer_id", _get_fields("person", "reg_addr_koatuu")
)
DEPARTMENT = LookupDimension("dim_department", "dep_id", _get_fields("dep_code", "dep"))
CALENDAR = Calendar(
    "dim_date", "date_id", "d_reg", date(2012, 1, 1), date(2040, 12, 31)
)

SMALL_LOOKUPS = (
    CAR_BRAND,
    CAR_COLOR,
    CAR_KIND,
    CAR_BODY,
    CAR_PURPOSE,
    CAR_FUEL,
    OPERATION,
    CUSTOMER,
    DEPARTMENT,
)
STAR = StarSchema(
    "fact_registrations",
    (CAR_INFO, *SMALL_LOOKUPS, CALENDAR, *_get_fields("n_reg_new")),
)

# SQL predicates and expressions on staged rows, shared by several jobs.
IN_CALENDAR_RANGE = CALENDAR.covers("d_reg")
HAS_FULL_VIN = "char_length(vin) = 17"
HAS_REGION = "reg_addr_koatuu RLIKE '^[0-9]{2}'"
REGION = "left(reg_addr_koatuu, 2)"
