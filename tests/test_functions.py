"""Boundary-value tests for the column cleaning, parsing and casting functions."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException

from starloom.functions import casts, dates, numbers, text
from starloom.functions.syntax import literal, quoted

APRIL_THIRD = date(2021, 4, 3)
CASES = {
    "missing": (text.null_if_missing, {"": None, "N/A": None, "#N/A N/A": None}),
    "not_missing": (text.null_if_missing, {"none": "none", " ": " ", "NA,": "NA,"}),
    "own_markers": (
        partial(text.null_if_missing, markers=["-"]),
        {"-": None, "": None, "N/A": "N/A"},
    ),
    "lone_zero": (
        text.replace_cell_value,
        {".0": "", "123.0": "123.0", "1.05": "1.05"},
    ),
    "zero_suffix": (
        text.drop_zero_suffix,
        {"0510.0": "0510", "-1.0": "-1", "12.00": "12.00", "1.0\n": "1.0\n"},
    ),
    "apostrophes": (text.strip_apostrophes, {"O'NEIL's": "ONEILs", "’": "’"}),
    "commas": (text.comma_to_point, {"1,5": "1.5", "A, B": "A. B"}),
    "flag": (text.flag_to_int, {"t": 1, "f": 0, "T": 0, "t ": 0, None: 0}),
    "member": (
        text.archive_member_name,
        {"file:/in/reg_2020.zip": "reg_2020.csv", "a.zip/b": "b"},
    ),
    "folder": (text.parent_folder, {"a/b/c.csv": "a/b", "/c.csv": ""}),
    "number": (
        numbers.parse_number,
        {" -1.5e2 ": -150.0, ".5": 0.5, "5.": 5.0, "+3": 3.0},
    ),
    "no_number": (
        numbers.parse_number,
        dict.fromkeys(["12d", "1\n", ".", "", "0x1", "1 2"]),
    ),
    "not_finite": (numbers.parse_number, dict.fromkeys(["NaN", "Infinity", "1e999"])),
    "plain_digits": (
        numbers.parse_plain_digits,
        {"007": 7, "7\n": None, "-7": None, "7.0": None, "1" * 10: None},
    ),
    "int": (
        numbers.parse_int,
        {"2015.0": 2015, "-1.9": -1, "2147483647.5": 2**31 - 1, "2147483648": None},
    ),
    "bigint": (
        numbers.parse_bigint,
        {str(2**63 - 1): 2**63 - 1, str(2**63): None, "2.9": 2, "1e30": None},
    ),
    "integer": (numbers.parse_integer, {" -007 ": -7, "1.0": None}),
    "identifier": (
        numbers.parse_identifier,
        {"007": 7, "-1": None, " 1": None, "9" * 20: None},
    ),
    "money": (
        numbers.parse_money,
        {"$1,250.00": 1250.0, "-$5": -5.0, "85": 85.0, "$": None, "free": None},
    ),
    "percent": (
        numbers.parse_percent,
        {"96%": 96.0, "0.5%": 0.5, "%": None, "96,5%": None},
    ),
    "date": (
        dates.parse_date,
        {"3.4.2021": APRIL_THIRD, "2021-4-03": APRIL_THIRD, "0001-1-1": date.min},
    ),
    "no_date": (
        dates.parse_date,
        dict.fromkeys(["31.02.2021", "0000-01-01", "2021-04", "2021-04-03T", "21-4-3"]),
    ),
    "plain_date": (
        dates.parse_plain_date,
        {"03.04.2021": APRIL_THIRD, "2021-4-3": APRIL_THIRD},
    ),
    "no_plain_date": (
        dates.parse_plain_date,
        dict.fromkeys(["31.02.2021", "03.04.0000", "03.04.2021\n"]),
    ),
    "iso_only": (dates.parse_iso_date, {"3.4.2021": None}),
    "formatted": (
        lambda column: dates.format_date(dates.parse_date(column)),
        {"3.4.0021": "0021-04-03"},
    ),
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(session, case):
    build_expr, expected = CASES[case]
    expected = {None: None} | expected
    values_sql = ", ".join(
        "NULL" if value is None else literal(value) for value in expected
    )
    df = session.sql(f"SELECT explode(array({values_sql})) AS cell").selectExpr(
        "cell", build_expr("cell")
    )
    assert dict(df.collect()) == expected


def test_date_key_has_no_padding(spark):
    parts_df = spark.range(1).selectExpr(*dates.date_parts("DATE '2011-08-05'"))
    assert tuple(parts_df.selectExpr("*", dates.date_key()).first()) == (
        5,
        8,
        2011,
        "2011-8-5",
    )


def test_assignment_cast_truncates_fractions_and_parses_strings(session):
    conversions = [
        ("-1.5D", "double", "int"),
        ("'2015.0'", "string", "int"),
        ("1", "int", "boolean"),
    ]
    row = (
        session.range(1)
        .selectExpr(*(casts.assignment_cast(*conversion) for conversion in conversions))
        .first()
    )
    assert tuple(row) == (-1, 2015, True)


@pytest.mark.parametrize(
    "conversion", [("3e9D", "double", "int"), ("'12d'", "string", "double")]
)
def test_assignment_cast_raises_on_overflow_or_malformed_input(session, conversion):
    with pytest.raises(PySparkException, match="Cannot convert"):
        session.range(1).selectExpr(casts.assignment_cast(*conversion)).collect()


def test_quoting_escapes_special_characters_in_identifiers_and_literals(spark):
    special_chars = "a`b.'c\\ --"
    row = (
        spark.range(1)
        .selectExpr(f"{literal(special_chars)} AS {quoted(special_chars)}")
        .first()
    )
    assert row.asDict() == {special_chars: special_chars}
