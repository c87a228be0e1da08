"""Lenient and strict conversion of a raw string column."""

from pyspark.sql import DataFrame

from starloom.functions.casts import CellRule
from starloom.functions.syntax import quoted
from starloom.functions.text import null_if_missing
from starloom.operators.checkpoints import checkpoint_with_metric


class ConversionError(ValueError):
    """Raised when a strict conversion cannot parse ``text``."""

    def __init__(self, column: str, text: str) -> None:
        super().__init__(f"Cannot convert {column}: {text}")
        self.column, self.text = column, text


def convert_column(
    raw_df: DataFrame, column: str, rule: CellRule, strict: bool = False
) -> DataFrame:
    """Return each row's raw ``text`` (null if missing) and parsed ``value`` (null if the rule cannot parse it).

    A ``strict`` conversion runs eagerly and raises on unparseable text, preventing partial writes downstream.
    """
    converted_df = raw_df.selectExpr(
        f"{null_if_missing(quoted(column))} AS text"
    ).selectExpr("text", f"{rule('text')} AS value")
    if strict:
        converted_df, invalid_text = checkpoint_with_metric(
            converted_df, "min(IF(value IS NULL, text, NULL))"
        )
        if invalid_text is not None:
            raise ConversionError(column, invalid_text)
    return converted_df
