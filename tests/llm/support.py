"""Synthetic documents and helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_physical_plan

_SYLLABLES = "ka lo mi ne su ta ré vo ün the of zi pa do".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words ",
    "no\xa0break here\x1cor\x85there",
    "İstanbul Kelvin ÉTÉ été",
    "😀😀😀 漢字かな\x00nul",
    "a" * 700,
    "ab " * 300,
    "same line\nsame line\r\n\n \n \nsame line",
]


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic text from random syllables, with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice([" "] * 11 + [".\n"]) for word in words).rstrip()


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], [f"x{seed}e{edit_index}"], [words[position], f"y{seed}e{edit_index}"]]
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus names that may collide with an operator's internal columns."""
    internal_names = (
        "_computed0",
        "_key0",
        "_doc0",
        "_rank",
        "_salt",
        "_right_0",
        "key",
        "set",
        "row",
        "count",
        "odd.name",
    )
    return df.withColumns({name: lit("clash") for name in (*internal_names, *names)})


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InArrow|InPandas", get_physical_plan(df)))
