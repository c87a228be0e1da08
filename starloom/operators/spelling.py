"""Fuzzy matching at edit distance 1: clustering spelling variants and detecting typos."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    size,
    sort_array,
    struct,
)

from starloom.functions.syntax import quoted
from starloom.operators.checkpoints import checkpoint
from starloom.operators.components import with_component
from starloom.operators.joins import with_group_aggregates

_MIN_SERIES_LENGTH = 3


def _edit_patterns(
    df: DataFrame, text_col: str, group_cols: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows exploded by edit pattern, and a window partitioned by group and pattern.

    A pattern is the prefix and suffix around a position where a character could be replaced or inserted.
    Distinct strings that share a pattern are exactly one edit apart, so no pairwise comparison is needed,
    and the number of strings per pattern is bounded by the alphabet size.
    """
    column = quoted(text_col)
    patterns = df.selectExpr(
        "*", f"explode(sequence(0, char_length({column}))) AS _cut"
    ).selectExpr(
        *map(quoted, df.columns),
        f"left({column}, _cut) AS _left",
        f"explode(array_distinct(array(substr({column}, _cut + 1), substr({column}, _cut + 2)))) AS _right",
    )
    return patterns, Window.partitionBy(*map(quoted, group_cols), "_left", "_right")


def with_spelling_component(
    df: DataFrame, text_col: str, group_cols: Sequence[str], min_length: int
) -> DataFrame:
    """Add a connected ``component`` label, where an edge links strings in the same group that are one edit apart.

    Rows must be unique on ``group_cols`` and ``text_col``. Each string is linked to the first string of each of its patterns.
    """
    nodes = df.selectExpr(
        "*",
        f"to_json(struct({', '.join(map(quoted, [*group_cols, text_col]))})) AS _node",
    )
    patterns, pattern_window = _edit_patterns(
        nodes.filter(f"char_length({quoted(text_col)}) >= {min_length}"),
        text_col,
        group_cols,
    )
    edges = patterns.select(
        F.min("_node").over(pattern_window).alias("_first"), "_node"
    ).filter("_first <> _node")
    return with_component(nodes, "_node", edges).drop("_node")


def find_typos(
    df: DataFrame,
    text_col: str,
    group_cols: Sequence[str],
    count_col: str,
    dominance_ratio: float,
) -> DataFrame:
    """Return the strings that are one edit from a ``nearest`` string in their group that is at least as frequent.

    ``is_slip`` marks a typo: ``nearest`` is at least ``dominance_ratio`` times as frequent, with no tie. Other matches
    are ambiguous. Three or more strings that differ at one position, none dominant, are treated as serial numbers.
    A single edit is no evidence of a typo among those, so their whole group is excluded.
    Rows must be unique on ``group_cols`` and ``text_col``.
    """
    frequencies = df.selectExpr(
        *map(quoted, group_cols),
        f"{quoted(text_col)} AS _text",
        f"{quoted(count_col)} AS _uses",
    )
    patterns, pattern_window = _edit_patterns(frequencies, "_text", group_cols)
    max_count = F.max("_uses").over(pattern_window)
    total_count = F.sum("_uses").over(pattern_window)
    variants = collect_list(struct("_uses", "_text")).over(pattern_window)
    is_serial = (size(variants) >= _MIN_SERIES_LENGTH) & (
        max_count < dominance_ratio * (total_count - max_count)
    )
    neighbours = patterns.withColumns(
        {"_alike": variants, "_serial": is_serial}
    ).filter("size(_alike) > 1")
    return (
        with_group_aggregates(
            checkpoint(neighbours), group_cols, bool_or("_serial").alias("_has_series")
        )
        .filter("NOT _has_series")
        .selectExpr(
            "*", "explode(filter(_alike, other -> other._text <> _text)) AS _other"
        )
        .groupBy("_text", "_uses")
        .agg(
            F.min(struct(*map(quoted, group_cols))).alias("_within"),
            sort_array(collect_set("_other"), asc=False).alias("_others"),
        )
        .selectExpr(
            "*",
            "_others[0]._uses AS _most",
            "coalesce(get(_others, 1)._uses, 0) AS _second",
        )
        .selectExpr(
            "*",
            f"_most >= {dominance_ratio}D * _uses AND _most > greatest(_second, _uses) AS is_slip",
        )
        .filter("_most >= _uses")
        .selectExpr("_within.*", "_text", "_uses", "_others[0]._text", "is_slip")
        .toDF(*group_cols, text_col, count_col, "nearest", "is_slip")
    )


def with_canonical_spelling(
    df: DataFrame,
    text_col: str,
    group_cols: Sequence[str],
    count_col: str,
    min_length: int,
) -> DataFrame:
    """Add the canonical spelling (``usual``) and the ``group_size`` of each row's spelling component.

    The canonical spelling has the highest ``count_col``, with ties going to the smallest string. The input is read several times.
    """
    canonical = F.min(
        struct(-col(quoted(count_col)), col(quoted(text_col)).alias("text"))
    )["text"]
    clustered = with_spelling_component(df, text_col, group_cols, min_length)
    aggregates = (canonical.alias("usual"), count("*").alias("group_size"))
    return with_group_aggregates(clustered, ["component"], *aggregates).drop(
        "component"
    )
