"""Licence detection with ordered regex rules, implemented with built-in Spark functions.

A single pass over a text's words prefilters the rules by keyword, and only the remaining rules have their
regexes evaluated. The texts are never shuffled; only detections are, so that they can be resolved per document.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from starloom.functions.syntax import literal
from starloom.llm.frames import text_or_empty
from starloom.llm.license_rules import RULES, LicenseRule

_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_PENALTY_PER_PRIORITY = 0.45


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``detections``, ``labels`` and ``score`` for each document.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A detection has
    zero-based word offsets ``start`` and ``end`` (exclusive), ``label``, ``priority`` and ``pinned``. Unless pinned,
    it is suppressed if it overlaps one of higher priority, or is contained in another of the same priority; ties
    go to the earliest rule. ``labels`` are distinct and sorted. The ``score`` is 0 when there are no detections
    and approaches 1 as the highest detected priority increases.

    A null or empty text has no words and no detections. Rows are deduplicated by id and text, and a
    null id is treated like any other id. No other columns are returned.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule")
    matches = _find_matches(docs, rules).distinct()
    flagged_matches = matches.withColumn(
        "stays", col("pinned") | ~_is_suppressed({rule.priority for rule in rules})
    )
    is_reported = col("stays") & col("label").isNotNull()
    detection = when(is_reported, struct("start", "end", "label", "priority", "pinned"))
    scanned = flagged_matches.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list(detection)).alias("detections")
    )
    uncertainty = F.pow(
        lit(_PENALTY_PER_PRIORITY), greatest(array_max("detections.priority"), lit(0))
    )
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct("detections.label")),
            "score": 1 - uncertainty,
        }
    )


def _find_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, including overlaps, and at least one per document, possibly with null match fields."""
    keywords = expr(
        f"array({', '.join(map(literal, sorted({rule.keyword for rule in rules})))})"
    )
    # Unicode lowercasing preserves word boundaries, and at worst causes a false positive in the keyword prefilter.
    words = regexp_extract_all(lower("text"), lit(f"[^{_SEPARATOR_CHARS}]+"), 0)
    normalized_text = regexp_replace(
        concat(lit(" "), "text", lit(" ")), f"[{_SEPARATOR_CHARS}]+", " "
    )
    candidate_rules = F.filter(
        _rules_to_array(rules), lambda rule: array_contains("keywords", rule["keyword"])
    )
    has_keyword = size("keywords") > 0
    candidates = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "words": words})
        .withColumns(
            {
                "n_words": size("words").cast("long"),
                "keywords": array_intersect("words", keywords),
            }
        )
        .withColumn(
            "spaced",
            when(has_keyword, translate(normalized_text, _CAPITALS, _CAPITALS.lower())),
        )
        .select(
            *_DOCUMENT_COLUMNS,
            "spaced",
            inline_outer(when(has_keyword, candidate_rules)),
        )
        .withColumn("phrases", regexp_extract_all("spaced", col("pattern"), 1))
    )
    # The normalized text never contains "#", so it is a safe marker for the first word of each match.
    marked_words = split(regexp_replace("spaced", col("pattern"), lit(" #")), " ")
    starts = array_compact(
        transform(
            marked_words, lambda word, index: when(word.startswith("#"), index - 1)
        )
    )
    match_structs = when(
        size("phrases") > 0,
        arrays_zip(starts.alias("start"), col("phrases").alias("phrase")),
    )
    matches = candidates.select(
        *_DOCUMENT_COLUMNS,
        "number",
        "label",
        "priority",
        "pinned",
        inline_outer(match_structs),
    )
    start = col("start").cast("long")
    rule_columns = (
        when(start.isNotNull(), col(name)).alias(name)
        for name in ("number", "label", "priority", "pinned")
    )
    return matches.select(
        *_DOCUMENT_COLUMNS,
        start,
        (start + size(split("phrase", " "))).alias("end"),
        *rule_columns,
    )


def _rules_to_array(rules: Sequence[LicenseRule]) -> Column:
    """Convert the rules to an array literal. Patterns consume only the space before a match, so matches may overlap."""
    entries = (
        f"named_struct('number', {index}, 'keyword', {literal(rule.keyword)},"
        f" 'pattern', {literal(f' (?=({rule.pattern}) )')}, 'priority', {int(rule.priority)}, 'pinned', {rule.pinned},"
        f" 'label', {literal(rule.label) if rule.label else 'string(NULL)'})"
        for index, rule in enumerate(rules)
    )
    return expr(f"array({', '.join(entries)})")


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag matches that overlap a higher-priority match or are contained in one of equal priority.

    Two windows per document find the maximum preceding end and the minimum following start for each priority.
    """
    sort_keys = [col("start"), -col("end"), -col("priority"), col("number")]
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = doc_window.orderBy(*sort_keys)
    following = doc_window.orderBy(*(key.desc() for key in sort_keys))
    start = col("start")
    end = col("end")
    priority = col("priority")
    conditions = []
    for level in sorted(map(int, priorities)):
        max_prev_end = F.max(when(priority == level, end)).over(preceding)
        next_start = F.min(when(priority == level, start)).over(following)
        conditions += [
            (priority == level) & (max_prev_end >= end),
            (priority < level) & ((max_prev_end > start) | (next_start < end)),
        ]
    return coalesce(reduce(or_, conditions), lit(False))
