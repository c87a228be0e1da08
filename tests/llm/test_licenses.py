"""Test the license scan against a reference implementation that runs every rule on every text."""

import random
import re

import pytest

from starloom.llm.license_rules import RULES
from starloom.llm.licenses import scan_licenses
from tests.llm.brute_force import tokenize_license_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    uses_python_udf,
    add_conflicting_columns,
)

# These notices are synthetic test data and do not describe the license of this code.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "See http://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc", "cc-by-nc-4"],
    "CC BY-SA 3.0": ["cc-by-sa-3"],
    "CC-BY 2.5": ["cc-by-2.5"],
    "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 work": [
        "cc-by-nc-nd-4"
    ],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by-4"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": [
        "agpl-3"
    ],
    "LGPLv2.1 or GPLv3": ["gpl-3", "lgpl-2.1"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the 3-Clause BSD License": ["bsd-3-clause"],
    "Tous droits réservés. ALL RIGHTS\nRESERVED": ["all-rights-reserved"],
    "Licensed under the Zebra terms": ["unknown"],
    "It is not licensed under the GNU General Public License.": [],
    "not released under the MIT license": ["mit"],
    "cc cc by nc cc by nc": ["cc-by-nc"],
    "thunder the mit licenses, mit dem general": [],
    "cc by ncé": ["cc-by"],
    "blue oaK model license": [],
}


def expected_scan(text):
    words = tokenize_license_text(text)
    padded_text = f" {' '.join(words)} "
    candidates = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f" (?=({rule.pattern}) )", padded_text):
            start = padded_text.count(" ", 0, match.start())
            candidates.append(
                (start, start + match[1].count(" ") + 1, rule_index, rule)
            )

    def suppresses(other, candidate):
        if other[3].priority != candidate[3].priority:
            return (
                other[3].priority > candidate[3].priority
                and other[0] < candidate[1]
                and candidate[0] < other[1]
            )
        return (
            other[0] <= candidate[0]
            and candidate[1] <= other[1]
            and (other[:2] != candidate[:2] or other[2] < candidate[2])
        )

    detections = [
        candidate
        for candidate in candidates
        if candidate[3].label
        and (
            candidate[3].pinned
            or not any(suppresses(other, candidate) for other in candidates)
        )
    ]
    return len(words), sorted(
        (start, end, rule.label, rule.priority, rule.pinned)
        for start, end, _, rule in detections
    )


def test_assigns_expected_labels_to_notices(spark):
    scanned_df = scan_licenses(make_docs_df(spark, enumerate(NOTICES)))
    assert not uses_python_udf(scanned_df)
    rows = scanned_df.orderBy("doc_id").collect()
    assert dict(zip(NOTICES, (row.labels for row in rows), strict=True)) == NOTICES
    assert all(
        0 <= row.score < 1 and (row.score > 0) == bool(row.labels) for row in rows
    )


def test_detections_match_brute_force_without_prefilter(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices([*NOTICES, prose(n, 9)], k=n % 6)) for n in range(60)),
    ]
    for row in scan_licenses(make_docs_df(spark, enumerate(texts))).collect():
        assert (row.n_words, row.detections) == expected_scan(texts[row.doc_id])


def test_very_long_text_with_many_notices(spark):
    row = scan_licenses(
        make_docs_df(spark, [(1, "word " * 300_000 + "cc by nc " * 20_000)])
    ).first()
    assert (row.n_words, len(row.detections), row.detections[-1].start) == (
        360_000,
        20_000,
        359_997,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "cc by nc"),
        (1, "cc by nc"),
        (1, "nothing"),
        (None, "the GPL"),
        (None, None),
    ]
    docs_df = add_conflicting_columns(
        make_docs_df(spark, rows),
        "label",
        "labels",
        "start",
        "pattern",
        "words",
        "n_words",
    )
    detection_counts = {
        (row.doc_id, row.n_words): len(row.detections)
        for row in scan_licenses(docs_df).collect()
    }
    assert detection_counts == {(1, 3): 1, (1, 1): 0, (None, 2): 1, (None, 0): 0}
    assert scan_licenses(docs_df.filter("doc_id = 7")).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(docs_df, [])


def test_every_rule_pattern_contains_its_keyword():
    assert len(RULES) > 300 and len(set(RULES)) == len(RULES)
    assert [
        rule for rule in RULES if not re.search(rf"\b{rule.keyword}\b", rule.pattern)
    ] == []
