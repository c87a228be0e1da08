"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.fingerprints import (
    downsample_sketch,
    estimate_containment,
    merge_sketches,
    estimate_jaccard,
    sketch,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    perturb_text,
    uses_python_udf,
    add_conflicting_columns,
    split_words,
)


def shingles(text):
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compare_fingerprints(spark, first_text, second_text, scale):
    first_sketch, second_sketch = (
        sketch(col(name), scale) for name in ("first", "second")
    )
    pair_df = spark.createDataFrame(
        [(first_text, second_text)], "first string, second string"
    )
    return pair_df.select(
        estimate_containment(first_sketch, second_sketch),
        estimate_jaccard(first_sketch, second_sketch),
    ).first()


def test_full_sketch_contains_all_shingles_and_downsamples_to_scaled_sketch(spark):
    docs_df = with_fingerprints(
        make_docs_df(spark, enumerate([*EDGE_CASE_TEXTS, prose(1, 900)])), scale=1
    )
    assert not uses_python_udf(docs_df)
    for text, full, downsampled, scaled in docs_df.select(
        "text", "sketch", downsample_sketch("sketch", 8), sketch("text")
    ).collect():
        assert len(full) == len(shingles(text))
        assert downsampled == scaled == [value for value in full if value < 2**57]


@pytest.mark.parametrize(("scale", "error"), [(1, 1e-9), (8, 0.06)])
def test_similarity_estimates_are_within_tolerance(spark, scale, error):
    first_text = prose(1, 4000)
    second_text = perturb_text(prose(1, 5000), 2, 300)
    intersection_size = len(shingles(first_text) & shingles(second_text))
    expected = (
        intersection_size / len(shingles(first_text)),
        intersection_size / len(shingles(first_text) | shingles(second_text)),
    )
    assert tuple(
        compare_fingerprints(spark, first_text, second_text, scale)
    ) == pytest.approx(expected, abs=error)


def test_containment_detects_short_text_at_end_of_long_text(spark):
    containment, jaccard = compare_fingerprints(
        spark, prose(1, 150), f"{prose(2, 300_000)} {prose(1, 150)}", 8
    )
    assert containment == 1 and jaccard < 0.001
    assert tuple(compare_fingerprints(spark, None, "", 8)) == (None, None)


def test_merged_sketches_of_overlapping_parts_equal_whole_text_sketch(spark):
    words = prose(1, 600).split()
    head, tail, whole = (
        sketch(lit(" ".join(part))) for part in (words[:304], words[300:], words)
    )
    assert spark.range(1).select(merge_sketches(head, tail) == whole).first()[0]


def test_only_identical_texts_share_a_fingerprint(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200), prose(2, 200)]
    docs_df = add_conflicting_columns(
        make_docs_df(spark, [*enumerate(texts), *((None, text) for text in texts)]),
        "sketch",
        "Fingerprint",
    )
    pairs = {
        (row.text or "", row.fingerprint)
        for row in with_fingerprints(docs_df).collect()
    }
    assert (
        len(pairs)
        == len({fingerprint for _, fingerprint in pairs})
        == len({text or "" for text in texts})
    )
    assert with_fingerprints(docs_df.filter("doc_id < 0")).collect() == []
