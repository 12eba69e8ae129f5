import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    assert_only_adds_columns,
    documents,
    jaccard,
    create_edge_case_documents,
    generate_text,
    replace_words,
    shingles,
)
from tests.support import get_physical_plan
from tinetrack.llm import fingerprints
from tinetrack.llm.fingerprints import (
    fingerprint_documents,
    merge_sketches_by_key,
    sketch,
)
from tinetrack.sources.records import from_records


def estimate_similarities(spark, pairs):
    pairs_df = from_records(spark, pairs, {"a": "string", "b": "string"}).coalesce(1)
    a, b = F.col("a"), F.col("b")
    sketches_df = pairs_df.select(sketch("a").alias("a"), sketch("b").alias("b"))
    return sketches_df.select(
        fingerprints.estimate_jaccard(a, b), fingerprints.estimate_containment(a, b)
    ).collect()


@pytest.mark.parametrize("n_words, tolerance", [(60, 1e-12), (3000, 0.14)])
def test_estimates_are_exact_for_short_texts_and_approximate_for_long(
    spark, n_words, tolerance
):
    text = generate_text(1, n_words)
    variants = [replace_words(text, n_words * n // 60, n) for n in (0, 1, 3, 8, 60)]
    pairs = [(text, variant) for variant in variants] + [(text[: len(text) // 2], text)]
    for (a, b), estimates in zip(
        pairs, estimate_similarities(spark, pairs), strict=True
    ):
        a, b = shingles(a), shingles(b)
        assert estimates == pytest.approx(
            (jaccard(a, b), len(a & b) / len(a)), abs=tolerance
        )


def test_empty_and_very_short_texts(spark):
    pairs = [
        (None, " "),
        ("", "word"),
        ("word", ""),
        ("A  b", "a\nB"),
        ("a b", LONG_TEXT),
    ]
    assert list(map(tuple, estimate_similarities(spark, pairs))) == [
        (1, 1),
        (0, 1),
        (0, 0),
        (1, 1),
        (0, None),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(2, 2000).split()
    chunks = [" ".join(words[start : start + 504]) for start in range(0, 2000, 500)]
    docs = documents(spark, [*chunks, " ".join(words), None], ids=[None] * 4 + [1, 2])
    merged_df = merge_sketches_by_key(fingerprint_documents(docs), "doc_id")
    sketches = dict(merged_df.collect())
    assert (
        sketches[None] == sketches[1] and len(sketches[1]) == 128 and sketches[2] == []
    )
    assert "Partial" in get_physical_plan(merged_df)

    halves = [F.lit(" ".join(half)) for half in (words[:1004], words[1000:])]
    assert (
        spark.range(1).select(fingerprints.merge(*map(sketch, halves))).first()[0]
        == sketches[1]
    )


def test_edge_case_rows(spark):
    result = fingerprint_documents(create_edge_case_documents(spark))
    assert_only_adds_columns(result, "sketch", "n_shingles")
    sketches_df = result.select(
        "text", "sketch", "n_shingles", fingerprints.as_text(F.col("sketch"))
    )
    sketch_by_text = {}
    for text, values, n_shingles, sketch_hex in sketches_df.collect():
        assert n_shingles == pytest.approx(
            len(shingles(text)), rel=0.25 * (text == LONG_TEXT)
        )
        assert values == sorted(set(values)) == sketch_by_text.setdefault(text, values)
        assert sketch_hex == "".join(f"{value:016X}" for value in values)
    assert fingerprint_documents(documents(spark, [])).collect() == []
