import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, shingles
from tinetrack.llm import words
from tinetrack.llm.ragged import hash_runs, segment_sums

TEXTS_STRATEGY = st.lists(
    st.text("abAB1 \n\t.,-éÉß—\u00a0日🙂", max_size=40), max_size=6
)


def decode_words(tokens: words.Words) -> list[list[str]]:
    decoded = [
        bytes(tokens.data[start:end]).decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    return [decoded[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenizers_match_python_reference(texts):
    column = pa.array(texts, pa.string())
    lowered = [text.lower() for text in texts]
    assert decode_words(words.tokenize_on_whitespace(column)) == [
        text.split() for text in lowered
    ]
    assert decode_words(words.tokenize_alphanumeric(column)) == [
        re.findall(r"\w+", t) for t in lowered
    ]
    tokens = [re.findall(r"\w+|[^\w\s]+", text) for text in lowered]
    assert decode_words(words.tokenize_words_and_symbols(column)) == tokens


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * n for n in range(1, 41)
    ]
    hashes = (
        words.tokenize_on_whitespace(pa.array([" ".join(variants * 2)]))
        .hashes()
        .tolist()
    )
    assert hashes[: len(variants)] == hashes[len(variants) :]
    assert len(set(hashes)) == len(variants)


def test_shingle_sets_are_independent_of_batching():
    texts = pa.array([text for _, text in EDGE_CASE_ROWS] + ["a b c d e a b c d e"])
    batched = list(words.shingle_sets(texts))
    assert [len(shingle_set) for shingle_set in batched] == [
        len(shingles(t)) for t in texts.to_pylist()
    ]
    for i, shingle_set in enumerate(batched):
        assert np.array_equal(shingle_set, next(words.shingle_sets(texts[i : i + 1])))


def test_run_hashes_depend_on_order_but_not_offset():
    values = np.array([1, 2, 1, 2], np.uint64)
    first, swapped, repeated = hash_runs(values, np.arange(3), np.full(3, 2))
    assert first == repeated != swapped


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
