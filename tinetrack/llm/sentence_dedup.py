"""Deduplicate passages by removing sentences covered by a span seen earlier in the corpus.

A span is a sliding window of consecutive sentences over the full text. Spans are compared by
a 64-bit hash of their lower-cased words. Only these hashes are joined across the corpus; the texts
are shuffled once, to join each document to its list of duplicate spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.llm.frames import join_group_aggregates, with_struct_fields
from tinetrack.llm.ragged import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    distinct,
    hash_runs,
    segment_ids,
    concat_ranges,
)
from tinetrack.llm.words import (
    LETTER,
    SYMBOL,
    Words,
    iter_chunks,
    tokenize_alphanumeric,
    read_bytes,
)
from tinetrack.scratch import materialise
from tinetrack.tasks import Batches, batch_udf, map_batches

# ASCII terminators end a sentence unless a letter or digit follows; multibyte ones always do.
_ASCII_TERMINATORS = ".!?"
_MULTIBYTE_TERMINATORS = "。！？।"

_RESULT_TYPE = pa.struct(
    {
        "kept_text": pa.string(),
        "removed_sentences": pa.int64(),
        "removed_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that define which sentence windows count as spans.

    Every window of ``sentences`` sentences is a span. Short sentences repeat by chance, so a window
    with fewer than ``min_words`` words is extended to that many, once forwards and once backwards.
    Long sentences do not, so a window of fewer sentences also counts if it has ``enough_words``.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25


class _Spans(NamedTuple):
    """Sentences (stored as first-word indices) and their spans for a batch of texts."""

    words: Words
    first_words: np.ndarray
    sentence_bounds: np.ndarray
    text: np.ndarray
    first_sentence: np.ndarray
    n_sentences: np.ndarray
    hashes: np.ndarray

    def repeats_within_text(self) -> np.ndarray:
        """Return a boolean mask of spans that already occurred earlier in the same text."""
        keys = self.hashes.view(np.uint64) + self.text.view(np.uint64) * GOLDEN_RATIO_64
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Add ``kept_text``, ``removed_sentences`` and ``removed_chars`` to every row.

    Occurrences of a span are ordered by ``doc_id`` and then by position. Sentences covered by any
    occurrence after the first are removed, so a copy of an earlier document becomes empty. A
    sentence ends at a newline or terminator and includes trailing punctuation and whitespace.

    Texts that are null, empty or shorter than one span are unchanged. Rows with the same id are
    not deduplicated against each other. Rows with a null id are unchanged and do not affect other
    rows. Empty input produces an empty result.
    """
    spans = materialise(_extract_distinct_spans(docs, rule), "sentence-spans")
    shared_spans = join_group_aggregates(
        spans.select("span", "doc_id"),
        "span",
        "doc_id",
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        having=F.col("first_doc") < F.col("last_doc"),
    )
    cross_doc_duplicates = shared_spans.where(
        F.col("doc_id") > F.col("first_doc")
    ).select("doc_id", "span")
    # Emit a null span so that documents with only internal duplicates are still processed.
    within_doc_markers = spans.where("recurs").select(
        "doc_id", F.lit(None).cast("bigint").alias("span")
    )
    duplicates = (
        cross_doc_duplicates.union(within_doc_markers)
        .groupBy("doc_id")
        .agg(F.collect_set("span").alias("spans"))
    )

    @batch_udf("kept_text string, removed_sentences bigint, removed_chars bigint")
    def deduplicate_texts(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        has_duplicates = duplicate_hashes.is_valid()
        results = _remove_spans(
            texts.filter(has_duplicates), duplicate_hashes.filter(has_duplicates), rule
        )
        rows = zip(texts.to_pylist(), has_duplicates.to_pylist())
        return pa.array(
            [
                next(results) if needs_dedup else (text, 0, 0)
                for text, needs_dedup in rows
            ],
            _RESULT_TYPE,
        )

    joined_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        duplicates, "doc_id", "left"
    )
    return with_struct_fields(
        joined_docs, deduplicate_texts("row.text", "spans"), source="row"
    )


def _extract_distinct_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return distinct spans per text. ``recurs`` flags one per text with internal duplicates."""

    def hash_spans(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for chunk in iter_chunks(batch["text"]):
                spans = _find_spans(chunk, rule)
                is_duplicate = spans.repeats_within_text()
                text_indices = spans.text[~is_duplicate]
                duplicate_flags = np.isin(text_indices, spans.text[is_duplicate]) & (
                    np.diff(text_indices, prepend=-1) > 0
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[text_indices],
                        "span": spans.hashes[~is_duplicate],
                        "recurs": duplicate_flags,
                    }
                )
                doc_ids = doc_ids[len(chunk) :]

    docs_with_id = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), "text"
    )
    return map_batches(
        docs_with_id, hash_spans, "doc_id bigint, span bigint, recurs boolean"
    )


def _find_spans(texts: pa.Array, rule: SpanRule) -> _Spans:
    words = tokenize_alphanumeric(texts)
    is_sentence_start = np.zeros(len(words.starts) + 1, bool)
    is_sentence_start[0] = True
    is_sentence_start[np.searchsorted(words.starts, _find_sentence_ends(words))] = True
    first_words = np.flatnonzero(is_sentence_start)
    sentence_bounds = np.searchsorted(first_words, words.bounds)
    text_indices = segment_ids(sentence_bounds)
    starts, ends = _find_span_ranges(first_words, rule)
    in_one_text = ends <= sentence_bounds[text_indices[starts] + 1]
    starts, n_sentences = starts[in_one_text], (ends - starts)[in_one_text]
    sentence_hashes = hash_runs(words.hashes(), first_words[:-1], np.diff(first_words))
    span_hashes = hash_runs(sentence_hashes, starts, n_sentences).view(np.int64)
    return _Spans(
        words,
        first_words,
        sentence_bounds,
        text_indices[starts],
        starts,
        n_sentences,
        span_hashes,
    )


def _find_span_ranges(
    first_words: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct span's start and end sentence, in order, ignoring text boundaries."""
    indices = np.arange(len(first_words) - 1)
    stride = len(first_words) + rule.sentences
    forward_ends = np.searchsorted(first_words, first_words[:-1] + rule.min_words)
    backward_starts = (
        np.searchsorted(first_words, first_words[1:] - rule.min_words, side="right") - 1
    )
    min_sentences = (
        np.searchsorted(first_words, first_words[:-1] + rule.enough_words) - indices
    )
    candidate_ranges = [
        indices * stride + np.maximum(forward_ends, indices + rule.sentences),
        np.minimum(backward_starts, indices + 1 - rule.sentences) * stride
        + indices
        + 1,
        *(
            (indices * stride + indices + n)[n >= min_sentences]
            for n in range(1, rule.sentences)
        ),
    ]
    encoded_ranges = distinct(np.concatenate(candidate_ranges))
    return np.divmod(encoded_ranges[encoded_ranges >= 0], stride)


def _find_sentence_ends(words: Words) -> np.ndarray:
    """Return the byte offsets of sentence terminators and newlines, in no particular order."""
    symbol_offsets = np.flatnonzero(words.kinds == SYMBOL)
    is_ascii_terminator = np.isin(
        words.data[symbol_offsets], list(_ASCII_TERMINATORS.encode())
    )
    multibyte_codes = [
        int.from_bytes(char.encode(), "little") for char in _MULTIBYTE_TERMINATORS
    ]
    is_multibyte_terminator = np.isin(
        read_bytes(words.data, symbol_offsets, 3), multibyte_codes
    )
    end_offsets = symbol_offsets[
        is_ascii_terminator & (words.kinds[symbol_offsets + 1] != LETTER)
        | is_multibyte_terminator
    ]
    return np.concatenate([end_offsets, np.flatnonzero(words.data == ord("\n"))])


def _remove_spans(
    texts: pa.Array, duplicate_hashes: pa.Array, rule: SpanRule
) -> Iterator[tuple[str, int, int]]:
    """Remove the given spans and internal duplicates; yield each text with its removal counts."""
    hash_lists = iter(duplicate_hashes)
    for chunk in iter_chunks(texts):
        spans = _find_spans(chunk, rule)
        is_duplicate = spans.repeats_within_text()
        span_bounds = np.searchsorted(spans.text, np.arange(len(chunk) + 1))
        for start, end in zip(span_bounds, span_bounds[1:]):
            is_duplicate[start:end] |= np.isin(
                spans.hashes[start:end], next(hash_lists).values.to_numpy()
            )
        removal_mask = np.zeros(spans.sentence_bounds[-1], bool)
        removal_mask[
            concat_ranges(
                spans.first_sentence[is_duplicate], spans.n_sentences[is_duplicate]
            )
        ] = True

        original_texts = chunk.to_pylist()
        text_starts = lengths_to_bounds([len(text) + 1 for text in original_texts])
        sentence_starts = (
            _find_sentence_starts(spans)
            - text_starts[segment_ids(spans.sentence_bounds)]
        )
        for text, start, end in zip(
            original_texts, spans.sentence_bounds, spans.sentence_bounds[1:]
        ):
            bounds = [0, *sentence_starts[start + 1 : end].tolist(), len(text)]
            removed_indices = np.flatnonzero(removal_mask[start:end]).tolist()
            kept_ranges = zip(
                [0, *(bounds[i + 1] for i in removed_indices)],
                [*(bounds[i] for i in removed_indices), len(text)],
            )
            kept_text = "".join(
                text[char_start:char_end] for char_start, char_end in kept_ranges
            )
            yield kept_text, len(removed_indices), len(text) - len(kept_text)


def _find_sentence_starts(spans: _Spans) -> np.ndarray:
    """Return sentence starts, opening quotes included, as case-independent character offsets."""
    words = spans.words
    first_words = spans.first_words[:-1]
    starts = words.starts[first_words]
    whitespace_offsets = np.append(-1, np.flatnonzero(words.data <= ord(" ")))
    after_whitespace = (
        whitespace_offsets[np.searchsorted(whitespace_offsets, starts) - 1] + 1
    )
    starts = np.where(
        after_whitespace > np.append(-1, words.ends)[first_words],
        after_whitespace,
        starts,
    )
    continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
    return starts - np.searchsorted(continuation_bytes, starts)
