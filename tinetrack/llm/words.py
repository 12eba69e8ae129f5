"""Vectorised word tokenization, shingling and hashing for batches of texts."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tinetrack.llm.ragged import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    distinct,
    from_binary_array,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)

SHINGLE_WORDS = 5

# Character classes. Digits and combining accents count as letters.
SPACE, LETTER, SYMBOL = 0, 1, 2

# Spaces appended after the last text, so a fixed-width read from any word stays in bounds.
PADDING_BYTES = 64

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    return LETTER if unicodedata.category(character)[0] in "LMN" else SYMBOL


_BYTE_KINDS = bytes(
    _classify_char(chr(byte)) if byte < 128 else LETTER for byte in range(256)
)


class Words(NamedTuple):
    """Byte ranges of the words in ``data``, a buffer of lowercased, newline-terminated texts.

    The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(read_bytes(self.data, self.starts, lengths)) + lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_limbs = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_limbs)
        offsets = 8 * concat_ranges(1, n_limbs)
        limbs = read_bytes(
            self.data,
            self.starts[word_indices] + offsets,
            lengths[word_indices] - offsets,
        )
        hashes[long_words] += segment_sums(
            mix64(limbs + offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_bounds(n_limbs),
        )
        return hashes


def iter_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, about ``chunk_bytes`` each. Nulls become empty strings."""
    texts = texts.fill_null("")
    starts = lengths_to_bounds(pc.binary_length(texts).to_numpy() + 1)[:-1]
    boundaries = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def read_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into runs of letters and digits."""
    data, kinds, text_bounds = _encode_texts(texts)
    return _find_token_spans(data, kinds, kinds == LETTER, text_bounds)


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on whitespace."""
    data, kinds, text_bounds = _encode_texts(texts)
    return _find_token_spans(data, kinds, kinds != SPACE, text_bounds)


def tokenize_words_and_symbols(texts: pa.Array) -> Words:
    """Split texts into alphanumeric runs and runs of punctuation or other symbols."""
    data, kinds, text_bounds = _encode_texts(texts)
    boundaries = np.flatnonzero(np.diff(kinds, prepend=np.uint8(SPACE)) != 0)
    start_indices = np.flatnonzero(kinds[boundaries] != SPACE)
    starts = boundaries[start_indices]
    return Words(
        data,
        kinds,
        starts,
        boundaries[start_indices + 1],
        np.searchsorted(starts, text_bounds),
    )


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text offsets. A text of 1 to ``n`` words is a single n-gram."""
    lengths = np.diff(bounds)
    padded = np.zeros(len(hashes) + (n - 1) * len(bounds), np.uint64)
    padded[np.arange(len(hashes)) + (n - 1) * segment_ids(bounds)] = hashes
    rolling_hashes = np.zeros(len(padded) - (n - 1), np.uint64)
    for shift in range(n):
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        rolling_hashes *= GOLDEN_RATIO_64
    counts = np.maximum(lengths - (n - 1), np.minimum(lengths, 1))
    starts = bounds[:-1] + (n - 1) * np.arange(len(lengths))
    return mix64(rolling_hashes[concat_ranges(starts, counts)]), lengths_to_bounds(
        counts
    )


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A shingle is ``n`` consecutive lowercased, whitespace-separated words.
    """
    for chunk in iter_chunks(texts):
        words = tokenize_on_whitespace(chunk)
        shingles, bounds = hash_ngrams(words.hashes(), words.bounds, n)
        for start, end in pairwise(bounds.tolist()):
            yield distinct(shingles[start:end])


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased UTF-8 bytes, each byte's character class and per-text offsets."""
    lines = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", "\n"
    )
    values, bounds = from_binary_array(lines, np.uint8)
    padded = bytearray(values) + b" " * PADDING_BYTES
    data = np.frombuffer(padded, np.uint8)
    kinds = np.frombuffer(padded.translate(_BYTE_KINDS), np.uint8)

    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    codes = read_bytes(data, lead_offsets, widths)
    unique_codes = distinct(codes)
    code_kinds = np.array(
        [_classify_char(code.decode()) for code in unique_codes.view("S8")], np.uint8
    )
    if (code_kinds != LETTER).any():
        kinds[concat_ranges(lead_offsets, widths)] = np.repeat(
            code_kinds[np.searchsorted(unique_codes, codes)], widths
        )
    return data, kinds, bounds


def _find_token_spans(
    data: np.ndarray, kinds: np.ndarray, token_mask: np.ndarray, bounds: np.ndarray
) -> Words:
    starts, ends = (
        np.flatnonzero(np.diff(token_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, kinds, starts, ends, np.searchsorted(starts, bounds))
