"""Encode texts to token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tinetrack.llm.ragged import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    from_binary_array,
    concat_ranges,
)
from tinetrack.llm.words import PADDING_BYTES, iter_chunks, read_bytes

MAX_VOCABULARY_BYTES = 64 << 20

# Cache keys hold words of up to three 8-byte limbs. At the id limit the cache uses about 100 MB.
_KEY_LIMBS = 3
_SLOT_BITS = 23
_MAX_CACHED_IDS = 6_000_000

# Settings of a tokenizer that ignores case and whitespace and encodes each word independently.
_CACHEABLE_TOKENIZER_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Bit flags for ASCII character classes. "|" is excluded because special tokens contain it.
_BLANK = 1
_ALPHANUMERIC = 2
_CAPITAL = 4
_PUNCTUATION = 8
_CHARS_BY_FLAG = {
    _BLANK: " \t\r\n",
    _ALPHANUMERIC: string.ascii_letters + string.digits,
    _CAPITAL: string.ascii_uppercase,
    _PUNCTUATION: string.punctuation.replace("|", ""),
}
_BYTE_FLAGS = bytes(
    sum(f for f, chars in _CHARS_BY_FLAG.items() if chr(b) in chars) for b in range(256)
)

_LATIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class _TokenCache:
    """A direct-mapped cache from words to token ids, with vectorised NumPy lookups.

    Keys are the word's own bytes, so hash collisions cannot cause false hits. Entry 0 marks an
    empty slot.
    """

    def __init__(self):
        self._entry_at = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = [array("Q", [0]) for _ in range(_KEY_LIMBS)]
        self._bounds = array("q", [0, 0])
        self.ids = array("i")

    def look_up(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        encode: Callable[[str], list],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and offsets for the words ``data[start:end]``, calling ``encode`` on misses."""
        lengths = ends - starts
        # UTF-8 never contains 0xFF, so inverted bytes are nonzero and a key also encodes its length.
        inverted = ~data
        keys = np.zeros((_KEY_LIMBS, len(starts)), np.uint64)
        hashes = np.zeros(len(starts), np.uint64)
        for limb, key in enumerate(keys):
            active = np.flatnonzero(lengths > 8 * limb) if limb else slice(None)
            key[active] = read_bytes(
                inverted, starts[active] + 8 * limb, lengths[active] - 8 * limb
            )
            hashes[active] = (
                hashes[active] ^ (hashes[active] >> np.uint64(32)) ^ key[active]
            ) * GOLDEN_RATIO_64
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        entries = self._entry_at.take(slots).astype(np.int64)

        is_miss = too_long = lengths > 8 * _KEY_LIMBS
        for cached_keys, key in zip(self._keys, keys):
            is_miss = is_miss | (
                np.frombuffer(cached_keys, np.uint64).take(entries) != key
            )
        misses = np.flatnonzero(is_miss)
        content = data.tobytes()
        words = [
            content[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        entries[misses] = self._add(words, keys[:, misses], encode)
        cacheable = misses[~too_long[misses]]
        self._entry_at[slots[cacheable]] = entries[cacheable]

        bounds = np.frombuffer(self._bounds, np.int64)
        id_starts = bounds.take(entries)
        counts = bounds[1:].take(entries) - id_starts
        return np.frombuffer(self.ids, np.int32).take(
            concat_ranges(id_starts, counts)
        ), lengths_to_bounds(counts)

    def _add(
        self, words: list[bytes], keys: np.ndarray, encode: Callable[[str], list]
    ) -> list:
        index_by_word = dict(zip(words, range(len(words))))
        entry_by_word = {
            word: entry
            for entry, word in enumerate(index_by_word, start=len(self._bounds) - 1)
        }
        for cached_keys, key in zip(self._keys, keys[:, list(index_by_word.values())]):
            cached_keys.frombytes(key.tobytes())
        for word in index_by_word:
            self.ids.fromlist(encode(word.decode()))
            self._bounds.append(len(self.ids))
        return [entry_by_word[word] for word in words]


class Encoder:
    """Encodes each text to exactly the ids the tokenizer would produce, followed by ``end_id``.

    A tokenizer spends most of its time on repeated words. If its settings show that it encodes
    each word independently, ids are stored in a bounded cache and only cache misses are
    tokenized. Otherwise whole texts are passed to the tokenizer.
    """

    def __init__(self, vocabulary: str, end_id: int):
        self._vocabulary = vocabulary
        self._memo: _TokenCache | None = None
        self.end_id = end_id

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_wordwise(self) -> bool:
        settings = json.loads(self._vocabulary)
        return (
            all(
                settings[name] == value
                for name, value in _CACHEABLE_TOKENIZER_SETTINGS.items()
            )
            and all(
                re.fullmatch(r"<\|[a-z]+\|>", t["content"])
                for t in settings["added_tokens"]
            )
            and not settings["model"].get("dropout")
        )

    @cached_property
    def _latin_spellings(self) -> dict[int, str]:
        """Map each Latin letter to its normalised, pre-tokenized form, which is context-independent."""
        normalise = self._tokenizer.normalizer.normalize_str
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letters = filter(_LATIN_WORD_PATTERN.match, map(chr, range(256)))
        return {
            ord(letter): pre_tokenizer.pre_tokenize_str(normalise(letter))[0][0]
            for letter in letters
        }

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, token ids and per-row offsets for each chunk of texts."""
        start_row = 0
        for chunk in iter_chunks(texts):
            ids, bounds = (
                self._by_word(chunk) if self._is_wordwise else self._by_text(chunk)
            )
            terminated_ids = np.insert(ids, bounds[1:], self.end_id)
            yield slice(
                start_row, start_row + len(chunk)
            ), terminated_ids, bounds + np.arange(len(bounds))
            start_row += len(chunk)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [
            np.array(self._text_ids(text), np.int32) for text in texts.to_pylist()
        ]
        return np.concatenate(id_arrays), lengths_to_bounds(list(map(len, id_arrays)))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo is None or len(self._memo.ids) > _MAX_CACHED_IDS:
            self._memo = _TokenCache()
        apply_merges = self._tokenizer.model.tokenize
        translation_table = self._latin_spellings

        def encode_word(word: str) -> list[int]:
            # Fast path: Latin-only words need just the BPE merges, a third of the tokenizer's work.
            if _LATIN_WORD_PATTERN.fullmatch(word):
                return [
                    token.id
                    for token in apply_merges(word.translate(translation_table))
                ]
            return self._text_ids(word)

        values, text_bounds = from_binary_array(texts, np.uint8)
        data = np.append(values, np.full(PADDING_BYTES, ord(" "), np.uint8))
        starts, ends = _split_into_words(data, text_bounds)
        ids, bounds = self._memo.look_up(data, starts, ends, encode_word)
        return ids, bounds[np.searchsorted(starts, text_bounds)]

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def broadcast_encoder(
    spark: SparkSession, vocabulary_path: str, end_id: int
) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast it as an :class:`Encoder`.

    Python workers reuse broadcast values, so the encoder's cache persists across tasks.
    """
    path = Path(vocabulary_path)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return spark.sparkContext.broadcast(
        Encoder(path.read_text(encoding="utf-8"), end_id)
    )


def _split_into_words(
    data: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of spans that can be tokenized independently.

    Splits at whitespace and where ASCII punctuation follows an ASCII letter or digit. Leading
    capitals are lowercased in place in ``data``, so a word has the same cache key anywhere in a
    sentence. A capital that may precede a combining accent is left unchanged, because case affects
    Unicode composition.
    """
    flags = np.frombuffer((b" " + data.tobytes()).translate(_BYTE_FLAGS), np.uint8)
    previous, current = flags[:-1], flags[1:]
    is_boundary = (current == _BLANK) != (previous == _BLANK)
    is_boundary |= (current == _PUNCTUATION) & (previous & _ALPHANUMERIC != 0)
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(current.take(boundaries) != _BLANK)
    starts = boundaries.take(start_indices)

    capitals = starts[current.take(starts) & _CAPITAL != 0]
    data[capitals[current[capitals + 1] != 0]] += ord("a") - ord("A")
    return starts, boundaries[1:].take(start_indices)
