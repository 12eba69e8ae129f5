"""Fuzzy substring search index over a block of benchmark items.

Items and texts are normalised to lowercase words separated by single spaces, and edit distance is
measured on the normalised UTF-8 bytes. Both are embedded at every word start. Each key collision
yields an item-sized candidate window. A 4-gram count filter prunes most false positives without
dropping true matches, and the remaining candidates are verified by exact edit distance.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa

from tinetrack.llm import cgk
from tinetrack.llm.edit_distance import substring_distance
from tinetrack.llm.ragged import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    distinct,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tinetrack.llm.words import LETTER, tokenize_alphanumeric, read_bytes

log = logging.getLogger(__name__)

# Minimum sampled symbols per key. Keys with fewer would match common phrases.
_MIN_SYMBOLS = 12

_NGRAM_SIZE = 4
_RECALL_TRIAL_SAMPLES = 2000
_RECALL_TRIAL_BYTES = 1 << 20

# Batch sizes for embedding (in windows) and n-gram filtering (in bytes).
_WINDOWS_PER_BATCH = 1 << 12
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and recall settings for leak detection.

    A leak is a match whose edit distance is at most ``edit_rate`` times the item length. Random
    walks are added, up to ``max_walks``, until ``target_recall`` is reached on trial samples with
    that many random edits. Recall is higher for closer matches, and exact matches are always
    found. Items shorter than ``min_item_bytes`` are ignored because they are indistinguishable
    from ordinary text.
    """

    edit_rate: float = 0.1
    target_recall: float = 0.999
    max_walks: int = 64
    min_item_bytes: int = 16
    seed: int = 0


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the lowercased words, each followed by a space, and per-text offsets."""
    words = tokenize_alphanumeric(texts)
    keep_mask = words.kinds == LETTER
    keep_mask[words.ends] = True
    words.data[words.ends] = ord(" ")
    return (
        words.data[keep_mask],
        lengths_to_bounds(words.ends - words.starts + 1)[words.bounds],
    )


class BenchmarkIndex:
    """Search index that identifies benchmark items by their position in ``items``.

    ``recall`` is the recall measured on randomly edited trial samples.
    """

    def __init__(self, items: pa.Array, config: MatchConfig):
        self._data, self._bounds = normalise(items.fill_null(""))
        self._lengths = np.maximum(np.diff(self._bounds) - 1, 0)
        self._max_edits = (self._lengths * config.edit_rate + 1e-9).astype(np.int64)
        self._table_size = 1 << max(16, (16 * len(self._data)).bit_length())

        self._has_gram = np.zeros(self._table_size, bool)
        offsets = np.arange(len(self._data))
        item_idx = segment_ids(self._bounds)
        self._has_gram[
            self._gram_slots(_pad_with_zeros(self._data), offsets, item_idx)
        ] = True

        is_eligible = self._lengths >= max(config.min_item_bytes, 1)
        self._add_walks(
            is_eligible & (self._lengths >= 3 * cgk.MAX_READ_SYMBOLS), config
        )
        is_eligible[self._item_at(self._anchors)] = False
        self._pieces = self._index_pieces(np.flatnonzero(is_eligible))

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the edit distance of each match, keyed by ``(text index, item index)``."""
        data, bounds = normalise(texts)
        padded, matches = _pad_with_zeros(data), {}
        for offsets, anchors in self._collisions(data):
            text_idx = np.searchsorted(bounds, offsets, side="right") - 1
            item_idx = self._item_at(anchors)
            aligned_start = offsets - (anchors - self._bounds[item_idx])
            max_edits = self._max_edits[item_idx]
            start = np.maximum(aligned_start - max_edits, bounds[text_idx])
            end = np.minimum(
                aligned_start + self._lengths[item_idx] + max_edits,
                bounds[text_idx + 1] - 1,
            )
            is_candidate = self._share_enough_grams(padded, item_idx, start, end)
            for t, i, s, e in np.stack([text_idx, item_idx, start, end], 1)[
                is_candidate
            ].tolist():
                best_distance = matches.get((t, i), self._max_edits[i] + 1)
                distance = best_distance and substring_distance(
                    self._item(i), data[s:e].tobytes()
                )
                if distance < best_distance:
                    matches[t, i] = distance
        return matches

    def _item(self, item_idx: int) -> bytes:
        return self._data[self._bounds[item_idx] :][: self._lengths[item_idx]].tobytes()

    def _item_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, offsets, side="right") - 1

    def _add_walks(self, embed_mask: np.ndarray, config: MatchConfig) -> None:
        """Add random walks until trial recall meets the target or ``max_walks`` is reached."""
        rng = np.random.default_rng(config.seed)
        starts = _window_starts(self._data)
        item_idx = self._item_at(starts)
        # Don't anchor on an item's first word: a text may concatenate it with the preceding word.
        is_interior = (starts > self._bounds[item_idx]) & (
            starts + cgk.MAX_READ_SYMBOLS < self._bounds[item_idx + 1]
        )
        starts = starts[embed_mask[item_idx] & is_interior]
        item_idx = item_idx[embed_mask[item_idx] & is_interior]
        windows = cgk.read_windows(cgk.encode_symbol_pairs(self._data), starts)
        source_items, sample_idx, sample_windows = self._trial_copies(
            np.flatnonzero(embed_mask), rng
        )

        self.walks, self.recall = [], float(not len(source_items))
        keys, anchors = [starts[:0]], [starts[:0]]
        is_found = np.zeros(len(source_items), bool)
        while self.recall < config.target_recall and len(self.walks) < config.max_walks:
            self.walks.append(walk := cgk.RandomWalk(rng))
            item_keys = walk.keys(windows)
            is_selective = cgk.count_sampled_symbols(item_keys) >= _MIN_SYMBOLS
            keys.append(item_keys[is_selective])
            anchors.append(starts[is_selective])
            is_hit = np.isin(
                walk.keys(sample_windows) + source_items[sample_idx],
                (item_keys + item_idx)[is_selective],
            )
            is_found[sample_idx[is_hit]] = True
            self.recall = float(is_found.mean())
        if self.recall < config.target_recall:
            log.warning(
                "%d walks reach a recall of only %.3f", len(self.walks), self.recall
            )

        order = np.argsort(np.concatenate(keys))
        self._keys, self._anchors = (
            np.concatenate(keys)[order],
            np.concatenate(anchors)[order],
        )
        self._has_key = np.zeros(self._table_size, bool)
        self._has_key[cgk.hash_to_slots(self._keys, self._table_size)] = True

    def _trial_copies(
        self, item_indices: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Generate trial samples with the maximum allowed number of random edits.

        Returns each sample's source item index, each window's sample index, and the windows.
        """
        source_items = np.resize(
            rng.permutation(item_indices),
            _RECALL_TRIAL_SAMPLES if len(item_indices) else 0,
        )
        source_items = source_items[
            lengths_to_bounds(self._lengths[source_items])[:-1] < _RECALL_TRIAL_BYTES
        ]
        samples = []
        for item_idx in source_items:
            sample = bytearray(self._item(item_idx))
            for pos_draw, op_draw, byte_draw in rng.random(
                (self._max_edits[item_idx], 3)
            ).tolist():
                pos = int(pos_draw * len(sample))
                new_byte = sample[int(byte_draw * len(sample))]
                sample[pos : pos + (op_draw < 2 / 3)] = [new_byte] * (op_draw > 1 / 3)
            samples.append(sample + b" ")
        data = np.frombuffer(b"".join(samples), np.uint8)
        starts = _window_starts(data)
        sample = (
            np.searchsorted(
                lengths_to_bounds(list(map(len, samples))), starts, side="right"
            )
            - 1
        )
        return (
            source_items,
            sample,
            cgk.read_windows(cgk.encode_symbol_pairs(data), starts),
        )

    def _index_pieces(self, item_indices: np.ndarray) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton for items too short to embed.

        By the pigeonhole principle, k edits leave at least one of k + 1 segments intact, so no
        match is missed.
        """
        automaton = ahocorasick.Automaton()
        for item_idx in item_indices:
            splits = np.linspace(
                0, self._lengths[item_idx], self._max_edits[item_idx] + 2
            ).astype(int)
            for start, end in zip(splits, splits[1:]):
                segment = self._item(item_idx)[start:end].decode("latin-1")
                automaton.add_word(
                    segment,
                    [
                        *automaton.get(segment, []),
                        int(self._bounds[item_idx] + end - 1),
                    ],
                )
        automaton.make_automaton()
        return automaton

    def _collisions(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate matches as offsets into ``data`` and into the item buffer."""
        pairs = cgk.encode_symbol_pairs(data)
        starts = _window_starts(data)
        for batch_start in range(
            0, len(starts) if len(self._keys) else 0, _WINDOWS_PER_BATCH
        ):
            offsets = starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            windows = cgk.read_windows(pairs, offsets)
            keys = np.concatenate([walk.keys(windows) for walk in self.walks])
            candidates = np.flatnonzero(
                self._has_key.take(cgk.hash_to_slots(keys, self._table_size))
            )
            low = np.searchsorted(self._keys, keys[candidates])
            is_hit = self._keys.take(low, mode="clip") == keys[candidates]
            candidates, low = candidates[is_hit], low[is_hit]
            counts = np.searchsorted(self._keys, keys[candidates], side="right") - low
            offsets = np.repeat(offsets[candidates % len(offsets)], counts)
            anchors = self._anchors[concat_ranges(low, counts)]
            yield np.divmod(
                distinct(offsets * len(self._data) + anchors), len(self._data)
            )
        if len(self._pieces):
            hits = self._pieces.iter(data.tobytes().decode("latin-1"))
            pairs = [(offset, anchor) for offset, anchors in hits for anchor in anchors]
            yield np.array(pairs, np.int64).reshape(-1, 2).T

    def _share_enough_grams(
        self,
        padded: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidate windows that pass the 4-gram count filter.

        Each edit changes at most four of an item's 4-grams, so a match must contain the rest.
        """
        n_grams = np.maximum(end - start - (_NGRAM_SIZE - 1), 0)
        splits = (
            np.flatnonzero(np.diff(lengths_to_bounds(n_grams)[:-1] // _BYTES_PER_BATCH))
            + 1
        )
        overlaps = []
        for item_indices, starts, counts in zip(
            *(np.split(a, splits) for a in (item_idx, start, n_grams))
        ):
            slots = self._gram_slots(
                padded, concat_ranges(starts, counts), np.repeat(item_indices, counts)
            )
            overlaps.append(
                segment_sums(
                    self._has_gram.take(slots).astype(np.int32),
                    lengths_to_bounds(counts),
                )
            )
        min_overlap = (
            self._lengths[item_idx]
            - (_NGRAM_SIZE - 1)
            - _NGRAM_SIZE * self._max_edits[item_idx]
        )
        return np.concatenate(overlaps) >= min_overlap

    def _gram_slots(
        self, padded: np.ndarray, offsets: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        grams = read_bytes(padded, offsets, _NGRAM_SIZE) | (item_idx << 32).view(
            np.uint64
        )
        return (
            grams * GOLDEN_RATIO_64 >> np.uint64(65 - self._table_size.bit_length())
        ).view(np.int64)


def _pad_with_zeros(data: np.ndarray) -> np.ndarray:
    return np.append(data, np.zeros(8, np.uint8))


def _window_starts(data: np.ndarray) -> np.ndarray:
    """Return the offset of each word, and of each character in scripts written without spaces."""
    is_start = data >= 0xE0
    is_start[:1] = True
    is_start[1:] |= data[:-1] == ord(" ")
    return np.flatnonzero(is_start)
