"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree is a prefix trie, stored as a sorted table of its root-to-leaf paths. The sets under a
node occupy contiguous rows, and more similar sets share longer prefixes. Shortening the required
prefix increases both recall and false positives, so it is shortened only until the pairs in this
corpus reach the target recall.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tinetrack.llm.ragged import from_binary_array, mix64
from tinetrack.scratch import materialise
from tinetrack.tasks import Batches, map_batches

_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` tries, each over ``depth`` MinHash values reduced to one byte each."""

    trees: int = 40
    depth: int = 10
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.trees < 128:
            raise ValueError("a forest has from 1 to 127 trees")

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(1 << 32, size=self.trees * self.depth, dtype=np.uint32) | 1

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a set of shingle hashes: its concatenated tree paths."""
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = (
                values[start : start + _SHINGLES_PER_BATCH, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return mix64(min_hashes.astype(np.uint64)).astype(np.uint8).tobytes()

    def recall(
        self, similarity: float | np.ndarray, prefix_len: int
    ) -> float | np.ndarray:
        """Return the probability that two sets with this similarity share a prefix in any tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    def prefix_for(
        self, similarities: np.ndarray, weights: np.ndarray, target_recall: float
    ) -> int:
        """Return the longest prefix length whose weighted mean recall reaches ``target_recall``."""
        for prefix_len in range(self.depth, 0, -1):
            if (
                np.average(self.recall(similarities, prefix_len), weights=weights)
                >= target_recall
            ):
                return prefix_len
        raise ValueError(
            f"{self.trees} trees are too few for a recall of {target_recall}"
        )

    def shared_nodes(
        self, sets: DataFrame, threshold: float, target_recall: float
    ) -> DataFrame:
        """Map each ``vertex`` of ``sets`` to its ``node`` in every tree where it may collide.

        The tries are first pruned at the prefix length that suffices even if every pair is exactly
        at the threshold. Adjacent rows in the sorted tries then estimate the actual similarities.
        """
        worst_case = np.array([threshold]), np.ones(1)
        min_prefix_len = self.prefix_for(*worst_case, target_recall)
        tries = materialise(self._pruned_tries(sets, min_prefix_len), "tries")
        observed = self._weakest_links(tries, min_prefix_len, threshold)
        prefix_len = self.prefix_for(
            *map(np.append, observed, worst_case), target_recall
        )
        return tries.select(
            F.xxhash64(F.substring("path", 1, prefix_len + 1)).alias("node"), "vertex"
        )

    def _pruned_tries(self, sets: DataFrame, prefix_len: int) -> DataFrame:
        """Return the sorted paths with a non-unique prefix, each starting with its tree index.

        ``sibling`` is the previous vertex under the same node. Range partitioning spreads a skewed
        node across many tasks, so paths at batch boundaries are always kept.
        """

        def build_path(tree_id: Column) -> Column:
            labels = F.substring("signature", tree_id * self.depth + 1, self.depth)
            return F.concat(F.encode(F.char(tree_id), "US-ASCII"), labels)

        def prune(batches: Batches) -> Batches:
            for batch in batches:
                paths = from_binary_array(batch["path"], np.uint8)[0].reshape(
                    len(batch), -1
                )
                same_prefix = (paths[1:] == paths[:-1])[:, : prefix_len + 1].all(axis=1)
                prev_vertices = np.roll(batch["vertex"].to_numpy(), 1)
                siblings = pa.array(prev_vertices, mask=~np.append(False, same_prefix))
                keep_mask = np.append(True, same_prefix) | np.append(same_prefix, True)
                yield batch.append_column("sibling", siblings).filter(keep_mask)

        tree_ids = F.sequence(F.lit(0), F.lit(self.trees - 1))
        paths = sets.select(
            F.explode(F.transform(tree_ids, build_path)).alias("path"), "vertex"
        )
        schema = "path binary, vertex bigint, sibling bigint"
        return map_batches(paths.orderBy("path", "vertex"), prune, schema)

    def _weakest_links(
        self, tries: DataFrame, prefix_len: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a histogram of each set's lowest similarity to a sibling that may still match.

        The fraction of trees in which two sets are siblings estimates ``similarity**prefix_len``.
        A third set can sort between them, so the estimate is conservative.
        """
        collision_prob = threshold**prefix_len
        min_collisions = self.trees * collision_prob - 2 * math.sqrt(
            self.trees * collision_prob * (1 - collision_prob)
        )
        siblings = (
            tries.dropna().groupBy("vertex").agg(F.collect_list("sibling").alias("met"))
        )
        collisions = (
            "transform(array_distinct(met), a -> size(filter(met, b -> a = b)))"
        )
        weakest_matches = siblings.selectExpr(
            f"array_min(filter({collisions}, n -> n >= {min_collisions})) AS trees"
        )
        histogram = weakest_matches.dropna().groupBy("trees").count().collect()
        collisions, counts = np.array(histogram, float).reshape(-1, 2).T
        return (
            np.maximum((collisions / self.trees) ** (1 / prefix_len), threshold),
            counts,
        )
