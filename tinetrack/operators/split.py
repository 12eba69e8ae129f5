"""A stratified train/test split with exact sizes and no shuffle of the input rows.

Each row ID is hashed with a seed, and the lowest hashes of each label form the test set. The
cutoff hash is found by radix selection over small histograms, so the split itself is a filter.
The result is independent of row order and partitioning.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEST_FRACTION = Fraction(1, 5)
SEED = 42

# Each histogram resolves up to 12 more bits of the hash, so it has at most 4,096 rows per label.
_RADIX_SHIFTS = (52, 40, 28, 16, 4, 0)


@dataclass(frozen=True)
class Split:
    """The rows with a ``split`` column, and the total and test row counts per label."""

    rows: DataFrame
    label_rows: Counter[int]
    label_test_rows: Counter[int]

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'")

    @property
    def train_rows(self) -> int:
        return self.label_rows.total() - self.test_rows

    @property
    def test_rows(self) -> int:
        return self.label_test_rows.total()


def split_by_label(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Build a stratified split. Requires a unique bigint ``row_id`` and a non-null ``loaded``."""
    # This hash is a bijection on 64-bit integers, so unique row IDs cannot collide.
    hash_sql = f"xxhash64({seed}, bigint(row_id))"
    histograms = _compute_histograms(df, hash_sql, _RADIX_SHIFTS[0])
    label_counts = Counter(
        {label: sum(counts.values()) for label, counts in histograms.items()}
    )
    test_counts = allocate_test_rows(label_counts, test_fraction)

    test_predicates = ["false"]
    pending_ranks = +test_counts
    for shift, next_shift in zip(_RADIX_SHIFTS, (*_RADIX_SHIFTS[1:], None)):
        pending_predicates = []
        for label in list(pending_ranks):
            bucket, rank = _find_rank_bucket(
                histograms[label], pending_ranks.pop(label)
            )
            predicate_prefix = f"loaded = {label} AND shiftright({hash_sql}, {shift})"
            if rank == histograms[label][bucket]:
                test_predicates.append(f"{predicate_prefix} <= {bucket}")
            else:
                pending_ranks[label] = rank
                pending_predicates.append(f"{predicate_prefix} = {bucket}")
        if not pending_predicates:
            break
        if next_shift is None:
            raise ValueError("row_id must be unique")
        histograms = _compute_histograms(
            df.where(" OR ".join(pending_predicates)), hash_sql, next_shift
        )

    split_column = F.expr(f"if({' OR '.join(test_predicates)}, 'test', 'train')")
    return Split(df.withColumn("split", split_column), label_counts, test_counts)


def allocate_test_rows(
    label_counts: Counter[int], test_fraction: Fraction
) -> Counter[int]:
    """Allocate the test row count, rounded up, across labels by the largest remainder method."""
    total = label_counts.total()
    test_rows = math.ceil(total * test_fraction)
    test_counts = Counter(
        {label: count * test_rows // total for label, count in label_counts.items()}
    )
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(label_counts[label] * test_rows % total), label),
    )
    test_counts.update(by_remainder[: test_rows - test_counts.total()])
    return test_counts


def _compute_histograms(
    df: DataFrame, hash_sql: str, shift: int
) -> dict[int, dict[int, int]]:
    histograms = defaultdict(dict)
    counts = df.groupBy("loaded", F.expr(f"shiftright({hash_sql}, {shift})")).count()
    for label, bucket, count in counts.collect():
        histograms[label][bucket] = count
    return histograms


def _find_rank_bucket(histogram: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the ``rank``-th lowest hash, and its rank in that bucket."""
    for bucket in sorted(histogram):
        if rank <= histogram[bucket]:
            return bucket, rank
        rank -= histogram[bucket]
    raise ValueError("the rows changed while they were being split")
