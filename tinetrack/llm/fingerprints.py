"""Document fingerprints: bottom-k (KMV) sketches of a text's word shingle hashes.

A sketch is an ascending ``array<bigint>``. A sketch with fewer than ``k`` values holds the whole
shingle set, so results computed from such sketches are exact. Sketches that are compared or merged
must have been built with the same ``k``. A null sketch is treated as empty.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tinetrack.llm.frames import quote_identifier
from tinetrack.llm.ragged import to_list_array, lengths_to_bounds
from tinetrack.llm.words import SHINGLE_WORDS, shingle_sets
from tinetrack.tasks import batch_udf

SKETCH_SIZE = 128

# Hashes use 63 bits so that they sort the same in NumPy and as Spark's signed integers.
_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, ignoring case and spacing.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has an
    empty sketch. Identical texts have identical sketches.
    """

    @batch_udf("array<bigint>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        sketches = [
            hashes[:k] >> np.uint64(1) for hashes in shingle_sets(texts, shingle_words)
        ]
        return to_list_array(
            np.concatenate(sketches).view(np.int64),
            lengths_to_bounds(list(map(len, sketches))),
        )

    return bottom_k(text)


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``sketch`` and the estimated ``n_shingles`` to every row, including duplicates."""
    sketched_df = docs.withColumn("sketch", sketch("text", k, shingle_words))
    return sketched_df.withColumn(
        "n_shingles", estimate_distinct_shingles(F.col("sketch"), k)
    )


def as_text(sketch_col: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    hex_hashes = F.transform(
        _coalesce_to_empty(sketch_col), lambda value: F.lpad(F.hex(value), 16, "0")
    )
    return F.array_join(hex_hashes, "")


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(
        F.sort_array(F.array_union(_coalesce_to_empty(a), _coalesce_to_empty(b))), 1, k
    )


def merge_sketches_by_key(df: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Merge the ``sketch`` column across all rows with the same ``key``, including null keys.

    The rows may be the chapters of a book or all documents of a source. Shingles spanning two rows
    are missed unless the texts overlap by the shingle length minus one word. Each task emits at
    most ``k`` distinct hashes per key, so skewed keys are safe.
    """
    hashes = df.select(
        F.col(quote_identifier(key)).alias("key"),
        F.explode_outer("sketch").alias("hash"),
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = hashes.distinct().withColumn("place", rank).where(F.col("place") <= k)
    return (
        bottom_k_df.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(key, "sketch")
    )


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity from the bottom-k hashes of the union. Two empty sets give 1."""
    intersection = F.array_intersect(_coalesce_to_empty(a), _coalesce_to_empty(b))
    return _overlap_fraction(merge(a, b, k), among=intersection, if_empty=1.0)


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``a``'s shingles that are also in ``b``. An empty ``a`` gives 1.

    Only hashes of ``a`` within the range covered by ``b``'s sketch can be compared. If ``b`` is so
    much larger that none fall in that range, the result is null.
    """
    a = _coalesce_to_empty(a)
    b = _coalesce_to_empty(b)
    upper_bound = F.coalesce(F.get(b, k - 1), F.lit(_MAX_HASH))
    comparable_hashes = F.filter(a, lambda value: value <= upper_bound)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        _overlap_fraction(comparable_hashes, among=b, if_empty=None)
    )


def estimate_distinct_shingles(sketch_col: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error near ``1 / sqrt(k)``."""
    normalised_kth_hash = F.get(sketch_col, k - 1) / float(_MAX_HASH)
    return F.coalesce(
        F.try_divide(F.lit(k - 1), normalised_kth_hash),
        F.size(_coalesce_to_empty(sketch_col)),
    )


def _overlap_fraction(hashes: Column, among: Column, if_empty: float | None) -> Column:
    overlap_count = F.size(F.array_intersect(hashes, among))
    return F.coalesce(F.try_divide(overlap_count, F.size(hashes)), F.lit(if_empty))


def _coalesce_to_empty(sketch_col: Column) -> Column:
    return F.coalesce(sketch_col, F.array().cast("array<bigint>"))
