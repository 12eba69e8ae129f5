"""Select documents that resemble a target set using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over the same hash buckets are fitted, one to the target and one to the
raw corpus. A document's importance weight is the ratio of its probabilities under the two models,
and Gumbel top-k samples documents without replacement in proportion to that weight.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.llm.frames import (
    bounded_sample,
    get_document_labels,
    deterministic_uniform,
)
from tinetrack.llm.ragged import GOLDEN_RATIO_64, segment_sums
from tinetrack.llm.words import iter_chunks, tokenize_words_and_symbols
from tinetrack.parallel import run_concurrently
from tinetrack.scratch import materialise
from tinetrack.tasks import Batches, batch_udf, map_batches

BUCKET_BITS = 14
MAX_TARGET_DOCUMENTS = 200_000

# Pseudocount added to the numerator and denominator to smooth each bucket's ratio towards 1.
_PRIOR_COUNT = 10.0

# Sentinel hashes for the start of a text and for a token that repeats the previous token.
_BEGIN, _DITTO = np.uint64(1), np.uint64(2)

# The cutoff search narrows its range until at most this many keys remain to be sorted.
_MAX_KEYS_TO_SORT = 100_000
_QUANTILE_ERROR = 0.001


@dataclass(frozen=True)
class GumbelTopKSampler:
    """Gumbel top-k sampler that selects rows whose log weight plus noise is at least ``cutoff``.

    Null or empty text has a log weight of 0. The noise is determined by the seed and ``doc_id``,
    with null treated like any other id, so duplicate rows tie. Tied rows are kept or dropped
    together. Weights are recomputed because that is cheaper than joining to stored weights.
    """

    log_weight: Column
    noise: Column
    cutoff: float

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add ``log_weight`` and ``keep`` to every row."""
        weighted_docs = docs.withColumn("log_weight", self.log_weight)
        return weighted_docs.withColumn(
            "keep", F.col("log_weight") + self.noise >= self.cutoff
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows unchanged."""
        return docs.where(self.log_weight + self.noise >= self.cutoff)


def fit_sampler(
    docs: DataFrame, target: DataFrame, share: float, seed: int = 0
) -> GumbelTopKSampler:
    """Fit both models on all their texts and find the cutoff that selects ``share`` of ``docs``.

    If ``target`` is empty, all weights are equal and sampling is uniform. If ``docs`` is empty,
    nothing is selected.
    """
    weight, noise = _compute_log_weight_and_noise(docs, target, seed)
    keys = materialise(docs.select((weight + noise).alias("key")), "gumbel-keys")
    return GumbelTopKSampler(
        weight, noise, kth_largest(keys, round(share * keys.count()))
    )


def fit_sampler_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
    seed: int = 0,
) -> GumbelTopKSampler:
    """Fit a sampler using documents with a ``quality`` label of 1 as the target set.

    The target is capped at ``max_target_documents``. The sampling fraction equals the positive
    rate among labelled ids. Negatives may be overrepresented in the labels, by chance or design,
    so the sample is extended until it has at least as many labelled rows as there are positives.

    Null labels and labels for missing documents are ignored. If an id has several labels, the
    highest is used. If no label is 0, every row is kept; if all labels are 0, none is.
    """
    doc_labels = get_document_labels(docs, labels, "quality")
    positive_rate = doc_labels.agg(F.avg("label")).first()[0]
    positive_sample = bounded_sample(
        doc_labels.where("label = 1"), max_target_documents, "doc_id"
    )
    target = docs.select("doc_id", "text").join(
        F.broadcast(positive_sample), "doc_id", "left_semi"
    )
    weight, noise = _compute_log_weight_and_noise(docs, target, seed)
    keys = docs.select("doc_id", (weight + noise).alias("key")).join(
        doc_labels, "doc_id", "left"
    )
    keys = materialise(keys.drop("doc_id"), "gumbel-keys")
    return GumbelTopKSampler(
        weight,
        noise,
        _compute_label_cutoff(keys, 1.0 if positive_rate is None else positive_rate),
    )


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count unigrams and bigrams per hash bucket across all texts."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                counts += np.bincount(
                    _hash_ngrams_to_buckets(chunk)[0].ravel(), minlength=len(counts)
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = map_batches(
        docs.select("text"), count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log probability ratio (target vs. raw corpus) for each bucket.

    Values are rounded to multiples of 2**-16 so that their sums are independent of order.
    """
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    ratios = np.log(target_counts + _PRIOR_COUNT) - np.log(
        expected_counts + _PRIOR_COUNT
    )
    return np.round(ratios * 2**16) / 2**16


def log_weight(spark: SparkSession, ratios: np.ndarray) -> Column:
    """Return the log importance weight of the ``text`` column: the sum of its n-gram log ratios."""
    broadcast_ratios = spark.sparkContext.broadcast(ratios)

    @batch_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        hashed_chunks = map(_hash_ngrams_to_buckets, iter_chunks(texts))
        weights = [
            segment_sums(broadcast_ratios.value.take(buckets).sum(0), bounds)
            for buckets, bounds in hashed_chunks
        ]
        return pa.array(np.concatenate(weights))

    return compute_log_weights("text")


def kth_largest(keys: DataFrame, k: int, sortable: int = _MAX_KEYS_TO_SORT) -> float:
    """Return the exact ``k``-th largest ``key`` without a global sort, or infinity if ``k`` is 0.

    Approximate quantiles serve as pivots, and exact counts determine which side of each pivot to
    search. Once at most ``sortable`` keys remain, they are sorted on the driver.
    """
    if not k:
        return math.inf
    key = F.col("key")
    while (n_keys := keys.count()) > sortable:
        quantile = 1 - k / n_keys
        quantile_bounds = [
            max(quantile - 2 * _QUANTILE_ERROR, 0.0),
            min(quantile + 2 * _QUANTILE_ERROR, 1.0),
        ]
        for pivot in keys.approxQuantile("key", quantile_bounds, _QUANTILE_ERROR):
            n_greater, n_equal = keys.agg(
                F.count_if(key > pivot), F.count_if(key == pivot)
            ).first()
            if k <= n_greater:
                keys = keys.where(key > pivot)
            elif k <= n_greater + n_equal:
                return pivot
            else:
                keys = keys.where(key < pivot)
                k = k - n_greater - n_equal
    return float(np.sort(keys.toArrow()["key"].to_numpy())[-k])


def _compute_label_cutoff(keys: DataFrame, share: float) -> float:
    """Return the lower of the cutoffs for ``share`` of all rows and for the positive label count.

    The label-based cutoff alone would be too high, because documents in the target set get higher
    weights than other documents of the same quality.
    """
    count_exprs = F.count("*"), F.count("label"), F.count_if(F.col("label") == 1)
    n_rows, n_labelled, n_positive = keys.agg(*count_exprs).first()
    if n_positive == n_labelled:
        return -math.inf
    labelled_keys = keys.where("label IS NOT NULL")
    share_cutoff, last_selected_key, first_rejected_key = run_concurrently(
        keys.sparkSession,
        lambda: kth_largest(keys, round(share * n_rows)),
        lambda: kth_largest(labelled_keys, n_positive),
        lambda: kth_largest(labelled_keys, n_positive + 1),
    )
    return min(share_cutoff, (last_selected_key + first_rejected_key) / 2)


def _compute_log_weight_and_noise(
    docs: DataFrame, target: DataFrame, seed: int
) -> tuple[Column, Column]:
    """Fit models on ``target`` and ``docs``, and return the log weight and Gumbel noise columns."""
    spark = docs.sparkSession
    counts = run_concurrently(
        spark, lambda: count_ngrams(target), lambda: count_ngrams(docs)
    )
    return log_weight(spark, log_ratios(*counts)), -F.log(
        -F.log(deterministic_uniform(F.lit(seed), "doc_id"))
    )


def _hash_ngrams_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (2, n_tokens) array of unigram and bigram buckets, and each text's token bounds.

    All repeated-token bigrams share one bucket, so the models learn repetition across words.
    """
    tokens = tokenize_words_and_symbols(texts)
    hashes = tokens.hashes()
    prev_hashes = np.append(_BEGIN, hashes)
    prev_hashes[tokens.bounds] = _BEGIN
    ngram_hashes = np.stack([hashes, prev_hashes[:-1] * GOLDEN_RATIO_64 + hashes])
    ngram_hashes[1, prev_hashes[:-1] == hashes] = _DITTO
    ngram_hashes *= GOLDEN_RATIO_64
    return (ngram_hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64), tokens.bounds
