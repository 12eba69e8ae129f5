"""A toxicity classifier trained with counterfactual logit pairing (Garg et al., 2019).

Insults often mention an identity group, so a naive classifier learns to flag the identity term
itself. Here every labelled sentence that mentions a group is paired with counterfactuals that
mention another, and the loss penalises any difference between their logits.

The model is a logistic regression on binary features indicating whether a word, stem or bigram
occurs once, twice or more often. Weights are non-negative, so padding an insult with harmless text
cannot lower its score.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tinetrack.llm.frames import bounded_sample, get_document_labels, text_or_empty
from tinetrack.llm.identity_terms import IDENTITY_GROUPS, IdentitySwapper
from tinetrack.llm.logistic import SparseBinaryMatrix, fit_paired_logistic, sigmoid
from tinetrack.llm.ragged import GOLDEN_RATIO_64, to_list_array, mix64, segment_ids
from tinetrack.llm.words import iter_chunks, tokenize_alphanumeric, read_bytes
from tinetrack.parallel import run_concurrently
from tinetrack.scratch import materialise
from tinetrack.tasks import Batches, batch_udf, map_batches

THRESHOLD = 0.7

_STEM_BYTES = (4, 5, 6, 7)
_FILTER_BITS = 20

# The low bits of a term's hash store its occurrence index within a text, up to this limit.
_MAX_TERM_OCCURRENCES = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_per_class`` labelled documents are sampled per class.

    Up to ``max_terms`` terms are selected as features. A term must be more frequent in toxic
    documents and have a likelihood-ratio statistic of at least ``min_evidence`` (p = 0.001).
    ``sparsity`` weights the L1 penalty, and ``fairness`` weights the mean squared logit difference
    of the counterfactual pairs.
    """

    max_per_class: int = 5_000
    max_terms: int = 4096
    min_evidence: float = 10.83
    sparsity: float = 5e-5
    fairness: float = 1.0
    identity_groups: Sequence[str] = IDENTITY_GROUPS


class Vocabulary:
    """The term hashes selected as features, indexed in ascending order."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[_filter_slots(terms)] = True

    def features(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted indices of the features present in each text."""
        return pa.concat_arrays([self._features(chunk) for chunk in iter_chunks(texts)])

    def _features(self, texts: pa.Array) -> pa.ListArray:
        terms, bounds = _hash_terms(texts)
        candidates = np.flatnonzero(self._may_hold.take(_filter_slots(terms)))
        text_ids = np.searchsorted(bounds, candidates, side="right") - 1
        text_ids, terms = _number_occurrences(text_ids, terms[candidates])
        feature_ids = np.searchsorted(self.terms, terms)
        in_vocabulary = self.terms.take(feature_ids, mode="clip") == terms
        text_ids = text_ids[in_vocabulary]
        feature_ids = feature_ids[in_vocabulary]
        return to_list_array(
            feature_ids.astype(np.int32),
            np.searchsorted(text_ids, np.arange(len(bounds))),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded by :attr:`TrainingConfig.max_terms`."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        The score depends only on the full text, so duplicate rows get the same score. Null or
        empty text gets the lowest possible score.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @batch_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            features = SparseBinaryMatrix(
                broadcast_model.value.vocabulary.features(texts)
            )
            return pa.array(
                sigmoid(
                    features.times(broadcast_model.value.weights)
                    + broadcast_model.value.bias
                )
            )

        scored = docs.withColumn("score", score_toxicity("text"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the classifier on the documents whose ``toxic`` label is 0 or 1.

    Both classes are weighted equally. Null labels, null ids and labels with no matching document
    are ignored. If an id has several labels, the highest is used. Texts are deduplicated within
    each class. If either class is missing, the returned model scores every text 0.5.
    """
    sample = materialise(
        _sample_labelled_texts(docs, labels, config.max_per_class), "toxicity-sample"
    )
    class_counts = Counter(dict(sample.groupBy("label").count().collect()))
    if not (class_counts[0] and class_counts[1]):
        return ToxicityModel(Vocabulary(np.zeros(0, np.uint64)), np.zeros(0), 0.0)

    vocabulary = _select_terms(sample, class_counts[1], class_counts[0], config)
    examples, pairs = run_concurrently(
        docs.sparkSession,
        _count_examples(sample, vocabulary).toArrow,
        _count_counterfactual_pairs(
            sample, vocabulary, IdentitySwapper(config.identity_groups)
        ).toArrow,
    )
    targets = examples["label"].to_numpy()
    pair_counts = pairs["count"].to_numpy()
    weights, bias = fit_paired_logistic(
        SparseBinaryMatrix(examples["features"].combine_chunks()),
        targets,
        examples["count"].to_numpy()
        / (2 * np.where(targets == 1, class_counts[1], class_counts[0])),
        (
            SparseBinaryMatrix(pairs["lost"].combine_chunks()),
            SparseBinaryMatrix(pairs["gained"].combine_chunks()),
        ),
        config.fairness * pair_counts / max(pair_counts.sum(), 1),
        len(vocabulary.terms),
        config.sparsity,
    )
    return ToxicityModel(vocabulary, weights, bias)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    doc_labels = get_document_labels(docs, labels, "toxic")
    clean, toxic = (
        bounded_sample(doc_labels.where(f"label = {n}"), max_per_class, "doc_id")
        for n in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return (
        texts.join(F.broadcast(clean.union(toxic)), "doc_id")
        .select("text", "label")
        .distinct()
    )


def _select_terms(
    sample: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> Vocabulary:
    """Select toxic terms with a likelihood-ratio test (G-test) on per-class document frequencies."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in (0, 1):
                for chunk in iter_chunks(
                    batch["text"].filter(labels == label), 1 << 20
                ):
                    terms, bounds = _hash_terms(chunk)
                    _, terms = _number_occurrences(segment_ids(bounds), terms)
                    terms, n = np.unique(terms, return_counts=True)
                    counts = {"toxic": n * label, "clean": n * (1 - label)}
                    yield pa.record_batch({"term": terms.view(np.int64), **counts})

    partial_counts = map_batches(
        sample, count_terms, "term bigint, toxic bigint, clean bigint"
    )
    counts = (
        partial_counts.groupBy("term")
        .sum("toxic", "clean")
        .toDF("term", "toxic", "clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(n_toxic - toxic, n_clean - clean)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    toxic_terms = counts.where(toxic * n_clean > clean * n_toxic)
    significant_terms = toxic_terms.where(g_statistic >= config.min_evidence)
    top_terms = significant_terms.orderBy(g_statistic.desc(), "term").limit(
        config.max_terms
    )
    return Vocabulary(
        top_terms.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )


def _log_likelihood(a: Column, b: Column) -> Column:
    """Return the maximised Bernoulli log-likelihood of ``a`` successes and ``b`` failures."""
    a_part, b_part = (
        F.when(n > 0, n * F.log(n / (a + b))).otherwise(0.0) for n in (a, b)
    )
    return a_part + b_part


def _count_examples(sample: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count documents by feature set and label."""

    @batch_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return vocabulary.features(texts)

    examples = sample.select(extract_features("text").alias("features"), "label")
    return examples.groupBy("features", "label").count()


def _count_counterfactual_pairs(
    sample: DataFrame, vocabulary: Vocabulary, swapper: IdentitySwapper
) -> DataFrame:
    """Count counterfactual pairs by the features lost and gained in the identity swap."""

    def diff_features(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for sentences in _batch_sentence_pairs(
                pair for t in texts for pair in swapper.counterfactuals(t)
            ):
                feature_sets = list(
                    map(set, vocabulary.features(pa.array(sentences)).to_pylist())
                )
                lost = [
                    sorted(a - b) for a, b in zip(feature_sets[::2], feature_sets[1::2])
                ]
                gained = [
                    sorted(b - a) for a, b in zip(feature_sets[::2], feature_sets[1::2])
                ]
                columns = [
                    pa.array(diffs, pa.list_(pa.int32())) for diffs in (lost, gained)
                ]
                yield pa.record_batch(columns, ["lost", "gained"])

    pairs = map_batches(sample, diff_features, "lost array<int>, gained array<int>")
    return pairs.groupBy("lost", "gained").count()


def _batch_sentence_pairs(
    pairs: Iterator[tuple[str, str]], batch_chars: int = 1 << 20
) -> Iterator[list[str]]:
    """Flatten sentence pairs into batches of about ``batch_chars`` characters."""
    sentences, size = [], 0
    for pair in pairs:
        sentences += pair
        size += 2 * len(pair[0])
        if size >= batch_chars:
            yield sentences
            sentences, size = [], 0
    if sentences:
        yield sentences


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram, bigram and stem hashes of each word in order, with per-text offsets."""
    words = tokenize_alphanumeric(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    previous = np.append(GOLDEN_RATIO_64, hashes)
    previous[words.bounds] = GOLDEN_RATIO_64
    stems = [
        mix64(
            read_bytes(words.data, words.starts, np.minimum(lengths, size))
            + np.uint64(size << 56)
        )
        for size in _STEM_BYTES
    ]
    terms = np.stack([hashes, previous[:-1] * GOLDEN_RATIO_64 + hashes, *stems], axis=1)
    return terms.ravel(), words.bounds * terms.shape[1]


def _number_occurrences(
    text_ids: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's terms, tag each with its occurrence index and drop those over the limit."""
    order = np.lexsort((terms, text_ids))
    text_ids = text_ids[order]
    terms = terms[order]
    positions = np.arange(len(order))
    is_first = (terms != np.roll(terms, 1)) | (text_ids != np.roll(text_ids, 1))
    occurrence = (positions - np.maximum.accumulate(positions * is_first)).view(
        np.uint64
    )
    within_limit = occurrence < _MAX_TERM_OCCURRENCES
    return (
        text_ids[within_limit],
        (terms - terms % _MAX_TERM_OCCURRENCES + occurrence)[within_limit],
    )


def _filter_slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
