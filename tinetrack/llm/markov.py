"""Distinguish random strings from ordinary identifiers using two character-level Markov chains.

Training and scoring use DataFrame functions only.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tinetrack.llm.arrays import array_literal, let
from tinetrack.llm.frames import bounded_sample, text_or_empty

MAX_SAMPLE_DOCUMENTS = 300

_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(_CLASSES)

# State 0 represents any character outside the alphabet and has its own character class.
_CLASS_OF_STATE = [
    -1,
    *(char_class for char_class, chars in enumerate(_CLASSES) for _ in chars),
]
_NUM_STATES = len(_CLASS_OF_STATE)

# Smoothing pseudocounts added per state, distributed by its class's transition probabilities.
_PRIOR_TRANSITIONS = 500.0

# Words that are common in program identifiers but underrepresented in prose.
_PROGRAMMING_WORDS = """
    get set add remove create update delete find load save read write parse build check handle user
    account session request response client server config option value index count size length type
    name path file buffer stream queue cache table column query result error exception message event
    manager factory service provider controller default maximum minimum number string object json
    http proxy window width height offset timeout retry backup project package module version policy
    access public private key group member order payment invoice amount background layout quick zone
"""


@dataclass(frozen=True)
class RandomnessModel:
    """Log probability ratios (random vs. ordinary text) for each state transition."""

    log_ratios: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score ``token``: positive if more likely random, 0 if shorter than two characters."""
        ratio_lookup = array_literal(self.log_ratios, "array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, idx: acc + ratio_lookup[idx],
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on the ``token`` and ``is_random`` columns of all ``samples``.

    Rows containing a null are ignored. A chain with no training samples is uniform.
    """
    transitions = samples.select(
        "is_random", F.explode(_transition_indices(F.col("token"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition_idx, count in (
        transitions.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][divmod(transition_idx, _NUM_STATES)] = count
    log_prob_pairs = zip(
        _log_probabilities(counts[True]), _log_probabilities(counts[False])
    )
    return RandomnessModel(
        [round(random - ordinary, 2) for random, ordinary in log_prob_pairs]
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate training samples from the full text of at most ``max_documents`` documents.

    Each group of three consecutive words yields an ordinary identifier in a common naming style,
    and its digest yields a random string in an encoding commonly used for keys.
    """
    spark = docs.sparkSession
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), max_documents, "doc_id", "text"
    )
    prose_words = sampled_docs.select(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit("[a-z]+"), 0)
    )
    program_words = array_literal(_PROGRAMMING_WORDS.split(), "array<string>")
    keyed_words = F.transform(
        program_words, lambda w: F.struct(F.xxhash64(w, "id"), w.alias("word"))
    )
    shuffled_words = spark.range(200).select(F.sort_array(keyed_words)["word"])

    phrase_starts = F.sequence(F.lit(1), F.size("words") + 1, F.lit(3))
    phrases = F.explode(
        F.transform(phrase_starts, lambda start: F.slice("words", start, 3))
    )
    distinct_phrases = (
        prose_words.union(shuffled_words)
        .toDF("words")
        .select(phrases.alias("words"))
        .distinct()
    )
    words = F.col("words")
    sample_structs = (
        F.struct(
            _choose_by_hash(variants, words).alias("token"),
            F.lit(is_random).alias("is_random"),
        )
        for variants, is_random in (
            (_build_identifiers(words), False),
            (_build_random_strings(words), True),
        )
    )
    return distinct_phrases.select(F.inline(F.array(*sample_structs)))


def _build_identifiers(words: Column) -> list[Column]:
    capitalised = F.transform(words, lambda word: F.initcap(word))
    camel_case = F.concat_ws("", F.get(words, 0), F.slice(capitalised, 2, 2))
    numeric_suffix = F.pmod(F.hash(words), F.lit(2100)).cast("string")
    return [
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, separator)) for separator in ("", "_")),
        *(
            F.concat_ws(separator, words, numeric_suffix)
            for separator in ("_", "-", "/")
        ),
        F.array_join(capitalised, ""),
        camel_case,
        F.concat(camel_case, numeric_suffix),
    ]


def _build_random_strings(words: Column) -> list[Column]:
    digest = F.sha1(F.array_join(words, " "))
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 26)
    alphanumeric = F.translate(base64, "+/", "")
    single_case = [
        case_fn(variant)
        for variant in (digest, alphanumeric)
        for case_fn in (F.lower, F.upper)
    ]
    return [base64, F.translate(base64, "+/", "-_"), alphanumeric, *single_case]


def _choose_by_hash(variants: list[Column], words: Column) -> Column:
    return F.elt(
        F.pmod(F.xxhash64(words), F.lit(len(variants))).cast("int") + 1, *variants
    )


def _transition_indices(token: Column) -> Column:
    """Return the flat transition matrix index of each pair of adjacent states in ``token``."""

    def encode_transitions(states: Column) -> Column:
        next_states = F.slice(states, 2, F.size(states))
        return F.transform(
            next_states, lambda next_state, idx: states[idx] * _NUM_STATES + next_state
        )

    return let(
        F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(ALPHABET))),
        encode_transitions,
    )


def _log_probabilities(counts: Counter) -> Iterator[float]:
    """Yield log transition probabilities in index order, smoothed by character class."""
    class_sizes = Counter(_CLASS_OF_STATE)
    class_transitions = Counter(
        {(a, b): class_sizes[b] for a in class_sizes for b in class_sizes}
    )
    for (state, next_state), count in counts.items():
        class_transitions[_CLASS_OF_STATE[state], _CLASS_OF_STATE[next_state]] += count
    for state, char_class in enumerate(_CLASS_OF_STATE):
        class_total = sum(class_transitions[char_class, other] for other in class_sizes)
        state_total = (
            sum(counts[state, other] for other in range(_NUM_STATES))
            + _PRIOR_TRANSITIONS
        )
        for next_state, next_class in enumerate(_CLASS_OF_STATE):
            prior_prob = (
                class_transitions[char_class, next_class]
                / class_total
                / class_sizes[next_class]
            )
            yield math.log(
                (counts[state, next_state] + _PRIOR_TRANSITIONS * prior_prob)
                / state_total
            )
