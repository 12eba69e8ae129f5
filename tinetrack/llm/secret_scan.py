"""Find and redact credentials using only DataFrame functions, without a shuffle.

Three regexes match well-known secret formats. Other long tokens are scored by their likelihood
ratio under two Markov models: one of random strings and one of ordinary identifiers.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tinetrack.llm.arrays import let, prefix_scan
from tinetrack.llm.frames import text_or_empty, with_text
from tinetrack.llm.markov import ALPHABET, RandomnessModel

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
# List characters explicitly: the JVM uses one lookup table for them but tests ranges sequentially.
LONG_TOKEN_PATTERN = f"[{ALPHABET}]{{16,}}={{0,2}}"

# Prefilter for assigned values of the minimum length; much faster than searching for the keyword.
_ASSIGNED_VALUE_PATTERN = (
    rf"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED_LENGTH}}}"""
)

SECRET_KINDS = ("assign", "access", "hex", "random")

# Flag a long token as a secret if it is at least ~3,000 times more likely random than ordinary.
MIN_LOG_RATIO = 8.0

PLACEHOLDER = "[SECRET]"


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    *,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every finding in the full text.

    Offsets are zero-based code points, and the end is exclusive. An assignment's span covers its
    value, or with ``whole_assignments`` runs from its keyword to the end of the value. Spans of
    the same kind never overlap, but different kinds may. They are sorted by start and then in
    :data:`SECRET_KINDS` order. Null or empty text has no findings. Each row is scanned
    independently, regardless of its id or any duplicates.
    """
    secrets = _build_secrets_column(
        text_or_empty(), model, min_log_ratio, whole_assignments
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace spans found by :func:`find_secrets` with ``placeholder``, merging any that overlap.

    All rows are preserved. Null text and text without secrets are unchanged.
    """
    text = F.col("text")
    redacted = let(
        _build_secrets_column(text_or_empty(), model, min_log_ratio),
        lambda spans: F.when(
            F.size(spans) > 0, _redact_spans(text, spans, placeholder)
        ).otherwise(text),
    )
    return with_text(docs, redacted)


def _build_secrets_column(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float,
    whole_assignments: bool = False,
) -> Column:
    def get_assignment_length(match: Column) -> Column:
        value_length = F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        span_length = F.length(match) if whole_assignments else value_length
        return F.when(value_length >= MIN_ASSIGNED_LENGTH, span_length)

    def get_random_token_length(match: Column) -> Column:
        return F.when(
            model.log_likelihood_ratio(match) >= min_log_ratio, F.length(match)
        )

    def find_all_spans(long_tokens: Column) -> Column:
        prefiltered_text = F.when(text.rlike(_ASSIGNED_VALUE_PATTERN), text).otherwise(
            ""
        )
        return F.concat(
            _find_match_spans(
                text,
                prefiltered_text,
                "assign",
                ASSIGNMENT_PATTERN,
                get_assignment_length,
            ),
            _find_match_spans(
                text, long_tokens, "access", ACCESS_KEY_PATTERN, F.length
            ),
            _find_match_spans(text, long_tokens, "hex", HEX_PATTERN, F.length),
            _find_match_spans(
                text, long_tokens, "random", LONG_TOKEN_PATTERN, get_random_token_length
            ),
        )

    # Access keys and hex strings are substrings of long tokens, so one pass covers three kinds.
    spans = let(
        F.array_join(F.regexp_extract_all(text, F.lit(LONG_TOKEN_PATTERN), 0), " "),
        find_all_spans,
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _find_match_spans(
    text: Column,
    search_text: Column,
    kind: str,
    pattern: str,
    get_secret_length: Callable[[Column], Column],
) -> Column:
    """Return the span of each match's last ``get_secret_length(match)`` characters, skipping nulls.

    ``search_text`` is searched instead of ``text`` and must have the same matches in the same
    order. Spark has no function that returns all match offsets, so they are computed as a prefix
    sum of match and gap lengths. The text is only split into gaps if it contains a secret.
    """

    def build_span(end: Column, length: Column) -> Column:
        rank_col = F.lit(SECRET_KINDS.index(kind)).alias("rank")
        kind_col = F.lit(kind).alias("kind")
        return F.struct(
            (end - length).alias("start"), rank_col, kind_col, end.alias("end")
        )

    def locate_secrets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches["whole"], lambda gap, length: F.length(gap) + length
        )
        spans = F.zip_with(
            prefix_scan(offset_deltas, lambda a, b: a + b),
            matches["secret"],
            build_span,
        )
        secrets = F.filter(spans, lambda span: span.start.isNotNull())
        return F.when(F.array_max(matches["secret"]).isNull(), F.array()).otherwise(
            secrets
        )

    def get_match_lengths(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("whole"), get_secret_length(match).alias("secret")
        )

    return let(
        F.transform(
            F.regexp_extract_all(search_text, F.lit(pattern), 0), get_match_lengths
        ),
        locate_secrets,
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the substrings outside ``spans``, using ``placeholder`` as the separator.

    The text is sliced as fixed-width UTF-32 to avoid scanning from the start for each offset.
    """

    def extract_gaps(utf32_text: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            gap_bytes = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.when(
                start <= end,
                F.decode(F.concat(F.lit(BOM_UTF32_BE), gap_bytes), "UTF-32"),
            )

        gap_starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
        return F.zip_with(
            gap_starts, F.array_append(spans["start"], F.length(text)), decode_slice
        )

    return F.array_join(let(F.encode(text, "UTF-32"), extract_gaps), placeholder)
