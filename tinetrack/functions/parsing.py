"""Parse string fields into typed values.

Each function takes a string-typed SQL expression and returns SQL for use in ``selectExpr``.
Invalid input yields null and never raises. Spark's built-in casts are too lenient (they accept
``3d`` and ``0x1p3`` as numbers and ``2026`` as a timestamp), so every cast is guarded by a regex.
The most common format is tested first as a fast path, since it needs no further checks.
"""

from collections.abc import Iterable

# Strings treated as missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholder that the stores use for a missing string value.
MISSING_TEXT = "nan"

# Boolean literals accepted in uploads (ASCII case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

# Possessive quantifiers prevent backtracking, keeping matching linear on multi-kilobyte fields.
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_SHORT_DECIMAL_PATTERN = r"-?+[0-9]{1,15}+(?:\.[0-9]*+)?+"
_SHORT_INTEGER_PATTERN = r"[0-9]{1,15}+"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
)


def is_missing(text: str) -> str:
    """Check whether the field is null, empty or a missing-value token."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"(coalesce({text}, '') IN ({tokens}))"


def to_identifier(text: str) -> str:
    """Convert missing values to null and leave other strings unchanged."""
    return f"CASE WHEN NOT {is_missing(text)} THEN {text} END"


def to_double(text: str) -> str:
    """Parse a decimal number as the nearest double, or null if the result is not finite."""
    return f"""CASE WHEN {_matches(text, _SHORT_DECIMAL_PATTERN)}
                      OR {_matches(text, _NUMBER_PATTERN)} AND abs(double({text})) < double('inf')
                    THEN double({text}) END"""


def to_bigint(text: str) -> str:
    """Parse a number as a bigint, truncating toward zero. Overflow yields null."""
    return f"""CASE WHEN {_matches(text, _SHORT_INTEGER_PATTERN)} THEN bigint({text})
                    WHEN {_matches(text, _NUMBER_PATTERN)} AND double({text}) < pow(2, 63)
                    THEN try_cast(double({text}) AS BIGINT) END"""


def to_flag(text: str) -> str:
    """Parse a log flag (``True``, ``False`` or a number) as a 32-bit int, truncating toward zero."""
    return f"""CASE WHEN trim({text}) IN ('1', 'True') THEN 1
                    WHEN trim({text}) IN ('0', 'False') THEN 0
                    WHEN {_matches(text, _NUMBER_PATTERN)} THEN try_cast(double({text}) AS INT) END"""


def to_boolean(text: str) -> str:
    """Parse a literal from ``TRUE_VALUES`` or ``FALSE_VALUES`` as a boolean."""
    return f"""CASE WHEN {text} = 'True' THEN true
                    WHEN {text} = 'False' THEN false
                    WHEN {_matches(text, _case_insensitive_pattern(TRUE_VALUES))} THEN true
                    WHEN {_matches(text, _case_insensitive_pattern(FALSE_VALUES))} THEN false END"""


def to_time(text: str) -> str:
    """Parse an ISO 8601 timestamp without a time zone. Invalid dates yield null."""
    return f"CASE WHEN {_matches(text, _TIMESTAMP_PATTERN)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"


_PARSERS = {
    "string": to_identifier,
    "double": to_double,
    "bigint": to_bigint,
    "int": to_flag,
    "boolean": to_boolean,
    "timestamp_ntz": to_time,
}


def parse_as(text: str, sql_type: str) -> str:
    """Parse a field as the SQL type declared in its schema."""
    return _PARSERS[sql_type](text)


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *+{pattern} *+\z'"


def _case_insensitive_pattern(words: Iterable[str]) -> str:
    return f"(?i:{'|'.join(words)})"
