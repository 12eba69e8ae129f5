"""Detect licences by the digest of their canonical text, using only DataFrame functions.

The canonical form follows the SPDX matching guidelines: it ignores case, spacing, punctuation,
comment markers, list numbers, copyright lines and equivalent spellings. Any other change of
wording gives a different digest, so a modified licence never matches the original.
"""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.llm import known_licences as known
from tinetrack.llm.arrays import array_literal, let
from tinetrack.llm.frames import text_or_empty
from tinetrack.scratch import materialise

# Maps spelling variants to their canonical form. Applied after spaces have been removed.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "&": "and",
}

# Larger digest tables use a shuffle join instead of a broadcast join.
MAX_BROADCAST_DIGESTS = 200_000

_LINE_START_PATTERN = r"(?m)^[^\p{L}\p{N}\v]*?"
_COPYRIGHT_LINE_PATTERN = r"(?:copyright\h*(?:\(c\)|©|\d{4}|[<\[])|©|\(c\)\h*\d{4}).*"
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build a (``licence``, ``text``) table of common licences and their one-sentence notices."""

    def to_dataframe(pairs) -> DataFrame:
        rows = [{"licence": licence, "text": text} for licence, text in pairs]
        values = array_literal(rows, "array<struct<licence: string, text: string>>")
        return spark.range(1, numPartitions=1).select(F.inline(values))

    combinations = product(
        known.NOTICE_SUBJECTS, known.NOTICE_VERBS, known.NOTICE_TEMPLATES
    )
    templates = array_literal(
        [" ".join(parts) for parts in combinations], "array<string>"
    )
    notices = F.explode(
        F.transform(templates, lambda template: F.printf(template, "text"))
    )
    names = to_dataframe(known.iter_licence_names())
    return to_dataframe(known.iter_licence_texts()).union(
        names.select("licence", notices)
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document against ``catalogue``, which has ``licence`` and ``text`` columns.

    Returns one row per document with ``doc_id`` and:

    * ``digest``: the SHA-256 of its canonical text;
    * ``licence``: the licence matching the full text (the first by name if several do), or null;
    * ``licences``: all licences matching the full text or a whole paragraph or line, sorted.

    Null and empty texts never match, on either side. Rows with the same id (including null) and
    the same canonical text are deduplicated. Empty input gives an empty result.
    """
    if catalogue is None:
        catalogue = build_default_catalogue(docs.sparkSession)
    entries = catalogue.select(
        "licence", _canonical_parts(text_or_empty())[0].alias("part")
    )
    entries = entries.where(F.col("licence").isNotNull() & (F.col("part") != ""))
    digests = materialise(
        entries.select("licence", _digest("part").alias("key")).distinct(), "licences"
    )
    if digests.count() <= MAX_BROADCAST_DIGESTS:
        digests = F.broadcast(digests)

    join_keys = F.transform(
        _canonical_parts(text_or_empty()), lambda part: _digest(part)
    )
    parts = docs.select("doc_id", F.explode(F.array(join_keys)).alias("keys")).select(
        "doc_id",
        F.col("keys")[0].alias("digest"),
        F.posexplode("keys").alias("place", "key"),
    )
    is_full_text = F.col("place") == 0
    matches = parts.join(digests, "key", "left").where(
        is_full_text | F.col("licence").isNotNull()
    )
    doc_licences = matches.groupBy("doc_id", "digest").agg(
        F.min(F.when(is_full_text, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
    )
    return doc_licences.withColumn("digest", F.lower(F.hex("digest")))


def _canonical_parts(text: Column) -> Column:
    """Return the canonical form of the full text, followed by those of its paragraphs and lines."""
    lowercased = F.replace(F.lower(text), F.lit("\r\n"), F.lit("\n"))
    stripped = F.regexp_replace(
        lowercased,
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "",
    )
    lines = F.regexp_replace(stripped, r"[^\p{L}\p{N}&\n]+", "")

    def split_into_parts(lines: Column) -> Column:
        parts = F.concat(F.array(lines), F.split(lines, "\n\n"), F.split(lines, "\n"))
        return F.transform(
            F.array_distinct(parts),
            lambda part: let(F.replace(part, F.lit("\n")), _normalise_spelling),
        )

    return let(lines, split_into_parts)


def _normalise_spelling(part: Column) -> Column:
    """Replace spelling variants. Check for them first, as that is much cheaper than replacing."""
    replacements = [
        (F.lit(variant), F.lit(canonical))
        for variant, canonical in EQUIVALENT_SPELLINGS.items()
    ]
    has_variant = reduce(
        lambda a, b: a | b, (part.contains(variant) for variant, _ in replacements)
    )
    normalised = reduce(lambda text, pair: F.replace(text, *pair), replacements, part)
    return F.when(has_variant, normalised).otherwise(part)


def _digest(part: Column | str) -> Column:
    return F.unhex(F.sha2(part, 256))
