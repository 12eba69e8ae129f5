"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_only_adds_columns,
    documents,
    create_edge_case_documents,
)
from tests.support import collect_column, data_dir, get_physical_plan, collect_tuples
from tinetrack.llm.frames import read_table
from tinetrack.llm.markov import fit_randomness_model, generate_labelled_samples
from tinetrack.llm.secret_scan import SECRET_KINDS, find_secrets, redact_secrets
from tinetrack.sources.records import from_records

HEX = "0123456789abcdef"
ACCESS = "AKIAMADEUP0MADEUP0"
RANDOM = "q7ZxK2vR9mWp4TgY8bNc3LhD"
ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    (f"(?ai){ASSIGNMENT_PATTERN}", 12),
    ("(AKIA[A-Z0-9]+)", 18),
    ("([0-9a-f]+)", 16),
]


def pattern_spans(text: str | None, group: int = 1) -> list[tuple]:
    spans = [
        (match.start(group), rule_index, match.end(group))
        for rule_index, (pattern, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        (SECRET_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(spans)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        generate_labelled_samples(read_table(spark, data_dir("sf0.001"), "documents"))
    )


def test_patterns_and_redaction_match_python_reference(spark, model):
    rng = random.Random(1)
    parts = [
        HEX,
        ACCESS,
        RANDOM,
        "Token",
        "API_KEY",
        "secret=abc",
        "ſecret",
        "= ",
        ":'",
        "AKIA",
    ]
    parts += [" ", "\n", "🙂", "é", "\ufeff", '"', "f" * 15]
    texts = ["".join(rng.choices(parts, k=n % 25)) for n in range(400)]
    texts += [f"{HEX} é" * 3000, f"{LONG_TEXT} {ACCESS}"]
    docs = documents(spark, texts)
    spans_per_doc = collect_column(find_secrets(docs, model), "secrets", "doc_id")
    redacted_texts = collect_column(
        redact_secrets(docs, model, placeholder="#"), "text", "doc_id"
    )
    for text, spans, redacted in zip(texts, spans_per_doc, redacted_texts, strict=True):
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == pattern_spans(text)
        secret_positions = {
            pos for span in spans for pos in range(span.start, span.end)
        }
        expected = "".join(
            "#" if n in secret_positions else character
            for n, character in enumerate(text)
        )
        assert re.sub("#+", "#", redacted) == re.sub("#+", "#", expected)


def test_matches_at_minimum_length_and_long_token_boundaries(spark, model):
    filler = "z" * 16
    texts = [
        f"token = '{'z.' * 6}'",
        f"token = '{'z.' * 5}z'",
        f"token=short other={filler}",
    ]
    texts += [
        f"{filler}{HEX[:8]}, {HEX[8:]}{filler}",
        f"{filler}AKIA.{ACCESS[4:]}{filler}",
    ]
    texts += [
        f"{filler}==={HEX}",
        f"{filler}{HEX}{filler} {HEX[1:]} x{ACCESS} {ACCESS[:-1]}",
    ]
    spans_per_doc = collect_column(
        find_secrets(documents(spark, texts), model), "secrets", "doc_id"
    )
    pattern_matches = [
        [tuple(span) for span in spans if span.kind != "random"]
        for spans in spans_per_doc
    ]
    assert pattern_matches == list(map(pattern_spans, texts))
    assert list(map(len, pattern_matches)) == [1, 0, 0, 0, 0, 1, 2]


def test_held_out_keys_are_flagged_and_identifiers_are_not(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [string.ascii_uppercase + string.digits, "0123456789ABCDEF"]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 44)))
        for _ in range(300)
    ]
    words = "vehicle reading forklift speed latest hourly battery warehouse shift pallet".split()
    phrases = [rng.sample(words, 4) for _ in range(100)]
    identifiers = [
        separator.join(phrase) for phrase in phrases for separator in ("_", "")
    ]
    identifiers += ["-".join(phrase).upper() for phrase in phrases]
    identifiers += ["".join(map(str.title, phrase)) + "2024" for phrase in phrases]
    spans_per_doc = collect_column(
        find_secrets(documents(spark, keys + identifiers), model), "secrets", "doc_id"
    )
    flagged = [any(span.kind == "random" for span in spans) for spans in spans_per_doc]
    assert sum(flagged[:300]) >= 0.95 * 300 and sum(flagged[300:]) <= 0.01 * len(
        identifiers
    )


def test_markov_chains_learn_from_training_samples(spark):
    rows = [
        ("abab" * 500, True),
        ("aabb" * 500, False),
        (None, True),
        ("", False),
        ("ab", None),
    ]
    schema = {"token": "string", "is_random": "boolean"}
    trained, untrained = (
        fit_randomness_model(from_records(spark, r, schema)) for r in (rows, [])
    )
    ratios = [
        m.log_likelihood_ratio(F.lit(t))
        for m in (trained, untrained)
        for t in ("ababa", "aaaé")
    ]
    alternating_ratio, repeated_ratio, *untrained_ratios = (
        spark.range(1).select(*ratios).first()
    )
    assert alternating_ratio > 0 > repeated_ratio and untrained_ratios == [0, 0]


def test_redaction_merges_overlapping_spans_and_updates_n_chars(spark, model):
    docs = documents(spark, [f'token = "{HEX * 2}x" ok']).withColumn(
        "n_chars", F.lit(0)
    )
    assert collect_tuples(redact_secrets(docs, model)) == [
        (0, 'token = "[SECRET]" ok', 21)
    ]


def test_edge_case_rows_without_python_udfs_or_shuffle(spark):
    docs = create_edge_case_documents(spark)
    empty_docs = documents(spark, [])
    model = fit_randomness_model(generate_labelled_samples(docs))
    scanned_df = find_secrets(docs, model)
    redacted_df = redact_secrets(docs, model)
    assert_only_adds_columns(scanned_df, "secrets")
    assert_only_adds_columns(redacted_df)
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(scanned_df) + get_physical_plan(redacted_df),
    )
    assert [row.secrets for row in scanned_df.collect()] == [[]] * len(EDGE_CASE_ROWS)
    assert [(row.doc_id, row.text) for row in redacted_df.collect()] == EDGE_CASE_ROWS
    assert (
        find_secrets(
            empty_docs, fit_randomness_model(generate_labelled_samples(empty_docs))
        ).collect()
        == []
    )
