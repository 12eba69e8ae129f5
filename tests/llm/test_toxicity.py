import random
import zlib

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_only_adds_columns,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_column
from tinetrack.llm.frames import read_table
from tinetrack.llm.identity_terms import IdentitySwapper
from tinetrack.llm.toxicity import TrainingConfig, fit_toxicity_model
from tinetrack.sources.records import from_records

INSULTS = ["vile", "rotten", "useless"]


def create_labels_df(spark, rows):
    return from_records(spark, rows, {"doc_id": "bigint", "toxic": "int"})


def create_biased_corpus(spark):
    """Create a synthetic labelled corpus in which one identity term appears only in toxic texts."""
    rng = random.Random(1)
    toxic = [
        f"{generate_text(n, 20)} Those deaf people are {rng.choice(INSULTS)}."
        for n in range(60)
    ]
    clean = [
        f"{generate_text(-n, 20)} Those people are {rng.choice(['kind', 'here'])}."
        for n in range(90)
    ]
    return documents(spark, toxic + clean), create_labels_df(
        spark, enumerate([1] * 60 + [0] * 90)
    )


def test_swaps_terms_within_group_and_skips_sentences_without_terms():
    swapper = IdentitySwapper(["red green blue", "tall short"])
    assert list(
        swapper.counterfactuals("Tired. Red, red hats! Red, red hats! Nothing")
    ) == [
        ("red red hats", "green green hats"),
        ("red red hats", "blue blue hats"),
    ]


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_toxicity(spark):
    # Synthetic test sentences: two neutral mentions, then two insults.
    texts = ["Those deaf people are kind.", "Those blind people are kind."]
    texts += ["Those blind people are vile.", f"{LONG_TEXT} You are useless."]
    baseline_df, debiased_df = (
        fit_toxicity_model(*create_biased_corpus(spark), config).score(
            documents(spark, texts)
        )
        for config in (TrainingConfig(fairness=0.0), TrainingConfig())
    )
    assert collect_column(baseline_df, "predicted", "doc_id")[:2] == [1, 0]
    assert collect_column(debiased_df, "predicted", "doc_id") == [0, 0, 1, 1]
    original_score, counterfactual_score, *_ = collect_column(
        debiased_df, "score", "doc_id"
    )
    assert abs(original_score - counterfactual_score) < 0.01


def test_edge_case_rows_and_labels(spark):
    docs = create_edge_case_documents(spark)
    labels = create_labels_df(
        spark, [(7, 0), (7, 1), (1, 0), (2, 0), (5, None), (None, 1), (99, 1)]
    )
    result = fit_toxicity_model(
        docs, labels, TrainingConfig(min_evidence=1, max_terms=50)
    ).score(docs)
    assert_only_adds_columns(result, "score", "predicted")
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [row.predicted for row in rows if row.doc_id == 7] == [1, 1]
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }


def test_scores_are_neutral_without_both_classes_or_informative_terms(spark):
    docs = documents(spark, ["a", None])
    empty_docs = documents(spark, [])
    for training_docs, labels in (
        (docs, [(0, 1)]),
        (empty_docs, []),
        (docs, [(0, 1), (1, 0)]),
    ):
        model = fit_toxicity_model(training_docs, create_labels_df(spark, labels))
        assert collect_column(model.score(docs), "score") == [0.5, 0.5]
    assert model.score(empty_docs).collect() == []
