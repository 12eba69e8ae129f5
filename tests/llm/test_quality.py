import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_adds_columns,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_column, data_dir
from tinetrack.llm.frames import read_table
from tinetrack.llm.quality import fit_sampler, fit_sampler_to_labels, kth_largest
from tinetrack.sources.records import from_records


def create_labels_df(spark, *rows):
    return from_records(spark, rows, {"doc_id": "bigint", "quality": "int"})


def test_filters_held_out_documents_by_quality(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.01"), n) for n in ("documents", "labels")
    )
    scored_df = fit_sampler_to_labels(docs, labels.where("doc_id % 3 != 0")).judge(docs)
    held_out_df = scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(keep))")).collect()
    )
    assert retention_rates[1] >= 0.95 and retention_rates[0] <= 0.2


@pytest.mark.parametrize("n_good, n_bad, kept", [(30, 90, 200), (0, 5, 0), (5, 0, 300)])
def test_filters_by_quality_with_imbalanced_labels(spark, n_good, n_bad, kept):
    texts = [generate_text(n, 80) for n in range(200)] + [
        f"{n} | buy now!! " * 40 for n in range(100)
    ]
    labels = [(n, 1) for n in range(n_good)] + [(200 + n, 0) for n in range(n_bad)]
    docs = documents(spark, texts)
    sampler = fit_sampler_to_labels(docs, create_labels_df(spark, *labels))
    assert collect_column(sampler.filter(docs), "doc_id") == list(range(kept))


def test_weights_are_count_ratios_and_sampling_is_proportional(spark):
    docs = documents(spark, ["red", "blue"] * 10_000)
    target = documents(spark, ["red"] * 600 + ["blue"] * 400)
    rows = fit_sampler(docs, target, share=0.05).judge(docs).where("keep").collect()
    # Each word yields one unigram and one bigram, and smoothing adds 10 to every count.
    red_weight = (610 / 510) ** 2
    blue_weight = (410 / 510) ** 2
    weights = {row.text: math.exp(row.log_weight) for row in rows}
    assert weights == pytest.approx({"red": red_weight, "blue": blue_weight}, rel=1e-4)
    sample_counts = Counter(row.text for row in rows)
    assert sample_counts.total() == 1000
    assert sample_counts["red"] / 1000 == pytest.approx(
        red_weight / (red_weight + blue_weight), abs=0.05
    )


@pytest.mark.parametrize("k", [1, 700, 2500, 4900])
def test_kth_largest_is_exact_with_ties(spark, k):
    rng = random.Random(1)
    values = [rng.gauss(0, 1) for _ in range(3000)] + [0.0] * 2000
    keys = from_records(spark, zip(values), {"key": "double"})
    assert kth_largest(keys, k, sortable=40) == sorted(values)[-k]


def test_edge_case_rows_and_labels(spark):
    docs = create_edge_case_documents(spark)
    labels = create_labels_df(
        spark, (7, 0), (7, 1), (4, 0), (5, None), (None, 1), (99, 0)
    )
    sampler = fit_sampler_to_labels(docs, labels)
    assert_only_adds_columns(sampler.judge(docs), "log_weight", "keep")
    assert_only_adds_columns(sampler.filter(docs))
    rows = sampler.judge(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.log_weight == 0 for row in rows if not row.text
    )
    assert [row.keep for row in rows if row.doc_id == 7] == [True, True]
    assert sampler.filter(docs).count() == sum(row.keep for row in rows) in (7, 8)


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, ["a", None])
    empty_docs = documents(spark, [])
    assert (
        fit_sampler_to_labels(docs, create_labels_df(spark)).filter(docs).count() == 2
    )
    assert (
        fit_sampler_to_labels(empty_docs, create_labels_df(spark, (1, 1)))
        .judge(empty_docs)
        .collect()
        == []
    )
