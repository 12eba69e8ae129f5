import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    assert_only_adds_columns,
    documents,
    jaccard,
    create_edge_case_documents,
    generate_text,
    replace_words,
    shingles,
)
from tests.support import collect_column, collect_tuples
from tinetrack.llm import jaccard_join
from tinetrack.llm.components import find_component_roots
from tinetrack.llm.frames import read_table
from tinetrack.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tinetrack.llm.lsh_forest import LSHForest
from tinetrack.sources.records import from_records


def reference_component_roots(
    n_vertices: int, edges: list[tuple[int, int]]
) -> list[int]:
    roots = list(range(n_vertices))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_clusters(texts: list) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(shingle_sets)).tolist()
    return list(
        zip(
            range(len(shingle_sets)),
            reference_component_roots(len(shingle_sets), edges),
            degrees,
        )
    )


def test_clusters_chains_and_borderline_pairs_match_brute_force_across_cells(
    spark, as_if_large
):
    base_text = generate_text("group", 200)
    words = generate_text("edge", 104).split()
    texts = [replace_words(base_text, n % 5, n) for n in range(120)]
    texts += [" ".join(words[:size]) for size in (104, 84, 83, 60)]
    texts += [LONG_TEXT, replace_words(LONG_TEXT, 900, 1), generate_text("chain", 150)]
    for step in range(25):
        texts.append(replace_words(texts[-1], 2, step))
    texts += [
        f"{generate_text('shared', 60)} {generate_text(n, 5 + n)}" for n in range(40)
    ]
    random.Random(1).shuffle(texts)
    clusters = cluster_by_jaccard(
        documents(spark, texts), SimilarityConfig(cell_texts=16)
    )
    assert collect_tuples(clusters) == brute_force_clusters(texts)


def test_close_duplicates_are_counted_without_pairwise_comparison(spark, monkeypatch):
    original_verify = jaccard_join._verify
    comparison_counts = []

    def verify_spy(candidates, comparisons, similarity):
        comparison_counts.append(comparisons.count())
        return original_verify(candidates, comparisons, similarity)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    texts = [replace_words(generate_text("crowd", 120), 1, n % 250) for n in range(300)]
    clusters = cluster_by_jaccard(
        documents(spark, texts), SimilarityConfig(cell_texts=16)
    )
    assert (
        collect_tuples(clusters)
        == brute_force_clusters(texts)
        == [(n, 0, 299) for n in range(300)]
    )
    assert comparison_counts == [0]


def test_handles_empty_cells_caused_by_oversized_texts(spark):
    texts = [replace_words(generate_text(n // 3, 200), n % 3, n) for n in range(24)]
    clusters = cluster_by_jaccard(
        documents(spark, texts), SimilarityConfig(cell_bytes=700)
    )
    assert collect_tuples(clusters) == brute_force_clusters(texts)


def test_edge_case_rows(spark):
    singletons = [(n, n, 0) for n in (-(2**63), 4, 5, 6, 8, 8, 2**63 - 1, None)]
    expected = singletons + [(n, 1, 3) for n in (1, 2, 3, None)] + [(7, 7, 1)] * 2
    assert sorted(
        collect_tuples(cluster_by_jaccard(create_edge_case_documents(spark))), key=str
    ) == sorted(expected, key=str)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(create_edge_case_documents(spark))
    assert_only_adds_columns(deduplicated_df)
    assert collect_column(deduplicated_df, "doc_id") == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        8,
        8,
        2**63 - 1,
    ]


def test_empty_table(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_prefix_collision_rate_matches_theoretical_probability():
    rng = np.random.default_rng(1)
    forest = LSHForest()
    matches = []
    for _ in range(300):
        values = rng.integers(2**64, size=100, dtype=np.uint64)
        a, b = (
            np.frombuffer(forest.signature(s), np.uint8)
            for s in (values[:90], values[10:])
        )
        matches.append((a == b).reshape(forest.trees, forest.depth)[:, :6].all(axis=1))
    assert np.mean(matches) == pytest.approx(0.8**6, abs=0.015)
    assert np.any(matches, axis=1).all()


def test_selects_longest_prefix_that_meets_target_recall():
    forest = LSHForest()
    similarities = np.array([0.8, 0.97])
    long_prefix, short_prefix = (
        forest.prefix_for(similarities, w, 0.9999) for w in ([1, 10**4], [1, 0])
    )
    assert long_prefix == forest.depth > short_prefix
    assert (
        forest.recall(0.8, short_prefix)
        >= 0.9999
        > forest.recall(0.8, short_prefix + 1)
    )
    with pytest.raises(ValueError, match="too few"):
        LSHForest(trees=1).prefix_for(similarities, [1, 1], 0.9999)


def test_connected_components_of_shuffled_path_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *(rng.sample(range(60, 200), 2) for _ in range(80))]
    schema = {"vertex": "bigint", "root": "bigint"}
    edges_df = from_records(
        spark, [sorted(edge, reverse=True) for edge in edges], schema
    )
    expected = [
        (n, root)
        for n, root in enumerate(reference_component_roots(200, edges))
        if root != n
    ]
    assert collect_tuples(find_component_roots(edges_df)) == expected
