import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_only_adds_columns,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_column, get_physical_plan
from tinetrack.llm import cgk
from tinetrack.llm.benchmark_index import BenchmarkIndex, MatchConfig
from tinetrack.llm.decontamination import drop_contaminated, find_leaks
from tinetrack.llm.edit_distance import substring_distance
from tinetrack.llm.frames import read_table


def generate_normalised_text(seed: object, n_words: int) -> str:
    """Generate text that is unchanged by normalisation."""
    return (
        generate_text(seed, n_words).lower().translate(str.maketrans("ñéß", "nes", "."))
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Corrupt ``text`` for testing with random deletions, substitutions and insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        letter = rng.choice("jqxyz")
        text = (
            text[:pos] + rng.choice(["", letter, letter + text[pos]]) + text[pos + 1 :]
        )
    return " ".join(text.split())


def reference_substring_distance(pattern, text) -> int:
    prev_row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        row = [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def create_benchmark_df(spark, texts, ids=None):
    return documents(spark, texts, ids).toDF("item_id", "text")


@settings(deadline=None)
@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_distance(
        pattern.encode(), text.encode()
    ) == reference_substring_distance(pattern, text)


def test_keys_match_iff_sampled_embeddings_match():
    rng = np.random.default_rng(1)
    walk = cgk.RandomWalk(rng)
    windows = rng.choice(list(b"ab"), (2000, cgk.MAX_READ_SYMBOLS), p=[0.9, 0.1])

    def compute_sampled_embedding(symbols) -> tuple:
        pos, output = 0, []
        for step in range(cgk.STEPS):
            if pos < len(symbols):
                output += [symbols[pos]] * int(walk.sampled[step])
                pos += walk.moves_on[step, symbols[pos]]
        return tuple(output)

    pairs = cgk.encode_symbol_pairs(windows.astype(np.uint8).ravel())
    keys = walk.keys(
        cgk.read_windows(pairs, np.arange(len(windows)) * cgk.MAX_READ_SYMBOLS)
    )
    hashes = cgk.hash_to_slots(keys, 1 << 40).tolist()
    embeddings = [
        compute_sampled_embedding(window % cgk.ALPHABET_SIZE) for window in windows
    ]
    assert len(set(hashes)) == len(set(embeddings)) == len(set(zip(hashes, embeddings)))
    assert len(set(embeddings)) < len(np.unique(windows, axis=0))


def test_recall_and_distances_against_brute_force():
    rng = random.Random(2)
    items = [generate_normalised_text(n, 4 + n % 40) for n in range(200)]
    index = BenchmarkIndex(pa.array(items), MatchConfig())
    assert index.recall >= MatchConfig.target_recall

    edit_rates = (0, 0.05, 0.1, 0.14)
    copies = [
        apply_random_edits(item, round(len(item) * rate), rng)
        for rate in edit_rates
        for item in items
    ]
    texts = [
        f"{generate_normalised_text((n, 1), 20)} {copy} {generate_normalised_text((n, 2), 20)}"
        for n, copy in enumerate(copies)
    ]
    expected = {}
    for n, text in enumerate(texts):
        item = items[n % len(items)]
        if (distance := substring_distance(item.encode(), text.encode())) <= len(
            item
        ) // 10:
            expected[n, n % len(items)] = distance
    expected = {pair: d for pair, d in expected.items() if len(items[pair[1]]) >= 16}
    actual = index.search(pa.array(texts))
    assert actual.items() <= expected.items() and len(actual) >= 0.99 * len(expected)
    assert all(pair in actual for pair, distance in expected.items() if distance == 0)


def test_higher_target_recall_requires_more_walks():
    items = pa.array([generate_normalised_text(n, 20) for n in range(50)])
    low, high = (
        BenchmarkIndex(items, MatchConfig(target_recall=recall))
        for recall in (0.5, 0.99)
    )
    assert len(low.walks) < len(high.walks)


def test_search_ignores_case_spacing_and_word_boundaries():
    cjk_item = "".join(chr(0x4E00 + n * 37) for n in range(60))
    item = generate_normalised_text("item", 30)
    filler = generate_normalised_text("other", 30)
    index = BenchmarkIndex(pa.array([item, cjk_item]), MatchConfig())
    texts = [
        item.upper().replace(" ", ",\n "),
        filler + item + filler,
        f"前言{cjk_item}后记",
    ]
    halves = [filler + " " + item[: len(item) // 2], item[len(item) // 2 :]]
    assert index.search(pa.array(texts + halves)) == {(0, 0): 0, (1, 0): 0, (2, 1): 0}


def test_edge_case_documents_and_items_across_multiple_blocks(spark):
    suffix = LONG_TEXT[-200:]
    duplicate_text = generate_text("twice", 60)
    texts = [
        suffix,
        suffix,
        suffix,
        duplicate_text,
        None,
        "",
        "One",
        generate_normalised_text(0, 30),
    ]
    items = create_benchmark_df(spark, texts, [1, 1, 2, None, 3, 4, 5, 6])
    result = find_leaks(create_edge_case_documents(spark), items, block_bytes=400)
    assert_only_adds_columns(result, "contaminated", "leaks")
    rows = result.collect()
    leaks = [
        (row.doc_id, list(map(tuple, row.leaks))) for row in rows if row.contaminated
    ]
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert leaks == [(7, [(None, 0)]), (7, [(None, 0)]), (2**63 - 1, [(1, 0), (2, 0)])]


def test_handles_empty_tables_and_avoids_shuffle(spark):
    docs = documents(spark, [generate_normalised_text(1, 30), None])
    items = create_benchmark_df(spark, [generate_normalised_text(1, 30)])
    assert collect_column(
        drop_contaminated(docs, create_benchmark_df(spark, [])), "doc_id"
    ) == [0, 1]
    assert drop_contaminated(documents(spark, []), items).collect() == []
    clean_df = drop_contaminated(docs, items)
    assert "Exchange" not in get_physical_plan(clean_df) and collect_column(
        clean_df, "doc_id"
    ) == [1]
