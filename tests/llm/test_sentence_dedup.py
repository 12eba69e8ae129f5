import random
import re
from itertools import combinations

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_adds_columns,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_column
from tinetrack.llm.frames import read_table
from tinetrack.llm.sentence_dedup import SpanRule, remove_repeated_spans

THREE_SENTENCE_RULE = SpanRule(sentences=3, min_words=1, enough_words=10**6)


def brute_force_deduplicate(texts: list[str], rule: SpanRule) -> list[str]:
    def meets_min_size(window: tuple) -> bool:
        return len(window) >= rule.sentences and sum(map(len, window)) >= rule.min_words

    def is_span(window: tuple) -> bool:
        if len(window) < rule.sentences:
            return sum(map(len, window)) >= rule.enough_words
        return meets_min_size(window) and not (
            meets_min_size(window[1:]) and meets_min_size(window[:-1])
        )

    seen, deduplicated = set(), []
    for text in texts:
        sentences = re.findall(r"[^.\n]+[.\n]*\s*", text)
        words = tuple(
            tuple(re.findall(r"\w+", sentence.lower())) for sentence in sentences
        )
        duplicate_indices = set()
        for start, end in combinations(range(len(words) + 1), 2):
            if is_span(window := words[start:end]):
                duplicate_indices.update(range(start, end) if window in seen else ())
                seen.add(window)
        deduplicated.append(
            "".join(s for i, s in enumerate(sentences) if i not in duplicate_indices)
        )
    return deduplicated


def get_deduplicated_texts(spark, texts, rule=SpanRule(), ids=None) -> list:
    return collect_column(
        remove_repeated_spans(documents(spark, texts, ids), rule), "kept_text", "doc_id"
    )


def test_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    pool = [
        generate_text(n, size).replace(".", "") + "."
        for n, size in enumerate([1, 3, 8, 12, 30, 7])
    ]
    texts = [
        "".join(
            s + rng.choice(" \n")
            for s in rng.choices(pool + [generate_text(n, 9)] * 2, k=n % 14)
        )
        for n in range(150)
    ]
    for rule in (SpanRule(), THREE_SENTENCE_RULE):
        assert (
            get_deduplicated_texts(spark, texts, rule)
            == brute_force_deduplicate(texts, rule)
            != texts
        )


def test_shared_passage_is_kept_only_in_lowest_id_document(spark):
    passage = generate_text("passage", 60)
    contexts = [
        (f"{generate_text(n, 30)} Before {n}.", f"After {n}. {generate_text(~n, 30)}")
        for n in range(200)
    ]
    texts = [f"{before} {passage}\n{after}" for before, after in contexts]
    first, *rest = get_deduplicated_texts(spark, texts[::-1], ids=range(199, -1, -1))
    assert first == texts[0] and rest == [
        f"{before} {after}" for before, after in contexts[1:]
    ]


def test_span_removal_preserves_original_characters(spark):
    texts = [
        "One. Two! Three?",
        "İİ 🙂 Ⱥ 3.14 stays. “ONE.” (two)\nthree... Ünd. 一。二。",
    ]
    texts.append("一。二。三。" * 2)
    expected = [texts[0], "İİ 🙂 Ⱥ 3.14 stays. Ünd. 一。二。", "一。二。三。"]
    assert get_deduplicated_texts(spark, texts, THREE_SENTENCE_RULE) == expected


def test_null_id_rows_are_excluded_from_deduplication(spark):
    text = generate_text(1, 50)
    assert get_deduplicated_texts(spark, [text] * 3, ids=[None, 1, 2]) == [
        text,
        text,
        "",
    ]


def test_edge_case_rows_are_unchanged(spark):
    result = remove_repeated_spans(create_edge_case_documents(spark))
    assert_only_adds_columns(result, "kept_text", "removed_sentences", "removed_chars")
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (r.kept_text, r.removed_chars, r.row) == (r.text, 0, "extra") for r in rows
    )
    assert get_deduplicated_texts(spark, []) == []
