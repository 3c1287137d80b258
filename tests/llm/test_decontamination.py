"""Tests for contamination detection against brute-force n-gram matching. All benchmark items are synthetic."""

import re

import pytest

from millwright.llm.decontamination import MAX_PART_BYTES, find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    numbered,
    generate_random_texts,
)


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def matches(text: str | None, items: list[tuple], window: int) -> tuple:
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in (
            start
            for start in range(len(doc_words))
            if tuple(doc_words[start : start + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("part_bytes", [MAX_PART_BYTES, 200])
def test_matches_brute_force_reference(spark, part_bytes):
    items = list(
        enumerate(f"a b {text}" for text in generate_random_texts(10, 12, "abÉ", 9))
    )
    items += [
        items[0],
        (50, None),
        (51, "?!"),
        (52, "ONE"),
        (None, "same same"),
        (53, LONG_TEXT[-60:]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "someone ones",
        *generate_random_texts(11, 60, "aAbéÉ", 40, [" ", ", ", "_", "\n"]),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    actual = collect_sorted_by_id(
        find_contamination(
            numbered(spark, texts), benchmark_df, 4, max_part_bytes=part_bytes
        )
    )
    assert [(r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in actual] == [
        matches(t, items, 4) for t in texts
    ]


def test_question_and_answer_hit_offsets_refer_to_original_text(spark):
    benchmark_df = spark.createDataFrame(
        [("q7", "Where is Köln?", "on the Rhine")], ["item_id", "question", "answer"]
    )
    text = "😀 Quiz: WHERE  is\nKöln?? It lies on-the-Rhine."
    row = find_contamination(
        numbered(spark, [text]), benchmark_df, item_texts=["question", "answer"]
    ).first()
    assert [text[hit.start : hit.end] for hit in row.hits] == [
        "WHERE  is\nKöln",
        "on-the-Rhine",
    ]
    assert row.item_ids == ["q7"]


def test_empty_benchmark_produces_no_hits(spark):
    row = find_contamination(
        numbered(spark, ["a b"]), spark.createDataFrame([], "item_id long, text string")
    ).first()
    assert (row.n_words, row.n_hit, row.hits, row.item_ids, row.contaminated) == (
        2,
        0,
        [],
        [],
        False,
    )
