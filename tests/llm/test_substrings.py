"""Test substring deduplication against a brute-force sliding window search."""

import numpy as np
import pytest

from millwright.llm.substrings import rabin_karp, remove_repeated_passages
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    numbered,
    generate_random_texts,
    words_of,
)


def reference_remove_repeated_passages(
    texts: list[str | None], window: int
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
        seen.update(ngrams)
    return deduplicated


def test_rabin_karp_matches_polynomial_hash():
    tokens = [3, 2**64 - 1, 4, 1, 2**63, 9]
    expected = [
        (a * 7**2 + b * 7 + c) % 2**64
        for a, b, c in zip(tokens, tokens[1:], tokens[2:], strict=False)
    ]
    assert rabin_karp(np.array(tokens, np.uint64), 3, 7).tolist() == expected


@pytest.mark.parametrize("window", [1, 6, 13])
def test_passage_removal_matches_brute_force(spark, window):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(2, 120, ["a", "Ä"], 60, [" ", "\n", " \t"]),
        LONG_TEXT,
        *EDGE_CASE_TEXTS,
    ]
    texts.append(f"new start {LONG_TEXT[-5000:]} new end")
    actual = collect_sorted_by_id(
        remove_repeated_passages(numbered(spark, texts), window)
    )
    assert [
        words_of(row.kept_text) for row in actual
    ] == reference_remove_repeated_passages(texts, window)
    assert all(
        row.n_words
        == len(words_of(row.text))
        == row.n_removed + len(words_of(row.kept_text))
        for row in actual
    )


def test_overlapping_and_adjacent_windows_merge_into_maximal_intervals(spark):
    last_row = collect_sorted_by_id(
        remove_repeated_passages(
            numbered(spark, ["a b c d", "e f g", "é a b c d e f g\nx a b c"]), 3
        )
    )[2]
    assert last_row.removed == [(1, 8, 2, 15), (9, 12, 18, 23)]
    assert last_row.kept_text == "é \nx "


def test_windows_are_matched_against_original_text(spark):
    actual = collect_sorted_by_id(
        remove_repeated_passages(numbered(spark, ["a b", "x a b y", "x y", "b y"]), 2)
    )
    assert [row.n_removed for row in actual] == [0, 2, 0, 2]


def test_handles_null_duplicate_and_boundary_ids(spark):
    rows = [
        (None, "x y"),
        (None, "a b"),
        (-(2**63), "a b"),
        (5, "x y"),
        (5, "x y"),
        (5, "q a b"),
        (2**63 - 1, "x y"),
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows), 2),
        "doc_id",
        "text",
        "n_removed",
    )
    assert [n_removed for _, _, n_removed in actual] == [0, 0, 0, 2, 0, 0, 2]
