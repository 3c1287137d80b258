"""Tests for line deduplication against exact counting, with both large and undersized Bloom filters."""

from collections import Counter

import pytest

from millwright.llm.lines import (
    MAX_FILTER_BYTES,
    remove_repeated_lines,
    find_duplicate_candidates,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    numbered,
    generate_random_texts,
)


def reference_deduplicate_lines(
    texts: list[str | None], min_documents: int, keep_first: bool
) -> list[tuple]:
    keyed_docs = [
        [(line.encode().strip().lower(), line) for line in (text or "").split("\n")]
        for text in texts
    ]
    doc_frequency = Counter(key for lines in keyed_docs for key in dict(lines) if key)
    seen, results = set(), []
    for lines in keyed_docs:
        retained_lines = []
        for key, line in lines:
            if doc_frequency[key] < min_documents or keep_first and key not in seen:
                retained_lines.append(line)
            seen.add(key)
        results.append(
            (len(lines), len(lines) - len(retained_lines), "\n".join(retained_lines))
        )
    return results


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "filter_bytes"),
    [(2, True, MAX_FILTER_BYTES), (5, False, MAX_FILTER_BYTES), (5, True, 1)],
)
def test_matches_exact_count_reference(spark, min_documents, keep_first, filter_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(
            5, 80, "abABéÉ", 25, ["\n", "\r\n", " ", "\n\t", "\n\n"]
        ),
        LONG_TEXT,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted_by_id(
        remove_repeated_lines(
            numbered(spark, texts), min_documents, keep_first, filter_bytes
        )
    )
    assert [
        (r.n_lines, r.n_dropped, r.kept_text) for r in actual
    ] == reference_deduplicate_lines(texts, min_documents, keep_first)


def test_bloom_filter_prunes_most_unique_lines_before_shuffle(spark):
    docs_df = numbered(
        spark, [f"unique {number}\nunique {number}\nfooter" for number in range(3000)]
    )
    keys = [
        row.key
        for row in find_duplicate_candidates(
            docs_df.selectExpr("doc_id AS id", "0L AS digest", "text")
        ).collect()
    ]
    assert keys.count(b"footer") == 3000
    assert len(keys) < 3150


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    rows = [(None, "x\nn"), (7, "x\nx\nb"), (7, "x\nx\nb"), (7, "c\nd"), (9, "e\nX")]
    actual = collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, rows), 4),
        "doc_id",
        "kept_text",
        "dropped_lines",
    )
    assert actual == [
        (None, "n", [0]),
        (7, "c\nd", []),
        (7, "x\nb", [1]),
        (7, "x\nb", [1]),
        (9, "e", [1]),
    ]
