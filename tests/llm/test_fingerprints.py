"""Tests for winnowing: agreement with a reference implementation and the match guarantee."""

from functools import reduce
from operator import xor

import pytest
import xxhash

from millwright.llm.fingerprints import (
    CHARACTER_SEPARATOR,
    Winnowing,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    numbered,
    generate_random_texts,
    words_of,
)


def winnow(tokens: list[str], scheme: Winnowing) -> list[tuple[int, int]]:
    def hash_and_rotate(token: str, bits: int) -> int:
        value = xxhash.xxh64_intdigest(token.encode(), 42)
        return (value << bits | value >> 64 - bits) % 2**64

    if not tokens:
        return []
    ngrams = [
        tokens[start : start + scheme.gram]
        for start in range(max(1, len(tokens) - scheme.gram + 1))
    ]
    unsigned = [
        reduce(
            xor,
            [
                hash_and_rotate(token, scheme.gram - 1 - i)
                for i, token in enumerate(ngram)
            ],
        )
        for ngram in ngrams
    ]
    hashes = [value - 2**64 * (value >= 2**63) for value in unsigned]
    positions = range(len(hashes))
    windows = [
        positions[start : start + scheme.window]
        for start in range(max(1, len(hashes) - scheme.window + 1))
    ]
    return [
        (position, hashes[position])
        for position in sorted(
            {min(w, key=lambda pos: (hashes[pos], -pos)) for w in windows}
        )
    ]


@pytest.mark.parametrize("scheme", [Winnowing(), Winnowing(1, 1), Winnowing(2, 9)])
def test_rolling_hashes_and_minima_match_reference(spark, scheme):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *generate_random_texts(1, 60, "aBc", 70, " \n"),
    ]
    actual = collect_sorted_by_id(fingerprint_documents(numbered(spark, texts), scheme))
    assert [row.fingerprint for row in actual] == [
        winnow(words_of((text or "").lower()), scheme) for text in texts
    ]


def test_supports_character_tokens(spark):
    scheme = Winnowing(3, 4, CHARACTER_SEPARATOR)
    text = "漢字かな交じり文😀は空白なしで書かれる"
    assert fingerprint_documents(
        numbered(spark, [text]), scheme
    ).first().fingerprint == winnow(list(text), scheme)


def test_keeps_rightmost_minimum_on_ties(spark):
    fingerprint = (
        fingerprint_documents(numbered(spark, ["same " * 10])).first().fingerprint
    )
    assert [entry.position for entry in fingerprint] == [3, 4, 5]


def test_locates_shared_passage_of_guaranteed_match_length(spark):
    passages = [
        " ".join(f"p{case}w{i}" for i in range(Winnowing().guaranteed_match))
        for case in range(30)
    ]
    texts = [
        text
        for passage in passages
        for text in (f"a b c {passage} d e", f"f {passage} g h i")
    ]
    fingerprints = [
        {h: pos for pos, h in row.fingerprint}
        for row in collect_sorted_by_id(fingerprint_documents(numbered(spark, texts)))
    ]
    for first, second in zip(fingerprints[::2], fingerprints[1::2], strict=True):
        assert {
            first[shared_hash] - second[shared_hash]
            for shared_hash in first.keys() & second.keys()
        } == {2}


def test_jaccard_similarity_is_fraction_of_shared_hashes(spark):
    scheme = Winnowing(1, 1)
    pairs_df = spark.createDataFrame(
        [("a b c", "B c d d"), ("a", "b"), (None, ""), ("a", None)],
        "x string, y string",
    )
    actual = pairs_df.select(
        jaccard_similarity(scheme.fingerprint("x"), scheme.fingerprint("y"))
    ).collect()
    assert [row[0] for row in actual] == [0.5, 0.0, 1.0, 0.0]


def test_plan_has_no_python_udfs_or_shuffle(spark):
    result_df = fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
