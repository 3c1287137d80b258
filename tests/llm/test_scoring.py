"""Test language model scores against a byte-level PPM reference with explicit exclusion sets."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median, reverse, shiftright

from millwright.llm.jobs import in_fold, read_corpus
from millwright.llm.scoring import score_documents, train_language_model
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    numbered,
    generate_random_texts,
    words_of,
)

MARKOV_ORDER = 3
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_random_texts(3, 40, ["ab", "Abba", "cab", "bé", "c" * 80], 30, " \n"),
]


def extract_transitions(text: str | None) -> list[tuple[bytes, int]]:
    data = (
        b"\xff" * MARKOV_ORDER + " ".join(words_of(text, lower=True)).encode() + b"\xff"
    )
    return [
        (data[i - MARKOV_ORDER : i], data[i]) for i in range(MARKOV_ORDER, len(data))
    ]


def reference_log_probabilities(training_texts: list, texts: list) -> list[float]:
    transition_counts = defaultdict(Counter)
    for context, symbol in (
        transition
        for text in training_texts
        for transition in extract_transitions(text)
    ):
        for start in range(MARKOV_ORDER + 1):
            transition_counts[context[start:]][symbol] += 1

    def probability(context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(MARKOV_ORDER + 1):
            counts = {
                byte: count
                for byte, count in transition_counts[context[start:]].items()
                if byte not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return [
        sum(
            n * math.log10(probability(*transition))
            for transition, n in Counter(extract_transitions(text)).items()
        )
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(numbered(spark, TRAINING_TEXTS), MARKOV_ORDER)


@pytest.mark.parametrize("broadcast_keys", [0, 20, 10_000])
def test_scores_match_reference_for_any_broadcast_limit(spark, model, broadcast_keys):
    texts = [
        *TRAINING_TEXTS[:15],
        "Zebra ∑ never seen",
        LONG_TEXT,
        *generate_random_texts(4, 10, ["ba", "abc", "bé", "ccd"], 20),
    ]
    actual = collect_sorted_by_id(
        score_documents(
            numbered(spark, texts), model, max_broadcast_keys=broadcast_keys
        )
    )
    assert [row.score for row in actual] == pytest.approx(
        reference_log_probabilities(TRAINING_TEXTS, texts), rel=1e-9
    )

    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*words_of(text, lower=True), None]
    )
    for row, text in zip(actual, texts, strict=True):
        frequencies = [counts[token] for token in [*words_of(text, lower=True), None]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        expected = sum(
            math.log10((freq + 1) / (counts.total() + len(counts) + 1))
            for freq in frequencies
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9)


def test_conditional_probabilities_sum_to_one(spark, model):
    contexts = [
        int.from_bytes(context) for context in (b"abb", b"zab", b"zzz", b"\xff\xff\xff")
    ]
    ngrams_df = spark.createDataFrame(
        [(context * 256 + byte,) for context in contexts for byte in range(256)],
        "key long",
    )
    totals = (
        model.trie.score_grams(ngrams_df)
        .groupBy(shiftright("key", 8))
        .agg(F.sum(F.pow(10, "score")))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([1.0] * 4)


def test_empty_training_set_gives_uniform_byte_distribution(spark):
    row = score_documents(
        numbered(spark, ["a b"]), train_language_model(numbered(spark, []))
    ).first()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0.0,
        pytest.approx(8),
    )


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark, data_dirs):
    corpus_df = read_corpus(spark, data_dirs["typical"]).select("doc_id", "text")
    held_out_df = corpus_df.where(in_fold(0, 5))
    eval_df = held_out_df.union(held_out_df.select(lit(-1), reverse("text")))
    scores_df = score_documents(
        eval_df, train_language_model(corpus_df.where(~in_fold(0, 5)))
    )
    median_bits = dict(
        scores_df.groupBy(col("doc_id") < 0).agg(median("bits_per_byte")).collect()
    )
    assert median_bits[False] < 2.6 and median_bits[True] > 2 * median_bits[False]
