"""Score documents by likelihood under a corpus language model; low-quality and foreign-language text scores low.

Each text is modelled as its words, with A-Z lowercased, followed by an end-of-text marker. The main model is
byte-level prediction by partial matching (PPM) over those words joined by single spaces. The baseline is a word
unigram model with add-one smoothing. Both are fitted on all input texts without pruning.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from millwright.llm.arrays import as_bytes, split_words
from millwright.llm.frames import to_document_id, text_of
from millwright.llm.lookups import MAX_FREQUENT_KEYS, Lookup, count_keys, sum_weights
from millwright.llm.ppm import BOUNDARY, ContextTrie, extract_ngrams
from millwright.scratch import materialize


@dataclass(frozen=True)
class LanguageModel:
    """A byte context trie, word counts (``key``, ``count``) and token totals that include end-of-text markers."""

    trie: ContextTrie
    words: DataFrame
    ends: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    documents: DataFrame, order: int = 5, text_column: str = "text"
) -> LanguageModel:
    """Train by counting words and byte n-grams with up to ``order`` context bytes. Duplicate rows are all counted."""
    texts_df = documents.select(text_of(text_column).alias("text"))
    trie = ContextTrie.from_counts(
        count_keys(texts_df, partial(_normalized_ngrams, order=order), "long"), order
    )
    word_counts_df = materialize(
        count_keys(texts_df, _tokenize, "string"), "word-counts"
    )
    end_edge_df = trie.edges.where((col("order") == 0) & (col("symbol") == BOUNDARY[0]))
    num_end_markers = end_edge_df.agg(F.sum("count")).first()[0] or 0
    total_words, vocab_size = word_counts_df.agg(F.sum("count"), count("*")).first()
    return LanguageModel(
        trie,
        word_counts_df,
        num_end_markers,
        (total_words or 0) + num_end_markers,
        vocab_size + (num_end_markers > 0),
    )


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Return each input row's id and the log10 probability of its full text under both models.

    ``score`` is the PPM score and ``bits_per_byte`` the equivalent code length. ``base_score`` is the baseline
    score. ``n_known`` of the text's ``n_tokens`` occur among the baseline's ``train_tokens`` training tokens.

    A null or empty text consists of only the end-of-text marker. Null ids, duplicate ids and duplicate rows each
    produce their own row. Other columns are ignored, and empty input gives empty output. A model trained on no data
    is uniform over bytes. ``max_broadcast_keys`` only controls how work is split between a broadcast and a join.
    """
    texts_df = documents.select(
        to_document_id(id_column).alias("id"), text_of(text_column).alias("text")
    )
    word_weights_df = model.words.withColumns(
        {"known": lit(1.0), "log_count": log10(col("count") + 1)}
    )
    sums_df = sum_weights(
        texts_df,
        max_broadcast_keys,
        words=Lookup(_tokenize, word_weights_df),
        bytes=Lookup(
            partial(_normalized_ngrams, order=model.trie.order),
            model.trie.seen_grams(),
            model.trie.score_grams,
        ),
    )
    n_tokens = col("n_words") + 1
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return sums_df.select(
        col("id").alias(id_column),
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(model.ends > 0)).alias("n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        (col("log_count") + math.log10(model.ends + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
        "score",
        (-col("score") * math.log2(10) / col("n_bytes")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.ascii_lower(texts))


def _normalized_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    return extract_ngrams(as_bytes(pc.binary_join(_tokenize(texts), " ")), order)
