"""Prediction by partial matching (PPM; Cleary and Witten, 1984), with Moffat's escape method C and full exclusion.

Each byte is predicted from its longest known context. If it was never seen in that context, the model codes an
escape and backs off to the next shorter context, excluding the symbols the longer one ruled out. The context trie
grows with the corpus, so it is stored as node and edge tables and traversed with joins.

An n-gram is a byte plus its ``order`` context bytes, packed into one integer with the latest byte least significant.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    lag,
    lit,
    log10,
    shiftright,
    try_divide,
    when,
)

from millwright.llm.arrays import to_list_array, lengths_to_offsets
from millwright.scratch import materialize

ALPHABET_SIZE = 256
MAX_ORDER = 6
# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text marker.
BOUNDARY = b"\xff"

_NODE_COLUMNS = ["order", "context"]
_EDGE_COLUMNS = [*_NODE_COLUMNS, "symbol"]


def extract_ngrams(texts: list[bytes], order: int) -> pa.ListArray:
    """Return each text's n-grams in reverse order: one for the end-of-text marker, then one per byte."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    # An 8-byte sliding window over the reversed text gives each byte with its seven preceding bytes.
    windows = [
        np.ndarray(
            len(text) + 1, "<i8", BOUNDARY + text[::-1] + BOUNDARY * 7, strides=1
        )
        for text in texts
    ]
    ngrams = np.concatenate(windows)
    ngrams &= ALPHABET_SIZE ** (order + 1) - 1
    return to_list_array(lengths_to_offsets(np.array(list(map(len, windows)))), ngrams)


@dataclass(frozen=True)
class ContextTrie:
    """A trained PPM model. Each node is a ``context`` of ``order`` bytes; its parent omits the oldest byte.

    ``edges`` holds the ``count`` of each ``symbol`` following each node. ``nodes`` holds the ``total`` count, the
    number of distinct ``symbols``, and those symbols' combined count in the parent, which is ``excluded`` on escape.
    """

    order: int
    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_counts(cls, ngrams_df: DataFrame, order: int) -> "ContextTrie":
        """Build the trie from each n-gram (``key``) and its ``count``, and materialize it to shared storage."""
        edge_counts_df = (
            _explode_contexts(ngrams_df, order)
            .groupBy(*_EDGE_COLUMNS)
            .agg(F.sum("count").alias("count"))
        )
        edges_df = materialize(edge_counts_df, "trie-edges")
        parent_edges_df = edges_df.select(
            (col("order") + 1).alias("order"), "context", "symbol", "count"
        )
        nodes_df = (
            edges_df.withColumn(
                "parent",
                _context_suffix(col("context"), greatest(col("order") - 1, lit(0))),
            )
            .join(
                parent_edges_df.toDF("order", "parent", "symbol", "parent_count"),
                ["order", "parent", "symbol"],
                "left",
            )
            .groupBy(*_NODE_COLUMNS)
            .agg(
                F.sum("count").alias("total"),
                count("*").alias("symbols"),
                F.sum("parent_count").alias("excluded"),
            )
        )
        return cls(order, materialize(nodes_df, "trie-nodes"), edges_df)

    def seen_grams(self) -> DataFrame:
        """Return ``key``, ``count`` and ``score`` (log10 probability) for the n-grams that need no escape."""
        leaves_df = self.edges.where(col("order") == self.order).join(
            self.nodes, _NODE_COLUMNS
        )
        score = log10(col("count") / (col("total") + col("symbols")))
        ngram = col("context") * ALPHABET_SIZE + col("symbol")
        return materialize(
            leaves_df.select(ngram.alias("key"), "count", score.alias("score")),
            "trie-leaves",
        )

    def score_grams(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute ``score`` for distinct n-grams (``key``) by summing their escape and symbol log10 probabilities."""
        paths_df = (
            _explode_contexts(ngrams_df, self.order)
            .join(self.nodes, _NODE_COLUMNS, "left")
            .join(self.edges, _EDGE_COLUMNS, "left")
            .fillna(0)
        )

        def get_higher_order(name: str) -> Column:
            return lag(name, 1, 0).over(
                Window.partitionBy("key").orderBy(desc("order"))
            )

        # A context's symbols are a subset of its parent's, so the last escape covers all earlier exclusions.
        num_candidates = col("symbols") - get_higher_order("symbols")
        denominator = col("total") - get_higher_order("excluded") + num_candidates
        is_seen = col("count") > 0
        step_prob = when(is_seen, try_divide("count", denominator)).when(
            num_candidates > 0, try_divide(num_candidates, denominator)
        )
        unseen_prob = when(
            (col("order") == 0) & ~is_seen,
            try_divide(lit(1), ALPHABET_SIZE - col("symbols")),
        )
        prob = when(
            get_higher_order("count") == 0,
            coalesce(step_prob, lit(1.0)) * coalesce(unseen_prob, lit(1.0)),
        )
        return (
            paths_df.select("key", log10(prob).alias("score"))
            .groupBy("key")
            .agg(F.sum("score").alias("score"))
        )


def _context_suffix(context: Column, length: Column) -> Column:
    return context.bitwiseAND(
        get(lit([ALPHABET_SIZE**order - 1 for order in range(MAX_ORDER + 1)]), length)
    )


def _explode_contexts(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per node on the path from its full context to the root."""
    exploded_df = ngrams_df.withColumn("order", explode(lit(list(range(order + 1)))))
    context = _context_suffix(shiftright("key", 8), col("order"))
    return exploded_df.withColumns(
        {"context": context, "symbol": col("key").bitwiseAND(ALPHABET_SIZE - 1)}
    )
