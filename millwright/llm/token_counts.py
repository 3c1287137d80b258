"""Count greedy WordPiece tokens in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

The vocabulary is stored as a trie. On a mismatch, the node's failure link gives the state to resume from and its pop
count gives the number of completed tokens, so matching never backtracks or builds token strings. No shuffle is
needed, and each task caches the counts of words it has already seen.
"""

import struct
from collections import deque
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from millwright.llm.arrays import split_words, sum_lists
from millwright.llm.frames import make_batch_udf, text_of, with_struct_fields
from millwright.llm.memo import MemoCache

CONTINUATION = "##"

# Unicode punctuation, plus the ASCII symbols that WordPiece tokenizers treat as punctuation.
_PUNCTUATION = r"\p{P}$+<=>^`|~"
_WORDS = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NOWHERE = -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


def read_vocabulary(path: str) -> list[str]:
    """Read a ``vocab.txt`` (one piece per line) or a SentencePiece ``.model``, returning WordPiece notation."""
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    return [
        piece[1:] if piece.startswith("▁") else CONTINUATION + piece for piece in pieces
    ]


class WordPieceCounter:
    """Longest-match automaton over a WordPiece vocabulary, where ``##`` marks continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_NOWHERE] * len(self._children)
        self._pops = [0] * len(self._children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_CONTINUATION_ROOT, 1)
                    if node in terminal_nodes
                    else self._resume(parent, character)
                )
                self._failure[node], self._pops[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of greedily matched pieces in a word, or 0 if it cannot be tokenized."""
        children = self._children
        node = piece_count = 0
        for character in word:
            if character in children[node]:
                node = children[node][character]
                continue
            node, pop_count = self._resume(node, character)
            if node == _NOWHERE:
                return 0
            piece_count += pop_count
        while node > _CONTINUATION_ROOT:
            piece_count += self._pops[node]
            node = self._failure[node]
        return piece_count if node == _CONTINUATION_ROOT else 0

    def _insert(self, piece: str) -> int:
        node = _CONTINUATION_ROOT if piece.startswith(CONTINUATION) else _WORD_ROOT
        for character in piece.removeprefix(CONTINUATION):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _resume(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until the character matches; return the next node and the number of pieces popped."""
        pop_count = 0
        while self._failure[node] != _NOWHERE:
            pop_count += self._pops[node]
            node = self._failure[node]
            if character in self._children[node]:
                return self._children[node][character], pop_count
        return _NOWHERE, 0


def count_tokens(
    documents: DataFrame, vocabulary: Iterable[str], text_column: str = "text"
) -> DataFrame:
    """Add or replace ``n_words``, ``n_tokens`` and ``n_unknown``, as a cased WordPiece tokenizer would count them.

    Words are split on Unicode whitespace, and each punctuation mark is a word. A word that cannot be tokenized
    counts as one unknown token; there is no maximum word length. Null and empty texts have counts of 0, duplicate
    rows are kept and get identical counts, and empty input produces empty output.
    """
    count_batch = partial(
        _count_texts,
        chunk_counts=MemoCache(
            partial(_count_chunk, counter=WordPieceCounter(vocabulary))
        ),
    )
    count_udf = make_batch_udf(
        count_batch, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )
    return with_struct_fields(documents, count_udf(text_of(text_column)))


def _count_chunk(chunk: str, counter: WordPieceCounter) -> bytes:
    """Return the packed word, token and unknown counts for a chunk delimited by ASCII whitespace."""
    piece_counts = (
        [counter.count(chunk)]
        if chunk.isalpha()
        else list(map(counter.count, _WORDS.findall(chunk)))
    )
    unknown_count = piece_counts.count(0)
    return struct.pack(
        "3i", len(piece_counts), sum(piece_counts) + unknown_count, unknown_count
    )


def _count_texts(texts: pa.Array, chunk_counts: MemoCache) -> dict[str, np.ndarray]:
    chunks = split_words(texts)
    encoded = chunks.values.dictionary_encode()
    packed_counts = b"".join(
        map(chunk_counts.__getitem__, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    columns = (
        np.frombuffer(packed_counts, np.int32)
        .reshape(-1, len(_COUNT_COLUMNS))
        .T.astype(np.int64, order="C")
    )
    indices = encoded.indices.to_numpy()
    return {
        name: sum_lists(chunks, counts.take(indices))
        for name, counts in zip(_COUNT_COLUMNS, columns, strict=True)
    }
