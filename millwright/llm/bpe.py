"""Backtracking byte-pair encoding (BPE), with decoding through an offset table.

A token sequence is the valid BPE encoding of its text if and only if every adjacent token pair is valid
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so merges never need to be applied. A single
Aho-Corasick scan finds the longest token ending at each position. The encoder consumes these from right to left,
falls back to shorter tokens when a pair is incompatible, and never revisits a failed position, so it runs in
linear time.

No shuffle is required. Token IDs are packed as little-endian uint32 values to match the training shard format.
"""

import json
import re
import struct
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from millwright.llm.arrays import (
    as_bytes,
    to_list_array,
    lengths_to_offsets,
    split_words,
)
from millwright.llm.frames import make_batch_udf, text_of, with_struct_fields
from millwright.llm.memo import MemoCache

ID_BYTES = 4

# End-of-word marker. A space is safe because byte-level encoding maps literal spaces to another character.
_WORD_END = " "
_NO_TOKEN = -1
_NO_MERGE_RANK = 2**29
_PUNCTUATION = ".,;:!?"
_NEVER_MATCH_PATTERN = "(?!)"


class _MergeHistory:
    """Tracks the merge that produced each token, to check whether two tokens can be adjacent."""

    def __init__(self, size: int):
        self._size = size
        self._ranks: dict[int, int] = {}
        # (merge rank, left token, right token), indexed by token ID. Base symbols have rank -1.
        self._origins = [(-1, _NO_TOKEN, _NO_TOKEN)] * size

    def record(self, rank: int, left: int, right: int, token: int) -> None:
        self._origins[token] = (rank, left, right)
        self._ranks[left * self._size + right] = rank

    def stay_apart(self, pair_key: int) -> bool:
        """Return whether a token pair is compatible, meaning no merge applies across its boundary.

        Undoes the merges on both sides in reverse rank order, checking for an earlier cross-boundary merge.
        """
        origins = self._origins
        ranks = self._ranks
        size = self._size
        left, right = divmod(pair_key, size)
        rank_limit = _NO_MERGE_RANK
        while ranks.get(left * size + right, _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_tail = origins[left]
            right_rank, right_head, _ = origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie here.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


class MergeTable:
    """Encoder lookup tables built from a vocabulary and its ranked merges."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str = ""
    ):
        self._size = max(vocabulary.values()) + 1
        history = _MergeHistory(self._size)
        token_texts = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        if word_end:
            token_texts |= {
                token: text[0] + _WORD_END
                for text, token in vocabulary.items()
                if text[1:] == word_end
            }
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            # Skip unreachable merges, which are always preempted by earlier ones.
            if (
                left in token_texts
                and right in token_texts
                and history.stay_apart(left * self._size + right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                history.record(rank, left, right, token)
        # Cache pair compatibility lazily; precomputing all pairs would take hundreds of megabytes.
        self._compatible = MemoCache(history.stay_apart)

        self._automaton = Automaton()
        for token, token_text in token_texts.items():
            self._automaton.add_word(token_text, token)
        self._automaton.make_automaton()
        self._lengths = [len(token_texts.get(token, "")) for token in range(self._size)]
        self._shorter = [
            self._longest_proper_suffix(token_texts.get(token, ""))
            for token in range(self._size)
        ]

    def encode(self, word: str) -> list[int]:
        """Return the token IDs that applying the merges in rank order would produce."""
        longest_matches: list[int] = []
        for end_index, token in self._automaton.iter(word):
            if end_index == len(longest_matches):
                longest_matches.append(token)
        lengths = self._lengths
        suffix_tokens = self._shorter
        compatible = self._compatible
        size = self._size
        tokens: list[int] = []
        failed_positions = set()
        end, token = len(word), longest_matches[-1]
        while end:
            start = end - lengths[token]
            if start not in failed_positions and (
                not tokens or compatible[token * size + tokens[-1]]
            ):
                tokens.append(token)
                end, token = start, longest_matches[start - 1]
                continue
            while suffix_tokens[token] == _NO_TOKEN:
                failed_positions.add(end)
                token = tokens.pop()
                end += lengths[token]
            token = suffix_tokens[token]
        return tokens[::-1]

    def _longest_proper_suffix(self, token_text: str) -> int:
        suffixes = (token_text[start:] for start in range(1, len(token_text)))
        return next(
            (
                self._automaton.get(suffix)
                for suffix in suffixes
                if suffix in self._automaton
            ),
            _NO_TOKEN,
        )


class _ChunkEncoder:
    """Splits a text chunk into special tokens and words, then encodes them."""

    def __init__(self, config: dict, tokenizer: Tokenizer):
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        table = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self.specials = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or _NEVER_MATCH_PATTERN})"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._packed = MemoCache(
            partial(
                _encode_word,
                table,
                _WORD_END if model.get("end_of_word_suffix") else "",
            )
        )

        # Fast path: most chunks are Latin letters with optional trailing punctuation. A translation table can
        # replace the tokenizer for these, provided it maps each character independently.
        letters = "".join(filter(str.isalpha, map(chr, range(0x100))))
        self._spelling = {
            ord(letter): "".join(self.words(letter)) for letter in letters
        }
        maps_per_char = self.words(letters + _PUNCTUATION) == [
            letters.translate(self._spelling),
            _PUNCTUATION,
        ]
        self._plain_pattern = re.compile(f"([{letters}]+)([{_PUNCTUATION}]*)")
        if not maps_per_char or not all(
            special.strip(letters + _PUNCTUATION) for special in self.specials
        ):
            self._plain_pattern = re.compile(_NEVER_MATCH_PATTERN)

    def words(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def encode(self, chunk: str) -> bytes:
        if plain_match := self._plain_pattern.fullmatch(chunk):
            return (
                self._packed[plain_match[1].translate(self._spelling)]
                + self._packed[plain_match[2]]
            )
        return b"".join(map(self._encode_part, self._special_pattern.split(chunk)))

    def _encode_part(self, part: str) -> bytes:
        if part in self.specials:
            return struct.pack("<I", self.specials[part])
        return b"".join(map(self._packed.__getitem__, self.words(part)))


class BpeCodec:
    """Byte-level BPE encoder and decoder loaded from a ``tokenizers`` JSON file.

    The ``tokenizers`` library is used only for normalization and pre-tokenization, so that its Unicode tables apply.
    Special tokens in the input are recognized but never added. Truncation and padding are not applied.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        model = config["model"]
        encoder = _ChunkEncoder(config, Tokenizer.from_file(path))
        self._drops_white_space = encoder.words("a \t\n\v\f\r b") == ["a", "b"]
        self._encoded = MemoCache(encoder.encode)

        self._spells_bytes = config["decoder"] is not None
        byte_decoder = _build_byte_decoder()
        bytes_by_id = {
            token: text.encode()
            for text, token in (model["vocab"] | encoder.specials).items()
        }
        if self._spells_bytes:
            bytes_by_id |= {
                token: bytes(map(byte_decoder.get, text))
                for text, token in model["vocab"].items()
            }
        token_bytes = [
            bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)
        ]
        self._token_bytes = b"".join(token_bytes)
        self._token_offsets = lengths_to_offsets(
            np.array(list(map(len, token_bytes)))
        ).astype(np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        if not self._drops_white_space:
            return pa.array(
                map(self._encoded.__getitem__, texts.to_pylist()), pa.binary()
            )
        chunks = split_words(texts)
        dict_encoded = chunks.values.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            map(self._encoded.__getitem__, unique_chunks), pa.binary()
        )
        return pc.binary_join(
            to_list_array(chunks.offsets, packed_ids.take(dict_encoded.indices)), b""
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to text, skipping out-of-vocabulary IDs."""
        sizes = pc.binary_length(packed_ids).to_numpy()
        if (sizes % ID_BYTES).any():
            raise ValueError(f"Packed ids take {ID_BYTES} bytes each")
        ids = np.frombuffer(b"".join(as_bytes(packed_ids)), "<u4")
        buffers = [
            None,
            pa.py_buffer(self._token_offsets),
            pa.py_buffer(self._token_bytes),
        ]
        table = pa.Array.from_buffers(
            pa.binary(), len(self._token_offsets) - 1, buffers
        )
        valid = np.flatnonzero(ids < len(table))
        tokens = to_list_array(
            np.searchsorted(valid, lengths_to_offsets(sizes // ID_BYTES)),
            table.take(ids[valid]),
        )
        if not self._spells_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in as_bytes(pc.binary_join(tokens, b""))
            ],
            pa.string(),
        )


def encode_documents(
    documents: DataFrame,
    codec: BpeCodec,
    text_column: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize documents, adding or replacing the ``token_ids`` (packed) and ``n_tokens`` columns.

    If ``decode_again`` is set, the ``decoded`` column is computed in the same pass.

    Null and empty texts produce no tokens. Words of any length are encoded exactly. Duplicate rows are preserved
    and get identical token IDs. Empty input returns an empty DataFrame.
    """
    schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if decode_again else ""
    )
    encode_udf = make_batch_udf(
        partial(_encode_texts, codec=codec, decode_again=decode_again), schema
    )
    return with_struct_fields(documents, encode_udf(text_of(text_column)))


def decode_documents(
    df: DataFrame, codec: BpeCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed token IDs, adding or replacing the ``decoded`` column.

    Null and empty values decode to an empty string. If the tokenizer file has no decoder, the raw token strings
    are joined with spaces.
    """
    decode_udf = make_batch_udf(
        lambda packed_ids: {"decoded": codec.decode(packed_ids)}, "decoded string"
    )
    return with_struct_fields(df, decode_udf(coalesce(ids_column, lit(b""))))


def _encode_texts(
    texts: pa.Array, codec: BpeCodec, decode_again: bool
) -> dict[str, pa.Array]:
    packed_ids = codec.encode(texts)
    columns = {
        "token_ids": packed_ids,
        "n_tokens": pc.binary_length(packed_ids).to_numpy() // ID_BYTES,
    }
    return columns | {"decoded": codec.decode(packed_ids)} if decode_again else columns


def _encode_word(table: MergeTable, word_end: str, word: str) -> bytes:
    ids = table.encode(word + word_end) if word else []
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_byte_decoder() -> dict[str, int]:
    """Build the character-to-byte mapping for byte-level vocabularies.

    Visible Latin-1 bytes represent themselves; the rest are assigned code points starting at U+0100.
    """
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        chr(0x100 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if (
        model.get("type", "BPE") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or not _build_byte_decoder().keys() <= model["vocab"].keys()
        or (config["decoder"] or {}).get("type", "ByteLevel") != "ByteLevel"
        or any(
            added[flag]
            for added in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
