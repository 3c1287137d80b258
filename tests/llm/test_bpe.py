"""Tests for the backtracking BPE encoder against standard BPE merging and the tokenizers library."""

import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from millwright.llm.bpe import BpeCodec, MergeTable, decode_documents, encode_documents
from millwright.llm.jobs import BPE_FILE, read_corpus, tokenizer_path
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    numbered,
    generate_random_texts,
)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module", params=[BPE_FILE, "byte_bpe_50k.json"])
def pair(request) -> tuple[BpeCodec, Tokenizer]:
    return BpeCodec(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def test_random_merge_tables_match_reference_bpe():
    rng = random.Random(6)
    for _ in range(150):
        vocabulary, merges = {"a": 0, "b": 1}, []
        for _ in range(rng.randint(0, 40)):
            left, right = rng.choices(
                [token for token in vocabulary if len(token) < 5], k=2
            )
            if left + right not in vocabulary:
                vocabulary[left + right] = len(vocabulary)
                merges.append((left, right))
        merge_table, reference_model = MergeTable(vocabulary, merges), models.BPE(
            vocabulary, merges
        )
        for word in (
            "".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(40)
        ):
            assert merge_table.encode(word) == [
                token.id for token in reference_model.tokenize(word)
            ]


def test_unicode_and_long_words_match_reference_tokenizer(pair):
    codec, tokenizer = pair
    characters = [chr(code) for code in (*range(0xD800), *range(0xE000, 0x32000, 7))]
    texts = generate_random_texts(7, 300, characters, 60, ["", "", " ", "e", "'s"])
    texts += [
        "a" * 100_001,
        "ha" * 20_000,
        "!" * 30_000 + "?",
        LONG_TEXT.replace(" ", "")[:50_000],
    ]
    ids = [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(packed, ids))
    assert codec.decode(encoded).to_pylist() == tokenizer.decode_batch(
        ids, skip_special_tokens=False
    )


def test_document_round_trip_matches_reference_tokenizer(spark, data_dirs, pair):
    codec, tokenizer = pair
    texts = [
        *EDGE_CASE_TEXTS,
        *(row.text for row in read_corpus(spark, data_dirs["typical"]).take(200)),
    ]
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    expected = [
        (
            packed(token_ids),
            len(token_ids),
            tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        for token_ids in ids
    ]
    two_step_df = decode_documents(
        encode_documents(numbered(spark, texts), codec), codec
    )
    for result_df in (
        two_step_df,
        encode_documents(numbered(spark, texts), codec, decode_again=True),
    ):
        assert [
            (row.token_ids, row.n_tokens, row.decoded)
            for row in collect_sorted_by_id(result_df)
        ] == expected


def test_decoding_skips_null_and_unknown_ids(spark, pair):
    codec, tokenizer = pair
    tokens_df = spark.createDataFrame(
        [(None,), (packed([4_000_000_000, 500]),)], "token_ids binary"
    ).coalesce(1)
    assert [row.decoded for row in decode_documents(tokens_df, codec).collect()] == [
        "",
        tokenizer.decode([500]),
    ]


def test_rejects_non_byte_level_tokenizer(tmp_path):
    Tokenizer(models.BPE({"a": 0}, [])).save(str(tmp_path / "characters.json"))
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(str(tmp_path / "characters.json"))
