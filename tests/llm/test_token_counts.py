"""Test WordPiece token counts against greedy matching and the tokenizers library."""

from itertools import count

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from millwright.llm.jobs import PIECES_FILE, tokenizer_path
from millwright.llm.token_counts import WordPieceCounter, count_tokens, read_vocabulary
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, collect_sorted_by_id, numbered


def count_wordpiece_tokens(word: str, vocabulary: set[str]) -> int:
    for n_tokens in count():
        if not word:
            return n_tokens
        match_lengths = [
            end
            for end in range(1, len(word) + 1)
            if "##" * (n_tokens > 0) + word[:end] in vocabulary
        ]
        if not match_lengths:
            return 0
        word = word[match_lengths[-1] :]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True), min_size=4),
    st.lists(st.text("ab", max_size=12)),
)
def test_wordpiece_counter_matches_greedy_reference(vocabulary, words):
    assert list(map(WordPieceCounter(vocabulary).count, words)) == [
        count_wordpiece_tokens(word, vocabulary) for word in words
    ]


def test_long_partial_matches_do_not_cause_quadratic_runtime():
    assert (
        WordPieceCounter(["a", "##a", "##" + "a" * 2000 + "b"]).count("a" * 500_000)
        == 500_000
    )


def test_counts_match_wordpiece_tokenizer(spark):
    vocabulary = read_vocabulary(tokenizer_path(PIECES_FILE))
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "«Unbelievably», $5+3=8 ## a##b 𓀀 ab𓀀",
        "x" * 500,
    ]
    encodings = [tokenizer.encode(text or "") for text in texts]
    actual = collect_sorted_by_id(count_tokens(numbered(spark, texts), vocabulary))
    expected = [
        (len(set(encoded.word_ids)), len(encoded), encoded.ids.count(0))
        for encoded in encodings
    ]
    assert [(row.n_words, row.n_tokens, row.n_unknown) for row in actual] == expected


def test_reads_vocabulary_from_text_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\n,\n")
    row = count_tokens(
        numbered(spark, ["unaffable, unx"]),
        read_vocabulary(str(tmp_path / "vocab.txt")),
    ).first()
    assert (row.n_words, row.n_tokens, row.n_unknown) == (3, 5, 1)
