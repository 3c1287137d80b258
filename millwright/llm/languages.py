"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of the words with the highest document frequency. A text is
compressed with every dictionary and assigned the language with the smallest output, unless the margin over the
runner-up is too small. Only fitting requires a shuffle, and only of a bounded sample.
"""

from collections import Counter
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    shiftright,
    substr,
    xxhash64,
)

from millwright.llm.frames import make_batch_udf, text_of, with_struct_fields

UNDETERMINED = "und"
# Together these cap the data collected to the driver and sent to tasks at 32 MiB.
MAX_LANGUAGES = 512
DICTIONARY_BYTES = 64 << 10

# Compress blocks independently; otherwise a long text would match its own content better than any dictionary.
_BLOCK_BYTES = 1024
_FRAME_OVERHEAD = 5
_LETTER = regex.compile(r"\p{L}")
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_BLANK_NON_LETTERS = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))


def fit_dictionaries(
    labelled_df: DataFrame,
    sample_documents: int = 2048,
    excerpt_length: int = 1024,
    language_column: str = "lang",
    text_column: str = "text",
) -> dict[str, bytes]:
    """Fit one compression dictionary per language, ordered by descending row count. Null languages are ignored.

    Each dictionary is fitted on the middle ``excerpt_length`` characters of at most ``sample_documents`` distinct
    texts. Texts are sampled by hash, so duplicates and row order do not affect the sample.
    """
    text = text_of(text_column)
    excerpt_start = greatest(shiftright(length(text) - excerpt_length, 1), lit(0)) + 1
    excerpts_df = labelled_df.select(
        col(language_column).cast("string").alias("language"),
        xxhash64(text).alias("lot"),
        substr(text, excerpt_start, lit(excerpt_length)).alias("excerpt"),
    )
    sample_df = (
        excerpts_df.dropna(subset="language")
        .groupBy("language", pmod("lot", lit(sample_documents)).alias("slot"))
        .agg(min_by("excerpt", "lot").alias("excerpt"), count("*").alias("rows"))
    )
    dictionaries_df = sample_df.groupBy("language").applyInArrow(
        _fit_dictionary, "language string, rows long, content binary"
    )
    rows = dictionaries_df.orderBy(desc("rows"), "language").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    return {row.language: bytes(row.content) for row in rows}


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``rejected``, computed from each row's full text only.

    The score is a margin from 0 to 1: the best language's reduction in compressed size relative to the runner-up.
    Texts scoring below ``min_margin`` are rejected but keep their prediction; ties go to the first dictionary. With
    a single dictionary the score is 1. Null texts and texts without letters are labelled ``und``, scored 0 and
    rejected, as are all texts if there are no dictionaries. Duplicate rows are kept; empty input gives empty output.
    """
    classify_batch = partial(
        _classify_texts, dictionaries=dict(dictionaries), min_margin=min_margin
    )
    classify_udf = make_batch_udf(
        classify_batch, "lang_pred string, score double, rejected boolean"
    )
    return with_struct_fields(documents, classify_udf(text_of(text_column)))


def _tokenize(text: str) -> list[bytes]:
    """Split into words, discarding case, digits and ASCII punctuation, which add little signal and break matches."""
    return text.lower().encode().translate(_BLANK_NON_LETTERS).split()


def _fit_dictionary(sample: pa.Table) -> pa.Table:
    doc_freq = Counter(
        word
        for excerpt in sample["excerpt"].to_pylist()
        for word in set(_tokenize(excerpt))
    )
    # Put frequent words last: matches near the end of a dictionary take the fewest bits to encode.
    sorted_words = sorted(
        doc_freq, key=lambda word: (doc_freq[word], xxhash.xxh3_64_intdigest(word))
    )
    content = b" ".join([b"", *sorted_words, b""])[-DICTIONARY_BYTES:]
    row_count = sum(sample["rows"].to_pylist())
    return pa.table(
        {"language": sample["language"][:1], "rows": [row_count], "content": [content]}
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_BLOCK_BYTES,
        dict_size=DICTIONARY_BYTES,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _classify_texts(
    texts: pa.Array, dictionaries: dict[str, bytes], min_margin: float
) -> list[tuple]:
    compressors = {
        language: _build_compressor(content)
        for language, content in dictionaries.items()
    }

    def classify(text: str) -> tuple:
        if not compressors or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        normalized = b" ".join([b"", *_tokenize(text), b""])
        blocks = [
            normalized[start : start + _BLOCK_BYTES]
            for start in range(0, len(normalized), _BLOCK_BYTES)
        ]
        compressed_sizes = {
            language: sum(
                len(compressor.compress(block)) - _FRAME_OVERHEAD for block in blocks
            )
            for language, compressor in compressors.items()
        }
        best, *others = sorted(compressed_sizes, key=compressed_sizes.get)
        margin = (
            1 - compressed_sizes[best] / compressed_sizes[others[0]] if others else 1.0
        )
        return best, margin, margin < min_margin

    return list(map(classify, texts.to_pylist()))
