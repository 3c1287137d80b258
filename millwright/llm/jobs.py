"""Corpus processing jobs. Each runs one operator over a directory of tables and returns per-document results.

Outputs contain digests instead of full text, so two runs can be compared without storing the corpus twice.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    regexp_replace,
    sha2,
    size,
    trim,
)

from millwright.llm.bpe import BpeCodec, encode_documents
from millwright.llm.decontamination import find_contamination
from millwright.llm.languages import fit_dictionaries, identify_languages
from millwright.llm.lines import remove_repeated_lines
from millwright.llm.scoring import score_documents, train_language_model
from millwright.llm.simhash import near_duplicate_groups
from millwright.llm.substrings import remove_repeated_passages
from millwright.llm.token_counts import count_tokens, read_vocabulary
from millwright.sources.folders import literal_path
from millwright.sources.inputs import input_path

CORPUS_TABLES = ("documents", "benchmark", "conversations")
BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one of the ``CORPUS_TABLES`` and set a session Arrow batch size suited to text, unless already configured.

    Several copies of each batch are held off-heap, and Spark's default batch size is intended for narrow rows.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "8000k")
    return spark.read.parquet(literal_path(input_path(data_dir, table)))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words seen in an earlier document, and return word counts and digests."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir), window=13)
    normalized_text = trim(regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using greedy word-piece tokenization with a 32,000-piece vocabulary."""
    counts = count_tokens(
        read_corpus(spark, data_dir),
        read_vocabulary(tokenizer_path(PIECES_FILE, tokenizer_dir)),
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on six of seven folds."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(2, folds=7)
    scores = score_documents(
        documents, train_language_model(documents.where(~held_out))
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document using dictionaries fitted on the labels from two of three folds."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(1, folds=3)
    predictions = identify_languages(
        documents, fit_dictionaries(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of lines found in ten or more documents, and return line counts and digests."""
    deduplicated = remove_repeated_lines(
        read_corpus(spark, data_dir), min_documents=10, keep_first=False
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token IDs and decoded text."""
    codec = BpeCodec(tokenizer_path(BPE_FILE, tokenizer_dir))
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    encoded = encode_documents(read_corpus(spark, data_dir), codec, decode_again=True)
    return encoded.select("doc_id", "n_tokens", *digests)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 4-word shingles and cluster by linking pairs within Hamming distance 4."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir), shingle=4, radius=4)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, with a count and digest of matched items."""
    result = find_contamination(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "benchmark"),
        window=10,
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
