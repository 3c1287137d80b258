"""From raw documents to training tokens: language ID, line dedup, near-dedup, decontamination and encoding.

Every stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns, regardless of name. Null text is treated as empty, repeated rows are treated
as duplicates, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct

from millwright.llm.bpe import BpeCodec, encode_documents
from millwright.llm.decontamination import find_contamination
from millwright.llm.jobs import BPE_FILE, read_corpus, tokenizer_path
from millwright.llm.languages import fit_dictionaries, identify_languages
from millwright.llm.lines import remove_repeated_lines
from millwright.llm.simhash import drop_near_duplicates
from millwright.scratch import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose best language match does not clearly beat the runner-up."""
    predictions = identify_languages(_nest_input_columns(docs), fit_dictionaries(docs))
    return predictions.where(~col("rejected")).select("row.*")


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in ten or more documents, keeping the first occurrence. No documents are dropped."""
    deduplicated = remove_repeated_lines(
        _nest_input_columns(docs), min_documents=10, keep_first=True
    )
    updated_cols = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("long"),
    }
    return deduplicated.select(
        [updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (linked by SimHash distance <= 4)."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    flagged = find_contamination(
        _nest_input_columns(docs), read_corpus(spark, sf_dir, "benchmark"), window=10
    )
    return flagged.where(~col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids and the SHA-256 digest of its decoded text."""
    encoded = encode_documents(
        docs, BpeCodec(tokenizer_path(BPE_FILE)), decode_again=True
    )
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that an operator's output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
