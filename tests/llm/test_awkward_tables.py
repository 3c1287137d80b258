"""Contract tests for all document operators: empty input, edge-case rows and column name collisions."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

from millwright.llm.bpe import BpeCodec, encode_documents
from millwright.llm.decontamination import find_contamination
from millwright.llm.fingerprints import fingerprint_documents
from millwright.llm.jobs import BPE_FILE, tokenizer_path
from millwright.llm.languages import identify_languages
from millwright.llm.lines import remove_repeated_lines
from millwright.llm.scoring import score_documents, train_language_model
from millwright.llm.simhash import drop_near_duplicates, near_duplicate_groups
from millwright.llm.substrings import remove_repeated_passages
from millwright.llm.token_counts import count_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, numbered

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "another"),
    (None, None),
    (None, "one"),
]
CONFLICTING_COLUMN_NAMES = "id digest key count row hashes lines root leader fingerprint n_words n_tokens score hits a.b".split()

OPERATORS = {
    "fingerprints": lambda spark: fingerprint_documents,
    "substrings": lambda spark: partial(remove_repeated_passages, window=1),
    "token_counts": lambda spark: partial(count_tokens, vocabulary=["one"]),
    "scoring": lambda spark: partial(
        score_documents, model=train_language_model(numbered(spark, ["one"]), 1)
    ),
    "languages": lambda spark: partial(
        identify_languages, dictionaries={"en": b" one ", "de": b" eins "}
    ),
    "lines": lambda spark: partial(remove_repeated_lines, min_documents=2),
    "bpe": lambda spark: partial(
        encode_documents, codec=BpeCodec(tokenizer_path(BPE_FILE))
    ),
    "simhash_groups": lambda spark: near_duplicate_groups,
    "simhash_dedup": lambda spark: drop_near_duplicates,
    "decontamination": lambda spark: partial(
        find_contamination, benchmark=numbered(spark, ["one"]), item_id="doc_id"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_column_collisions_and_empty_input(spark, name):
    operator = OPERATORS[name](spark)
    invalid_utf8_df = spark.range(20, 21, numPartitions=1).select(
        "id", lit(b"a\xff b\xc3").cast("string")
    )
    input_df = create_documents_df(spark, ROWS, partitions=1).union(invalid_utf8_df)
    expected_df = operator(input_df)
    rows = expected_df.drop("text").collect()
    assert len(rows) == len(ROWS) + 1 or name == "simhash_dedup"

    collision_df = operator(
        input_df.select(
            "*", *[lit("other").alias(column) for column in CONFLICTING_COLUMN_NAMES]
        )
    )
    assert len(set(collision_df.columns)) == len(collision_df.columns)
    assert_same_rows(
        collision_df.select(expected_df.drop("text").columns).collect(), rows
    )

    empty_df = operator(create_documents_df(spark, []))
    assert (empty_df.dtypes, empty_df.collect()) == (expected_df.dtypes, [])
