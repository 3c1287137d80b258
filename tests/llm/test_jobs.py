"""Tests for the corpus jobs on a typical corpus, using reference SQL where available."""

import hashlib
import struct
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from millwright.llm import jobs
from tests.comparing import (
    assert_same_rows,
    assert_scalable_plan,
    collect_sorted_rows,
    get_sql_path,
)
from tests.llm.corpus import collect_sorted_by_id


@pytest.mark.parametrize(
    "job", [jobs.substring_dedup, jobs.line_dedup, jobs.benchmark_contamination]
)
def test_job_matches_reference_sql(spark, data_dirs, job):
    result_df = job(spark, data_dirs["typical"])
    assert_scalable_plan(result_df)
    with duckdb.connect() as connection:
        for table in jobs.CORPUS_TABLES:
            connection.read_parquet(
                f"{data_dirs['typical']}/{table}.parquet"
            ).create_view(table)
        expected = connection.sql(get_sql_path(job).read_text(encoding="utf-8"))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def test_token_digests_match_reference_tokenizer(spark, data_dirs):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path(jobs.BPE_FILE))
    expected = []
    for row in collect_sorted_by_id(jobs.read_corpus(spark, data_dirs["typical"])):
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        collect_sorted_rows(jobs.bpe_round_trip(spark, data_dirs["typical"]))
        == expected
    )


def test_every_document_has_at_least_one_token_per_word(spark, data_dirs):
    rows = jobs.word_piece_counts(spark, data_dirs["typical"]).collect()
    assert len(rows) == jobs.read_corpus(spark, data_dirs["typical"]).count()
    assert all(row.n_unknown <= row.n_words <= row.n_tokens for row in rows)


def test_language_model_training_excludes_held_out_fold(spark, data_dirs):
    rows = jobs.language_model_scores(spark, data_dirs["typical"]).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert {row.held_out for row in rows if row.n_known < row.n_tokens} == {True}
