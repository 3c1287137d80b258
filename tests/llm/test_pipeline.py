"""Tests for the pipeline on a synthetic corpus with one targeted case per stage."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparing import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS_BY_LANGUAGE = {
    "en": "the quick brown foxes jumping over that lazy sleeping hound while children watch closely".split(),
    "de": "der schnelle braune fuchs springt über jenen faulen schlafenden hund während kinder zusehen".split(),
}


def generate_text(seed: int, lang: str = "en", length: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS_BY_LANGUAGE[lang], k=length))


def write_corpus(spark, folder, rows) -> str:
    doc_rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in rows
    ]
    conflicting_columns = {
        name: lit("mine")
        for name in ("row", "score", "rejected", "kept_text", "fingerprint", "hits")
    }
    spark.createDataFrame(doc_rows, SCHEMA).withColumns(conflicting_columns).coalesce(
        2
    ).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(99, length=15))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (n, f"{generate_text(n, lang)}\nAll rights reserved", lang)
        for n, lang in enumerate(["en", "de"] * 6)
    ]
    rows += [
        (20, None, "en"),
        (21, "", None),
        (22, "1234 !!!", "de"),
        (23, "qqq", None),
    ]
    rows += [
        (30, generate_text(30, length=50_000), "en"),
        (31, generate_text(30, length=50_001), "en"),
        *[(32, generate_text(32), None)] * 2,
    ]
    rows += [
        (40, f"{generate_text(40)} {generate_text(99, length=12).upper()}", "en"),
        (None, generate_text(41), "en"),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_removes_expected_content_and_preserves_schema(
    spark, folder, tmp_path
):
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs_df = output_df
    assert list(dropped_ids.values()) == [[20, 21, 22, 23], [], [31, 32], [40]]
    rows = docs_df.collect()
    assert [row.doc_id for row in rows if "rights" in row.text] == [0]
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in rows
    )


def test_pipeline_tokenizes_retained_documents(spark, folder):
    rows = corpus_pipeline.run_pipeline(spark, folder).collect()
    assert {row.doc_id for row in rows} == {*range(12), 30, 32, None}
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, [])).collect()
        == []
    )
