"""Tests for language identification on held-out documents and edge cases."""

from millwright.llm.jobs import language_predictions, read_corpus
from millwright.llm.languages import fit_dictionaries, identify_languages
from tests.llm.corpus import collect_sorted_by_id, numbered

ENGLISH_TEXT = (
    "the quick brown fox jumps over that lazy sleeping hound while children watch"
)
GERMAN_TEXT = "der schnelle braune fuchs springt über jenen faulen schlafenden hund während kinder zusehen"


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_high_accuracy_and_low_rejection_rate_on_held_out_documents(spark, data_dirs):
    labels_df = read_corpus(spark, data_dirs["typical"]).select("doc_id", "lang")
    rows = (
        language_predictions(spark, data_dirs["typical"])
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows)
    assert sum(row.rejected for row in rows) < 0.02 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_uses_full_text_and_rejects_low_margin_predictions(spark):
    dictionaries = fit_dictionaries(
        labelled(
            spark,
            [("en", ENGLISH_TEXT), ("en", None), ("de", GERMAN_TEXT), (None, "xyz")],
        )
    )
    mostly_german = f"{ENGLISH_TEXT} " * 200 + f"{GERMAN_TEXT} " * 5000
    texts = [ENGLISH_TEXT.upper(), mostly_german, "qqq", None, "", "12 + 3 ²"]
    actual = collect_sorted_by_id(
        identify_languages(numbered(spark, texts), dictionaries)
    )
    assert [(row.lang_pred, row.rejected) for row in actual[:2]] == [
        ("en", False),
        ("de", False),
    ]
    assert [(row.lang_pred, row.score, row.rejected) for row in actual[2:]] == [
        ("en", 0, True),
        *[("und", 0, True)] * 3,
    ]


def test_dictionaries_ignore_duplicates_and_row_order(spark):
    rows = [("en", word) for word in ENGLISH_TEXT.split()]
    dictionaries = fit_dictionaries(labelled(spark, rows), sample_documents=4)
    assert dictionaries == fit_dictionaries(
        labelled(spark, rows[::-1] + rows[:1] * 50), sample_documents=4
    )
    assert len(dictionaries["en"].split()) <= 4


def test_handles_one_or_zero_languages(spark):
    docs_df = numbered(spark, ["word"])
    null_text_dictionaries = fit_dictionaries(labelled(spark, [("en", None)]))
    assert identify_languages(docs_df, null_text_dictionaries).first()[2:] == (
        "en",
        1.0,
        False,
    )
    assert identify_languages(docs_df, fit_dictionaries(labelled(spark, []))).first()[
        2:
    ] == ("und", 0.0, True)
