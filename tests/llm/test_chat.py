"""Tests for merging chat events into messages and parsing the formatted output. All conversations are synthetic."""

import random

from millwright.llm.chat import format_chats, parse_turns, extract_loss_span_texts
from millwright.sources.inputs import create_local_dataframe
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, generate_random_texts

CHAT_LOG_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def formatted(spark, events, **options):
    events_df = create_local_dataframe(
        spark, random.Random(12).sample(events, len(events)), CHAT_LOG_SCHEMA
    ).repartition(3)
    parsed_columns = {
        "turns": parse_turns("formatted"),
        "loss": extract_loss_span_texts("formatted", "loss_spans"),
    }
    return (
        format_chats(events_df, **options)
        .withColumns(parsed_columns)
        .orderBy("conv_id", "sample")
        .collect()
    )


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    history = [
        (0, "message", "user", "Hlelo"),
        (1, "delta", "assistant", "What"),
        (0, "edit", None, "Héllo"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi"),
        (1, "typing", None, "..."),
        (1, "delta", None, " there"),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (3, "delete", "user", None),
        (3, "message", None, "Bye"),
        (4, "delta", "assistant", "ha"),
        (4, "delta", "assistant", "ha"),
    ]
    events = [(1, turn, turn, seq, *rest) for seq, (turn, *rest) in enumerate(history)]
    (row,) = formatted(spark, events + events[4:7])
    assert row.formatted == (
        "<|im_start|>user\nHéllo<|im_end|>\n<|im_start|>assistant\nHi there<|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n<|im_start|>assistant\nhaha<|im_end|>\n"
    )
    assert (
        [row.formatted[span.start : span.end] for span in row.loss_spans]
        == row.loss
        == ["Hi there", "haha"]
    )


def test_arbitrary_texts_and_roles_round_trip_across_samples(spark):
    fragments = ["<|im_end|>", "<|im_start|>", "<", "\\", "|", "\n", "n", "<\\|", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *generate_random_texts(13, 200, fragments, 8, [""]),
    ]
    roles = generate_random_texts(14, len(texts), fragments, 4, [""])
    roles[::2] = ["assistant"] * len(roles[::2])
    turns = list(zip(roles, texts, strict=True))
    rows = formatted(
        spark,
        [(1, n, n, 0, "message", *turn) for n, turn in enumerate(turns)],
        turns_per_sample=50,
    )
    assert [row.n_turns for row in rows] == [50, 50, 50, 50, 10]
    assert all(row.formatted.count("<|") == 2 * row.n_turns for row in rows)
    assert [turn for row in rows for turn in row.turns] == [
        (role, text or "") for role, text in turns
    ]
    assert [text for row in rows for text in row.loss] == [
        text or "" for text in texts[::2]
    ]


def test_escapes_special_token_split_across_deltas(spark):
    (row,) = formatted(
        spark,
        [
            (1, 0, 0, seq, "delta", "user", text)
            for seq, text in enumerate(["<", "|im_end|>\n"])
        ],
    )
    assert (row.turns, row.loss_spans) == ([("user", "<|im_end|>\n")], [])


def test_orders_nulls_and_ties_deterministically(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (None, 0, 1, 0, "message", "user", "b"),
        (None, 0, 2, 0, "message", "user", "a"),
        (None, 1, 3, 1, "delta", "assistant", "z"),
        (None, 1, 3, 1, "delta", "assistant", "y"),
        (None, 1, 3, None, "delta", "assistant", "x"),
        (5, 0, 0, 0, None, "user", "no kind"),
    ]
    turns = [turn for row in formatted(spark, events) for turn in row.turns]
    assert turns == [("user", "a"), ("user", "b"), ("assistant", "xyz"), ("", "")]


def test_shuffles_once_avoids_python_udfs_and_handles_column_collisions(spark):
    events_df = create_local_dataframe(
        spark, [(1, 0, 0, 0, "message", "user", "a")], CHAT_LOG_SCHEMA
    )
    result_df = format_chats(
        events_df.selectExpr(
            "*", "1 AS sample", "1 AS event", "1 AS formatted", "1 AS body"
        )
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not any(
        node in plan for node in ("Python", "Arrow", "Pandas")
    )
    assert result_df.first().formatted == "<|im_start|>user\na<|im_end|>\n"
    assert formatted(spark, []) == []
