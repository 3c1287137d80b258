"""Rebuilding chats from event logs and rendering them for training, in SQL functions only.

A log has the columns ``conv_id``, ``turn`` (the message's place in the conversation), ``message_id``, ``seq`` (the
order of events), ``kind``, ``role`` and ``text``. These kinds of event change a message; all others are ignored:

- ``message`` and ``edit`` set its text;
- ``delta`` appends streamed text;
- ``regenerate`` discards what was written and starts over with the event's text;
- ``delete`` removes the message, unless a later event sets its text again.

The log is shuffled once, by conversation and sample. A sample is a fixed range of turns, so a conversation of any
length spreads over many tasks and no row grows beyond one sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from millwright.functions.columns import ColumnOrName, as_column
from millwright.llm.frames import let, text_of

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_SAMPLE = 256

_STATE_CHANGE_KINDS = ("message", "edit", "regenerate", "delete")
_SAMPLE = ("conv_id", "sample")


def format_chats(
    events: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_sample: int = TURNS_PER_SAMPLE,
) -> DataFrame:
    """One row per ``conv_id`` and ``sample``, with ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    A turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``, with role and text escaped. The loss spans cover the
    texts of the trained roles, as half-open ranges from 0 of code points (``start``, ``end``) and of UTF-8 bytes
    (``byte_start``, ``byte_end``). A conversation's samples, in order, make up its whole rendering.

    A null text or role is empty, and a message has the last role that its events name. An event delivered twice
    counts once. Events without a ``seq`` come first, and ties go by kind, text and role. Messages without a turn
    come last, and those of one turn go by role and text. A null ``conv_id`` or ``message_id`` is an id like any
    other. Other columns are ignored, and a log without any remaining message gives no rows.
    """
    if turns_per_sample < 1:
        raise ValueError("turns_per_sample must be at least 1")
    event = struct(
        "seq",
        "kind",
        text_of("text").alias("text"),
        col("role").cast("string").alias("role"),
    )
    log = events.where(col("kind").isin("delta", *_STATE_CHANGE_KINDS)).select(
        "conv_id",
        sample_index("turn", turns_per_sample).alias("sample"),
        "turn",
        "message_id",
        event.alias("event"),
    )
    return _render_samples(_fold(log.repartition(*_SAMPLE)), trained_roles)


def sample_index(
    turn: ColumnOrName, turns_per_sample: int = TURNS_PER_SAMPLE
) -> Column:
    """The sample that a turn belongs to. Messages without a turn form the last one."""
    number = call_function("div", as_column(turn).cast("long"), lit(turns_per_sample))
    return coalesce(number, lit(2**63 - 1))


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|`` and ``<\\``, so that no control string remains and nothing is lost."""
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def parse_turns(formatted: ColumnOrName) -> Column:
    """Read a rendering back into ``array<struct<role, text>>``, unescaped."""

    def parse(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = replace(substr(header, lit(len(TURN_START) + 1)), lit("<\\n"), lit("\n"))
        return struct(
            unescape(role).alias("role"),
            unescape(substr(turn, F.length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse)


def extract_loss_span_texts(
    formatted: ColumnOrName, loss_spans: ColumnOrName
) -> Column:
    """The unescaped text under each loss span. It is cut by bytes, which unlike code points need no counting."""

    def cut(data: Column, span: Column) -> Column:
        return unescape(
            substr(
                data, span["byte_start"] + 1, span["byte_end"] - span["byte_start"]
            ).cast("string")
        )

    return let(
        as_column(formatted).cast("binary"),
        lambda data: transform(loss_spans, lambda span: cut(data, span)),
    )


def _fold(log: DataFrame) -> DataFrame:
    """The final role and text of each message: its last setting event, followed by the deltas after that."""
    events = col("events")
    last_set = col("last_set")
    setting_places = transform(
        events, lambda event, place: when(event["kind"] != "delta", place).otherwise(0)
    )
    return (
        log.groupBy(*_SAMPLE, "turn", "message_id")
        .agg(sort_array(collect_set("event")).alias("events"))
        .withColumn("last_set", array_max(setting_places))
        .where(events[last_set]["kind"] != "delete")
        .select(
            *_SAMPLE,
            "turn",
            text_of(try_element_at(array_compact(events["role"]), lit(-1))).alias(
                "role"
            ),
            array_join(F.slice(events["text"], last_set + 1, size(events)), "").alias(
                "text"
            ),
        )
    )


def _render_samples(messages: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    header = concat(
        lit(TURN_START), replace(escape(col("role")), lit("\n"), lit("<\\n")), lit("\n")
    )
    in_order = Window.partitionBy(*_SAMPLE).orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = []
    for prefix, length in (("", F.length), ("byte_", octet_length)):
        end = (F.sum(length("rendered")).over(so_far) - len(TURN_END)).cast("int")
        edges += [
            (end - length("body")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    turn = struct(
        struct(*edges).alias("span"),
        col("role").isin(*trained_roles).alias("trained"),
        "rendered",
    )
    return (
        messages.withColumn("body", escape(col("text")))
        .withColumn("rendered", concat(header, "body", lit(TURN_END)))
        .select(*_SAMPLE, turn.alias("turn"))
        .groupBy(*_SAMPLE)
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select(
            *_SAMPLE,
            size("turns").cast("long").alias("n_turns"),
            array_join("turns.rendered", "").alias("formatted"),
            F.filter("turns", lambda turn: turn["trained"])["span"].alias("loss_spans"),
        )
    )
