"""Convert multi-party conversations to chat training examples from each participant's perspective.

Each participant in turn takes the ``assistant`` role, and their messages count towards the loss.
Everyone else is a named ``user`` and is masked, as are system messages. Only built-in functions
are used, and the text is shuffled once, before it is replicated per participant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.expressions import let
from listinglake.operators.joins import join_salted

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML message format: ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name="


def rotate_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 512,
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) once per participant.

    A participant is a distinct ``role`` other than ``system``. The result has ``conv_id``,
    ``assistant`` (the participant), ``first_turn``, ``part``, ``n_turns``, the rendered ``text``,
    ``loss_spans`` and ``n_loss_chars``. Each span is a half-open range of zero-based code point
    offsets covering the text of one assistant message and its end marker.

    To bound row size, conversations are split every ``segment_turns`` turn numbers, and further
    when many rows share those numbers. No turns are dropped: concatenating a participant's rows,
    ordered by ``first_turn`` and ``part``, gives the full conversation.

    A null or empty role becomes ``unknown``, null text is treated as empty, null turns sort first,
    and rows with a null ``conv_id`` form one conversation. Ties on turn number are ordered by part,
    role and text, and identical rows are deduplicated. Markers inside a text or name are escaped
    with a space after their first character to prevent message injection. Empty input and
    conversations with only system messages produce no rows.
    """
    turn = F.col("turn").cast("long")
    turn_bucket = F.floor(F.greatest(turn, F.lit(0)) / segment_turns)
    turns = conversations.select(
        F.struct("conv_id", turn_bucket.alias("number")).alias("stretch"),
        turn.alias("turn"),
        F.coalesce(F.nullif("role", F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = _with_segments(turns, segment_turns)
    participants = turns.where(F.col("speaker") != SYSTEM).select(
        F.struct("stretch.conv_id").alias("dialogue"),
        F.col("speaker").alias("assistant"),
    )
    perspectives = (
        turns.select(F.struct("stretch.conv_id").alias("dialogue"), "segment")
        .distinct()
        .join(participants.distinct(), "dialogue")
    )
    segments = turns.groupBy("segment").agg(
        F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns")
    )
    messages = F.transform(
        "turns", lambda t: _render_message(t, F.col("assistant"), template)
    )
    return segments.join(perspectives, "segment").select(
        "segment.stretch.conv_id",
        "assistant",
        F.col("turns")[0]["turn"].alias("first_turn"),
        "segment.part",
        F.size("turns").alias("n_turns"),
        F.inline(F.array(let(messages, _build_example))),
    )


def _with_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add a ``segment`` key that splits oversized turn buckets. Struct keys are null-safe."""
    oversized = (
        turns.groupBy("stretch")
        .count()
        .withColumn("parts", F.ceil(F.col("count") / segment_turns))
        .where("parts > 2")
    )
    segment = F.struct(
        "stretch",
        F.when(F.col("parts").isNotNull(), F.col("turn")).alias("turn"),
        F.coalesce(F.pmod(F.xxhash64("speaker", "text"), "parts"), F.lit(0)).alias(
            "part"
        ),
    )
    return join_salted(turns, oversized, ["stretch"], "count", "left").withColumn(
        "segment", segment
    )


def _render_message(turn: Column, assistant: Column, template: ChatTemplate) -> Column:
    def escape_markers(text: Column) -> Column:
        for marker in (template.start, template.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    name = escape_markers(F.regexp_replace(turn["speaker"], r"\s", "_"))
    role = (
        F.when(turn["speaker"] == assistant, template.assistant)
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit(template.named_user), name))
    )
    return F.struct(
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
        F.concat(escape_markers(turn["text"]), F.lit(template.end)).alias("body"),
        (turn["speaker"] == assistant).alias("trained"),
    )


def _build_example(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(message["head"])
        end = start + F.length(message["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        with_span = F.array_append(acc["spans"], span)
        spans = F.when(message["trained"], with_span).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    def format_message(message: Column) -> Column:
        return F.concat(message["head"], message["body"], F.lit("\n"))

    def build_result(spans: Column) -> Column:
        n_loss_chars = F.aggregate(
            spans, F.lit(0), lambda n, span: n + span["end"] - span["start"]
        )
        return F.struct(
            F.array_join(F.transform(messages, format_message), "").alias("text"),
            spans.alias("loss_spans"),
            n_loss_chars.alias("n_loss_chars"),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_acc = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return let(
        F.aggregate(messages, initial_acc, accumulate_spans)["spans"], build_result
    )
