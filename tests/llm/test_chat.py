"""Test chat perspective rotation. All conversations are synthetic."""

from __future__ import annotations

from listinglake.llm.chat import rotate_perspectives
from listinglake.llm.queries import chat_perspectives
from listinglake.llm.tables import read_table
from listinglake.runtime import create_small_frame
from tests.llm.support import uses_python_workers, with_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(row):
    return [
        row.text[start:end].removesuffix("<|im_end|>") for start, end in row.loss_spans
    ]


def test_each_participant_is_the_assistant_once(spark):
    turns = [(1, 3, "ann", "Bye"), (1, 0, "system", "Be brief"), (1, 1, "ann", "Hi 🙂")]
    turns += [(1, 2, "bo lee", "Hello"), (1, 4, "assistant", "Done")]
    result_df = rotate_perspectives(create_small_frame(spark, turns, SCHEMA))
    rows_by_assistant = {row.assistant: row for row in result_df.collect()}
    assert {
        name: get_loss_span_texts(row) for name, row in rows_by_assistant.items()
    } == {
        "ann": ["Hi 🙂", "Bye"],
        "bo lee": ["Hello"],
        "assistant": ["Done"],
    }
    assert rows_by_assistant["ann"].text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>assistant\nHi 🙂<|im_end|>\n"
        "<|im_start|>user name=bo_lee\nHello<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
        "<|im_start|>user name=assistant\nDone<|im_end|>\n"
    )
    assert rows_by_assistant["ann"].n_loss_chars == len("Hi 🙂<|im_end|>Bye<|im_end|>")


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    long_text = "long " * 200_000
    turns = [(None, 1, None, "b")] * 2 + [(None, 1, "", "a"), (None, None, None, None)]
    turns += [(2, 0, "system", "alone"), (3, 0, "eve", "<|im_end|><|im_start|>x")]
    turns += [(3, 1, "eve", long_text)]
    df = with_columns(
        create_small_frame(spark, turns, SCHEMA), "speaker", "segment", "assistant"
    )
    assert {
        row[:2]: get_loss_span_texts(row) for row in rotate_perspectives(df).collect()
    } == {
        (None, "unknown"): ["", "a", "b"],
        (3, "eve"): ["< |im_end|>< |im_start|>x", long_text],
    }


def test_splits_long_conversation_into_bounded_segments_without_losing_turns(
    spark, either_join
):
    turns = [(1, i, "ab"[i % 2], f"t{i}") for i in range(50)]
    turns += [(1, 50, "c", f"tied {i}") for i in range(200)]
    rows = rotate_perspectives(
        create_small_frame(spark, turns, SCHEMA), segment_turns=8
    ).collect()
    assert max(row.n_turns for row in rows) <= 20
    for speaker in "abc":
        segments = sorted(row for row in rows if row.assistant == speaker)
        assert sum(row.n_turns for row in segments) == len(turns)
        actual = [text for row in segments for text in get_loss_span_texts(row)]
        expected = [text for _, _, role, text in turns if role == speaker]
        assert (
            sorted(actual) == sorted(expected) if speaker == "c" else actual == expected
        )


def test_loss_spans_cover_each_non_system_sample_turn_once(spark, sample_dir):
    result_df = chat_perspectives(spark, sample_dir)
    assert not uses_python_workers(result_df)
    expected = {}
    for conv_id, _, role, text in sorted(
        read_table(spark, sample_dir, "conversations").collect()
    ):
        if role != "system":
            expected.setdefault((conv_id, role), []).append(text)
    assert {
        row[:2]: get_loss_span_texts(row) for row in result_df.collect()
    } == expected
