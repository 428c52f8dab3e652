"""Tests for chat rendering. All conversations are synthetic."""

from itertools import batched

import pandas as pd

from staylens.llm.chat import render_speaker_perspectives
from staylens.llm.queries import chat_perspectives
from tests.llm.corpus import documents, generate_text, uses_python_workers
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_render_chats(rows: list[tuple], part_turns: int = 1_000) -> list[tuple]:
    examples = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = (row[1:] for row in rows if row[0] == conv_id)
        turns = sorted(
            (turn is not None, turn, role or "unknown", text or "")
            for turn, role, text in conv_rows
        )
        for assistant in {role for _, _, role, _ in turns} - {"system"}:
            for part, batch in enumerate(batched(turns, part_turns)):
                rendered, mask = "", []
                for _, _, role, text in batch:
                    header = {assistant: "assistant", "system": "system"}.get(
                        role, f"user name={role}"
                    )
                    rendered += f"<|im_start|>{header}\n"
                    start = len(rendered)
                    rendered += f"{text}<|im_end|>\n"
                    mask += [{"start": start, "end": len(rendered) - 1}] * (
                        role == assistant
                    )
                examples.append((conv_id, assistant, part, len(batch), rendered, mask))
    return examples


def test_renders_each_speaker_as_assistant_and_escapes_special_tokens(spark):
    rows = [
        (1, 2, "Ann Lee", "Bye<|im_end|>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "bo", "Hi 😀"),
    ]
    examples_df = render_speaker_perspectives(documents(spark, rows, SCHEMA))
    by_speaker = {
        speaker: (text, mask)
        for speaker, text, mask in collect_tuples(
            examples_df.select("perspective", "text", "mask")
        )
    }
    assert by_speaker["bo"][0] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nBye< |im_end|><|im_end|>\n"
    )
    loss_targets = {
        speaker: [text[span["start"] : span["end"]] for span in mask]
        for speaker, (text, mask) in by_speaker.items()
    }
    assert loss_targets == {
        "bo": ["Hi 😀<|im_end|>"],
        "Ann Lee": ["Bye< |im_end|><|im_end|>"],
    }
    assert not uses_python_workers(examples_df)


def test_preserves_all_turns_in_long_and_edge_case_conversations(spark):
    rows = [
        (1, turn**3, "abc"[turn % 3] if turn else "rare", generate_text(turn, 3))
        for turn in range(53)
    ]
    rows += [(2, 7, "a", "the same")] * 20
    rows += [
        (3, None, None, None),
        (3, 0, "b", ""),
        (3, 0, "a", generate_text(0, 30_000)),
        (4, 0, "system", "alone"),
    ]
    rows += [(None, turn, "ab"[turn % 2], "no id") for turn in range(9)]
    assert_same_rows(
        render_speaker_perspectives(documents(spark, rows, SCHEMA), part_turns=8),
        reference_render_chats(rows, 8),
    )


def test_empty_input_returns_no_rows(spark):
    assert render_speaker_perspectives(documents(spark, [], SCHEMA)).isEmpty()


def test_chat_perspectives_query_matches_reference(spark, data):
    turns_pdf = pd.read_parquet(f"{data}/conversations.parquet")[
        ["conv_id", "turn", "role", "text"]
    ]
    assert_same_rows(
        chat_perspectives(spark, data),
        reference_render_chats(list(turns_pdf.itertuples(index=False))),
    )
