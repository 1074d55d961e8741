"""All chat turns in these tests are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tabwright.llm.chat import ChatTemplate, format_conversations, parse_turns
from tabwright.llm.queries import chat_digests
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MARKER_TOKENS = ["<s>", "</s>", "<\\/s>", "<\\\\s>", "[TEXT]", "[MORE]", "[/INST]"]
MARKER_TOKENS += ["<", "[", "s>", "\\", "$1", "\n", "\U0001f319"]


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        assistant_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, assistant_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        digests.append(
            (conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash)
        )
    return digests


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(table):
    rows = [
        (1, 3, "assistant", "b"),
        (1, 0, "user", "\U0001f319</s>"),
        (1, 2, "assistant", "a"),
        (1, 4, "user", None),
    ]
    formatted = "<s>user[TEXT]\U0001f319<\\/s></s><s>assistant[TEXT]a[MORE]b</s><s>user[TEXT]</s>"
    result = format_conversations(with_conflicting_columns(table(TURN_SCHEMA, rows)))
    assert not re.search("Python|Arrow|Join", get_executed_plan(result))
    assert result.collect() == [(1, 0, 1, formatted, [(41, 1), (48, 1)])]


def test_formatted_conversations_round_trip(table):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None, "", "</s>[TEXT]"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -300, *range(8)]),
            rng.choice(roles),
            text,
        )
        for text in (
            "".join(rng.choices(MARKER_TOKENS, k=rng.randrange(6))) or None
            for _ in range(600)
        )
    ]
    rows += [*rows[:20], (50, 0, "assistant", "long <s> " * 50_000)]
    rows += [(51, turn, "assistant", str(turn)) for turn in range(700)]
    assert_same_rows(
        chat_digests(table(TURN_SCHEMA, rows)).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_text_column_is_scanned_and_aggregated_once(spark, stored):
    path = stored(
        "turns", TURN_SCHEMA, [(turn // 300, turn, "user", "x") for turn in range(301)]
    )
    digests = chat_digests(spark.read.parquet(path))
    assert sorted(row.n_turns for row in digests.collect()) == [1, 300]
    final_plan = digests._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", final_plan)) == 1
    assert final_plan.count("partial_collect_list(turn") == 1


def test_escapes_control_strings_in_text(table):
    template = ChatTemplate(
        "<|im_start|>", "<|im_sep|>", "<|more|>", "<|im_end|>", reserved=("[INST]",)
    )
    text = "".join(template.controls) + "<\\|more|>"
    result = format_conversations(table(TURN_SCHEMA, [(1, 0, "user", text)]), template)
    formatted, turns = result.select(
        "formatted", parse_turns(F.col("formatted"), template)
    ).first()
    assert [formatted.count(control) for control in template.controls] == [
        1,
        1,
        0,
        1,
        0,
    ] and turns == [("user", text)]


def test_splits_long_conversation_into_segments(table):
    turns = table(TURN_SCHEMA, [(1, turn, "user", str(turn)) for turn in range(5)])
    segments = sorted(
        format_conversations(turns, segment_turns=2)
        .select("segment", "formatted")
        .collect()
    )
    assert [text for _, text in segments] == [
        "<s>user[TEXT]0[MORE]1",
        "[MORE]2[MORE]3",
        "[MORE]4</s>",
    ]


def test_text_and_loss_mask_are_independent_of_segment_size(table):
    rng = random.Random(1)
    turn_numbers = [None, -9, *range(12), 10**6, 10**12]
    rows = [
        (
            rng.choice([None, *range(9)]),
            rng.choice(turn_numbers),
            rng.choice(["assistant", None]),
            f"<s>{i}",
        )
        for i in range(150)
    ]

    def format_and_reassemble(segment_turns: int) -> dict:
        conversations = {}
        segments = format_conversations(
            table(TURN_SCHEMA, rows), segment_turns=segment_turns
        )
        for row in sorted(segments.collect(), key=lambda row: row.segment):
            text, spans = conversations.get(row.conv_id, ("", []))
            spans += [(len(text) + start, length) for start, length in row.loss_spans]
            conversations[row.conv_id] = text + row.formatted, spans
        return conversations

    assert (
        format_and_reassemble(1)
        == format_and_reassemble(5)
        == format_and_reassemble(10**13)
    )


@pytest.mark.parametrize(
    "markers", [{"start": "<"}, {"body": "<s>x"}, {"end": "<<e>"}, {"end": "<\\e>"}]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**markers)


def test_empty_input_returns_no_rows(table):
    assert chat_digests(table(TURN_SCHEMA, [])).count() == 0
