"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from orderloom.llm.chat import ChatTemplate, expand_replies
from orderloom.llm.queries import chat_checksums
from tests.llm.support import (
    PYTHON_OPERATOR_PATTERN,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

CONTROL_TOKENS = (
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
    "</s>",
    "[INST]",
    "[/INST]",
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def format_turns(*turns):
    return "".join(
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in turns
    )


def brute_force(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def generate_adversarial_texts(count):
    rng = random.Random(0)
    fragments = [
        *CONTROL_TOKENS,
        "<",
        "[",
        "\\",
        "|im_end|>",
        "/s>",
        "INST]",
        "<|im_",
        "end|>",
        "$1",
        "\n",
        "é😀",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(count)]


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [("system", "é"), ("user", "hi"), ("assistant", "😀 yes")]
    turns += [("user", "and?"), ("assistant", ""), ("user", "unanswered")]
    rows = [(1, turn, *message) for turn, message in enumerate(turns)][::-1]
    examples = expand_replies(make_turns_df(spark, rows)).orderBy("example").collect()
    assert [row.text for row in examples] == [
        format_turns(*turns[:count]) for count in (3, 5, 6)
    ]
    assert [
        row.loss_start and row.text[row.loss_start : row.loss_end] for row in examples
    ] == ["😀 yes", "", None]
    assert [row.is_last for row in examples] == [False, False, True]


def test_escapes_all_control_tokens_and_round_trips(spark):
    template = ChatTemplate()
    plain_text = r"a < b, x[0] \n <b> \\"
    texts = spark.createDataFrame(
        [(text,) for text in [plain_text, *generate_adversarial_texts(2000)]],
        "text string",
    )
    escaped_col = template.escape(col("text"))
    for text, escaped, unescaped in texts.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            token in escaped for token in CONTROL_TOKENS
        )
        assert text != plain_text or escaped == plain_text


@pytest.mark.usefixtures("small_limits")
class TestWithALongConversation:
    def test_parts_concatenate_to_full_examples(self, spark):
        turns = [
            ("assistant" if turn % 3 == 2 and not 20 < turn < 40 else "user", str(turn))
            for turn in range(90)
        ]
        rows = [(1, turn, *message) for turn, message in enumerate(turns)]
        parts = (
            expand_replies(make_turns_df(spark, rows), turns_per_part=7)
            .orderBy("example", "part")
            .collect()
        )
        reply_indices = [
            index for index, (role, _) in enumerate(turns) if role == "assistant"
        ]
        texts = [
            "".join(row.text for row in parts if row.example == example)
            for example in range(len(reply_indices) + 1)
        ]
        assert texts == [
            *(format_turns(*turns[: index + 1]) for index in reply_indices),
            "",
        ]
        assert [
            int(row.text[row.loss_start : row.loss_end])
            for row in parts
            if row.loss_end
        ] == reply_indices
        assert max(row.text.count("<|im_end|>") for row in parts) == 7

    def test_edge_case_and_adversarial_turns_round_trip(self, spark):
        rng = random.Random(1)
        roles = ["user", "assistant", "assistant", None, "Assistant", "<|im_sep|>", "<"]
        rows = [
            (
                rng.choice([None, 1, 1, rng.randrange(90)]),
                rng.choice([None, *range(9)]),
                rng.choice(roles),
                text,
            )
            for text in [
                *generate_adversarial_texts(600),
                None,
                None,
                generate_text(30_000, 1),
            ]
        ]
        rows += rows[:50]
        report = chat_checksums(
            with_conflicting_columns(make_turns_df(spark, rows), "example", "is_reply")
        )
        assert_same_rows(
            collect_rows(report.drop("formatted_chars", "n_replies")), brute_force(rows)
        )


def test_sample_conversations_round_trip_with_single_shuffle(spark, data_root):
    path = data_root / "sf0.01/conversations.parquet"
    report = chat_checksums(spark.read.parquet(str(path)))
    assert_same_rows(
        collect_rows(report.drop("formatted_chars", "n_replies")),
        brute_force(collect_rows(pq.read_table(path))),
    )
    assert (
        not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(report))
        and get_physical_plan(report).count(") Exchange") == 1
    )


def test_handles_empty_input_and_rejects_ambiguous_markers(spark):
    assert chat_checksums(make_turns_df(spark, [])).collect() == []
    for turn_end in ("<<end>>", "<s>>", "\n", "<\\>"):
        with pytest.raises(ValueError):
            ChatTemplate(turn_end=turn_end)
