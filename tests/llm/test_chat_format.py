"""Tests that formatted conversations parse back into their original turns. All test data is synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from epipanel.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from epipanel.llm.queries import chat_digests
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.texts import add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# Text ending in "|" overlaps the "||" closing delimiter, even though it contains no control string.
OVERLAPPING_TEMPLATE = ChatTemplate(
    "^", (("user", "U:", "||"), ("assistant", "A:", "||")), ("{", "}", "||")
)


def test_only_conflicting_content_is_escaped(table):
    turns = [(1, 0, "user", "a[0] < b && c"), (1, 1, "assistant", "é</s>[INST] [ok]")]
    [row] = format_conversations(table(TURNS_SCHEMA, turns)).collect()
    assert (
        row.formatted
        == "<s>[INST]a[0] < b && c[/INST][ANSWER]é&#60;/s>&#91;INST] [ok]</s>"
    )
    [(start, length)] = row.loss_spans
    assert (
        row.formatted.encode()[start : start + length].decode()
        == "é&#60;/s>&#91;INST] [ok]"
    )
    assert (row.n_turns, row.n_escaped) == (2, 1)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), OVERLAPPING_TEMPLATE],
    ids=["default", "overlapping closings"],
)
def test_adversarial_texts_and_roles_round_trip(table, template):
    rng = random.Random(11)
    fragments = [
        *template.controls,
        *template.escapes.values(),
        *"<[&#;]>/|s\n\\$😀",
        "INST",
        "38;",
        "&#",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (
            i // 4,
            i % 4,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(2000)
    ]
    parsed_df = format_conversations(table(TURNS_SCHEMA, turns), template).select(
        "conv_id",
        parse_turns(col("formatted"), template).alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans"), template).alias(
            "trained"
        ),
    )
    rows = parsed_df.collect()
    assert len(rows) == 500
    for row in rows:
        expected_turns = [
            turn[2:] for turn in turns[4 * row.conv_id : 4 * row.conv_id + 4]
        ]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.trained == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_chat_digests_handle_edge_case_turns(table):
    sorted_turns = [
        (None, 0, "user", "no conversation"),
        (1, 0, None, None),
        (1, 1, "assistant", "a tie"),
        (1, 1, "assistant", "a tie"),
        (1, 1, "assistant", "long [x] " * 200_000 + "&"),
        (1, 2, "assistant", "#91; is no escape across turns"),
        (1, None, "tool", ""),
    ]

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, conv_turns in (
        (conv_id, list(group))
        for conv_id, group in groupby(sorted_turns, lambda turn: turn[0])
    ):
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for *_, role, text in conv_turns
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )
    digests = chat_digests(
        add_conflicting_columns(table(TURNS_SCHEMA, sorted_turns[::-1]))
    )
    assert_rows_equal(digests.drop("formatted_chars"), expected)
    plan = get_executed_plan(digests)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert chat_digests(table(TURNS_SCHEMA, [])).collect() == []


def test_long_conversation_is_split_into_well_formed_parts(table):
    turns = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(250)]
    parts = format_conversations(table(TURNS_SCHEMA, turns), turns_per_part=100).sort(
        "part"
    )
    parsed_parts = [
        row[0] for row in parts.select(parse_turns(col("formatted"))).collect()
    ]
    assert list(map(len, parsed_parts)) == [100, 100, 50]
    assert [tuple(turn) for part in parsed_parts for turn in part] == [
        turn[2:] for turn in turns
    ]


@pytest.mark.parametrize("begin", ["", "&begin", "[INST]!"])
def test_rejects_ambiguous_template(begin):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(begin=begin)
