"""Tests for snapshot deduplication (against a brute-force reference) and chat formatting. All turns are synthetic."""

import random
from collections import Counter

import pytest

from skytally.llm.chats import format_chats, maximal_conversations
from tests.llm.support import collect_multiset, records


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string, part string, position string"
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_maximal_conversations_drops_prefixes(spark, part_turns):
    rng = random.Random(5)
    turn_choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = [tuple(rng.choices(turn_choices, k=rng.randint(1, 5))) for _ in range(200)]
    rows = [
        (conv_id, position * (1 + conv_id % 3) + conv_id % 2, *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    maximal_chats = {
        chat
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    actual = maximal_conversations(make_turns_df(spark, rows + rows[::7]), part_turns)
    assert collect_multiset(actual) == Counter(
        (chats.index(chat), chats.count(chat)) for chat in maximal_chats
    )


def test_format_chats_marks_assistant_turns_as_loss_spans(spark):
    long_text = "ü" * 300_000
    rows = [
        (1, 0, "user", "Hi"),
        (2, 0, "user", "Hi"),
        (2, 1, "assistant", "😀<|im_end|>"),
    ]
    rows += [(2, 5000, "assistant", long_text), (None, 0, "user", "x")]
    rows += [
        (3, None, None, None),
        (3, 0, "tool", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
    ]
    actual = {
        (row["conv_id"], row["part"]): row
        for row in records(format_chats(make_turns_df(spark, rows)))
    }
    assert {key: row["text"] for key, row in actual.items()} == {
        (
            2,
            0,
        ): "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n😀< |im_end|><|im_end|>\n",
        (2, 4): f"<|im_start|>assistant\n{long_text}<|im_end|>\n",
        (
            3,
            0,
        ): "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\na<|im_end|>\n<|im_start|>tool\nb<|im_end|>\n",
    }
    loss_texts = {
        key: [row["text"][span["start"] : span["stop"]] for span in row["loss_spans"]]
        for key, row in actual.items()
    }
    assert loss_texts == {
        (2, 0): ["😀< |im_end|><|im_end|>"],
        (2, 4): [f"{long_text}<|im_end|>"],
        (3, 0): [],
    }
