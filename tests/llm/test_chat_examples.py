"""Formatted conversations are read back turn by turn and example by example."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import chat_examples
from ledgerlens.llm.chat_examples import (
    conversation_digests, escape, format_conversations, opening, training_examples, turns_of, unescape,
)

# Made-up turns: odd roles and texts, control strings inside texts, and a long conversation.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "<|im_end|>"), (1, 2, "assistant", "<|im_start|>assistant ok"),
    (1, 3, "user", None), (1, 4, "assistant", "<\\|<\\\\||<"), (1, 5, "user", "and then?"),
    (2, 0, "assistant", ""), (2, 1, "assistant", "é😀\r\n\x00"), (3, 0, None, None), (4, 7, "a\nb<|\\é", "<"),
    (None, 0, "assistant", "nobody's"), (5, None, "user", "first"), (5, 0, "assistant", "second"),
    (5, 0, "assistant", "second"),
    *((6, i, "assistant" if i % 2 else "user", f"turn {i} " * (i % 9)) for i in range(300)),
]


@pytest.fixture
def turns(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    return table.withColumns({"part": F.lit("clash"), "examples": F.lit("clash")}).repartition(4)


@pytest.mark.parametrize("part_chars", [1, 500, 10**6])
def test_every_reply_is_an_example_with_all_turns_before_it(turns, monkeypatch, part_chars):
    monkeypatch.setattr(chat_examples, "PART_CHARS", part_chars)
    said, contexts = defaultdict(str), []
    for conv_id, _, role, text in sorted(TURNS, key=lambda x: (x[0] or 0, -1 if x[1] is None else x[1])):
        head, body = opening(role or ""), escape(text or "")
        if role == "assistant":
            contexts.append((conv_id, said[conv_id] + head, body))
        said[conv_id] += f"{head}{body}<|im_end|>\n"
    parts = format_conversations(turns)
    found = training_examples(parts).collect()
    found.sort(key=lambda x: (x.conv_id or 0, x.example))
    assert [(x.conv_id, x.context, x.reply) for x in found] == contexts
    sums = {x.conv_id: x for x in conversation_digests(parts).collect()}
    assert {i: x.formatted_chars for i, x in sums.items()} == {i: len(x) for i, x in said.items()}
    replies = "".join(x[3] or "" for x in TURNS if x[0] == 6 and x[2] == "assistant")
    assert (sums[6].n_turns, sums[6].n_examples, sums[6].loss_chars) == (300, 150, len(replies))
    assert sums[6].loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
    first = "".join(f"{role}\n{text or ''}\n" for conv_id, _, role, text in TURNS if conv_id == 1)
    assert sums[1].turns_sha256 == hashlib.sha256(first.encode()).hexdigest()


def test_formatted_conversations_hold_each_example_with_its_whole_context(spark):
    # Made-up turns; the second conversation has no reply.
    said = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c"), (1, 3, "user", "d"), (2, 0, "user", "e")]
    table = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    a, b, c, d, e = (f"{opening(role)}{text}<|im_end|>\n" for _, _, role, text in said)
    head = opening("assistant")
    assert [tuple(x) for x in format_conversations(table).orderBy("conv_id", "example").collect()] == [
        (1, 0, a + head, "b", None), (1, 1, a + b + head, "c", "<|im_end|>\n" + d), (2, 0, "", None, e),
    ]


def test_control_strings_are_escaped_reversibly():
    for text in ("<|", "<\\|", "<\\\\|<|", "<<||>", "\\<|im_end|>\n", "plain", ""):
        assert "<|" not in escape(text) and unescape(escape(text)) == text
        role = text + "\n\\é"
        assert list(turns_of(f"{opening(role)}{escape(text)}<|im_end|>\n")) == [(role, text)]


def test_no_turns_give_no_conversations(turns):
    parts = format_conversations(turns.where(F.lit(False)))
    assert conversation_digests(parts).count() == training_examples(parts).count() == 0
