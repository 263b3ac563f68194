"""Format conversations for training: one example for every assistant turn, all earlier turns as its context.

Only the reply of an example is trained on. Every example is written out with its whole context, so the
output of a conversation grows with the square of its length.

Turns are formatted in parts, so a long conversation is shared among tasks until its examples are written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.workspace import stored

PART_CHARS = 1_000_000  # after so many characters a new part begins
BATCH_CHARS = 4_000_000  # examples are handed on when they have so many characters
TRAINED = "assistant"

_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

_SPAN = pa.struct([("context_end", pa.int32()), ("end", pa.int32())])
_PARTS = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("text", pa.string()),
    ("examples", pa.list_(_SPAN)),
])
_EXAMPLES = pa.schema([
    ("conv_id", pa.int64()), ("example", pa.int64()), ("context", pa.string()), ("reply", pa.string()),
    ("rest", pa.string()),
])


def escape(text: str) -> str:
    """Put a backslash before the bar of every ``<|``, so that no text can look like a control string."""
    return _MARK.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def opening(role: str) -> str:
    return f"<|im_start|>{escape(role.encode('unicode_escape').decode())}\n"


def turns_of(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    for role, said in _TURN.findall(text):
        yield unescape(role).encode().decode("unicode_escape"), unescape(said)


def formatted_parts(turns: DataFrame) -> DataFrame:
    """Format turns and join them to parts of conversations.

    Returns one row for each part: conv_id, part (ascending within a conversation), whole (whether it
    surely is the only part), text, and examples. These have, for each assistant turn, the characters
    of this part before its reply and up to its end.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        row, written, size = None, [], 0
        for batch in batches:
            done = []
            for conv_id, role, said in zip(*(batch[x].to_pylist() for x in ("conv_id", "role", "text"))):
                new = row is None or row["conv_id"] != conv_id
                if new or size >= PART_CHARS:
                    if row is not None:
                        # The first conversation of a task may have begun in another one.
                        row["text"], row["whole"] = "".join(written), row["whole"] and new
                        done.append(row)
                    row = {"conv_id": conv_id, "part": part, "whole": new and row is not None, "examples": []}
                    written, size, part = [], 0, part + 1
                head, said = opening(role), escape(said)
                if role == TRAINED:
                    start = size + len(head)
                    row["examples"].append({"context_end": start, "end": start + len(said)})
                written += [head, said, "<|im_end|>\n"]
                size += sum(map(len, written[-3:]))
            yield pa.RecordBatch.from_pylist(done, _PARTS)
        if row is not None:
            row["text"], row["whole"] = "".join(written), False
            yield pa.RecordBatch.from_pylist([row], _PARTS)

    filled = lambda name: F.coalesce(name, F.lit("")).alias(name)
    order = ["conv_id", "turn", "tie"]
    rows = turns.select("conv_id", "turn", filled("role"), filled("text")).withColumn("tie", F.xxhash64("role", "text"))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, "conv_id long, part long, whole boolean, text string, examples array<struct<context_end: int, end: int>>"
    )


def in_order(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The conversations of a single part, and those of several with their parts side by side."""
    cut = parts.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.where("whole"), cut


def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """The rows of all batches, each with whether a new conversation begins."""
    last: tuple | None = None
    for batch in batches:
        for row in batch.to_pylist():
            yield last != (row["conv_id"],), row
            last = (row["conv_id"],)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text), in the order of turn.

    Returns one row for each assistant turn: conv_id, example (from 0), context (all turns before it and
    its own opening), reply, and rest. The text to train on is context and reply together, with the loss
    on the reply alone. rest is what follows the last reply of a conversation, and null for the others.
    A conversation without replies has one row, in which rest is all of it and reply is null.

    A null role or text counts as empty, and rows without conv_id are one conversation. Turns with equal
    numbers, repeated ones included, all stay; a hash of role and text orders them. Other columns are
    ignored. A task holds the text of one conversation at a time.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        last, before, end, size = None, "", 0, 0
        for new, part in conversations_of(batches):
            if new:
                if last is not None:
                    done.append(last | {"rest": before[end:]})
                last = {"conv_id": part["conv_id"], "example": 0, "context": "", "reply": None}
                before, end = "", 0
            for x in part["examples"]:
                if last["reply"] is not None:
                    done.append(last)
                    last = last | {"example": last["example"] + 1}
                context, reply = before + part["text"][: x["context_end"]], part["text"][x["context_end"] : x["end"]]
                last = last | {"context": context, "reply": reply}
                end = len(context) + len(reply)
                size += end
                if size >= BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(done, _EXAMPLES)
                    done, size = [], 0
            before += part["text"]
            size += len(part["text"])
        if last is not None:
            done.append(last | {"rest": before[end:]})
        yield pa.RecordBatch.from_pylist(done, _EXAMPLES)

    # Parts are read twice, and where they are cut may differ each time that they are made.
    parts = in_order(stored(formatted_parts(turns), "conversations"))
    one, several = (
        x.mapInArrow(expand, "conv_id long, example long, context string, reply string, rest string") for x in parts
    )
    return one.union(several)


def training_examples(examples: DataFrame) -> DataFrame:
    """What formatted conversations have to train on: conv_id, example, context and reply."""
    return examples.where("reply IS NOT NULL").select("conv_id", "example", "context", "reply")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up each: its turns, and what its examples train on.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line break of each turn),
    n_examples, loss_chars and loss_sha256 (the replies of all examples, unescaped), and formatted_chars
    (of the conversation, once). The turns are those of its last example and what follows that.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "n_examples", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.string() if x.endswith("256") else pa.int64() for x in names]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []
        for new, example in conversations_of(batches):
            if new:
                if len(rows) == 1000:
                    yield finished(rows)
                    rows = []
                rows.append([example["conv_id"], 0, hashlib.sha256(), 0, 0, hashlib.sha256(), 0])
            row = rows[-1]
            if example["reply"] is not None:
                reply = unescape(example["reply"])
                row[3] += 1
                row[4] += len(reply)
                row[5].update(reply.encode())
            if example["whole"] is not None:
                for role, said in turns_of(example["whole"]):
                    row[1] += 1
                    row[2].update(f"{role}\n{said}\n".encode())
                row[6] = len(example["whole"])
        yield finished(rows)

    def finished(rows: list[list]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        plain = [[x.hexdigest() for x in c] if kind == pa.string() else c for c, kind in zip(columns, kinds)]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(plain, kinds)], names)

    schema = ", ".join(f"{x} {'string' if x.endswith('256') else 'long'}" for x in names)
    whole = F.when(F.col("rest").isNotNull(), F.concat("context", F.coalesce("reply", F.lit("")), "rest"))
    rows = examples.select("conv_id", "example", "reply", whole.alias("whole"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "example").mapInArrow(sum_up, schema)
