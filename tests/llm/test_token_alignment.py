"""Token alignment against a plain version that links tokens one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment
from ledgerlens.llm.token_alignment import merge, token_alignment as align

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")]
NAMES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def ends(ids, vocabulary):
    return [0, *np.cumsum(vocabulary.lengths[ids]).tolist()]


def expected(texts):
    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    sides, found = token_alignment.load(*PATHS), []
    for text in texts:
        if not text or "▁" in text:
            found.append(None)
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        at_a, at_b = ends(ids_a, sides.bytes_a), ends(ids_b, sides.bytes_b)
        both = sorted(set(at_a) & set(at_b))
        groups = [
            [",".join(str(x) for x, start in zip(ids, at) if i <= start < j) for ids, at in ((ids_a, at_a), (ids_b, at_b))]
            for i, j in zip(both, both[1:])
        ]
        links = [
            (x, y) for y, i, j in zip(ids_b, at_b, at_b[1:]) for x, k, m in zip(ids_a, at_a, at_a[1:]) if k < j and i < m
        ]
        found.append((len(ids_a), len(ids_b), len(groups), links, ";".join(map("|".join, groups))))
    counts = Counter(x for one in found if one for x in one[3])
    highest = Counter()
    for (_, b_id), n in counts.items():
        highest[b_id] = max(highest[b_id], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if one is None else (
            *one[:3], len(one[3]), sum(counts[x] == highest[x[1]] for x in one[3]), sum(counts[x] for x in one[3]),
            hashlib.sha256(one[4].encode()).hexdigest(),
        )
        for one in found
    ]


@pytest.fixture
def texts():
    """Made-up texts: odd ones, repeated ones and random mixtures of words and signs."""
    draw = random.Random(4)
    parts = ["unbelievable", "naïve", "  ", "\n", "日本", ";\r\n", "the", "THE", "42", "…", "😀", "\t", "it's", "a"]
    mixed = [" ".join(draw.choices(parts, k=draw.randrange(1, 60))) for _ in range(40)]
    odd = [None, "", " ", "  ", "\n", "a ", "▁", "x ▁ y", "<s> </s> <|endoftext|> <0x41>", "\x00\x07 b", "word " * 3000]
    return odd + mixed + mixed[:5]


def test_alignment_is_that_of_single_tokens(spark, texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)  # so that runs are merged in several rounds
    rows = [(i if i % 7 else None, x, "clash", i) for i, x in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, piece string, radix int").repartition(5)
    found = align(table, *PATHS).collect()
    assert Counter(tuple(x) for x in found) == Counter(
        (doc_id, *values) for (doc_id, *_), values in zip(rows, expected(texts), strict=True)
    )
    assert align(table.where(F.lit(False)), *PATHS).count() == 0


def test_remembered_chunks_never_alter_a_result(texts, monkeypatch):
    import pyarrow as pa

    from ledgerlens.llm.spans import text_bytes

    def documents(limit):
        monkeypatch.setattr(token_alignment, "MAX_KEPT", limit)
        aligner, out = token_alignment.Aligner(*PATHS), []
        for i in range(0, len(texts), 4):
            part = texts[i : i + 4]
            out.append(next(token_alignment.piece_runs(part, text_bytes(pa.array(part, pa.string())), aligner, 0)))
        return out

    assert documents(10) == documents(10**6)


def test_runs_are_merged_frame_by_frame():
    random_, total, runs = np.random.default_rng(1), Counter(), []
    for _ in range(9):
        keys = np.unique(random_.integers(0, 500, random_.integers(1, 300)).astype(np.uint64))
        counts = random_.integers(1, 9, len(keys))
        total.update(dict(zip(keys.tolist(), counts.tolist())))
        size = int(random_.integers(1, 40))
        runs.append(iter([(keys[i : i + size], counts[i : i + size]) for i in range(0, len(keys), size)]))
    got = [(k, n) for keys, counts in merge(runs) for k, n in zip(keys.tolist(), counts.tolist())]
    assert got == sorted(total.items())
