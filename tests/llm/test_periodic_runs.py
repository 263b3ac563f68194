"""Periodic runs against definitions that look at every place and period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.periodic_runs import collapse_runs, lyndon_lengths, runs_of


def plain_runs(words):
    """Maximal stretches of equal words one period apart, with their smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(24, 3 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_lyndon_words_end_before_the_next_smaller_suffix():
    draw = random.Random(1)
    for _ in range(500):
        row = [draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randrange(1, 40))]
        plain = [next((j for j in range(i, len(row)) if row[j:] < row[i:]), len(row)) - i for i in range(len(row))]
        assert lyndon_lengths(np.array(row)).tolist() == plain


def test_runs_are_those_of_every_period():
    draw = random.Random(2)
    for _ in range(200):
        row = []
        while len(row) < 150:
            phrase = [draw.randrange(3) for _ in range(draw.randrange(1, 12))]
            row += (phrase * draw.randrange(1, 9))[: draw.randrange(1, 80)]
        assert list(map(tuple, runs_of(np.array(row)).tolist())) == plain_runs(row)


def test_texts_lose_what_repeats(spark):
    """Made-up texts, some with phrases repeated up to and across their ends."""
    draw, phrase = random.Random(3), "one two three four"
    texts = [
        None, "", " \n", "word", "a " * 23, "a " * 24, "\ta" * 5000, f"{phrase} " * 6, f"{phrase} " * 5, phrase.upper() * 9,
        f"start {phrase} {phrase}\n{phrase}  {phrase} {phrase} {phrase} one two end", "x y " * 12 + "z " * 30,
        "b " * 12, "b " * 12, " ".join(f"w{i}" for i in range(9)) * 40,
    ]
    texts += [" ".join(draw.choices("abc", k=draw.randrange(400))) + " x y z" * draw.randrange(12) for _ in range(40)]
    rows = [(i, x, "clash", "clash") for i, x in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start string, collapsed string").repartition(3)
    found = {x.doc_id: x for x in collapse_runs(table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, row = plain_runs(words), found[i]
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        first = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (len(runs), *first)
        repeated = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert row.collapsed == " ".join(x for place, x in enumerate(words) if place not in repeated)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()
    assert collapse_runs(table.where(F.lit(False))).count() == 0
