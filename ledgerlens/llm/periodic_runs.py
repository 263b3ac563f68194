"""Find and collapse periodic runs of words: stretches that repeat one phrase three times or more.

A run holds a Lyndon root: the longest Lyndon word at some place, under the order of the words or
under the reverse order. Baier's grouping, the first phase of his suffix sorter, yields the length of
the longest Lyndon word at every place, and so all roots. Each root is then extended to both sides as
far as words one period apart are equal.

Every eight words of a run stand in the text twice or more. So texts are cut first where no repeated
eight words reach, and the grouping works through what is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.spans import Texts, Words, mix, pieces, text_bytes, words

LEAST_WORDS = 24
LEAST_PERIODS = 3
PROBE = 8  # any so many words of a run of LEAST_WORDS stand in it twice
COLUMNS = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string, collapsed string"
)


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Places are grouped by their Lyndon word as known so far. Groups are taken from the highest word
    down. Each place of the group extends the word of the nearest place before it that lies in a lower
    group; places whose words grow alike move into a new group just above their old one.
    """
    n = len(symbols)
    _, group = np.unique(symbols, return_inverse=True)
    members: list[list[int]] = [x.tolist() for x in np.split(
        np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1]
    )]
    group, lengths = group.tolist(), [1] * n
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    above[-1] = -1
    nearest = list(range(n + 1))  # place i - 1 at i, or what leads to the nearest one in a group still to come
    current = len(members) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = []
        for i in own:
            nearest[i + 1] = i
        grown: dict[int, int] = {}
        for i in own:
            place = at = i
            while nearest[place] != place:
                place = nearest[place]
            while at != place:
                nearest[at], at = place, nearest[at]
            if place:
                grown[place - 1] = grown.get(place - 1, 0) + 1
        if grown:
            size, moved = lengths[own[0]], {}
            for i, times in grown.items():
                lengths[i] += times * size
                moved.setdefault((group[i], times), []).append(i)
            for old, times in sorted(moved, reverse=True):
                new, higher = len(members), above[old]
                members.append(moved[old, times])
                below.append(old)
                above.append(higher)
                above[old] = new
                if higher >= 0:
                    below[higher] = new
                for i in members[new]:
                    group[i] = new
        current = below[current]
    return np.array(lengths, np.int64)


class Extensions:
    """How far two stretches of a sequence agree, from names for all its windows of 1, 2, 4, ... words."""

    def __init__(self, symbols: np.ndarray):
        self.names = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
        while (size := 1 << len(self.names)) <= len(symbols):
            last = self.names[-1].astype(np.int64)
            pairs = last[: len(symbols) - size + 1] << 32 | last[size // 2 :][: len(symbols) - size + 1]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from a and b on, where a < b."""
        far = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            fits = b + far < len(names)
            same = np.flatnonzero(fits)[names[(a + far)[fits]] == names[(b + far)[fits]]]
            far[same] += 1 << level
        return far

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words before a and b, where a < b."""
        far = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, size = self.names[level], 1 << level
            fits = a - far >= size
            same = np.flatnonzero(fits)[names[(a - far)[fits] - size] == names[(b - far)[fits] - size]]
            far[same] += size
        return far


def runs_of(symbols: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All maximal runs as rows (start, length, period), sorted, of ``least`` words and three periods or more."""
    same, found = Extensions(symbols), []
    for ordered in (symbols, ~symbols):
        period = lyndon_lengths(ordered)
        start = np.arange(len(symbols))
        before = same.backward(start, start + period)
        length = before + period + same.forward(start, start + period)
        kept = length >= np.maximum(least, LEAST_PERIODS * period)
        found.append(np.stack([start - before, length, period], axis=1)[kept])
    return np.unique(np.concatenate(found), axis=0)


def repeating_stretches(found: Words) -> Iterator[tuple[int, int]]:
    """Where in the words of several texts runs can lie: first and last word of each such stretch."""
    n = len(found.hashes)
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    if n < LEAST_WORDS:
        return
    probes = text[: n - PROBE + 1].astype(np.uint64)
    for i in range(PROBE):
        probes = mix(probes * np.uint64(0x9E3779B97F4A7C15) + found.hashes[i : i + len(probes)])
    order = np.argsort(probes, kind="stable")
    equal = np.flatnonzero(probes[order[1:]] == probes[order[:-1]])
    repeated = np.zeros(len(probes), bool)
    repeated[order[equal]] = repeated[order[equal + 1]] = True
    repeated &= text[: len(probes)] == text[PROBE - 1 :]
    at = np.flatnonzero(repeated)
    if not len(at):
        return
    gaps = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0))
    for first, last in zip(at[np.append(0, gaps + 1)], at[np.append(gaps, len(at) - 1)] + PROBE):
        if last - first >= LEAST_WORDS:
            yield int(first), int(last)


def text_runs(found: Words) -> dict[int, list[np.ndarray]]:
    """The runs of each text that has any, with starts counted from its first word."""
    out: dict[int, list[np.ndarray]] = {}
    for first, last in repeating_stretches(found):
        runs = runs_of(np.unique(found.hashes[first:last], return_inverse=True)[1])
        if len(runs):
            text = int(np.searchsorted(found.bounds, first, "right")) - 1
            out.setdefault(text, []).append(runs + np.array([first - found.bounds[text], 0, 0]))
    return out


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find the periodic runs of each text's words, and drop what repeats in them.

    A run is a stretch of at least 24 words and three periods that no neighbouring word extends; its
    period is the smallest. White space separates words, and case counts. Returns doc_id, n_runs, the
    start (word number), length, period and exponent_milli (1000 * length / period, rounded down) of
    the run with the most periods (of equals, the first and then that with the smallest period), and
    digests of the list of runs and of the collapsed text. ``collapsed`` is that text: the words joined
    by a space, without those of a run after its first period. Without runs the four columns are null. A text
    that is null, empty or blank has no words. Each row gives one row; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part in pieces(text_bytes(batch.column(1))):
                rows = zip(*_collapsed(part))
                columns = [batch.column(0)[first:last], *map(list, rows)]
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, _KINDS)], _NAMES)

    return documents.select("doc_id", "text").mapInArrow(find, COLUMNS)


_NAMES = [x.split()[0] for x in COLUMNS.split(", ")]
_KINDS = [pa.int64() if x.endswith("long") else pa.string() for x in COLUMNS.split(", ")]


def _collapsed(part: Texts) -> Iterator[tuple]:
    found = words(part, fold=False)
    runs = text_runs(found)
    for text, n in enumerate(np.diff(found.bounds).tolist()):
        own, best, listed = (), (None,) * 4, b""
        if text in runs:
            own = np.concatenate(runs[text])
            own = own[np.lexsort((own[:, 2], own[:, 0]))]
            start, length, period = own.T
            edges = np.zeros(n + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            kept = np.cumsum(edges[:-1]) == 0
            top = own[0]
            for run in own[1:]:
                if int(run[1]) * int(top[2]) > int(top[1]) * int(run[2]):
                    top = run
            best = (*map(int, top), 1000 * int(top[1]) // int(top[2]))
            listed = "".join("%d,%d,%d\n" % tuple(x) for x in own.tolist()).encode()
        own_words = part.data[part.offsets[text] : part.offsets[text + 1]].tobytes().split()  # at the same bytes
        whole = b" ".join(compress(own_words, kept.tolist()) if text in runs else own_words)
        yield (len(own), *best, hashlib.sha256(listed).hexdigest(), hashlib.sha256(whole).hexdigest(), whole.decode())
