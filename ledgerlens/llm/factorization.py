"""Text classifiers by factorisation machines.

The score of a document is a bias, a weight for each of its features, and an interaction for each
pair of features: the dot product of their two short vectors. The interactions of all pairs
together take linear time, as half of (square of the sum less sum of the squares). Features are
hashed into a fixed number of buckets, so a model has a fixed size.

Only features that go with the label on their own get a weight. All but rare ones get a vector, since
two features may tell the label together that tell nothing alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encoded_words import ragged
from ledgerlens.llm.spans import Texts, pieces, text_bytes

BUCKETS = 1 << 17
RANK = 8
SAMPLE = 8_000  # labelled documents at most that a model is fitted on
EPOCHS = 8
LEAST_TEXTS = 10  # labelled texts that a feature must be in to take part in pairs, unless it tells the label alone
LENGTH = 3.0  # of a text's values within pairs, taken together


class Features(NamedTuple):
    """Features of several texts: text i has entries bounds[i] to bounds[i + 1]."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(17)) % np.uint64(BUCKETS)


def count_features(rows: np.ndarray, hashes: np.ndarray, texts: int) -> Features:
    """How often each text has each feature, from the texts and hashes of all occurrences."""
    keys = np.sort(rows.astype(np.uint64) * np.uint64(BUCKETS) + bucket_of(hashes))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(first, append=len(keys)).astype(np.float32)
    keys = keys[first]
    starts = np.arange(texts + 1, dtype=np.uint64) * np.uint64(BUCKETS)
    return Features((keys % np.uint64(BUCKETS)).astype(np.int32), counts, np.searchsorted(keys, starts))


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=np.float64)
    return out


class Machine:
    """A factorisation machine for labels 0 and 1."""

    def __init__(self, evidence: float = 10.83):
        self.evidence = evidence  # least chi-squared statistic of a feature that gets weights
        self.bias = 0.0
        self.weights = np.zeros(BUCKETS, np.float32)
        self.factors = np.zeros((BUCKETS, RANK), np.float32)
        self.paired = np.zeros(BUCKETS, bool)  # features that take part in pairs

    def _pair_values(self, x: Features) -> np.ndarray:
        """Values within pairs: square roots of shares, so that long texts don't outweigh short ones."""
        values = np.where(self.paired[x.buckets], x.values, 0)
        total = np.maximum(sums_by_text(values, x.bounds), 1e-9)
        return (LENGTH * np.sqrt(values / np.repeat(total, np.diff(x.bounds)))).astype(np.float32)

    def _parts(self, x: Features, pair_values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors[x.buckets] * pair_values[:, None]
        sums = sums_by_text(scaled, x.bounds)
        linear = sums_by_text(self.weights[x.buckets] * x.values, x.bounds)
        pairs = 0.5 * ((sums**2).sum(axis=1) - sums_by_text((scaled**2).sum(axis=1), x.bounds))
        return self.bias + linear + pairs, sums, scaled

    def _telling(self, x: Features, labels: np.ndarray) -> np.ndarray:
        """The buckets whose presence in a text goes with its label, by a chi-squared test."""
        n, positive = len(labels), labels.sum()
        own = np.repeat(labels, np.diff(x.bounds))
        having = np.bincount(x.buckets, minlength=BUCKETS)
        both = np.bincount(x.buckets, own, minlength=BUCKETS)
        spread = having * (n - having) * float(positive * (n - positive)) / max(n, 1)
        return (both * n - having * positive) ** 2 >= self.evidence * np.maximum(spread, 1e-9)

    def score(self, x: Features) -> np.ndarray:
        """The probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self._parts(x, self._pair_values(x))[0], -30, 30)))

    def fit(self, x: Features, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64) -> Machine:
        """Fit by gradient steps with a rate for each bucket; the order of texts follows a seed.

        Without labels, the model gives every text a score of 0.5.
        """
        if not len(labels):
            return self
        random = np.random.default_rng(11)
        telling = self._telling(x, labels)
        self.paired = telling | (np.bincount(x.buckets, minlength=BUCKETS) >= LEAST_TEXTS)
        kept = self.paired[x.buckets]
        x = Features(x.buckets[kept], x.values[kept], np.concatenate([[0], np.cumsum(kept)])[x.bounds])
        self.factors[self.paired] = random.normal(0, 0.05, (int(self.paired.sum()), RANK))
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        seen = np.full(BUCKETS, 1e-4), np.full((BUCKETS, RANK), 1e-4)
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for rows in np.array_split(order, -(-len(order) // batch)):
                some = take(x, rows)
                pair_values = self._pair_values(some)
                total, sums, scaled = self._parts(some, pair_values)
                errors = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[rows]
                sizes = np.diff(some.bounds)
                error = np.repeat(errors, sizes)
                steps = np.column_stack([
                    error * some.values * telling[some.buckets],
                    (error * pair_values)[:, None] * (np.repeat(sums, sizes, axis=0) - scaled),
                ])
                order_by = np.argsort(some.buckets, kind="stable")
                buckets, first = np.unique(some.buckets[order_by], return_index=True)
                if not len(buckets):
                    continue
                steps = np.add.reduceat(steps[order_by], first, axis=0)
                for values, past, step, rate, decay in (
                    (self.weights, seen[0], steps[:, 0], 0.2, 2e-6 * len(labels) / batch),
                    (self.factors, seen[1], steps[:, 1:], 0.05, 0.01),
                ):
                    step = step + decay * values[buckets]
                    past[buckets] += step**2
                    values[buckets] -= rate * step / np.sqrt(past[buckets])
                self.bias -= 0.05 * float(errors.mean())
        return self


def take(x: Features, rows: np.ndarray) -> Features:
    sizes = np.diff(x.bounds)[rows]
    at = ragged(x.bounds[:-1][rows], sizes)
    return Features(x.buckets[at], x.values[at], np.concatenate([[0], np.cumsum(sizes)]))


Extract = Callable[[Texts], Features]


def inputs(metadata: Sequence[str]) -> list[Column]:
    """The text of a document and a hash for each of its metadata columns; null is a value like others."""
    hashes = [F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata]
    return [F.col("text"), F.array(*hashes).cast("array<long>").alias("metadata")]


def with_metadata(x: Features, metadata: pa.ListArray) -> Features:
    """``x`` with a feature of value 1 for each metadata hash; each text has equally many."""
    hashes = metadata.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    each = len(hashes) // max(len(metadata), 1)
    if not each:
        return x
    ends = np.repeat(x.bounds[1:], each)
    return Features(
        np.insert(x.buckets, ends, bucket_of(hashes).astype(np.int32)), np.insert(x.values, ends, 1),
        x.bounds + np.arange(len(x.bounds)) * each,
    )


def extracted(batch: pa.RecordBatch, extract: Extract) -> Iterator[tuple[pa.Array, Features]]:
    """The first column and the features of a batch's documents, a bounded piece at a time."""
    for first, last, part in pieces(text_bytes(batch.column(1))):
        yield batch.column(0)[first:last], with_metadata(extract(part), batch.column(2)[first:last])


def labelled_features(
    documents: DataFrame, labels: DataFrame, extract: Extract, metadata: Sequence[str] = ()
) -> tuple[Features, np.ndarray]:
    """Features and labels of at most SAMPLE labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and label; rows with a null in either are left out. A doc_id that stands
    in several rows counts once for each pair of its document and label rows.
    """
    drawn = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, x in extracted(batch, extract):
                offsets = pa.array(x.bounds.astype(np.int32))
                yield pa.record_batch(
                    [label, pa.ListArray.from_arrays(offsets, pa.array(x.buckets)),
                     pa.ListArray.from_arrays(offsets, pa.array(x.values))],
                    ["label", "buckets", "values"],
                )

    rows = documents.select("doc_id", *inputs(metadata)).join(F.broadcast(drawn), "doc_id").select(
        F.col("label").cast("int"), "text", "metadata"
    ).mapInArrow(features, "label int, buckets array<int>, values array<float>").toArrow()
    columns = [rows[x].combine_chunks() for x in ("buckets", "values")]
    sizes = np.array([len(x) for x in columns[0]], np.int64)
    flat = [x.flatten().to_numpy(zero_copy_only=False) for x in columns]
    return Features(*flat, np.concatenate([[0], np.cumsum(sizes)])), rows["label"].to_numpy()


def scored(documents: DataFrame, model: Machine, extract: Extract, metadata: Sequence[str] = ()) -> DataFrame:
    """doc_id and score, the probability of label 1, of every row of ``documents``, repeated ones too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in extracted(batch, extract):
                yield pa.record_batch([ids, pa.array(shared.value.score(x))], ["doc_id", "score"])

    return documents.select("doc_id", *inputs(metadata)).mapInArrow(score, "doc_id long, score double")
