"""Document quality: a factorisation machine over words, the structure of the text and metadata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.factorization import (
    Features, Machine, bucket_of, count_features, labelled_features, scored, sums_by_text,
)
from ledgerlens.llm.spans import Texts, mix, words
from ledgerlens.sources.tables import read_table

STEPS = 16  # bins of each structure feature


def byte_class(*ranges: tuple[str, str]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[ord(first) : ord(last) + 1] = True
    return table


UPPER = byte_class(("A", "Z"))
DIGIT = byte_class(("0", "9"))
SYMBOL = byte_class(("!", "+"), ("/", "/"), (":", "@"), ("[", "`"), ("{", "~"))
STOP = byte_class((",", "."))
LINE = byte_class(("\n", "\n"))


def quality_features(texts: Texts) -> Features:
    """Hashed words by their share of the text, and binned statistics of its structure."""
    found = words(texts)
    n = len(texts.offsets) - 1
    counts = np.diff(found.bounds)
    rows, per_word = np.repeat(np.arange(n), counts), np.maximum(counts, 1)
    x = count_features(rows, found.hashes, n)
    again = np.concatenate([[0], np.cumsum(found.hashes[1:] == found.hashes[:-1]), [0]])
    repeats = np.where(counts > 1, again[found.bounds[1:] - 1] - again[np.minimum(found.bounds[:-1], len(rows))], 0)
    length = np.diff(texts.offsets)
    share = lambda table: sums_by_text(table[texts.data].astype(np.int32), texts.offsets) / np.maximum(length, 1)
    letters = sums_by_text(found.ends - found.starts, found.bounds) / per_word
    statistics = [
        np.sqrt(share(UPPER)), np.sqrt(share(DIGIT)), np.sqrt(share(SYMBOL)), np.sqrt(share(STOP)),
        np.sqrt(share(LINE)), np.log2(length + 1) / 24, np.diff(x.bounds) / per_word, np.sqrt(repeats / per_word),
        letters / 16,
    ]
    steps = np.clip(np.stack(statistics, 1) * STEPS, 0, STEPS).astype(np.uint64)
    bins = bucket_of(mix(steps + np.arange(1, len(statistics) + 1, dtype=np.uint64) * np.uint64(1000)))
    ends = np.repeat(x.bounds[1:], len(statistics))
    return Features(
        np.insert(x.buckets, ends, bins.ravel().astype(np.int32)),
        np.insert(x.values / np.repeat(per_word, np.diff(x.bounds)), ends, 0.5).astype(np.float32),
        x.bounds + np.arange(n + 1) * len(statistics),
    )


def train_quality(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> Machine:
    """A model of column label (1: good) of ``labels``, fitted on a bounded sample of its rows.

    ``metadata`` names columns of ``documents``, such as the site or the type of a page, whose values
    are features too. Without labels, the model gives every document 0.5.
    """
    return Machine().fit(*labelled_features(documents, labels, quality_features, metadata))


def quality_scores(documents: DataFrame, model: Machine, metadata: Sequence[str] = ()) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document, null and empty texts too.

    ``metadata`` must be as it was in ``train_quality``.
    """
    return scored(documents, model, quality_features, metadata)


def held_out(divisor: int, remainder: int):
    """Rows set aside for tests, by the CRC-32 of their doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of the held-out third."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(documents, labels.where(~held_out(3, 1)))
    return quality_scores(documents, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
