"""Toxic documents: a factorisation machine over hashed terms.

Pairs of terms have weights of their own. So an insult next to the mention of a group counts for
more than either would alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.factorization import Features, Machine, count_features, labelled_features, scored
from ledgerlens.llm.quality import held_out
from ledgerlens.llm.spans import Texts, mix, span_hashes, words
from ledgerlens.sources.tables import read_table

STEM = 5  # bytes
THRESHOLD = 0.3
EVIDENCE = 24.0  # one in a million for a feature without meaning

# Words of a term are runs of letters; everything else in ASCII separates them.
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def toxicity_features(texts: Texts) -> Features:
    """Words and their first bytes, which join the forms of a word, by the logarithm of their counts."""
    found = words(texts, SEPARATORS)
    n, counts = len(texts.offsets) - 1, np.diff(found.bounds)
    rows = np.repeat(np.arange(n), counts)
    stems = span_hashes(texts.data, found.starts, np.minimum(found.starts + STEM, found.ends), fold=True)
    x = count_features(np.concatenate([rows, rows]), np.concatenate([found.hashes, mix(stems + np.uint64(1))]), n)
    return x._replace(values=1 + np.log(x.values))


def train_toxicity(documents: DataFrame, labels: DataFrame) -> Machine:
    """A model of column label (1: toxic) of ``labels``, fitted on a bounded sample of its rows.

    Without labels, the model gives every document 0.5.
    """
    return Machine(EVIDENCE).fit(*labelled_features(documents, labels, toxicity_features))


def toxicity_scores(documents: DataFrame, model: Machine) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every document, null and empty texts too."""
    return scored(documents, model, toxicity_features)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(documents, labels.where(~held_out(4, 2)))
    return toxicity_scores(documents, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
