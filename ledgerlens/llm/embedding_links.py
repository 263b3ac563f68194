"""Near-duplicate embeddings: all pairs above a cosine threshold, by traversing two cover trees.

The vectors of a label are dealt into blocks, and each pair of blocks is one task's group. There,
each block gets nested levels of nodes: centres whose covering radius halves from level to level.
Both trees are walked down together. By the triangle inequality, two nodes are set aside when
their centres are further apart than the threshold plus both radii, and all their pairs are links
when the centres are closer than the threshold less both radii. What is left open is compared last,
vector by vector. Vectors that lie far apart from all others give the trees nothing to leave out.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import ensure_checkpoint_dir

BLOCK = 2_000
LEVELS = 6  # radii 1, 1/2, ... for vectors of length 1
LEAF = 8  # vectors of a node that isn't split any more
FANOUT = 64  # centres at most that a node is split by at once
COVERED = 0.1  # least share of a node that its centres must cover for the rest to be split further
MARGIN = 1e-7  # keeps rounding from deciding a bound


class Level(NamedTuple):
    """Nodes of one level: centres, covering radii and nodes above, and the node of each vector."""

    centres: np.ndarray
    reach: np.ndarray
    above: np.ndarray
    node: np.ndarray


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a @ b.T


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines(a, b), 0))


def split(vectors: np.ndarray, own: np.ndarray, radius: float) -> list[tuple[np.ndarray, bool]]:
    """Split a node, whose centre comes first, into nodes of the given radius, centres first again.

    The centres are further apart than the radius. Vectors that none of them covers stay together in a
    node of their own, so scattered vectors cost FANOUT distances each and not one to every other. With
    each node stands whether to split it further.
    """
    apart = distances(vectors[own[:FANOUT]], vectors[own])
    chosen = [0]
    for i in range(1, len(apart)):
        if apart[chosen, i].min() > radius:
            chosen.append(i)
    near = apart[chosen]
    part = np.where(near.min(axis=0) <= radius, near.argmin(axis=0), len(chosen))
    part[chosen] = np.arange(len(chosen))
    behind = np.ones(len(own), bool)
    behind[chosen] = False
    order = np.lexsort((behind, part))
    scattered = np.mean(part < len(chosen)) < COVERED
    starts = np.searchsorted(part[order], np.arange(1, part.max() + 1))
    return [
        (some, len(some) > LEAF and not (i == len(chosen) and scattered))
        for i, some in enumerate(np.split(own[order], starts))
    ]


def cover_levels(vectors: np.ndarray) -> list[Level]:
    """Nested levels of nodes, whose radii halve; the centres of a level stay centres below it."""
    nodes, radius, levels = [(np.arange(len(vectors)), len(vectors) > LEAF)], 1.0, []
    for _ in range(LEVELS):
        parts = [split(vectors, own, radius) if further else [(own, False)] for own, further in nodes]
        above = np.repeat(np.arange(len(nodes)), [len(x) for x in parts])
        nodes = [x for some in parts for x in some]
        node = np.empty(len(vectors), np.int64)
        node[np.concatenate([own for own, _ in nodes])] = np.repeat(np.arange(len(nodes)), [len(own) for own, _ in nodes])
        centres, reach = np.array([own[0] for own, _ in nodes]), np.zeros(len(nodes))
        to_centre = np.einsum("ij,ij->i", vectors, vectors[centres[node]])
        np.maximum.at(reach, node, np.sqrt(np.maximum(2 - 2 * to_centre, 0)))
        levels.append(Level(centres, reach, above, node))
        radius /= 2
    return levels


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which vectors of ``a`` and ``b``, all of length 1, have a cosine of ``threshold`` or more.

    Where ``b`` is ``a`` itself, each pair of nodes is compared once.
    """
    limit = math.sqrt(2 - 2 * threshold)
    links = np.zeros((len(a), len(b)), bool)
    one = cover_levels(a)
    two = one if b is a else cover_levels(b)
    open_pairs = np.ones((1, 1), bool)
    for p, q in zip(one, two):
        open_pairs = open_pairs[np.ix_(p.above, q.above)]
        if b is a:
            open_pairs = np.triu(open_pairs)
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        if not len(rows):
            break
        apart = distances(a[p.centres[rows]], b[q.centres[columns]])
        radii = p.reach[rows, None] + q.reach[columns]
        here = np.ix_(rows, columns)
        whole = np.zeros_like(open_pairs)
        whole[here] = open_pairs[here] & (apart + radii < limit - MARGIN)
        if whole.any():
            links |= whole[np.ix_(p.node, q.node)]
        open_pairs[here] &= ~whole[here] & (apart - radii <= limit + MARGIN)
    for node in np.flatnonzero(open_pairs.any(axis=1)):
        mine, others = np.flatnonzero(p.node == node), np.flatnonzero(open_pairs[node][q.node])
        links[np.ix_(mine, others)] |= cosines(a[mine], b[others]) >= threshold
    return links | links.T if b is a else links


def group_links(ids: np.ndarray, vectors: np.ndarray, second: np.ndarray, threshold: float) -> tuple:
    """For vectors of one or two blocks: links across the blocks, and the least id that they reach."""
    a, b = np.flatnonzero(~second), np.flatnonzero(second)
    if len(b):
        links = linked(vectors[a], vectors[b], threshold)
    else:
        b, own = a, vectors[a]
        links = linked(own, own, threshold)
        np.fill_diagonal(links, False)
    counts = np.zeros(len(ids), np.int64)
    counts[a] = links.sum(axis=1)
    if b is not a:
        counts[b] = links.sum(axis=0)
    least, top = ids.copy(), np.iinfo(np.int64).max
    while True:
        before = least.copy()
        least[a] = np.minimum(least[a], np.where(links, least[b], top).min(axis=1, initial=top))
        least[b] = np.minimum(least[b], np.where(links.T, least[a], top).min(axis=1, initial=top))
        if (before == least).all():
            return counts, least


def similar_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is ``threshold`` or more.

    Returns one row per vector: vec_id, n_links (vectors linked directly), component_id (the least
    vec_id that links reach) and kept (whether that is the vector itself). Vectors that are null,
    empty or zero, hold null or non-finite numbers, or have no label, are linked with nothing; so are
    vectors of different dimensions. vec_id must be unique and not null.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    filled = F.exists("embedding", lambda x: x != 0)
    usable = (
        embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad & filled)
        .select("vec_id", "label", F.size("embedding").alias("width"), F.col("embedding").cast("array<double>"))
    )
    sizes = usable.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = (
        usable.join(sizes, ["label", "width"]).withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "label", "width", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).alias("second"), "vec_id", "embedding",
        )
    )

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group["vec_id"].to_numpy()
        second = group["second"].to_numpy()
        if group["low"][0].as_py() != group["high"][0].as_py() and (second.all() or not second.any()):
            counts, least = np.zeros(len(ids), np.int64), ids  # the other block is empty
        else:
            flat = pa.chunked_array(group["embedding"]).combine_chunks().flatten().to_numpy()
            vectors = flat.reshape(len(ids), -1)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            counts, least = group_links(ids, vectors, second, threshold)
        return pa.table({"vec_id": ids, "n_links": counts, "reached": least})

    found = dealt.groupBy("label", "width", "low", "high").applyInArrow(
        link, "vec_id long, n_links long, reached long"
    ).where("n_links > 0").checkpoint()
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (
        embeddings.select("vec_id").join(counts, "vec_id", "left")
        .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"))
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings of each label whose cosine is 0.93 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
