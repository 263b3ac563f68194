"""Near-duplicate documents by b-bit MinHash, with every link confirmed on the full word sets.

1. Each document gets the minima of ``BANDS * ROWS`` hash functions over its shingles. Documents
   whose minima agree in all rows of a band become candidates. Only the low ``BITS`` bits of each
   minimum are kept, packed into 64-bit integers by their place in the minimum.
2. Equal shingle sets are one class from then on.
3. Within each bucket of candidates, members are compared with one of them, and those with a high
   estimated similarity are confirmed on their full sets. All that links reach joins one component, so
   that later rounds only compare members of different components. The last round compares all of
   these: the members outside a bucket's largest component with each other and with that component.
   So no link between components is lost, and a large group of copies needs few pairs.
4. Signatures alone leave many pairs just below the threshold, in a large group as many as its square.
   So each set also has the parities of its shingles in ``CELLS`` cells. Two sets differ in at least as
   many shingles as cells, which rules out nearly all of these pairs and never a link.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, moved_links, rank
from ledgerlens.llm.spans import Words, mix, pieces, signed, text_bytes, words
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import stored

BANDS = 40
ROWS = 5  # a pair with similarity 0.8 shares no band once in 8 million times
BITS = 4
PLANE_LONGS = -(-BANDS * ROWS // 64)
HUB_ROUNDS = 2
CELLS = 2048  # a power of two; sets that differ in many more shingles are told apart by signatures alone

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**63, (BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 2**63, (BANDS * ROWS, 1), dtype=np.uint64)


def shingle_sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    hashes = found.hashes
    runs = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
    for i in range(size if len(runs) else 0):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)])
    for a, b in zip(found.bounds, found.bounds[1:]):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            whole = hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest()
            yield np.frombuffer(whole, np.uint64)
        else:
            yield hashes[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    least = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for some in np.array_split(shingles, len(shingles) // 2048 + 1):
        np.minimum(least, (some * _FACTORS + _TERMS).min(axis=1), out=least)
    return mix(least)


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return signed(keys)


def pack(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima: the lowest bit of each, side by side in integers, then the next."""
    cells = np.zeros(PLANE_LONGS * 64, np.uint64)
    cells[: len(least)] = least
    planes = (cells >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    shifted = planes.reshape(-1, 64) << np.arange(64, dtype=np.uint64)
    return signed(np.bitwise_or.reduce(shifted, axis=1))


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each cell holds an odd number of the shingles, packed into 64-bit integers."""
    cells = (shingles >> np.uint64(65 - CELLS.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=CELLS) & 1).astype(bool)).view(np.int64)


def signatures(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set, packed signature and band keys of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part in pieces(text_bytes(batch.column(1))):
                rows = []
                for shingles in shingle_sets(words(part), words_per_shingle):
                    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    if len(shingles):
                        least = minima(shingles)
                        rows.append((len(shingles), digest, pack(least), band_keys(least)))
                    else:
                        rows.append((0, None, None, None))
                n, digests, packs, keys = zip(*rows)
                long_lists = pa.list_(pa.int64())
                yield pa.record_batch(
                    [batch.column(0)[first:last], pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(packs, long_lists), pa.array(keys, long_lists)],
                    ["doc_id", "n_shingles", "digest", "signature", "bands"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, signature array<long>, bands array<long>"
    )


def sets_of(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """doc_id, the full shingle set of each document, and its parities."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part in pieces(text_bytes(batch.column(1))):
                sets = list(shingle_sets(words(part), words_per_shingle))
                lists = [[signed(x) for x in sets], [parities(x) for x in sets]]
                yield pa.record_batch(
                    [batch.column(0)[first:last], *(pa.array(x, pa.list_(pa.int64())) for x in lists)],
                    ["doc_id", "shingles", "parities"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        build, "doc_id long, shingles array<long>, parities array<long>"
    )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of the sets behind two signatures: equal minima, less those equal by chance."""
    def differing(place: int) -> Column:
        planes = range(place, BITS * PLANE_LONGS, PLANE_LONGS)
        return F.bit_count(functools.reduce(Column.bitwiseOR, [a[i].bitwiseXOR(b[i]) for i in planes]))

    unequal = sum(differing(i) for i in range(PLANE_LONGS)) / F.lit(BANDS * ROWS)
    return 1 - unequal / (1 - 2.0**-BITS)


def least_difference(a: Column, b: Column) -> Column:
    """The number of cells with different parities: so many shingles at least are in one of two sets only."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(CELLS // 64)), F.lit(0))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have 100 * intersection >= percent * union."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    union = F.size("set_a") + F.size("set_b") - common
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(100 * common >= percent * union).select("a", "b")
    )


def pairs_between(placed: DataFrame, marks: DataFrame, alike: Column) -> DataFrame:
    """All pairs (a, b) that share a bucket, lie in different components and are ``alike``.

    One side of each pair is outside the largest component of the bucket.
    """
    largest = placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).getField("component").alias("largest"), F.count("*").alias("components")
    ).where("components > 1").select("bucket", "largest")
    placed = placed.join(largest, "bucket").join(marks, "doc_id")
    outside = placed.where("component != largest")
    apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.component") < F.col("y.component"))
    return outside.alias("x").join(placed.alias("y"), apart & once & alike).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")
    ).distinct()


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components (doc_id, component) after all that ``links`` reach are joined, by their smallest ids."""
    found = connected_components(moved_links(links, groups.toDF("id", "to"))).toDF("component", "smallest")
    return groups.join(found, "component", "left").select(
        "doc_id", F.coalesce("smallest", "component").alias("component")
    )


def near_duplicate_groups(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles are similar to at least ``percent`` per cent (Jaccard).

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links reach) and kept
    (whether that is the document itself). White space separates words, and A-Z count as a-z. A
    text with fewer words than a shingle has one shingle. Null, empty and blank texts have none,
    and are linked with nothing. doc_id must be unique and not null; other columns are ignored.
    """
    signed_docs = stored(signatures(documents, words_per_shingle), "signatures")
    filled = signed_docs.where("digest IS NOT NULL")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("doc_class"))
    heads = filled.join(classes.select(F.col("doc_class").alias("doc_id")), "doc_id", "left_semi")
    keys = heads.select("doc_id", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(keys.join(shared, "bucket"), "members")
    candidates = members.select("doc_id").distinct()
    sets = stored(sets_of(documents.join(candidates, "doc_id", "left_semi"), words_per_shingle), "shingles")
    marks = stored(
        signed_docs.select("doc_id", "signature", F.col("n_shingles").alias("size")).join(
            sets.select("doc_id", "parities"), "doc_id"
        ), "marks",
    )

    # Five standard deviations of the estimate below the threshold.
    share = percent / 100 + (1 - percent / 100) / 2**BITS
    spread = math.sqrt(share * (1 - share) / (BANDS * ROWS)) / (1 - 2.0**-BITS)
    alike = estimated_similarity(F.col("x.signature"), F.col("y.signature")) >= percent / 100 - 5 * spread
    # A union has at least the size of the larger set, an intersection at most that of the smaller one.
    sizes = F.col("x.size"), F.col("y.size")
    alike &= 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    difference = least_difference(F.col("x.parities"), F.col("y.parities"))
    alike &= (100 + percent) * difference <= (100 - percent) * (sizes[0] + sizes[1])
    groups = candidates.select("doc_id", F.col("doc_id").alias("component"))
    for turn in range(HUB_ROUNDS):
        placed = members.join(groups, "doc_id") if turn else members.withColumn("component", F.col("doc_id"))
        # The first hub is the same in most buckets of a group, so few pairs are confirmed twice.
        order = F.xxhash64("doc_id", "bucket") if turn else rank(turn, "doc_id")
        hubs = placed.groupBy("bucket").agg(F.min(F.struct(order.alias("rank"), "doc_id", "component")).alias("hub"))
        pairs = placed.join(hubs, "bucket").where("component != hub.component").select(
            F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")
        ).distinct()
        x, y = (marks.withColumnRenamed("doc_id", name) for name in "ab")
        pairs = pairs.join(x.alias("x"), "a").join(y.alias("y"), "b").where(alike).select("a", "b")
        groups = stored(merged(groups, confirmed(pairs, sets, percent)), "groups")
    pairs = pairs_between(members.join(groups, "doc_id"), marks, alike)
    places = merged(groups, confirmed(pairs, sets, percent)).withColumnRenamed("doc_id", "doc_class")
    places = classes.join(places, "doc_class", "left").select(
        "digest", F.coalesce("component", "doc_class").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return signed_docs.select("doc_id", "n_shingles", "digest").join(places, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose sets of two-word shingles are similar to 0.8 or more."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words_per_shingle=2)
