"""Find benchmark passages in training documents with a distributed positional index.

1. Count how often each word of the benchmark stands in the documents.
2. Every window of ten benchmark words has an anchor, its rarest word. Windows with a word that no
   document has are left out.
3. The index has the places of the anchors in each document, and those of all benchmark words near
   an anchor. Only these places can take part in a match.
4. An anchor's place less its place in the item gives an offset between document and item. Where
   the offset-adjusted places of ten consecutive item words agree, the passage is in the document.

Tasks get the benchmark's words as a bit map of fixed size, so a benchmark of any size works: a
fuller map only lets more places into the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.spans import pieces, signed, text_bytes, words
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import ensure_checkpoint_dir

WINDOW = 10
MAP_BITS = 23

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def word_arrays(items: DataFrame, window: int) -> DataFrame:
    """item_id, item (a key of id and words) and terms, the hashed words, of items with any."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = words(text_bytes(batch.column(1)), SEPARATORS)
            terms = [signed(found.hashes[a:b]) for a, b in zip(found.bounds, found.bounds[1:])]
            yield pa.record_batch([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])

    kinds = f"item_id {items.schema['item_id'].dataType.simpleString()}, terms array<long>"
    return (
        items.select("item_id", "text").mapInArrow(split, kinds).where(F.size("terms") > 0)
        .withColumn("item", F.xxhash64("item_id", "terms"))
        .dropDuplicates(["item"])
    )


def bit_map(terms: DataFrame) -> np.ndarray:
    """A map of 2 ** MAP_BITS bits with the low bits of every hash in column ``term`` set."""
    slot = F.col("term").bitwiseAND(2**MAP_BITS - 1)
    rows = terms.groupBy(F.shiftright(slot, 5).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST((term & {2**MAP_BITS - 1}) % 32 AS INT))")).alias("bits")
    )
    table = np.zeros(2**MAP_BITS // 32, np.uint32)
    for row in rows.collect():
        table[row["at"]] = row["bits"]
    return table


def in_map(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes & np.uint64(2**MAP_BITS - 1)
    bits = (slots & np.uint64(31)).astype(np.uint32)
    return (table[slots >> np.uint64(5)] >> bits) & np.uint32(1) == 1


def count_terms(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """How often each word in the map stands in the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, part in pieces(text_bytes(batch.column(0))):
                hashes = words(part, SEPARATORS).hashes
                new, n = np.unique(hashes[in_map(wanted, hashes)], return_counts=True)
                terms, at = np.unique(np.concatenate([terms, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(terms)).astype(np.int64)
        yield pa.record_batch([pa.array(signed(terms)), pa.array(counts)], ["term", "n"])

    counts = documents.select("text").mapInArrow(count, "term long, n long")
    return counts.groupBy("term").agg(F.sum("n").alias("n"))


def positional_index(documents: DataFrame, anchors: np.ndarray, wanted: np.ndarray, reach: int) -> DataFrame:
    """One row for each document: n_words, its anchors' places and terms, and those near anchors."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
        names = ["doc_id", "n_words", "anchor_places", "anchor_terms", "places", "terms"]
        for batch in batches:
            for first, last, part in pieces(text_bytes(batch.column(1))):
                found = words(part, SEPARATORS)
                columns: list[list] = [[] for _ in range(4)]
                hits = np.flatnonzero(in_map(anchors, found.hashes))
                cuts = np.searchsorted(hits, found.bounds)
                for a, b, i, j in zip(found.bounds, found.bounds[1:], cuts, cuts[1:]):
                    own, hashes = hits[i:j] - a, found.hashes[a:b]
                    near = np.zeros(b - a + 1, np.int32)
                    np.add.at(near, np.maximum(own - reach, 0), 1)
                    np.add.at(near, np.minimum(own + reach + 1, b - a), -1)
                    near = np.flatnonzero(np.cumsum(near[:-1]) > 0) if len(own) else own
                    near = near[in_map(wanted, hashes[near])]
                    for column, x in zip(columns, (own, signed(hashes[own]), near, signed(hashes[near]))):
                        column.append(x)
                yield pa.record_batch(
                    [batch.column(0)[first:last], pa.array(np.diff(found.bounds)),
                     *(pa.array(x, kind) for x, kind in zip(columns, (ints, longs, ints, longs)))],
                    names,
                )

    return documents.select("doc_id", "text").mapInArrow(
        index,
        "doc_id long, n_words long, anchor_places array<int>, anchor_terms array<long>, "
        "places array<int>, terms array<long>",
    )


def phrase_spans(places: np.ndarray, terms: np.ndarray, item: np.ndarray, offsets: np.ndarray,
                 window: int) -> list[tuple[int, int]]:
    """First and last places of the runs of ``window`` or more item words at the given offsets."""
    spans = []
    for offset in offsets:
        a, b = np.searchsorted(places, (offset, offset + len(item)))
        own = places[a:b] - offset
        same = np.zeros(len(item) + 2, np.int8)
        same[1 + own[terms[a:b] == item[own]]] = 1
        edges = np.diff(same)
        for start, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
            if end - start >= min(window, len(item)):
                spans.append((int(start + offset), int(end + offset - 1)))
    return spans


def near_spans(places: np.ndarray, terms: np.ndarray, item: np.ndarray, window: int,
               distance: int) -> list[tuple[int, int]]:
    """Stretches of at most ``distance`` words that hold all words of an item's window, in any order."""
    spans = set()
    for start in range(max(1, len(item) - window + 1)):
        needed = np.unique(item[start : start + window])
        at = np.flatnonzero(np.isin(terms, needed))
        last = {}
        for place, term in zip(places[at].tolist(), terms[at].tolist()):
            last[term] = place
            if len(last) == len(needed) and place - (begin := min(last.values())) < distance:
                spans.add((begin, place))
    return sorted(spans)


def benchmark_matches(documents: DataFrame, items: DataFrame, window: int = WINDOW,
                      distance: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Where windows of ``window`` consecutive item words occur in the documents.

    Returns two tables: matches, with doc_id, item_id and spans (first and last places of words,
    from 0), and documents, with doc_id and n_words. An item with fewer words, but not none, is one
    window. With ``distance``, the words of a window match in any order within so many document
    words. Null and empty texts have no words. Repeated items count once. doc_id must be unique.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    items = word_arrays(items, window).checkpoint()
    starts = F.sequence(F.lit(0), F.greatest(F.size("terms") - window, F.lit(0)))
    parts = items.select("item", F.explode(starts).alias("start"), "terms").select(
        "item", "start", F.posexplode(F.slice("terms", F.col("start") + 1, window)).alias("at", "term")
    )
    wanted = bit_map(items.select(F.explode("terms").alias("term")))
    counts = count_terms(documents, wanted)
    anchors = (
        parts.join(counts, "term", "left").groupBy("item", "start")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")).alias("rarest"))
        .where("rarest.n > 0")
        .select("item", (F.col("start") + F.col("rarest.at")).alias("at"), F.col("rarest.term").alias("term"))
        .distinct().checkpoint()
    )
    reach = max(window, distance or 0) - 1
    index = positional_index(documents, bit_map(anchors), wanted, reach).checkpoint()
    hits = (
        index.where(F.size("anchor_places") > 0)
        .select("doc_id", F.explode(F.arrays_zip("anchor_places", "anchor_terms")).alias("hit"))
        .select("doc_id", F.col("hit.anchor_places").alias("place"), F.col("hit.anchor_terms").alias("term"))
        .join(anchors, "term")
        .groupBy("doc_id", "item").agg(F.collect_set(F.col("place") - F.col("at")).alias("offsets"))
    )

    @F.arrow_udf("array<struct<first: int, last: int>>")
    def spans(places: pa.Array, terms: pa.Array, item: pa.Array, offsets: pa.Array) -> pa.Array:
        found = []
        for row in zip(places, terms, item, offsets):
            p, t, i, o = (x.values.to_numpy(zero_copy_only=False) for x in row)
            found.append(phrase_spans(p, t, i, o, window) if distance is None else near_spans(p, t, i, window, distance))
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return pa.array([[{"first": a, "last": b} for a, b in x] for x in found], kind)

    matches = (
        hits.join(index.select("doc_id", "places", F.col("terms").alias("doc_terms")), "doc_id")
        .join(items, "item")
        .select("doc_id", "item_id", spans("places", "doc_terms", "terms", "offsets").alias("spans"))
        .where(F.size("spans") > 0)
    )
    return matches, index.select("doc_id", "n_words")


def covered(spans: Column) -> Column:
    """How many places a list of spans covers, each counted once."""
    ordered = F.array_sort(spans)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda s, x: F.struct(
        F.greatest(s["last"], x["last"]).alias("last"),
        (s["n"] + F.greatest(x["last"] - F.greatest(x["first"] - 1, s["last"]), F.lit(0))).alias("n"),
    )
    return F.aggregate(ordered, start, step, lambda s: s["n"])


def contamination_report(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document: n_words, n_hit (words within matches) and items, the sorted ids matched."""
    matches, documents = benchmark_matches(documents, items, window)
    found = matches.groupBy("doc_id").agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    ).select("doc_id", covered(F.col("spans")).alias("n_hit"), "items")
    return documents.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark, with a digest of the items it repeats."""
    report = contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
