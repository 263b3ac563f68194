"""Language-model scores by prediction by partial matching (PPM) over the bytes of texts.

The model is a trie of byte contexts: up to ``ORDER`` bytes before a byte, through white space into
the words before, back to the start of the text. A context predicts a symbol that it has seen by its
count less one half. What that leaves is its estimate for an escape to the next shorter context, where
the symbols seen above are excluded.

Neither the words nor the trie have to fit in one place. Documents are dealt into blocks. Each block
lists its distinct words and trie nodes with their counts, in slices. All nodes behind the same
``SHORT + 1`` bytes are in one slice, so that one task can total them and work out their probabilities,
given those of the few nodes with shorter contexts. Each block gets back only the entries it asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.factorization import sums_by_text
from ledgerlens.llm.quality import held_out
from ledgerlens.llm.spans import Texts, mix, pieces, signed, text_bytes, words
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import stored

ORDER = 7
SCORED_BYTES = 2 * 1024 * 1024  # of text scored at a time
SHORT = 2  # the longest contexts whose nodes every task knows
BLOCK_BYTES = 10 * 1024 * 1024  # of text
SLICE_NODES = 700_000  # distinct trie nodes that one task totals
PROBED = 4096  # one in so many distinct nodes is counted to learn about how many there are
PROBE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
TEXT_END, TEXT_START = 0xFE, 0xFF  # bytes that UTF-8 never has
SYMBOLS = 255  # all but TEXT_START can follow a context
END_TOKEN = np.uint64(0x5EED)  # stands for the end of a text among the hashes of words
REQUESTS = "block int, slice int, of_words boolean, size long, keys binary, counts binary"
ANSWERS = "block int, slice int, of_words boolean, size long, found binary, n long, v long"


def trie_nodes(texts: Texts, order: int = ORDER) -> np.ndarray:
    """The trie node of each byte and the end of each text, in turn.

    A node is a number of ``order`` + 1 bytes: its context, with the nearest byte first, and its symbol.
    """
    sizes = np.diff(texts.offsets)
    ends = texts.offsets[1:] + (order + 1) * np.arange(1, len(sizes) + 1) - 1
    symbols = np.full(len(texts.data) + (order + 1) * len(sizes), TEXT_START, np.uint8)
    letters = texts.data.copy()
    letters[(letters >= ord("A")) & (letters <= ord("Z"))] += 32
    symbols[np.arange(len(letters)) + np.repeat((order + 1) * np.arange(len(sizes)) + order, sizes)] = letters
    symbols[ends] = TEXT_END
    nodes = symbols.astype(np.uint64)
    for back in range(1, order + 1):
        nodes[back:] |= symbols[:-back].astype(np.uint64) << np.uint64(8 * (order + 1 - back))
    return nodes[symbols != TEXT_START]


def distinct(keys: np.ndarray) -> np.ndarray:
    """The sorted distinct keys, by sorting: np.unique may hash them, which is slow for nodes."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]


def sorted_nodes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of the texts' trie nodes in sorted order, the distinct nodes, and how often each stands."""
    nodes = trie_nodes(texts)
    order = np.argsort(nodes)
    nodes = nodes[order]
    first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1])[: len(nodes)])
    return order.astype(np.uint32), nodes[first], np.diff(first, append=len(nodes)).astype(np.uint32)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64) if len(first) else counts[:0]


def node_counts(texts: Texts, train: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct trie nodes of all texts, and how often each stands in the training texts."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for first, last, part in pieces(texts, SCORED_BYTES):
        nodes, learnt = trie_nodes(part, order), np.repeat(train[first:last], np.diff(part.offsets) + 1)
        for own, weight in ((nodes[learnt], 1), (nodes[~learnt], 0)):
            own.sort()
            heads = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
            keys.append(own[heads])
            counts.append(np.diff(heads, append=len(own)).astype(np.int32) * np.int32(weight))
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    keys, counts = summed(keys, counts)
    return keys, counts.astype(np.int64)


def node_probabilities(keys: np.ndarray, counts: np.ndarray, order: int,
                       known: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """The probability of each node's symbol after its context, by PPM with symbol exclusion.

    ``keys`` are sorted and distinct, with contexts of ``order`` bytes and all nodes that their contexts
    have seen. ``counts`` may be 0. ``known`` has the nodes with contexts of SHORT bytes and their
    probabilities; without it, they are worked out from the same counts.
    """
    if order < 0:
        return np.full(len(keys), 1 / SYMBOLS)
    if known and order == SHORT:
        return known[1][np.searchsorted(known[0], keys)]
    if len(keys) == 0:
        return np.zeros(0)
    eight = np.uint64(8)
    cut = keys >> np.uint64(16) << eight | keys & np.uint64(255) if order else keys
    short, which = np.unique(cut, return_inverse=True)
    sums = np.bincount(which, counts, len(short))
    shorter = node_probabilities(short, sums, order - 1, known)[which]
    contexts, seen = keys >> eight, counts > 0
    first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
    sizes = np.diff(np.append(first, len(keys)))
    of_context = lambda x: np.repeat(np.add.reduceat(x, first), sizes)
    total, distinct = of_context(counts.astype(float)), of_context(seen.astype(float))
    left = np.maximum(1 - of_context(np.where(seen, shorter, 0.0)), 1e-12)
    some = np.maximum(total, 1)
    escaped = np.where(total > 0, distinct / (2 * some) / left, 1.0) * shorter
    return np.where(seen, (counts - 0.5) / some, escaped)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the first bytes of all, then the second ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their steps, which are mostly small."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpacked(data, size, np.uint64), dtype=np.uint64)


def slice_order(keys: np.ndarray, of_words: bool, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of sorted keys slice by slice, and where each slice starts and ends among them."""
    shared = keys if of_words else keys >> np.uint64(8 * (ORDER - SHORT))
    slots = (mix(shared) % np.uint64(slices)).astype(np.int64)
    return np.argsort(slots, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(slots, minlength=slices))])


def group_text(group: pa.Table | pa.RecordBatch) -> Texts:
    column = group["text"].cast(pa.large_string())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return text_bytes(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)


def survey_nodes(documents: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """The nodes of all texts with contexts of SHORT bytes and their probabilities, and about how many
    distinct nodes there are with contexts of ORDER bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, probes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            texts = group_text(batch)
            found = node_counts(texts, batch["train"].to_numpy(zero_copy_only=False), SHORT)
            keys, counts = summed(np.append(keys, found[0]), np.append(counts, found[1]))
            for _, _, part in pieces(texts):
                # Any eight bytes in a row make up a node, whatever their order.
                found = np.ndarray(max(len(part.data) - ORDER, 0), "<u8", np.ascontiguousarray(part.data), strides=(1,))
                probes = distinct(np.append(probes, found[found * PROBE_FACTOR < np.uint64(2**64 // PROBED)]))
        yield pa.record_batch({"probe": np.zeros(len(keys), bool), "key": keys.astype(np.int64), "n": counts})
        yield pa.record_batch({"probe": np.ones(len(probes), bool), "key": signed(probes), "n": np.zeros(len(probes), np.int64)})

    found = stored(documents.select("text", "train").mapInArrow(count, "probe boolean, key long, n long"), "nodes")
    table = found.where("NOT probe").groupBy("key").agg(F.sum("n").alias("n")).toArrow().sort_by("key")
    keys = table["key"].to_numpy().astype(np.uint64)
    probes = found.where("probe").select("key").distinct().count()
    return (keys, node_probabilities(keys, table["n"].to_numpy(), SHORT)), probes * PROBED


class Tokens:
    """The words of texts: ``keys`` are the distinct ones and the end of a text, sorted.

    ``places`` has the place in keys of every word in turn, text i from bounds[i] to bounds[i + 1].
    """

    def __init__(self, texts: Texts):
        hashes, bounds, at = [np.full(1, END_TOKEN)], [np.zeros(1, np.int64)], 0
        for _, _, part in pieces(texts):
            found = words(part)
            hashes.append(found.hashes)
            bounds.append(found.bounds[1:] + at)
            at += len(found.hashes)
        self.bounds = np.concatenate(bounds)
        self.keys, places = np.unique(np.concatenate(hashes), return_inverse=True)
        self.end, self.places = places[0], places[1:]


def count_blocks(documents: DataFrame, slices: int) -> DataFrame:
    """The words and trie nodes of each block, with their counts in its training texts."""

    def count(group: pa.Table) -> pa.Table:
        texts, train, block = group_text(group), group["train"].to_numpy(), group["block"][0].as_py()
        tokens = Tokens(texts)
        learnt = tokens.places[np.repeat(train, np.diff(tokens.bounds))]
        totals = np.bincount(learnt, minlength=len(tokens.keys))
        totals[tokens.end] += train.sum()
        rows = []
        for of_words, (keys, counts) in ((True, (tokens.keys, totals)), (False, node_counts(texts, train))):
            order, bounds = slice_order(keys, of_words, slices)
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                own = order[a:b]
                rows.append((block, i, of_words, b - a, packed_keys(keys[own]), packed(counts[own])))
        names = ["block", "slice", "of_words", "size", "keys", "counts"]
        kinds = [pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    return documents.groupBy("block").applyInArrow(count, REQUESTS)


def answer_blocks(requests: DataFrame, known: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """For each row of requests, the corpus counts of its words or the log10 probabilities of its nodes.

    n and v are the sum of the slice's counts and the number of its keys that have any.
    """

    def answer(group: pa.Table) -> pa.Table:
        of_words, rows = group["of_words"][0].as_py(), group.select(["size", "keys", "counts"]).to_pylist()
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, size = [], 0
        for i, row in enumerate(rows):
            waiting.append((unpacked_keys(row["keys"], row["size"]), unpacked(row["counts"], row["size"], np.int64)))
            size += row["size"]
            if size > len(keys) or i == len(rows) - 1:
                keys, counts = summed(*(np.concatenate(x) for x in zip((keys, counts), *waiting)))
                waiting, size = [], 0
        values = counts if of_words else np.log10(node_probabilities(keys, counts, ORDER, known)).astype(np.float32)
        found = [packed(values[np.searchsorted(keys, unpacked_keys(x["keys"], x["size"]))]) for x in rows]
        return pa.table({
            "block": group["block"], "slice": group["slice"], "of_words": group["of_words"], "size": group["size"],
            "found": pa.array(found, pa.binary()), "n": np.full(len(rows), counts.sum()),
            "v": np.full(len(rows), np.count_nonzero(counts)),
        })

    return requests.groupBy("slice", "of_words").applyInArrow(answer, ANSWERS)


def in_key_order(answers: pa.Table, keys: np.ndarray, of_words: bool, slices: int) -> np.ndarray:
    """The values that a block got for its sorted keys, which it had listed slice by slice."""
    kind = np.int64 if of_words else np.float32
    out = np.empty(len(keys), kind)
    rows = answers.select(["size", "found"]).to_pylist()
    out[slice_order(keys, of_words, slices)[0]] = np.concatenate([unpacked(x["found"], x["size"], kind) for x in rows])
    return out


def text_scores(documents: DataFrame, train: Column) -> DataFrame:
    """Score all texts with a model of those for which ``train`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. Tokens are the words of a
    text, with A-Z as a-z, and one end. score is the log10 probability of all bytes of the text by PPM,
    white space included, and base_score that of its tokens by their counts with one added to each. Null
    and empty texts have the end alone. doc_id must be unique; other columns are ignored.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    dealt = documents.select(
        "doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
    )
    known, n_nodes = survey_nodes(dealt)
    slices = max(1, -(-n_nodes // SLICE_NODES))
    answers = answer_blocks(count_blocks(dealt, slices), known)

    def score(group: pa.Table, own: pa.Table) -> pa.Table:
        texts, own = group_text(group), own.sort_by("slice")
        of_words, of_nodes = (own.filter(pc.equal(own["of_words"], x)) for x in (True, False))
        n, v = pc.sum(of_words["n"]).as_py(), pc.sum(of_words["v"]).as_py()
        tokens = Tokens(texts)
        count = in_key_order(of_words, tokens.keys, True, slices)
        base = np.log10((count + 1) / (n + v + 1))
        sums = lambda values: sums_by_text(values[tokens.places], tokens.bounds)
        sorted_pieces = [(part, *sorted_nodes(part)) for _, _, part in pieces(texts, SCORED_BYTES)]
        nodes = distinct(np.concatenate([np.zeros(0, np.uint64), *[x[2] for x in sorted_pieces]]))
        logs, scores = in_key_order(of_nodes, nodes, False, slices), []
        for part, order, own, times in sorted_pieces:
            values = np.empty(len(order))
            values[order] = np.repeat(logs[np.searchsorted(nodes, own)], times)
            scores.append(sums_by_text(values, part.offsets + np.arange(len(part.offsets))))
        return pa.table({
            "doc_id": group["doc_id"], "n_tokens": np.diff(tokens.bounds) + 1,
            "n_known": sums(count > 0).astype(np.int64) + int(count[tokens.end] > 0),
            "train_tokens": np.full(len(group), n), "base_score": sums(base) + base[tokens.end],
            "score": np.concatenate(scores),
        })

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that never saw the held-out seventh."""
    out = held_out(7, 2)
    scores = text_scores(read_table(spark, folder, "documents"), ~out)
    return scores.select("doc_id", out.alias("held_out"), *scores.columns[1:])
