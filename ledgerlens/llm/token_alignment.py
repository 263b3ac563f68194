"""Count, over a corpus, which tokens of two tokenizers cover the same bytes, and score documents by it.

Side A is a byte-level BPE of the tokenizers library, side B a sentencepiece model. Every pair of an
A and a B token whose byte ranges overlap is a link. Counting is external:

1. A task splits its texts into pieces. The records (pair, document, links) of each piece are sorted
   with the B id first, cut into ``RADIX`` parts by B id, and stored as zstandard runs.
2. The runs of a part are merged through a heap, at most ``FAN_IN`` at a time, until one run has the
   total of every pair. It has the pairs of a B id side by side, so their highest total is at hand.
3. The totals stream back to the stored records, and each document adds up its share.

No step holds more than a few runs. A frequent B id is no hot key: a piece lists each pair once.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers import Tokenizer

from ledgerlens.llm.encoded_words import ragged, visible_before
from ledgerlens.llm.language_model import packed, packed_keys, summed, unpacked, unpacked_keys
from ledgerlens.llm.spans import Texts, pieces, span_hashes, text_bytes
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import stored

RADIX = 32
FAN_IN = 64  # runs that one task merges
PIECE_BYTES = 4 * 1024 * 1024  # of text for each set of runs
FRAME_PAIRS = 1 << 16  # pairs in one compressed frame of a run
MAX_KEPT = 400_000  # aligned chunks that a Python process remembers
SPACE = 0x20
ID_BITS = 24  # of each id in a pair's key

DOCUMENT = (
    "struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>"
)
RUNS = (
    f"piece long, radix int, sizes array<int>, pairs array<binary>, sums array<binary>, n_records long, "
    f"places binary, links binary, n_places binary, documents array<{DOCUMENT}>"
)
_DOCUMENT_TYPE = pa.struct([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()),
])


class Side(NamedTuple):
    """The tokens of several strings: string i has ids[bounds[i]:bounds[i + 1]]."""

    ids: np.ndarray
    bounds: np.ndarray


def side(found: list[list[int]]) -> Side:
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
    return Side(np.fromiter((i for x in found for i in x), np.int64, bounds[-1]), bounds)


class Vocabulary:
    """The bytes that each id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(x) for x in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.starts[ids], self.lengths[ids])]


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself, or one from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


class Chunks(NamedTuple):
    """Distinct chunks of text with their alignment; chunk i has links link_bounds[i] to link_bounds[i + 1]."""

    usable: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    pairs: np.ndarray
    link_bounds: np.ndarray
    texts: np.ndarray

    def take(self, at: np.ndarray) -> Chunks:
        """The chunks at the given places, in that order."""
        n = np.diff(self.link_bounds)[at]
        return Chunks(
            self.usable[at], self.n_a[at], self.n_b[at], self.n_groups[at],
            self.pairs[ragged(self.link_bounds[at], n)], np.concatenate([[0], np.cumsum(n)]), self.texts[at],
        )

    def add(self, more: Chunks) -> Chunks:
        """These chunks and more after them."""
        joined = [np.concatenate(x) for x in zip(self, more)]
        joined[5] = np.concatenate([self.link_bounds, self.link_bounds[-1] + more.link_bounds[1:]])
        return Chunks(*joined)


class Aligner:
    """Both tokenizers of an alignment, loaded once in each Python process."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        model = proto.ModelProto()
        with open(path_b, "rb") as file:
            model.ParseFromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False  # texts come with their space
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        values, entries = byte_characters(), [b""] * self.a.get_vocab_size()
        for piece, i in self.a.get_vocab().items():
            entries[i] = bytes(values[x] for x in piece) if all(x in values for x in piece) else piece.encode()
        self.bytes_a = Vocabulary(entries)
        self.bytes_b = Vocabulary([
            bytes([int(x.piece[3:5], 16)]) if x.type == x.BYTE else x.piece.replace("▁", " ").encode()
            for x in model.pieces
        ])
        self.keys, self.known = np.zeros(0, np.uint64), self.align([])

    def aligned(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Chunks:
        """The alignment of the chunks data[starts:ends], remembered by their sorted, distinct keys.

        Beyond ``MAX_KEPT`` chunks, only those of the latest call stay; this never alters a result.
        """
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        found = self.align([data[i:j].tobytes() for i, j in zip(starts[new], ends[new])])
        places = np.argsort(np.concatenate([np.flatnonzero(~new), np.flatnonzero(new)]))
        found, older = self.known.take(at[~new]).add(found).take(places), np.ones(len(self.keys), bool)
        older[at[~new]] = False
        if older.sum() + len(keys) > MAX_KEPT:
            self.keys, self.known = keys, found
        elif new.any():
            both = np.concatenate([self.keys[older], keys])
            order = np.argsort(both)
            self.keys, self.known = both[order], self.known.take(np.flatnonzero(older)).add(found).take(order)
        return found

    def align(self, chunks: list[bytes]) -> Chunks:
        """Encode chunks with both tokenizers and link the tokens that share bytes."""
        texts = [x.decode() for x in chunks]
        a = side([x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        b = side(self.b.encode(texts, num_threads=1) if texts else [])
        sizes = np.array([len(x) for x in chunks], np.int64)
        of_chunk = lambda s: np.repeat(np.arange(len(sizes)), np.diff(s.bounds))
        own_a, own_b = of_chunk(a), of_chunk(b)
        reached = lambda own, ids, known: np.bincount(own, known.lengths[ids], len(sizes)) == sizes
        usable = reached(own_a, a.ids, self.bytes_a) & reached(own_b, b.ids, self.bytes_b)
        ids_a, own_a = a.ids[usable[own_a]], own_a[usable[own_a]]
        ids_b, own_b = b.ids[usable[own_b]], own_b[usable[own_b]]
        data = np.frombuffer(b"".join(x for x, good in zip(chunks, usable) if good), np.uint8)
        owner = np.repeat(np.flatnonzero(usable), sizes[usable])
        for ids, known in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            usable[owner[known.joined(ids) != data]] = False

        ends_a, ends_b = np.cumsum(self.bytes_a.lengths[ids_a]), np.cumsum(self.bytes_b.lengths[ids_b])
        first = np.searchsorted(ends_b, ends_a - self.bytes_a.lengths[ids_a], "right")
        n = np.searchsorted(ends_b, ends_a, "left") - first + 1
        linked = ids_b[ragged(first, n)]
        pairs = (linked % RADIX) << (2 * ID_BITS) | linked << ID_BITS | np.repeat(ids_a, n)
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        cuts_a, cuts_b = (np.searchsorted(x, both) + 1 for x in (ends_a, ends_b))
        groups = np.bincount(own_a[cuts_a - 1], minlength=len(sizes))
        return Chunks(
            usable, np.diff(a.bounds), np.diff(b.bounds), groups, pairs,
            np.concatenate([[0], np.cumsum(np.bincount(own_a, n, len(sizes)).astype(np.int64))]),
            self._written(ids_a, ids_b, cuts_a, cuts_b, groups),
        )

    @staticmethod
    def _written(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray,
                 groups: np.ndarray) -> np.ndarray:
        """The groups of each chunk as text: A ids, a bar and B ids, with semicolons between groups."""
        a, b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        out, i, k = [], 0, 0
        for j, m in zip(cuts_a.tolist(), cuts_b.tolist()):
            left = a[i] if j == i + 1 else ",".join(a[i:j])
            out.append(f"{left}|{b[k] if m == k + 1 else ','.join(b[k:m])}")
            i, k = j, m
        ends, texts = np.cumsum(groups).tolist(), np.empty(len(groups), object)
        texts[:] = [";".join(out[end - n : end]) for end, n in zip(ends, groups.tolist())]
        return texts


@functools.cache
def load(path_a: str, path_b: str) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Aligner(path_a, path_b)


def with_spaces(texts: Texts) -> Texts:
    """The texts with a space before each that isn't empty."""
    filled = np.diff(texts.offsets) > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    return Texts(np.insert(texts.data, texts.offsets[:-1][filled], SPACE), texts.offsets + before)


def frames(keys: np.ndarray, counts: np.ndarray) -> tuple[list[int], list[bytes], list[bytes]]:
    """A sorted run of pairs with their counts, as compressed frames and their sizes."""
    cuts = range(0, len(keys), FRAME_PAIRS)
    parts = [slice(i, i + FRAME_PAIRS) for i in cuts]
    return (
        [len(keys[x]) for x in parts], [packed_keys(keys[x].astype(np.uint64)) for x in parts],
        [packed(counts[x].astype(np.int64)) for x in parts],
    )


def piece_runs(doc_ids: list, texts: Texts, aligner: Aligner, piece: int) -> Iterator[dict]:
    """The runs of a piece, one for each radix with pairs, and a row with its documents.

    The natural places to cut a text are before a space that follows a visible character: neither
    tokenizer has a token across them. So each distinct chunk between them is aligned once.
    """
    texts = with_spaces(texts)
    data, n_docs = texts.data, len(doc_ids)
    cut = (data == SPACE) & visible_before(data)[:-1]
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    keys, first, which = np.unique(span_hashes(data, starts, ends, False), return_index=True, return_inverse=True)
    found = aligner.aligned(keys, data, starts[first], ends[first])

    bounds = np.searchsorted(starts, texts.offsets)
    own = np.repeat(np.arange(n_docs), np.diff(bounds))
    broken = np.bincount(own, ~found.usable[which], n_docs) > 0
    filled = (np.diff(bounds) > 0) & ~broken
    total = lambda values: np.where(filled, np.bincount(own, values[which], n_docs), 0).astype(np.int64).tolist()
    written = [
        hashlib.sha256(";".join(found.texts[which[i:j]].tolist()).encode()).hexdigest() if good else ""
        for i, j, good in zip(bounds, bounds[1:], filled)
    ]
    n_links = np.diff(found.link_bounds)
    columns = zip(doc_ids, total(found.n_a), total(found.n_b), total(found.n_groups), total(n_links), written)
    yield {"piece": piece, "radix": -1, "documents": [dict(zip(_DOCUMENT_TYPE.names, x)) for x in columns]}

    counted = which[filled[own]]
    own = np.repeat(own[filled[own]], n_links[counted])
    keys, ranks = np.unique(found.pairs, return_inverse=True)
    links = ranks[ragged(found.link_bounds[counted], n_links[counted])]
    records, n = summed((links * n_docs + own).astype(np.uint64), np.ones(len(links), np.int64))
    of_pair, places = np.divmod(records.astype(np.int64), max(n_docs, 1))
    edges = np.searchsorted(keys[of_pair] >> (2 * ID_BITS), np.arange(RADIX + 1))
    for radix, (i, j) in enumerate(zip(edges, edges[1:])):
        if i < j:
            heads = np.flatnonzero(np.diff(of_pair[i:j], prepend=-1))
            sizes, pairs, sums = frames(keys[of_pair[i:j][heads]], np.add.reduceat(n[i:j], heads))
            yield {
                "piece": piece, "radix": radix, "sizes": sizes, "pairs": pairs, "sums": sums, "n_records": j - i,
                "places": packed(places[i:j].astype(np.uint32)), "links": packed(n[i:j].astype(np.uint32)),
                "n_places": packed(np.diff(heads, append=j - i).astype(np.uint32)),
            }


_RUN_TYPE = pa.schema([
    ("piece", pa.int64()), ("radix", pa.int32()), ("sizes", pa.list_(pa.int32())), ("pairs", pa.list_(pa.binary())),
    ("sums", pa.list_(pa.binary())), ("n_records", pa.int64()), ("places", pa.binary()), ("links", pa.binary()),
    ("n_places", pa.binary()), ("documents", pa.list_(_DOCUMENT_TYPE)),
])


def sorted_runs(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The runs and documents of all pieces of a corpus."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last, part in pieces(text_bytes(batch.column(1)), PIECE_BYTES):
                doc_ids = batch.column(0)[first:last].to_pylist()
                for row in piece_runs(doc_ids, part, load(path_a, path_b), piece):
                    yield pa.RecordBatch.from_pylist([row], _RUN_TYPE)
                piece += 1

    return documents.select("doc_id", "text").mapInArrow(write, RUNS)


def read_run(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of a run and their counts, frame by frame."""
    for size, pairs, sums in zip(row["sizes"], row["pairs"], row["sums"]):
        yield unpacked_keys(pairs, size), unpacked(sums, size, np.int64)


def merge(runs: Iterable[Iterator[tuple[np.ndarray, np.ndarray]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs into one, adding up the counts of equal keys.

    The heap has the last key of the frame that each run has open. Up to the least of them, all keys
    are at hand, so whole stretches of keys are merged at once.
    """
    runs, heap, held = list(runs), [], {}

    def advance(i: int) -> None:
        frame = next(runs[i], None)
        held.pop(i, None)
        if frame is not None:
            held[i] = frame
            heapq.heappush(heap, (int(frame[0][-1]), i))

    for i in range(len(runs)):
        advance(i)
    while heap:
        edge, done, taken = heap[0][0], [], []
        while heap and heap[0][0] == edge:
            done.append(heapq.heappop(heap)[1])
        for i, (keys, counts) in held.items():
            n = np.searchsorted(keys, np.uint64(edge), "right")
            taken.append((keys[:n], counts[:n]))
            held[i] = keys[n:], counts[n:]
        yield summed(*(np.concatenate(x) for x in zip(*taken)))
        for i in done:
            advance(i)


def merged_runs(runs: DataFrame) -> DataFrame:
    """One run for each radix, with the corpus-wide count of every pair: radix, sizes, pairs and sums."""

    def join(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.select(["sizes", "pairs", "sums"]).to_pylist()]
        out = [frames(*x) for x in merge(map(read_run, rows))]
        sizes, pairs, sums = ([y for x in out for y in x[i]] for i in range(3))
        row = {"radix": key[0].as_py(), "batch": key[1].as_py(), "sizes": sizes, "pairs": pairs, "sums": sums}
        yield pa.RecordBatch.from_pylist([row], pa.schema([
            ("radix", pa.int32()), ("batch", pa.int64()), *(_RUN_TYPE.field(x) for x in ("sizes", "pairs", "sums")),
        ]))

    n = runs.where("radix = -1").count()
    runs = runs.where("radix >= 0").select("radix", F.xxhash64("piece").alias("batch"), "sizes", "pairs", "sums")
    while True:
        n = -(-n // FAN_IN)
        runs = stored(
            runs.withColumn("batch", F.pmod("batch", F.lit(max(n, 1)))).groupBy("radix", "batch").applyInArrow(
                join, "radix int, batch long, sizes array<int>, pairs array<binary>, sums array<binary>"
            ),
            "merged_runs",
        )
        if n <= 1:
            return runs.drop("batch")


def shares(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """What each radix adds to the documents of each piece: piece, n_records, best and sums.

    best has a document's links whose pair is the most frequent of its B id, sums the added counts.
    """

    def spread(runs: pa.Table, totals: pa.Table) -> pa.Table:
        (known,) = totals.to_pylist()
        keys, counts = (np.concatenate(x) for x in zip(*read_run(known)))
        firsts = np.flatnonzero(np.diff((keys >> np.uint64(ID_BITS)).astype(np.int64), prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, firsts), np.diff(firsts, append=len(keys)))
        out: list[tuple] = []
        for row in runs.to_pylist():
            pairs = np.concatenate([unpacked_keys(*x) for x in zip(row["pairs"], row["sizes"])])
            at = np.repeat(np.searchsorted(keys, pairs), unpacked(row["n_places"], len(pairs), np.uint32))
            places, links = (unpacked(row[x], row["n_records"], np.uint32) for x in ("places", "links"))
            best, sums = np.zeros((2, int(places.max()) + 1), np.int64)
            links = links.astype(np.int64)
            np.add.at(best, places, links * (counts[at] == highest[at]))
            np.add.at(sums, places, links * counts[at])
            out.append((row["piece"], len(best), packed(best), packed(sums)))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        columns = zip(*out) if out else [()] * len(kinds)
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["piece", "n", "best", "sums"])

    batches = max(1, -(-runs.where("radix = -1").count() // FAN_IN))
    records = runs.where("radix >= 0").drop("sums", "documents").withColumn(
        "batch", F.pmod(F.xxhash64("piece"), F.lit(batches))
    )
    totals = totals.withColumn("batch", F.explode(F.expr(f"sequence(0L, {batches - 1}L)")))
    return records.groupBy("radix", "batch").cogroup(totals.groupBy("radix", "batch")).applyInArrow(
        spread, "piece long, n long, best binary, sums binary"
    )


def token_alignment(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the tokens of two tokenizers in every document and compare its links with the corpus.

    ``path_a`` is a byte-level BPE file of the tokenizers library and ``path_b`` a sentencepiece model
    with identity normalisation; every executor can read both. Each text is encoded with a space before
    it and without special tokens. Returns one row for each row of ``documents``: doc_id, n_a and n_b
    (tokens), n_groups (stretches between places where tokens of both sides end), n_links, n_best
    (links whose pair is the most frequent of its B id, ties included), count_sum (the corpus-wide
    counts of all links added up) and groups_sha256 (of the ids of all groups). Texts that are null or empty, and those
    that either side can't give back byte by byte, have zeros and an empty digest. Repeated and null
    doc_ids are kept as they are; other columns are ignored.
    """
    runs = stored(sorted_runs(documents, path_a, path_b), "token_runs")
    found = shares(runs, merged_runs(runs))

    def add(pieces: pa.Table, shares: pa.Table) -> pa.Table:
        (rows,) = pieces["documents"].to_pylist()
        best, sums = np.zeros((2, len(rows)), np.int64)
        for share in shares.to_pylist():
            best[: share["n"]] += unpacked(share["best"], share["n"], np.int64)
            sums[: share["n"]] += unpacked(share["sums"], share["n"], np.int64)
        table = pa.Table.from_pylist(rows, pa.schema(list(_DOCUMENT_TYPE)))
        return table.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(sums)).select(names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    pieces_of = runs.where("radix = -1").select("piece", "documents")
    return pieces_of.groupBy("piece").cogroup(found.groupBy("piece")).applyInArrow(
        add, ", ".join(f"{x} {'string' if x == 'groups_sha256' else 'long'}" for x in names)
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level BPE with a sentencepiece BPE over all documents."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return token_alignment(
        read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
        os.path.join(tokenizers, "piece_bpe_32k.model"),
    )
