"""Token ids of documents in compressed files with random access to every document.

A file starts with a zstandard dictionary that all files share, in a skippable frame. Then each
document has a frame of its own, which holds its ids as little-endian unsigned 32-bit integers.
The file ends with an index in a skippable frame: the hash of the dictionary, and for each
document its id, the place and size of its frame, and its number of ids. The documents stand in
ascending order of their ids, within and across files.
"""

from __future__ import annotations

import functools
import hashlib
import os
import struct
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ledgerlens.llm.byte_bpe import packed
from ledgerlens.llm.encoded_words import PIECE_BYTES, ChunkEncoder
from ledgerlens.llm.frames import (
    DICTIONARY_FRAME, INDEX_FRAME, SEPARATOR, compressor, decompressor, leading_dictionary,
    read_files, skippable, train_dictionary, write_frames,
)
from ledgerlens.llm.spans import Texts, pieces, text_bytes
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import run_dir

ENTRY = np.dtype([("doc_id", "<i8"), ("at", "<u8"), ("size", "<u4"), ("n_tokens", "<u4")])
FILE_BYTES = 64 * 1024 * 1024  # of text for each file
SAMPLES = 2_000  # documents at most, of SAMPLE_BYTES of text at most each, that train the dictionary
SAMPLE_BYTES = 8_192


class Encoder:
    """The ids of texts by a tokenizers file, each document followed by an end id if one is given."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        characters = self._byte_characters()
        sizes = np.ones(self.tokenizer.get_vocab_size(), np.int64)
        for piece, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            sizes[i] = sum(x in characters for x in piece)
        self.chunks = ChunkEncoder(self._encode, sizes)

    @staticmethod
    def _byte_characters() -> set[str]:
        from tokenizers.pre_tokenizers import ByteLevel

        return set(ByteLevel.alphabet())

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def __call__(self, texts: Texts, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = self.chunks(texts)
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        return ids.astype("<u4"), bounds


@functools.cache
def load(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Encoder(path)


def shared_dictionary(documents: DataFrame, tokenizer: str, end_id: int | None) -> bytes:
    """A dictionary trained on the ids of a sample of short documents, as SAMPLES bounds it."""
    short = documents.where(F.octet_length("text").between(1, SAMPLE_BYTES)).select("text").limit(SAMPLES)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([packed(*load(tokenizer)(text_bytes(batch.column(0)), end_id))], ["ids"])

    return train_dictionary([bytes(x.ids) for x in short.mapInArrow(ids, "ids binary").collect()])


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int | None = None
) -> None:
    """Encode column text of all documents and write their ids to new files in ``path``.

    Null texts count as empty. ``tokenizer`` is a file that every executor can read. Documents
    with a null doc_id are refused; those with equal ids are all written, next to each other.
    """
    documents = documents.select("doc_id", "text")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dictionary = shared_dictionary(documents, tokenizer, end_id)
    stamp = hashlib.sha256(dictionary).digest()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, head = compressor(dictionary), skippable(DICTIONARY_FRAME, dictionary)
        yield pa.record_batch([pa.array([head], pa.binary())], ["frame"])
        at, index = len(head) + len(SEPARATOR), []
        for batch in batches:
            for first, last, part in pieces(text_bytes(batch.column(1)), PIECE_BYTES):
                ids, bounds = load(tokenizer)(part, end_id)
                raw = memoryview(ids.tobytes())
                out = [pack.compress(raw[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
                entries = np.zeros(len(out), ENTRY)
                entries["doc_id"] = batch.column(0)[first:last].to_numpy()
                entries["size"] = [len(x) for x in out]
                entries["n_tokens"] = np.diff(bounds)
                steps = entries["size"].astype(np.uint64) + np.uint64(len(SEPARATOR))
                entries["at"] = at + np.cumsum(steps) - steps
                at += int(steps.sum())
                index.append(entries.tobytes())
                yield pa.record_batch([pa.array(out, pa.binary())], ["frame"])
        foot = stamp + b"".join(index)
        foot = skippable(INDEX_FRAME, foot + struct.pack("<I", len(foot)))
        yield pa.record_batch([pa.array([foot], pa.binary())], ["frame"])

    files = max(1, -(-total // FILE_BYTES))
    ordered = documents.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    write_frames(ordered.mapInArrow(frames, "frame binary"), path)


def file_index(content: memoryview) -> tuple[bytes, np.ndarray]:
    """The dictionary of a file, checked against its hash, and the entries of its documents."""
    dictionary, _ = leading_dictionary(content)
    end = len(content) - len(SEPARATOR)
    (size,) = struct.unpack_from("<I", content, end - 4)
    foot = content[end - 4 - size : end - 4]
    if bytes(foot[:32]) != hashlib.sha256(dictionary).digest():
        raise ValueError("the dictionary does not match the hash in the index")
    return dictionary, np.frombuffer(foot[32:], ENTRY)


def read_token_files(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """The documents in the files: path, doc_id, start, n_tokens, ids (packed, as in the file).

    ``start`` counts the ids before the document in its file. With ``doc_ids``, only the frames of
    these documents are decompressed.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                content = memoryview(content.as_buffer())
                dictionary, entries = file_index(content)
                unpack = decompressor(dictionary)
                starts = np.cumsum(entries["n_tokens"], dtype=np.int64) - entries["n_tokens"]
                rows = np.arange(len(entries))
                if wanted is not None:
                    rows = np.flatnonzero(np.isin(entries["doc_id"], wanted))
                for some in np.array_split(rows, len(rows) // 1000 + 1):
                    ids = [
                        unpack.decompress(content[x["at"] : x["at"] + x["size"]]) for x in entries[some]
                    ]
                    if any(len(x) != 4 * n for x, n in zip(ids, entries["n_tokens"][some])):
                        raise ValueError("a document's number of ids differs from the index")
                    yield pa.record_batch(
                        [
                            pa.array([name.as_py()] * len(some), pa.string()),
                            pa.array(entries["doc_id"][some]), pa.array(starts[some]),
                            pa.array(entries["n_tokens"][some].astype(np.int64)),
                            pa.array(ids, pa.binary()),
                        ],
                        ["path", "doc_id", "start", "n_tokens", "ids"],
                    )

    return read_files(spark, path).mapInArrow(
        documents, "path string, doc_id long, start long, n_tokens long, ids binary"
    )


def token_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back where each one stands, with a checksum."""
    path = run_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    summary = run_dir(spark, "token_file_summary")
    read_token_files(spark, path).select(
        "path", "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    ).write.parquet(summary)
    rows = spark.read.parquet(summary)
    files = rows.groupBy("path").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(files, "path").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
