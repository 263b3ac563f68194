"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists the byte strings of a vocabulary in the order in which merges made them. The
same merges follow from a sentencepiece BPE model whose pieces are those byte strings, each byte
written as one character, with the negative rank as score. Texts are split into pre-tokens first
and each of them is encoded separately.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from ledgerlens.llm.encoded_words import ChunkEncoder, ragged
from ledgerlens.llm.spans import text_bytes
from ledgerlens.sources.tables import read_table

PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FIRST_CHARACTER = 0x100  # stands for byte 0


def as_characters(data: bytes) -> str:
    """One character for each byte, none of them white space or special to sentencepiece."""
    return (np.frombuffer(data, np.uint8).astype("<u4") + FIRST_CHARACTER).tobytes().decode("utf-32-le")


def read_ranks(path: str) -> list[bytes]:
    """The byte string of each id, from a file with lines of base64 text and rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(text) for text, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def build_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece model; ids are ranks, and the unknown piece comes after them."""
    model = proto.ModelProto()
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece=as_characters(piece), score=-rank, type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = proto.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(vocabulary), -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = False
    normalizer.remove_extra_whitespaces = False
    normalizer.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes and decodes columns of texts with the vocabulary of a rank file."""

    def __init__(self, path: str):
        vocabulary = read_ranks(path)
        self.ids = {piece: i for i, piece in enumerate(vocabulary)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=build_model(vocabulary))
        self.lengths = np.array([len(x) for x in vocabulary], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(vocabulary), np.uint8)
        self.chunks = ChunkEncoder(self._encode, self.lengths)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for text in texts:
            characters, at = as_characters(text.encode()), 0
            whole, rest = [], []
            for token in PATTERN.findall(text):
                piece = token.encode()
                whole.append(self.ids.get(piece))  # a pre-token in the vocabulary is one id
                if whole[-1] is None:
                    rest.append(characters[at : at + len(piece)])
                at += len(piece)
            split = iter(self.model.encode(rest, num_threads=1) if rest else ())
            ids: list[int] = []
            for i in whole:
                ids.extend(next(split) if i is None else (i,))
            out.append(np.array(ids, np.uint32))
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, bounds = self.chunks(text_bytes(texts))
        return packed(ids.astype("<u4"), bounds)

    def decode(self, rows: pa.Array) -> pa.Array:
        return pa.array([self._decode(x.as_buffer()) for x in rows], pa.binary())

    def _decode(self, ids: pa.Buffer | None) -> bytes | None:
        if ids is None:
            return None
        out = []
        for part in np.array_split(got := np.frombuffer(ids, "<u4"), len(got) // 1_000_000 + 1):
            out.append(self.bytes[ragged(self.starts[part], self.lengths[part])].tobytes())
        return b"".join(out)


def packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ids[bounds[i]:bounds[i + 1]]."""
    offsets = bounds * ids.itemsize
    if offsets[-1] > 2**31 - 1:
        raise ValueError("the ids of one Arrow batch exceed 2 GB; lower its number of records")
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


@functools.cache
def load(path: str) -> ByteBpe:
    """The tokenizer of a rank file, made once in each Python process."""
    return ByteBpe(path)


def encode_texts(texts: Column, vocabulary: str) -> Column:
    """Ids of each text as little-endian unsigned 32-bit integers; null and empty texts have none.

    ``vocabulary`` is the path of a rank file that every executor can read.
    """

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        return load(vocabulary).encode(column)

    return encode(texts)


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """The bytes that packed ids stand for; null stays null. An unknown id is an error."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        return load(vocabulary).decode(column)

    return decode(ids)


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of the ids and decoded bytes."""
    ids = encode_texts(F.col("text"), rank_file())
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", ids.alias("ids"))
        .select("doc_id", "ids", decode_ids(F.col("ids"), rank_file()).alias("decoded"))
        .select(
            "doc_id",
            F.expr("CAST(octet_length(ids) / 4 AS BIGINT)").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )
