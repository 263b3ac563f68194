"""Archives of zstandard frames, written and read by Spark on any storage that Spark reaches.

Spark's text writer puts the bytes of one row after another and a separator after each. With an
empty skippable frame as the separator, rows that are zstandard frames make a valid .zst file:
every reader of the format passes over skippable frames. Spark's commit protocol then guards the
files against lost executors. Each partition becomes one file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_FRAME = 0x184D2A5D
INDEX_FRAME = 0x184D2A5E
FRAME_START = struct.pack("<I", 0xFD2FB528)
DICTIONARY_BYTES = 64 * 1024
SKIPPABLE = range(0x184D2A50, 0x184D2A60)


def skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A shared dictionary; empty where the samples are too few or too small to train one."""
    samples = [x for x in samples if len(x) >= 8]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def compressor(dictionary: bytes, level: int = 3) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=level, dict_data=shared, write_content_size=True)


def decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    )


def write_frames(frames: DataFrame, path: str) -> None:
    """Write the binary column ``frame``, whose rows are whole frames, as one file a partition."""
    frames.select(F.col("frame").cast("string")).write.option(
        "lineSep", SEPARATOR.decode("ascii")
    ).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of an archive, one row each, with columns path and content."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def leading_dictionary(content: memoryview) -> tuple[bytes, int]:
    """The dictionary at the start of a file, if it has one, and where the frames after it begin."""
    if len(content) < 8:
        return b"", 0
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        return b"", 0
    dictionary = bytes(content[8 : 8 + size])
    if dictionary.startswith(FRAME_START):  # it may be compressed itself
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return dictionary, 8 + size


def frames_after(content: memoryview, at: int, unpack: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    """The content of each compressed frame from ``at`` on; skippable frames are passed over."""
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic in SKIPPABLE:
            at += 8 + size
            continue
        one = unpack.decompressobj()
        parts, step = [], 1 << 16
        while not one.eof:
            if at >= len(content):
                raise ValueError("the last frame is cut off")
            some = content[at : at + step]
            parts.append(one.decompress(some))
            at += len(some)
        at -= len(one.unused_data)
        yield b"".join(parts)
