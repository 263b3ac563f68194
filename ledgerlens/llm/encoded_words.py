"""Encode long text columns with a byte-level BPE by encoding each distinct chunk of text once.

The split pattern of these tokenizers never joins a visible character to the white space after
it. So a text can be cut before such white space, the chunks encoded apart, and their ids put
side by side. Natural text repeats its chunks, so few are left to encode.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ledgerlens.llm.spans import WHITE_SPACE, Texts, pieces, span_hashes

MAX_KEPT = 1_000_000
PIECE_BYTES = 8 * 1024 * 1024  # of text handled at a time
PART = 1 << 16

# Last bytes of the white space characters beyond ASCII. After 0xC3 they end a letter.
_UNSURE = np.zeros(256, bool)
_UNSURE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0x80:] = True
_VISIBLE &= ~_UNSURE


def visible_before(data: np.ndarray) -> np.ndarray:
    """For each place from 0 to len(data), whether a visible character surely ends there."""
    out = np.zeros(len(data) + 1, bool)
    out[1:] = _VISIBLE[data]
    out[2:] |= _UNSURE[data[1:]] & (data[:-1] == 0xC3)
    return out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices starts[i] to starts[i] + lengths[i] - 1 of all i in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class ChunkEncoder:
    """Encodes texts with ``encode``, which turns a list of strings into one array of ids each.

    ``token_bytes`` has the number of bytes of each id. At most ``MAX_KEPT`` chunks are remembered,
    then the memory starts afresh; this bounds memory and never alters a result.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], token_bytes: np.ndarray):
        self.encode = encode
        self.token_bytes = token_bytes
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new chunks: those that start with white space and end visibly as one string."""
        visible = visible_before(data)
        joined = WHITE_SPACE[data[starts]] & visible[ends]
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        keys, starts, ends, n = keys[order], starts[order], ends[order], int(joined.sum())
        sizes = (ends - starts)[:n]
        text, reached = data[ragged(starts[:n], sizes)], np.cumsum(sizes)
        parts = np.unique(reached[np.searchsorted(reached, np.arange(PART, len(text), PART))])
        texts = np.split(text, parts) if n else []
        texts += [data[a:b] for a, b in zip(starts[n:], ends[n:])]
        got = self.encode([x.tobytes().decode() for x in texts])
        k = len(texts) - (len(starts) - n)
        first, rest = np.concatenate([np.zeros(0, np.uint32), *got[:k]]).astype(np.uint32), got[k:]
        cuts = np.searchsorted(np.cumsum(self.token_bytes[first]), reached) + 1
        lengths = np.concatenate([np.diff(cuts, prepend=0), [len(x) for x in rest]]).astype(np.int64)
        if len(self.keys) + len(keys) > MAX_KEPT:
            self._forget()
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, first, *rest]).astype(np.uint32)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, begins])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and where each text's ids start and end."""
        ids, bounds = [], [np.zeros(1, np.int64)]
        total = 0
        for _, _, part in pieces(texts, PIECE_BYTES):
            got, ends = self._encode(part)
            ids.append(got)
            bounds.append(ends[1:] + total)
            total += len(got)
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), np.concatenate(bounds)

    def _encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts.offsets), np.int64)
        cut = WHITE_SPACE[data] & visible_before(data)[:-1]
        cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(
            span_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True
        )
        new = ~self._known(keys)
        if new.any():
            self._learn(keys[new], data, starts[first[new]], ends[first[new]])
            if not self._known(keys).all():  # the memory was full and has started afresh
                self._forget()
                self._learn(keys, data, starts[first], ends[first])
        at = np.searchsorted(self.keys, keys)
        lengths = self.lengths[at][which]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[ragged(self.starts[at][which], lengths)]
        return ids, sums[np.searchsorted(starts, texts.offsets)]
