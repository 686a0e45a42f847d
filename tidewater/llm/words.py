"""Words of whole texts as numpy arrays, for use inside Arrow tasks.

A word is a longest run of bytes other than space and the controls 0x09-0x0D.
UTF-8 never uses those bytes inside a character, so byte runs are word runs.
Texts of any length are handled: hashing walks the bytes in pieces that end
at word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_random = np.random.default_rng(20240229)
_EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _EXACT.copy()
_LOWER[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            for k, base in enumerate(self.bases):
                steps = np.full(max(n, 1024), base, np.uint64)
                steps[0] = 1
                self.tables[k] = np.cumprod(steps, dtype=np.uint64)
        return self.tables[0][:n], self.tables[1][:n]


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


@dataclass
class TextWords:
    """Words of several texts. Text i has the bytes bounds[i]:bounds[i + 1] of ``data``
    and the words rows[i]:rows[i + 1], which lie at starts:ends."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` treats A-Z as a-z."""
        codes = _LOWER if lower else _EXACT
        out = np.empty(len(self.starts), np.uint64)
        k = 0
        while k < len(out):
            first = self.starts[k]
            stop = max(k + 1, int(np.searchsorted(self.ends, first + PIECE_BYTES, "right")))
            piece = self.data[first:self.ends[stop - 1]]
            up, down = _byte_powers.upto(len(piece))
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(codes[piece] * up, out=sums[1:])
            s, e = self.starts[k:stop] - first, self.ends[k:stop] - first
            out[k:stop] = (sums[e] - sums[s]) * down[s]
            k = stop
        return mix(out)


    def count(self, wanted: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes a table of 256 truth values picks."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(wanted[self.data], out=sums[1:])
        return np.diff(sums[self.bounds])


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` consecutive values; empty if there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    if n <= 8:
        total = np.zeros(len(hashes) - n + 1, np.uint64)
        for k in range(n):
            total = total * np.uint64(_WORD_BASE) + hashes[k:k + len(total)]
        return mix(total)
    up, down = _word_powers.upto(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * down[:len(hashes) - n + 1])


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds few megabytes of text or a single row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text begins; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, breaks: np.ndarray = SPACE) -> TextWords:
    """Find the words of every text; ``breaks`` tells for each byte whether it lies between words."""
    data, bounds = text_bytes(texts)
    inside = ~breaks[data]
    begins, stops = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[edges] = inside[edges]
        stops[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    return TextWords(data, bounds, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array per row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))
