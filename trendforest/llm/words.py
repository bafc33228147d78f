"""Words and their hashes, found in whole blocks of texts at once.

Python tasks receive documents as Arrow batches.  The texts of a few megabytes of rows are
joined into one byte array with a newline after each row, and words are found with array
operations, so the cost per word stays far below that of a Python loop.  A single long text
is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Everything except the ASCII blanks: space, tab, newline, vertical tab, form feed, return.
NOT_BLANK = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII digits and letters, and every character outside ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Block:
    """Texts of consecutive rows of a batch: ``data`` holds them, each followed by a newline."""

    first: int
    data: np.ndarray
    row_starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.row_starts) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row, counted within the block, of each ascending byte position."""
        counts = np.diff(np.searchsorted(positions, self.row_starts))
        return np.repeat(np.arange(self.rows), counts)


def blocks(texts: pa.Array, lower: bool = False, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks; a null text counts as empty.  ``lower`` folds A-Z."""
    held: list[bytes] = []
    size = first = 0
    values = texts.cast(pa.binary())
    for i, value in enumerate(values):
        raw = value.as_py() or b""
        if held and size + len(raw) > max_bytes:
            yield _block(first, held, lower)
            held, size, first = [], 0, i
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield _block(first, held, lower)


def _block(first: int, rows: list[bytes], lower: bool) -> Block:
    data = np.frombuffer(b"\n".join(rows) + b"\n", dtype=np.uint8)
    starts = np.zeros(len(rows) + 1, dtype=np.int64)
    np.cumsum([len(r) + 1 for r in rows], out=starts[1:])
    return Block(first, _LOWER[data] if lower else data, starts)


def find_words(data: np.ndarray, word_bytes: np.ndarray = NOT_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of ``word_bytes``.  The last byte must be outside."""
    inside = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate(([0], edges))
    return edges[0::2], edges[1::2]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one to one)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a sequence of 64-bit codes, for :func:`range_hashes`."""
    length = 1 << max(21, int(len(codes)).bit_length())
    out = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(length)[0][: len(codes)], dtype=np.uint64, out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each slice ``[start, end)``, equal for equal slices wherever they stand."""
    length = 1 << max(21, int(len(prefix) - 1).bit_length())
    return mix((prefix[ends] - prefix[starts]) * _powers(length)[1][starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte slice."""
    return range_hashes(prefix_hashes(_CODES[data]), starts, ends)
