"""Words of whole Arrow string columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; UTF-8 never uses those bytes inside a longer
character, so working on bytes splits exactly as working on characters would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


@dataclass
class Words:
    """Words of several texts: text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset at which each text starts, then the end; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``size`` bytes of ``column``, or one longer text.

    Python workers outlive their tasks, and Arrow keeps freed memory for itself; it goes back after each batch.
    """
    if not batch.num_rows:
        return
    at = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    return (x ^ (x >> _SHIFT)) * _MIX


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z turned into a-z."""
    return data + (((data - np.uint8(65)) < 26).view(np.uint8) << 5)


def spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the word index at which each text starts."""
    inside = ((data - np.uint8(9)) >= 5) & (data != 32)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * _ODD
    todo = np.arange(len(starts))
    where = starts
    while len(todo):
        size = np.minimum(left, 8)
        part = eight[where] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - size) * 8).astype(np.uint64))
        out[todo] = mix(out[todo] ^ part)
        more = left > 8
        todo, where, left = todo[more], where[more] + 8, left[more] - 8
    return out


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash a column's words; ``lower`` folds A-Z to a-z first."""
    data, at = text_bytes(texts)
    if lower:
        data = folded(data)
    starts, ends, bounds = spans(data, at)
    return Words(starts, ends, bounds, hashed(data, starts, ends))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring word hashes, text borders ignored: entry ``i`` starts at word ``i``."""
    count = max(0, len(hashes) - n + 1)
    out = hashes[:count].copy()
    for k in range(1, n):
        out = mix(out * _ODD + hashes[k : k + count])
    return out


# Kinds of bytes that tell prose from tables, shouting and noise.
SHAPES = ["capitals", "digits", "stops", "signs", "foreign", "spaces"]
_KIND = np.full(256, len(SHAPES), np.uint8)
_KIND[65:91] = 0
_KIND[48:58] = 1
_KIND[[ord(c) for c in ".,;:?'\"-()"]] = 2
_KIND[[b for b in range(33, 127) if chr(b) not in ".,;:?'\"-()" and not chr(b).isalnum()]] = 3
_KIND[128:] = 4
_KIND[[9, 10, 11, 12, 13, 32]] = 5


def byte_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the share of its bytes of each kind in ``SHAPES``, and its number of line feeds."""
    data, at = text_bytes(texts)
    kinds = _KIND.take(data)
    counts = np.zeros((len(texts), len(SHAPES) + 1))
    for i, (start, stop) in enumerate(zip(at[:-1], at[1:])):
        counts[i] = np.bincount(kinds[start:stop], minlength=len(SHAPES) + 1)
    feeds = np.searchsorted(np.flatnonzero(data == 10), at)
    return counts[:, : len(SHAPES)] / np.maximum(np.diff(at), 1)[:, None], np.diff(feeds)
