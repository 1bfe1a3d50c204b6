"""Words of whole texts as numpy arrays, and a compact map keyed by word.

Texts arrive in Arrow batches. ``slices`` cuts a batch into runs of bounded
size and ``words`` finds every word of a run with its 64-bit key, without a
Python object per word. Equal words have equal keys; different words share a
key with a chance of about one in 2**58 per pair, so keys stand for words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; working arrays take about thirty times that.
SLICE_BYTES = 1 << 20

_CODES = np.arange(256)
#: Any bytes but space, tab and the line breaks 0x0A to 0x0D.
UNSPACED = (_CODES != 0x20) & ((_CODES < 0x09) | (_CODES > 0x0D))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = (
    ((_CODES >= 0x30) & (_CODES <= 0x39))
    | ((_CODES >= 0x41) & (_CODES <= 0x5A))
    | ((_CODES >= 0x61) & (_CODES <= 0x7A))
    | (_CODES >= 0x80)
)
_LETTER = ((_CODES >= 0x41) & (_CODES <= 0x5A)) | ((_CODES >= 0x61) & (_CODES <= 0x7A))
_STOP = (_CODES == 0x2C) | (_CODES == 0x2E)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of several texts: byte span in ``data`` and key of each; where each text's words and bytes begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers in which every bit depends on every other."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _VALUES.copy()
_FOLDED[0x41:0x5B] = _VALUES[0x61:0x7B]


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factor = np.full(max(n, 1 << 20), _BASE if kind == "up" else _INVERSE, np.uint64)
        factor[0] = 1
        _powers[kind] = np.multiply.accumulate(factor)
    return _powers[kind][:n]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold at most ``most`` bytes together; a longer text comes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes with a line break after each, and where each begins; NULL counts as empty."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ended = pa.concat_arrays([texts, pa.array([""], texts.type)])
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(ended)], pa.int32()), ended), "\n")[0].as_buffer()
    data = np.frombuffer(whole, np.uint8) if len(whole) else np.zeros(0, np.uint8)
    return data, np.concatenate([[0], np.cumsum(sizes + 1)])


def words(texts: pa.Array, word_bytes: np.ndarray = UNSPACED, fold_case: bool = True, part_stops: bool = False) -> Words:
    """Every run of ``word_bytes`` in each text.

    ``fold_case`` gives words that differ only in the case of A-Z one key.
    ``part_stops`` makes a comma or full stop between an ASCII letter and
    white space a word of its own.
    """
    data, offsets = joined(texts)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    steps = np.diff(inside)
    start, end = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    if part_stops and len(start):
        last = end - 1
        cut = last[(last > start) & _STOP[data[last]] & _LETTER[data[last - 1]]]
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    return Words(data, start, end, keys(data, start, end, fold_case), np.searchsorted(start, offsets), offsets)


def keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit key of each span, 2 or more, from sums of byte values weighted by position."""
    values, out, i = _FOLDED if fold_case else _VALUES, np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + (1 << 19), "right")))
        run = data[start[i] : end[j - 1]]
        total = np.zeros(len(run) + 1, np.uint64)
        np.cumsum(values[run] * _power("up", len(run)), out=total[1:])
        a, b = start[i:j] - start[i], end[i:j] - start[i]
        out[i:j] = (total[b] - total[a]) * _power("down", len(run))[a] + (b - a).astype(np.uint64)
        i = j
    out = mixed(out)
    out[out < 2] = 2
    return out


def shingles(key: np.ndarray, n: int) -> np.ndarray:
    """A key for each run of ``n`` consecutive word keys."""
    if len(key) < n:
        return np.zeros(0, np.uint64)
    total = key[: len(key) - n + 1].copy()
    for i in range(1, n):
        total = total * np.uint64(_BASE) + key[i : len(key) - n + 1 + i]
    return mixed(total)


class KeyTable:
    """Row numbers 0, 1, 2, ... of distinct non-zero 64-bit keys, in about 24 bytes each."""

    def __init__(self) -> None:
        self.bits, self.size = 16, 0
        self.keys, self.rows = np.zeros(1 << 16, np.uint64), np.zeros(1 << 16, np.int32)

    def find(self, key: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        slot = (key >> np.uint64(64 - self.bits)).astype(np.int64)
        held = self.keys[slot]
        out = np.where(held == key, self.rows[slot], np.int32(-1))
        left = np.flatnonzero((held != key) & (held != 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot]
            same = held == key[left]
            out[left[same]] = self.rows[slot[same]]
            more = ~same & (held != 0)
            left, slot = left[more], slot[more]
        return out

    def add(self, key: np.ndarray) -> None:
        """Give new, distinct keys the next rows in their order."""
        rows = np.arange(self.size, self.size + len(key), dtype=np.int32)
        self.size += len(key)
        if 2 * self.size > len(self.keys):
            full = self.keys != 0
            key, rows = np.concatenate([self.keys[full], key]), np.concatenate([self.rows[full], rows])
            self.bits = int(4 * self.size).bit_length()
            self.keys, self.rows = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.int32)
        slot = (key >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(key):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = key[free]
            won = free & (self.keys[slot] == key)
            self.rows[slot[won]] = rows[won]
            key, rows, slot = key[~won], rows[~won], (slot[~won] + 1) & ((1 << self.bits) - 1)


def ranked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the number of each given key among them.

    Sorts the keys' high bits packed with their places, which is much faster
    than sorting places by key; keys that differ only in their low bits are rare
    and take the slower way.
    """
    low = np.uint64((1 << max(1, len(key).bit_length())) - 1)
    packed = (key & ~low) | np.arange(len(key), dtype=np.uint64)
    packed.sort()
    place = (packed & low).astype(np.int64)
    ordered = key[place]
    new = np.ones(len(key), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    if np.any(new[1:] & ((packed[1:] ^ packed[:-1]) <= low)):
        return np.unique(key, return_inverse=True)
    number = np.empty(len(key), np.int64)
    number[place] = np.cumsum(new) - 1
    return ordered[new], number


def ragged(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indexes first, first + 1, ... (``count`` of them) of each run, one run after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
