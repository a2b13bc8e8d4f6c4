"""Words of whole texts as flat numpy arrays.

A word is a longest run of bytes other than blank and the control characters 9 to 13. Texts
come as Arrow string arrays and are read from their UTF-8 buffers, so no Python object is made
per word. Word hashes depend only on the bytes of the word: they are equal on every machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20  # bytes hashed at a time: bounds the temporary arrays for very long texts
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32

_BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(
    0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2**64


def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, step: int):
        self.step, self.inverse = step, pow(step, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(self.step, n), _powers(self.inverse, n)
        return self.up, self.down


_BYTE_POWERS = _PowerTable(_STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``k`` has
    the words ``first[k]`` to ``first[k + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` folds A-Z."""
        fold = _BYTE_VALUES[_LOWER if lower else _SAME]
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(self.starts):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + _BLOCK, "right")))
            base, stop = int(self.starts[i]), int(self.ends[j - 1])
            up, down = _BYTE_POWERS.upto(max(_BLOCK, stop - base))
            sums = np.zeros(stop - base + 1, dtype=np.uint64)
            np.cumsum(fold[self.data[base:stop]] * up[:stop - base], out=sums[1:])
            a, b = self.starts[i:j] - base, self.ends[i:j] - base
            out[i:j] = (sums[b] - sums[a]) * down[a]
            i = j
        return mix(out)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offsets of its texts; a null counts as
    an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32) if offsets else np.zeros(1, int)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def split(texts: pa.Array) -> Words:
    data, at = utf8(texts)
    if not len(data):
        empty = np.empty(0, dtype=np.int64)
        return Words(data, empty, empty, np.zeros(len(texts) + 1, dtype=np.int64))
    word = _IS_WORD[data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    some = at[:-1] < at[1:]
    begins[at[:-1][some]] = word[at[:-1][some]]
    stops[at[1:][some] - 1] = word[at[1:][some] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, at))


_WINDOW_POWERS = (_PowerTable(0xD1342543DE82EF95), _PowerTable(0xAF251AF3B0F025B5))


def window_hashes(words: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes, texts not regarded: entry ``i``
    covers the words ``i`` to ``i + size - 1``. ``which`` (0 or 1) picks one of two independent
    hashes."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    up, down = _WINDOW_POWERS[which].upto(max(1 << 16, len(words)))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:len(words) - size + 1])


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """A hash for each run of word hashes ``starts[i]`` to ``ends[i] - 1``, of any length."""
    up, down = _WINDOW_POWERS[which].upto(max(1 << 16, len(words) + 1))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def in_one_text(first: np.ndarray, size: int) -> np.ndarray:
    """The starts of the windows of ``size`` words that lie within one text."""
    n = int(first[-1])
    if n < size:
        return np.empty(0, dtype=np.int64)
    whole = np.ones(n - size + 1, dtype=bool)
    for back in first[1:-1]:  # windows that would run over the end of a text
        whole[max(0, back - size + 1):back] = False
    return np.flatnonzero(whole)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each, so that the
    arrays made from them stay small; a longer text comes alone."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(lengths, dtype=np.int64) - 1) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


_GAP = re.compile(rb"[\t-\r ]")


def runs(raw: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Cut a text at white space into runs of about ``size`` bytes; a longer word stays whole."""
    begin = 0
    while len(raw) - begin > size:
        gap = _GAP.search(raw, begin + size)
        end = gap.start() if gap else len(raw)
        yield raw[begin:end]
        begin = end
    yield raw[begin:]
