"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut into pieces as ``PATTERN`` does, all texts of a batch at once: from the kinds of
neighbouring characters. A piece that is a token is done; any other starts as single bytes and
merges, again and again, the leftmost of its adjacent pairs with the least rank.

Pieces are merged many at a time: those of about the same length fill a padded matrix with one
piece per row. Each round looks up the rank of the changed pairs in a hash table, merges one pair
in every row, closes the gaps and drops the finished rows. Pieces too long for a matrix use a queue
of pairs. Pieces merged before are remembered by a 64-bit hash, within a fixed number.
"""

from __future__ import annotations

import base64
import functools
import heapq
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import words as W

#: The split pattern that belongs to the vocabulary files; ``cut`` follows it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_PIECE = 128
REMEMBERED = 2_000_000
_NONE = np.int32(2**31 - 1)
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: The characters of Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def _kinds() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or something else."""
    major = {"L": _LETTER, "N": _NUMBER}
    table = np.array([major.get(unicodedata.category(chr(i))[0], _OTHER) for i in range(0x110000)], dtype=np.uint8)
    table[WHITE_SPACE] = _SPACE
    return table


def _kinds_of_bytes(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each UTF-8 byte belongs to."""
    table = _kinds()
    kinds = table[:256][data]
    for low, high, mask, more in ((0xC0, 0xE0, 31, 1), (0xE0, 0xF0, 15, 2), (0xF0, 0xF8, 7, 3)):
        lead = np.flatnonzero((data >= low) & (data < high))
        if len(lead):
            points = (data[lead] & mask).astype(np.int64)
            for i in range(1, more + 1):
                points = points << 6 | (data[lead + i] & 63)
            for i in range(more + 1):
                kinds[lead + i] = table[points]
    return kinds


def cut(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The byte at which each piece starts; ``at`` holds the offsets of the texts."""
    n = len(data)
    if not n:
        return np.empty(0, dtype=np.int64)
    kinds = _kinds_of_bytes(data)
    lead = (data & 0xC0) != 0x80
    begins = np.zeros(n + 1, dtype=bool)  # of texts
    begins[at] = True
    change = begins[:n].copy()  # a run of one kind starts here
    change[1:] |= kinds[1:] != kinds[:-1]
    starts = change.copy()
    words = np.flatnonzero(change & (kinds != _SPACE))  # runs that may take the blank before them
    words = words[~begins[words] & (kinds[words - 1] == _SPACE)]
    last = words - 1
    while (inner := ~lead[last]).any():
        last[inner] -= 1
    starts[last] = True  # the last white space before a run stands apart from those before it
    starts[words[data[last] == 32]] = False
    marks = np.flatnonzero(starts[:-1] & (data[:-1] == 39))
    marks = marks[~begins[marks + 1]]
    second = data[marks + 1]
    third = np.where((marks + 2 < n) & ~begins[np.minimum(marks + 2, n)], data[np.minimum(marks + 2, n - 1)], 0)
    one = np.isin(second, list(b"stmd"))
    two = ((second == 114) | (second == 118)) & (third == 101) | (second == 108) & (third == 108)
    for short, size in ((marks[one], 2), (marks[two], 3)):
        starts[short + 1] = False
        starts[np.minimum(short + size, n - 1)[short + size < n]] = True
    return np.flatnonzero(starts)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file of lines that hold a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """The rank of each mergeable pair of tokens: an open-addressing hash table in two arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self.factor = max(ranks.values()) + 1
        self.pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    self.pairs[left * self.factor + right] = rank
        self.bits = max(4, (4 * len(self.pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, dtype=np.int32)
        keys, values = (np.array(list(x), dtype=np.int64) for x in (self.pairs, self.pairs.values()))
        slots = self._slots(keys)
        while len(keys):  # of the keys that want a free slot one gets it, the others move on
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the pairs; ``_NONE`` for those that don't merge or have a side of -1."""
        keys = left.astype(np.int64) * self.factor + right
        out = np.full(keys.shape, _NONE, dtype=np.int32)
        open_ = np.flatnonzero(((left >= 0) & (right >= 0)).ravel())
        wanted, slots = keys.ravel()[open_], None
        slots = self._slots(wanted)
        while len(open_):
            found = self.keys[slots]
            hit = found == wanted
            out.ravel()[open_[hit]] = self.ranks[slots[hit]]
            on = ~hit & (found != -1)
            open_, wanted, slots = open_[on], wanted[on], (slots[on] + 1) % len(self.keys)
        return out


class Decoder:
    """Decodes token ids into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; an id without a token is an error."""
        flat = self.tokens.take(ids.flatten())
        _, offsets, data = flat.buffers()
        if not len(flat):
            return pa.array([b""] * len(ids), pa.binary())
        places = np.frombuffer(offsets, np.int64)[flat.offset:flat.offset + len(flat) + 1]
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(places[ends].astype(np.int64)), data]) \
            .cast(pa.binary())


class Encoder:
    """Encodes texts into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.table = PairTable(ranks)
        self.bytes_ = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known = np.empty(0, dtype=np.uint64)  # sorted hashes of pieces
        self.places = np.empty((2, 0), dtype=np.int64)  # where their ids start, and how many
        self.ids = np.empty(0, dtype=np.int32)

    def _merge_rows(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Merge pieces of similar length, one per row of a matrix padded with -1."""
        sizes = np.array([len(p) for p in pieces])
        width = int(sizes.max())
        ids = np.full((len(pieces), width + 1), -1, dtype=np.int32)
        ids[np.arange(width + 1) < sizes[:, None]] = self.bytes_[np.frombuffer(b"".join(pieces), np.uint8)]
        out: list = [None] * len(pieces)
        rows, columns = np.arange(len(pieces)), np.arange(width + 1)
        ranks = self.table.look_up(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), at]
            done = rank == _NONE
            if done.any():
                for row, tokens in zip(rows[done].tolist(), ids[done].tolist()):
                    out[row] = tuple(t for t in tokens if t >= 0)
                rows, ids, ranks, at, rank = (x[~done] for x in (rows, ids, ranks, at, rank))
                if not len(rows):
                    break
            each = np.arange(len(rows))
            ids[each, at] = rank
            later = columns[None, :-1] > at[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NONE
            ranks[each, at] = self.table.look_up(ids[each, at], ids[each, at + 1])
            before = np.maximum(at - 1, 0)
            left = self.table.look_up(ids[each, before], ids[each, at])
            ranks[each, before] = np.where(at > 0, left, ranks[each, before])
        return out

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """Merge one piece of any length, its pairs waiting in a queue by rank and place."""
        ids = self.bytes_[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pairs, factor = self.table.pairs, self.table.factor
        rank_at = lambda i: pairs.get(ids[i] * factor + ids[after[i]]) if after[i] < len(ids) else None
        queue = [(r, i) for i in range(len(ids)) if (r := rank_at(i)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            if ids[i] < 0 or rank_at(i) != rank:
                continue  # one of the two has merged with another meanwhile
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (r := rank_at(j)) is not None:
                    heapq.heappush(queue, (r, j))
        return tuple(t for t in ids if t >= 0)

    def _merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        out: list = [None] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = (rank,)
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault(len(piece) if len(piece) < 24 else 24 * (len(piece) // 24), []).append(i)
        for bucket in buckets.values():
            for i in range(0, len(bucket), 4096):
                part = bucket[i:i + 4096]
                for j, ids in zip(part, self._merge_rows([pieces[j] for j in part])):
                    out[j] = ids
        return out

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        merged = self._merge(pieces)
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        places = np.stack([len(self.ids) + np.cumsum(sizes) - sizes, sizes])
        where = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, where, hashes)
        self.places = np.insert(self.places, where, places, axis=1)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(merged), np.int32)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text; none for a null."""
        data, at = W.utf8(texts)
        starts = cut(data, at)
        pieces = W.Words(data, starts, np.append(starts, len(data))[1:], np.searchsorted(starts, at))
        hashes, one, each = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        new = np.ones(len(hashes), dtype=bool)
        if len(self.known):
            new = self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] != hashes
        if len(self.known) + int(new.sum()) > REMEMBERED:
            new[:] = True
            self.known, self.places, self.ids = self.known[:0], self.places[:, :0], self.ids[:0]
        raw = data.tobytes()
        self._learn(hashes[new], [raw[a:b] for a, b in zip(starts[one[new]].tolist(), pieces.ends[one[new]].tolist())])
        begin, size = self.places[:, np.searchsorted(self.known, hashes)][:, each]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[pieces.first], pa.int32()), pa.array(ids))


def _encoding(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not hasattr(shared, "encoder"):  # kept by the worker from task to task
            shared.encoder = Encoder(shared.value)
        for batch in batches:
            for rows in W.slices(batch, size=1 << 21):
                ids = shared.encoder.encode(rows.column("text"))
                yield pa.RecordBatch.from_arrays([rows.column("id"), ids], ["id", "token_ids"])
    return encode


def _decoding(shared: Broadcast, ids_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            out = decoder.decode(batch.column(ids_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, out], [*batch.schema.names, "decoded"])
    return decode


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id_col, token_ids)``: the tokens of every whole text, none for a null or empty
    one. Special strings in a text are ordinary text. Ids may be null or repeated; other columns
    are not looked at. The ranks are a vocabulary of bounded size and are sent to the tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_encoding(shared), f"id {docs.schema['id'].dataType.simpleString()}, token_ids array<int>") \
        .withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """Add the column ``decoded``, the bytes that the tokens stand for; empty for null ids. A column
    of that name is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    encoded = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoding(shared, ids_col), f"{fields}, decoded binary")


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode_documents`` and then ``decode_documents``, in one Python worker for each task instead
    of two: ``(id_col, token_ids, decoded)``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encode, decode = _encoding(shared), _decoding(shared, "token_ids")
    return docs.mapInArrow(lambda batches: decode(encode(batches)),
                           f"id {docs.schema['id'].dataType.simpleString()}, token_ids array<int>, decoded binary") \
        .withColumnRenamed("id", id_col)
