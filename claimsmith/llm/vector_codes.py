"""Vectors as short codes: each of their parts is replaced by the nearest entry of a codebook.

All arithmetic is exact, in integers. Components are scaled and rounded down, vectors are cut into
equal parts, and the codebook of each part position is learned from all vectors in a fixed number of
rounds: every part joins its nearest entry, then each entry becomes the rounded-down mean of its parts.

Nearest entries are found after an integer Walsh-Hadamard transform of the parts and entries, padded
with zeros to a power of two, ``n``. It multiplies squared distances by ``n`` and puts most of them
into the first coefficients, those with the fewest sign changes (in the order of sequency). Squared
differences are added up in that order. An entry whose sum exceeds the distance to a likely
entry can't be the nearest and is left out from there on.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.session import let_workers_import

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
_ROWS = 1 << 13  # vectors compared at a time


@functools.cache
def _sequency_order(n: int) -> np.ndarray:
    """The rows of the Hadamard matrix of size ``n`` in the order of their sign changes."""
    places = np.arange(n, dtype=np.uint64)
    odd = np.bitwise_count(places[:, None] & places[None, :]) & 1
    return np.argsort((odd[:, 1:] != odd[:, :-1]).sum(axis=1))


def walsh_transform(values: np.ndarray) -> np.ndarray:
    """Transform the last axis, padded with zeros to a power of two; coefficients by sequency."""
    width = values.shape[-1]
    n = 1 << max(0, width - 1).bit_length()
    out = np.zeros((*values.shape[:-1], n), dtype=np.int64)
    out[..., :width] = values
    half = 1
    while half < n:
        pairs = out.reshape(*values.shape[:-1], n // (2 * half), 2, half)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        out = np.stack([a + b, a - b], axis=-2).reshape(out.shape)
        half *= 2
    return out[..., _sequency_order(n)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and the squared distance; both sides are transformed. Of
    entries at the same distance, the first is taken."""
    n = parts.shape[1]
    done = max(1, n // 4)
    sums = ((parts[:, None, :done] - entries[None, :, :done]) ** 2).sum(axis=2)
    likely = entries[sums.argmin(axis=1)]
    bound = ((parts - likely) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    total = sums[row, entry]
    while done < n:
        more = slice(done, 2 * done)
        total = total + ((parts[row, more] - entries[entry, more]) ** 2).sum(axis=1)
        left = total <= bound[row]  # never rules out the likely entry itself
        row, entry, total = row[left], entry[left], total[left]
        done *= 2
    order = np.lexsort((entry, total, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return entry[first], total[first] // n


def _scaled(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """The vectors as rows of integers, shorter ones filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), width), dtype=np.float64)
    out[np.arange(width) < sizes[:, None]] = values
    out = np.floor(out * scale)
    if len(out) and np.abs(out).max() * 2 * width * np.sqrt(width) >= 2.0 ** 31:
        raise ValueError("a component is too large for exact 64-bit distances")
    return out.astype(np.int64)


class Codebooks:
    """The entries for each part position: ``entries[part, entry]`` is a vector of integers."""

    def __init__(self, entries: np.ndarray, scale: int = SCALE):
        self.entries, self.scale = entries, scale
        self.width = entries.shape[0] * entries.shape[2]
        self.transformed = walsh_transform(entries)

    def parts(self, vectors: pa.ListArray) -> np.ndarray:
        return _scaled(vectors, self.width, self.scale).reshape(-1, self.entries.shape[0], self.entries.shape[2])

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each part of each vector, and its squared distance."""
        found = [nearest(walsh_transform(parts[:, i]), self.transformed[i]) for i in range(parts.shape[1])]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    return vectors.where(F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def _sum_parts(books: Codebooks):
    """Sums the parts of each entry over a task, and counts them."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, size = books.entries.shape
        sums = np.zeros((n_parts * n_entries, size + 1), dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                parts = books.parts(batch.column(0).slice(at, _ROWS))
                cell = books.assign(parts)[0] + np.arange(n_parts) * n_entries
                np.add.at(sums[:, :size], cell.ravel(), parts.reshape(-1, size))
                sums[:, size] += np.bincount(cell.ravel(), minlength=len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])
    return add_up


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks | None:
    """Learn codebooks from all vectors. They start as the parts of the ``entries`` vectors with the
    least ids (of equal ids, the lesser vector first; rows without id last). An entry that no part
    joins stays as it is. Only the codebooks and their sums come to the driver.

    Vectors that are null or hold null or infinite components or NaN are passed over; with fewer
    usable vectors than ``entries`` there are fewer entries, without any the result is None. If
    vectors differ in length, or it is no multiple of ``parts``, they are filled up with zeros.
    """
    let_workers_import(vectors.sparkSession)
    vectors = _usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return None
    size = max(1, -(-vectors.agg(F.max(F.size("vector"))).first()[0] // parts))
    start = _scaled(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts * size, scale)
    books = Codebooks(start.reshape(len(first), parts, size).transpose(1, 0, 2), scale)
    for _ in range(rounds):
        sums = np.zeros(parts * len(first) * (size + 1), dtype=np.int64)
        for row in vectors.select("vector").mapInArrow(_sum_parts(books), "place long, total long") \
                .groupBy("place").agg(F.sum("total").alias("total")).collect():
            sums[row.place] = row.total
        sums = sums.reshape(parts, len(first), size + 1)
        count = sums[:, :, size:]
        books = Codebooks(np.where(count > 0, sums[:, :, :size] // np.maximum(count, 1), books.entries), scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks | None, id_col: str = "vec_id", vector_col: str = "embedding",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Return ``(id_col, *keep, code, error)`` for every usable row of ``vectors``: the indexes of the
    entries in the order of the parts, two hexadecimal digits each, and the squared distance between
    the scaled vector and its entries. Unusable vectors (see ``learn_codebooks``) are left out. Ids may
    be null or repeated. Columns in ``keep`` are passed on; others are not looked at.
    """
    let_workers_import(vectors.sparkSession)
    passed = vectors.select(F.col(id_col), *keep)
    schema = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(passed.schema)) + ", code string, error long"
    rows = vectors.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate([id_col, *keep])), F.col(vector_col).alias("vector"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                some = batch.slice(at, _ROWS)
                entry, distance = books.assign(books.parts(some.column("vector")))
                codes = [c.tobytes().hex() for c in entry.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*some.columns[:-1], pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))],
                                                 [*some.schema.names[:-1], "code", "error"])

    rows = _usable(rows, "vector") if books else rows.where("false")
    return rows.mapInArrow(encode, schema).toDF(*passed.columns, "code", "error")
