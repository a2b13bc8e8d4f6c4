"""Benchmark passages inside documents, small edits included.

A document is contaminated by an item if some stretch of its words turns into the item by at most
``edits`` (a share of the item's words) insertions, deletions and replacements. Words are compared
with A-Z lower-cased.

* Edit distance is embedded into Hamming distance by the random walks of Chakraborty, Goldenberg
  and Koucky: a walk copies the word under its pointer at every step, and a random bit of that
  word decides whether the pointer moves. After an edit, two walks soon meet again.
* Item-sized windows of the documents and the items walk together; samples of ``SAMPLE`` steps
  from each of ``WALKS`` walks are the hash keys in which they meet.
* Each meeting is confirmed by the exact edit distance.

Only windows that share a run of words with some item are walked. That loses nothing: ``k`` edits
cut an item of ``n`` words into ``k + 1`` pieces, the longest of at least ``(n - k) / (k + 1)``
words, which the document must hold unchanged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import words as W

WALKS, SAMPLE = 32, 2
LEAST_WORDS = 5  # of items that make a document contaminated
SHARD_BYTES = 16 << 20
_FILTER_BITS = 22


def _coins(words: np.ndarray, walk: int, block: int) -> np.ndarray:
    """64 random bits per word: those of 64 consecutive steps of one walk."""
    return W.mix(words ^ np.uint64(W.mix(np.array([walk * 1009 + block + 1], np.uint64))[0]))


def _steps(size_class: int, walk: int) -> list[int]:
    """The sampled steps of a walk; most walks stay within the item up to the last of them."""
    last = int(1.6 * 1.5 ** size_class)
    draw = np.random.Generator(np.random.PCG64([size_class, walk]))
    return sorted(draw.choice(last, size=min(SAMPLE, last), replace=False).tolist())


def _size_class(n: int) -> int:
    """Items of about the same length share a class: lengths from 1.5**c to 1.5**(c+1)."""
    c = 0
    while 1.5 ** (c + 1) <= n:
        c += 1
    return c


def walk_keys(words: np.ndarray, starts: np.ndarray, classes: list[int], walk: int) -> dict[int, np.ndarray]:
    """For each size class, the hash of the words that one walk copies at its sampled steps."""
    wanted = defaultdict(list)
    for c in classes:
        for step in _steps(c, walk):
            wanted[step].append(c)
    keys = {c: np.full(len(starts), c * 4096 + walk, dtype=np.uint64) for c in classes}
    at, coins = starts.copy(), None
    for step in range(max(wanted) + 1):
        if step % 64 == 0:
            coins = _coins(words, walk, step // 64)
        for c in wanted.get(step, ()):
            keys[c] = W.mix(keys[c] * np.uint64(0x9E3779B97F4A7C15) + words[at])
        moves = (coins[at] >> np.uint64(step % 64)) & np.uint64(1)
        at = np.minimum(at + moves.astype(np.int64), len(words) - 1)
    return keys


def allowed_edits(n: int, edits: float) -> int:
    return int(n * edits + 1e-9)


def least_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest edits that turn some stretch of ``text`` into ``item``, and where the first
    such stretch ends. Columns of the edit table are held as bits of two integers."""
    n, places = len(item), defaultdict(int)
    for i, word in enumerate(item.tolist()):
        places[word] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    rises, falls, distance = full, 0, n
    best, end = n, 0
    for j, word in enumerate(text.tolist()):
        same = places.get(word, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (full & ~(level | rises)), rises & level
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(level | up)), up & level
        if distance < best:
            best, end = distance, j + 1
    return best, end


@dataclass
class PassageIndex:
    """The items' words, the runs of words that any contaminated text must share with them, and
    their walks' hash keys."""

    items: list[np.ndarray]
    ids: list[int]
    edits: float
    runs: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    keys: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        runs, by_class = defaultdict(list), defaultdict(list)
        for i, item in enumerate(self.items):
            n, k = len(item), allowed_edits(len(item), self.edits)
            size = -(-(n - k) // (k + 1))
            runs[size].append(W.window_hashes(item, size))
            by_class[_size_class(n)].append(i)
        for size, found in runs.items():
            found = np.unique(np.concatenate(found))
            seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
            seen[(found >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
            self.runs[size] = (seen, found)
        self.longest = max(map(len, self.items), default=0)
        for c, members in by_class.items():
            flat = np.concatenate([self.items[i] for i in members])
            starts = np.cumsum([0, *(len(self.items[i]) for i in members)])[:-1]
            keys = np.concatenate([walk_keys(flat, starts, [c], w)[c] for w in range(WALKS)])
            order = np.argsort(keys, kind="stable")
            self.keys[c] = keys[order], np.tile(np.array(members), WALKS)[order]

    def windows(self, words: np.ndarray) -> np.ndarray:
        """Marks the words at which an item-sized window with a shared run may start."""
        near = np.zeros(len(words) + 1, dtype=np.int32)
        for size, (seen, found) in self.runs.items():
            hashes = W.window_hashes(words, size)
            at = np.flatnonzero(seen[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
            at = at[found[np.minimum(np.searchsorted(found, hashes[at]), len(found) - 1)] == hashes[at]]
            np.add.at(near, np.maximum(0, at - self.longest), 1)
            np.add.at(near, at + 1, -1)
        return np.cumsum(near[:-1]) > 0

    def meetings(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a window's first word and an item that share a key."""
        near = self.windows(words)
        if not near.any():
            return
        around = near.copy()  # a walk reads on beyond its start
        edges = np.flatnonzero(np.diff(near.astype(np.int8)) == -1)
        for e in edges.tolist():
            around[e:e + 2 * self.longest] = True
        places = np.flatnonzero(around)
        local = words[places]
        starts = np.flatnonzero(near[places])
        for walk in range(WALKS):
            for c, keys in walk_keys(local, starts, sorted(self.keys), walk).items():
                known, items = self.keys[c]
                low = np.searchsorted(known, keys, "left")
                count = np.searchsorted(known, keys, "right") - low
                hit = np.flatnonzero(count)
                if len(hit):
                    within = np.arange(count[hit].sum()) - np.repeat(np.cumsum(count[hit]) - count[hit], count[hit])
                    yield (places[np.repeat(starts[hit], count[hit])],
                           items[np.repeat(low[hit], count[hit]) + within])

    def passages(self, split: W.Words) -> list[tuple[int, int, int, int]]:
        """``(text index, item index, first edits count, last word)`` of the confirmed items."""
        words = split.hashes(lower=True)
        met = list(self.meetings(words))
        if not met:
            return []
        starts, items = (np.concatenate(x) for x in zip(*met))
        pairs = np.unique(np.stack([np.searchsorted(split.first, starts, "right") - 1, items, starts]), axis=1)
        out, stretches = [], {}
        for text, item, start in pairs.T.tolist():
            n = len(self.items[item])
            slack = allowed_edits(n, self.edits)
            a, b = start - slack, start + n + slack
            known = stretches.setdefault((text, item), [])
            if known and a <= known[-1][1]:
                known[-1][1] = b
            else:
                known.append([a, b])
        for (text, item), known in stretches.items():
            first, stop = int(split.first[text]), int(split.first[text + 1])
            best = min((*least_edits(self.items[item], words[max(a, first):min(b, stop)]), max(a, first))
                       for a, b in known)
            if best[0] <= allowed_edits(len(self.items[item]), self.edits):
                out.append((text, item, best[0], best[1] + best[2] - first))
        return out


def _find(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for rows in W.slices(batch):
                found = index.passages(W.split(rows.column("text")))
                text, item, edits, last = (np.array(x, dtype=np.int64) for x in zip(*found)) \
                    if found else (np.empty(0, np.int64),) * 4
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(text)), pa.array([index.ids[i] for i in item], pa.int64()),
                     pa.array([len(index.items[i]) for i in item], pa.int64()), pa.array(edits), pa.array(last)],
                    ["id", "item_id", "item_words", "edits", "last_word"])
    return find


def _indexes(benchmark: DataFrame, item_col: str, edits: float, shard_bytes: int, least_words: int = 1) -> Iterator[PassageIndex]:
    """The index of the benchmark, or one for each shard of it."""
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // shard_bytes)
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard).distinct().collect()
        split = W.split(pa.array([r.text for r in rows], pa.string()))
        hashes = split.hashes(lower=True)
        usable = [(hashes[a:b], r.id) for r, a, b in zip(rows, split.first, split.first[1:]) if b - a >= least_words]
        if usable:
            yield PassageIndex([x for x, _ in usable], [i for _, i in usable], edits)


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text", item_col: str = "item_id", edits: float = 0.2,
                          shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return ``(id_col, item_id, item_words, edits, last_word)``: a row for each document and
    benchmark item of which it holds a passage, with the fewest edits found and the document's
    word at which that passage ends (counted from 1).

    The items' index is sent to the tasks. A benchmark of more than ``shard_bytes`` of text is
    dealt into shards of about that size, each searched in its own pass over the documents. Null
    texts and items without words match nothing. Items too short for the share of edits, such as those of
    under five words by default, are found where they stand unchanged. Repeated rows are each reported;
    other columns are not looked at.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item_id long, item_words long, edits long, last_word long"
    out = spark.createDataFrame([], schema)
    for index in _indexes(benchmark, item_col, edits, shard_bytes):
        out = out.unionByName(docs.mapInArrow(_find(spark.sparkContext.broadcast(index)), schema))
    return out.withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      edits: float = 0.2, shard_bytes: int = SHARD_BYTES, least_words: int = LEAST_WORDS) -> DataFrame:
    """Return the rows of ``docs`` that hold no passage of the benchmark, as they are, all columns
    included; see ``contaminated_passages``. Items of under ``least_words`` words, which ordinary texts
    hold by chance, drop no document."""
    def clean(shared):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in W.slices(batch, text_col):
                    stays = np.ones(rows.num_rows, dtype=bool)
                    stays[[text for text, *_ in shared.value.passages(W.split(rows.column(text_col)))]] = False
                    yield rows.filter(pa.array(stays))
        return keep

    for index in _indexes(benchmark, item_col, edits, shard_bytes, least_words):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
    return docs
