"""The documents that match each of many queries best, found for all queries together.

A term is a run of ASCII letters and digits and any characters beyond ASCII; A-Z are lower-cased. A
document scores for every term of the query that it holds: more for rare terms and for repeats, less
if it is long. All scores are exact integers.

Queries share much of their vocabulary, so what they have in common is computed once for each
document:

1. One pass over the texts keeps, for each document, its length and how often it holds any query
   term. Counts of documents and terms over the whole corpus follow from that.
2. Shared sets of terms are mined from the queries. In each round, neighbours that stand together in
   two or more queries become one node, the sum of the two. Terms that many queries hold stand next to
   each other, so the nodes grow into larger and larger shared sets.
3. For a block of documents, the terms' scores are filled in first, then the nodes round by round. A
   query's score is the sum of the few nodes and terms that it is left with.
4. Every task passes on only its best documents for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.llm import words as W
from claimsmith.llm.frames import saved

BEST = 20
SHARD_BYTES = 1 << 20
_BLOCK = 1 << 22  # cells of terms or nodes by documents held at a time
_LAST = 2 ** 63 - 1

# A-Z lower-cased; what belongs to no term becomes a blank.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    return (run.split() for run in W.runs(text.translate(_TERM_BYTES)))


@dataclass
class SharingPlan:
    """How to compute all queries' sums at once. Rows 0 to ``n_terms - 1`` hold the terms' scores. Each
    round adds rows, each the sum of two earlier ones; ``rows`` from ``starts[i]`` on make up query i."""

    n_terms: int
    rounds: list[tuple[np.ndarray, np.ndarray]]
    rows: np.ndarray
    starts: np.ndarray

    @property
    def n_rows(self) -> int:
        return self.n_terms + sum(len(a) for a, _ in self.rounds)

    def sums(self, scores: np.ndarray) -> np.ndarray:
        """Queries by documents, from terms by documents."""
        table = np.empty((self.n_rows, scores.shape[1]), dtype=np.int64)
        table[:self.n_terms], done = scores, self.n_terms
        for a, b in self.rounds:
            np.add(table[a], table[b], out=table[done:done + len(a)])
            done += len(a)
        return np.add.reduceat(table[self.rows], self.starts, axis=0)


def share_terms(queries: list[list[int]], n_terms: int) -> SharingPlan:
    """Plan the sums of ``queries``, lists of term numbers with repeats, none of them empty."""
    held = Counter(t for q in queries for t in set(q))
    left = [sorted(q, key=lambda t: (-held[t], t)) for q in queries]
    rounds, n_rows = [], n_terms
    while True:
        together = Counter(pair for q in left for pair in set(zip(q, q[1:])))
        chosen = []
        for q in left:  # pairs that don't overlap, the more widely shared first
            pairs, i = [], 0
            while i < len(q) - 1:
                here = together[q[i], q[i + 1]]
                after = together[q[i + 1], q[i + 2]] if i + 2 < len(q) else 0
                if here > 1 and here >= after:
                    pairs.append(i)
                    i += 1
                i += 1
            chosen.append(pairs)
        used = Counter((q[i], q[i + 1]) for q, pairs in zip(left, chosen) for i in pairs)
        nodes = {pair: n_rows + k for k, pair in enumerate(p for p, n in used.items() if n > 1)}
        if not nodes:
            break
        n_rows += len(nodes)
        rounds.append(tuple(np.array(side) for side in zip(*nodes)))
        for k, (q, pairs) in enumerate(zip(left, chosen)):
            merged, done = [], 0
            for i in pairs:
                if (q[i], q[i + 1]) in nodes:
                    merged += [*q[done:i], nodes[q[i], q[i + 1]]]
                    done = i + 2
            left[k] = merged + q[done:]
    sizes = np.array([len(q) for q in left])
    return SharingPlan(n_terms, rounds, np.concatenate(left), np.cumsum(sizes) - sizes)


def _hold(shared):
    """Each document's length in terms, and which query terms it holds how often."""
    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for batch in batches:
            for rows in W.slices(batch):
                sizes, held, often = [], [], []
                for text in rows.column("text").cast(pa.binary()).to_pylist():
                    size, found = 0, Counter()
                    for some in terms(text or b""):
                        size += len(some)
                        found.update(map(known, some))
                    found.pop(None, None)
                    sizes.append(size)
                    held.append(list(found))
                    often.append(list(found.values()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                     pa.array(often, pa.list_(pa.int64()))], ["id", "size", "terms", "often"])
    return hold


def _better(query: np.ndarray, score: np.ndarray, ids: np.ndarray, best: int) -> np.ndarray:
    """The places of the ``best`` rows of each query, in order."""
    order = np.lexsort((ids, -score, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked, "left")
    return order[np.arange(len(order)) - first < best]


def _rank(plan: SharingPlan, weights: np.ndarray, n_docs: int, n_all: int, best: int):
    """The best documents of a task for each query."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = max(1, _BLOCK // (plan.n_rows + len(plan.rows)))
        query = score = ids = np.empty(0, dtype=np.int64)
        least = np.ones(len(plan.starts), dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, width):
                some = batch.slice(at, width)
                doc = np.repeat(np.arange(some.num_rows), some.column("terms").value_lengths().to_numpy(zero_copy_only=False))
                term, often = (some.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "often"))
                # A long document in a large corpus would overflow 64 bits before the division.
                length = np.array([75 + 25 * n * n_docs // n_all for n in some.column("size").to_pylist()], dtype=np.int64)
                scores = np.zeros((plan.n_terms, some.num_rows), dtype=np.int64)
                scores[term, doc] = weights[term] * (1_000_000_000 * often // (1000 * often + 12 * length[doc]))
                sums = plan.sums(scores)
                q, d = np.nonzero(sums >= least[:, None])
                names = some.column("id").fill_null(_LAST).to_numpy(zero_copy_only=False)
                query, score, ids = (np.concatenate(x) for x in ((query, q), (score, sums[q, d]), (ids, names[d])))
                kept = _better(query, score, ids, best)
                query, score, ids = query[kept], score[kept], ids[kept]
                full = np.flatnonzero(np.bincount(query, minlength=len(least)) == best)
                least[full] = score[np.searchsorted(query, full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=ids == _LAST), pa.array(score)], ["query", "id", "score"])
    return rank


def _search(docs: DataFrame, queries: list[list[bytes]], best: int) -> DataFrame:
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(dict.fromkeys(t for q in queries for t in q))}
    held = saved(docs.mapInArrow(_hold(spark.sparkContext.broadcast(numbers)), "id long, size long, terms array<int>, often array<long>")
                 .where("size > 0"))
    n_docs, n_all = held.agg(F.count("*"), F.sum("size")).first()
    weights = np.zeros(len(numbers), dtype=np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
        weights[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    plan = share_terms([[numbers[t] for t in q] for q in queries], len(numbers))
    found = held.where(F.size("terms") > 0).mapInArrow(_rank(plan, weights, n_docs, n_all, best), "query long, id long, score long")
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    # Every task sends its best; ranking them in groups first keeps what meets in one task small.
    for keys in (["query", F.pmod(F.xxhash64("id"), F.lit(64))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return found


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   best: int = BEST, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return ``(item_col, rank, id_col, score)``: the ``best`` documents of the whole of ``docs`` for the
    text of each row of ``items``, those with score 0 left out. Equal scores are ranked by ascending id.

    With N documents that have terms, L terms in all, n in the document, and the term in df documents
    and tf times in this one, a term scores ``w * (10**9 * tf // (1000 * tf + 12 * m))`` where ``w =
    floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 75 + 25 * n * N // L``, as often as the
    item repeats it. Null texts and texts without terms match nothing. Equal rows of ``items`` count once;
    different texts under one item id are ranked apart. Documents may repeat ids, each row is ranked; those
    without id come last among equals. Other columns are not looked at.

    The items' terms come to the driver. Items with more than ``shard_bytes`` of text are dealt into
    shards of about that size, each searched in its own pass.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    item_type = items.schema[item_col].dataType.simpleString()
    items = items.select(F.col(item_col).alias("item"), F.col("text")).where("text is not null")
    shards = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes)
    out = spark.createDataFrame([], f"item {item_type}, rank int, id long, score long")
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard).distinct().collect()
        queries = [(r.item, [t for some in terms(r.text.encode()) for t in some]) for r in rows]
        queries = [(item, q) for item, q in queries if q]
        if queries:
            names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], f"query long, item {item_type}")
            out = out.unionByName(_search(docs, [q for _, q in queries], best).join(F.broadcast(names), "query")
                                  .select("item", "rank", "id", "score"))
    return out.withColumnsRenamed({"item": item_col, "id": id_col})
