"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

The set of a document is its distinct shingles of ``WORDS`` consecutive words, A-Z lower-cased;
a shorter text is one shingle. Two documents are linked if their sets' Jaccard similarity is at
least ``threshold`` percent, which is always confirmed on the full sets.

1. Every document gets a signature of 50 minima, 16 bits each. Documents with equal sets are
   copies; only one of each goes on.
2. Signatures are cut into 10 chunks of 5 values. If two differ in at most 19 values, some chunk
   differs in at most one, so the five keys that each leave one value of a chunk out meet in at
   least one bucket. Pairs at 85 % similarity differ in 7.5 values on average; fewer than one in a
   million of them misses all buckets, and two in a million at 80 %.
3. Documents that share buckets form clusters; a bucket only names its least member to the
   others, so a bucket of any size makes as many rows as it has members.
4. The sets of a cluster meet in one task. There, a lower bound on the size of two sets' difference
   rules most pairs out, and the exact similarity decides the rest. Documents reached once are never
   compared with each other again, so a group of near copies takes little more than one look at each.
5. A large cluster is dealt into blocks, and a few of its documents are shown to every block, which
   mostly joins the blocks' groups. Then only documents outside the cluster's largest group are compared
   with the other blocks. Tasks return only links that connect, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import words as W
from claimsmith.llm.frames import saved, small_side
from claimsmith.operators.components import connected_components

WORDS = 5
CHUNKS, CHUNK = 10, 5
BLOCK_SHINGLES, BLOCK_DOCS = 1 << 20, 500
SHOWN = 16  # about so many documents of a large cluster are shown to all its blocks

_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(
    0, 2**31, CHUNKS * CHUNK, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none for a text without words."""
    split = W.split(texts)
    hashes = split.hashes(lower=True)
    shingles = W.window_hashes(hashes, WORDS)
    for a, b in zip(split.first.tolist(), split.first[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(shingles[a:b - WORDS + 1])
        elif b > a:
            yield W.mix(W.window_hashes(hashes[a:b], b - a) + np.uint64(b - a))
        else:
            yield np.empty(0, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the least value of the set under each of 50 multiplications."""
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(least, (low[i:i + 2048, None] * _FACTORS).min(axis=0), out=least)
    return (least ^ (least >> np.uint32(16))).astype(np.uint16)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in W.slices(batch):
            sizes, ones, twos, marks = [], [], [], []
            for s in shingle_sets(rows.column("text")):
                sizes.append(len(s))
                ones.append(s.sum(dtype=np.uint64))
                twos.append(W.mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                marks.append(signature(s).tobytes())
            as_long = lambda x: pa.array(np.array(x, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(sizes, pa.int64()), as_long(ones), as_long(twos),
                 pa.array(marks, pa.binary())], ["id", "n_shingles", "set1", "set2", "signature"])


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and bucket: for each chunk and each value left out, the rest."""
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
        marks = marks.reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
        keys = np.empty((len(marks), CHUNKS, CHUNK), dtype=np.uint64)
        for out in range(CHUNK):
            rest = np.zeros((len(marks), CHUNKS), dtype=np.uint64)
            for i in range(CHUNK):
                if i != out:
                    rest = (rest << np.uint64(16)) | marks[:, :, i]
            place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(out)
            keys[:, :, out] = W.mix(W.mix(rest) + place * np.uint64(0x9E3779B97F4A7C15))
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(ids, CHUNKS * CHUNK))],
            ["bucket", "id"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in W.slices(batch):
            sets = [s.tobytes() for s in shingle_sets(rows.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [rows.column("cluster"), rows.column("id"), pa.array(sets, pa.binary())],
                ["cluster", "id", "shingles"])


def connecting_links(sets: list[np.ndarray], threshold: int, groups: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever pairs at ``threshold`` percent similarity connect. Sets with equal
    ``groups`` are connected already.

    Sets are hashed into bit fields. Each bit in which two fields differ stands for at least one
    member that only one set has, so the count of such bits never overstates the difference.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    width = min(1 << 15, max(256, 1 << int(4 * np.median(sizes)).bit_length()))
    fields = np.zeros((n, width // 8), dtype=np.uint8)
    for row, i in zip(fields, order):
        bits = np.zeros(width, dtype=np.uint8)
        bits[(sets[i] & np.uint64(width - 1)).astype(np.int64)] = 1
        row[:] = np.packbits(bits)
    fields, sizes = fields.view(np.uint64), sizes[order]
    groups = np.arange(n) if groups is None else np.unique(groups[order], return_inverse=True)[1]
    by_group = np.argsort(groups, kind="stable")
    ends = np.searchsorted(groups[by_group], np.arange(n + 1))
    unreached, found = np.ones(n, dtype=bool), []

    def reach(i: int) -> list[int]:
        group = by_group[ends[groups[i]]:ends[groups[i] + 1]]
        unreached[group] = False
        return group.tolist()

    for first in range(n):
        waiting = reach(first) if unreached[first] else []
        while waiting:
            i = waiting.pop()
            low, high = np.searchsorted(sizes, [-(-sizes[i] * threshold // 100), sizes[i] * 100 // threshold + 1])
            others = np.flatnonzero(unreached[low:high]) + low
            differ = np.bitwise_count(fields[others] ^ fields[i]).sum(axis=1, dtype=np.int64)
            near = (100 + threshold) * differ <= (100 - threshold) * (sizes[i] + sizes[others])
            for j in others[near][np.argsort(differ[near], kind="stable")].tolist():
                if unreached[j]:
                    a, b = sets[order[i]], sets[order[j]]
                    common = len(a) + len(b) - len(np.union1d(a, b))
                    if 100 * common >= threshold * (len(a) + len(b) - common):
                        found.append((int(order[i]), int(order[j])))
                        waiting += reach(j)
    return found


def _confirm(threshold: int):
    def confirm(rows: pa.Table) -> pa.Table:
        ids = rows.column("id").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in rows.column("shingles")]
        pairs = np.array(connecting_links(sets, threshold, rows.column("known").to_numpy()), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return confirm


def _blocks(which: str = "true") -> Column:
    """How many blocks the documents of a group make, by their number and the size of their sets."""
    which = F.expr(which)
    return F.ceil(F.greatest(F.sum(F.when(which, F.length("shingles")).otherwise(0)) / (8.0 * BLOCK_SHINGLES),
                             F.count_if(which) / float(BLOCK_DOCS))).cast("int")


def _links(docs: DataFrame, clusters: DataFrame, threshold: int) -> DataFrame:
    """Confirmed links within clusters."""
    members = saved(docs.join(small_side(clusters, 32), "id").select("cluster", "id", "text")
                    .mapInArrow(_sets, "cluster long, id long, shingles binary"))
    large = saved(members.groupBy("cluster").agg(_blocks().alias("blocks"), F.count("*").alias("n")).where("blocks > 1"))
    placed = members.join(small_side(large, 32), "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    shown = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.lit(1), (F.col("n") / SHOWN).cast("long"))) == 0
    seen = placed.withColumn("block", F.explode(F.when((F.col("blocks") > 1) & shown, every).otherwise(F.array("block"))))
    confirm = lambda df, *keys: df.select(*keys, "id", "known", "shingles").groupBy(*keys).applyInArrow(_confirm(threshold), "a long, b long")
    links = saved(confirm(seen.withColumn("known", F.col("id")), "cluster", "block"))
    if large.isEmpty():
        return links
    known = saved(placed.where("blocks > 1").join(connected_components(links), "id", "left")
                  .withColumn("known", F.coalesce("component", "id")))
    most = known.groupBy("cluster", "known").count().groupBy("cluster").agg(F.max_by("known", "count").alias("most"))
    known = known.join(most, "cluster").withColumn("outside", F.col("known") != F.col("most"))
    outer = saved(known.groupBy("cluster").agg(_blocks("outside").alias("outer")).where("outer > 0"))
    known = saved(known.join(small_side(outer, 32), "cluster").select("cluster", "id", "known", "outside", "blocks", "block", "outer", "shingles"))
    theirs = known.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("outer") - 1)))
    outsiders = known.where("outside").withColumn("other", F.pmod(F.xxhash64("id", F.lit(2)), F.col("outer")).cast("int")) \
        .withColumn("block", F.explode(every))
    return links.unionByName(confirm(theirs.unionByName(outsiders), "cluster", "block", "other"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: int = 85) -> DataFrame:
    """Return ``(id_col, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the least id that links lead to, the document itself included; the
    document with that id is ``kept``. A null or wordless text has no shingle, is linked with
    nothing and kept. Rows with equal ids count as one document each time they are compared and
    share its component. A row without id is kept, has no component and links nothing. Other
    columns are not looked at; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = saved(docs.mapInArrow(
        _fingerprints, "id long, n_shingles long, set1 long, set2 long, signature binary"))
    copies = marks.where("n_shingles > 0 and id is not null").groupBy("set1", "set2") \
        .agg(F.min(F.struct("id", "signature")).alias("first")).select("set1", "set2", "first.*")
    copies = saved(copies)
    buckets = copies.select("id", "signature").mapInArrow(_bucket_keys, "bucket long, id long")
    shared = saved(buckets.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                   .where("least < most").select("bucket", "least"))
    near = buckets.join(shared, "bucket").where("id <> least").select("id", "least")
    clusters = saved(connected_components(near)
                     .select("id", F.col("component").alias("cluster")))
    components = connected_components(_links(docs, clusters, threshold))
    named = saved(copies.select("set1", "set2", "id").join(components, "id", "left")
                  .select("set1", "set2", F.coalesce("component", "id").alias("component_id")))
    return marks.drop("signature").join(named, ["set1", "set2"], "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))
