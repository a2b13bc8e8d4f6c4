"""Removal of passages that occur more than once, in one document or in several.

A window is ``WINDOW`` consecutive words. A word goes if any window that covers it starts anywhere
else too. No window is looked up that a count-min sketch can rule out:

1. Each window is filed under its anchor, the run of ``ANCHOR`` words in it with the least hash
   (the leftmost, if equal). Neighbouring windows mostly share an anchor, equal windows have equal
   ones at different places. So the number of places of an anchor never understates how often a
   window under it occurs.
2. Each partition counts its anchors in a sketch of ``DEPTH`` rows of ``2**WIDTH_BITS`` cells. The merged
   sketch overestimates: a cell also counts whatever else falls into it. Only which cells count two or
   more is sent to the tasks, one bit each, whatever the size of the corpus. Anchors with a cell that
   counts one occur once, and so do their windows.
3. Only the others are grouped exactly, by 96-bit hashes. Windows in a row under one anchor form a
   stretch. A stretch that occurs twice as a whole repeats all its windows. Where an anchor also has
   stretches that occur once, at the edges of passages, a second look at the texts takes one copy of each
   of its stretches apart into windows.
4. What is found goes back to the texts by their hashes, so copies share it. Texts in which nothing can
   have been found are finished where they are read; only the others are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import words as W
from claimsmith.llm.frames import Bitmap, saved

WINDOW, ANCHOR = 35, 16
DEPTH, WIDTH_BITS = 2, 27
_STRETCHES = "array<struct<start:int,n:int>>"


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the leftmost least of every ``width`` neighbouring values."""
    least, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = least[:-step], least[step:]
        least = np.where(values[b] < values[a], b, a)
        reach += step
    return least


def stretches(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor's hash, first window and number of windows of each stretch."""
    starts = W.in_one_text(first, WINDOW)
    if not len(starts):
        return np.empty(0, np.uint64), starts, starts
    runs = W.window_hashes(words, ANCHOR)
    anchors = _least_places(runs, WINDOW - ANCHOR + 1)[starts]
    begins = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return runs[anchors[begins]], starts[begins], np.diff(np.append(begins, len(starts)))


def cells(anchors: np.ndarray) -> list[np.ndarray]:
    """The cell of each anchor in every row of the sketch; rows have cells of their own."""
    return [(W.mix(anchors + np.uint64(row)) >> np.uint64(64 - WIDTH_BITS)).view(np.int64) + (row << WIDTH_BITS)
            for row in range(DEPTH)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in W.slices(batch):
            split = W.split(rows.column("text"))
            used, n = np.unique(np.concatenate(cells(stretches(split.hashes(), split.first)[0])), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n)], ["cell", "n"])


def _cell(hash_: np.ndarray | Column) -> np.ndarray | Column:
    """The cell of a 64-bit hash in a bitmap, from its upper bits."""
    if isinstance(hash_, Column):
        return F.shiftrightunsigned(hash_, 64 - WIDTH_BITS)
    return (hash_.view(np.uint64) >> np.uint64(64 - WIDTH_BITS)).view(np.int64)


def _list_stretches(often):
    """The stretches under anchors that the sketch can't rule out."""
    def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch):
                split = W.split(rows.column("text"))
                words = split.hashes()
                anchors, begin, n = stretches(words, split.first)
                maybe = np.logical_and.reduce([often.value[c] for c in cells(anchors)])
                anchors, begin, n = anchors[maybe], begin[maybe], n[maybe]
                text = np.searchsorted(split.first, begin, "right") - 1
                ends = begin + n + WINDOW - 1
                where = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(where), rows.column("check").take(where), pa.array(anchors.view(np.int64)),
                     pa.array(W.run_hashes(words, begin, ends).view(np.int64)),
                     pa.array((W.run_hashes(words, begin, ends, 1) >> np.uint64(33)).astype(np.int32)),
                     pa.array((begin - split.first[text]).astype(np.int32)), pa.array(n.astype(np.int32))],
                    ["key", "check", "anchor", "whole1", "whole2", "start", "n"])
    return list_stretches


def _windows(texts, open_anchors):
    """All windows of the stretches under open anchors, in the texts picked to show them. A window
    listed more often than needed does no harm: it only is if it occurs that often."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _picked(batches, texts, True):
            for rows in W.slices(batch):
                split = W.split(rows.column("text"))
                words = split.hashes()
                anchors, begin, n = stretches(words, split.first)
                wanted = open_anchors.value[_cell(anchors)]
                begin, n = begin[wanted], n[wanted]
                ends = np.cumsum(n)
                starts = np.repeat(begin - ends + n, n) + np.arange(n.sum())
                text = np.searchsorted(split.first, starts, "right") - 1
                where = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(where), rows.column("check").take(where),
                     pa.array(W.run_hashes(words, starts, starts + WINDOW).view(np.int64)),
                     pa.array((W.run_hashes(words, starts, starts + WINDOW, 1) >> np.uint64(33)).astype(np.int32)),
                     pa.array((starts - split.first[text]).astype(np.int32))],
                    ["key", "check", "window1", "window2", "start"])
    return windows


def _flat(split: W.Words, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first window and number of windows of all stretches listed for the texts."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(lists)), sizes)
    start, n = (lists.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    return text, split.first[text] + start, n


def _picked(batches: Iterator[pa.RecordBatch], texts, wanted: bool) -> Iterator[pa.RecordBatch]:
    """The rows whose text is in the bitmap ``texts``, or those whose text is not."""
    for batch in batches:
        yield batch.filter(pa.array(texts.value[_cell(batch.column("key").to_numpy())] == wanted))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered words and join the others by single blanks."""
    for batch in batches:
        for rows in W.slices(batch):
            split = W.split(rows.column("text"))
            _, begin, n = _flat(split, rows.column("stretches"))
            change = np.zeros(len(split.starts) + 1, dtype=np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + n + WINDOW - 1, -1)
            kept = np.cumsum(change[:-1]) == 0
            left = np.concatenate([[0], np.cumsum(kept)])[split.first]
            raw = split.data.tobytes()
            words = [raw[a:b] for a, b in zip(split.starts[kept].tolist(), split.ends[kept].tolist())]
            texts = [b" ".join(words[a:b]) for a, b in zip(left.tolist(), left[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(split.counts), pa.array(split.counts - np.diff(left)),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id_col, n_words, n_removed, kept_text)`` for every row of ``docs``: its words, how
    many of them repeated passages cover, and the others joined by single blanks.

    Windows are judged on the texts as they came. A null text has no words; one of under 35 words
    keeps them all. Repeated rows repeat each other's text. Ids may be null; other columns are not
    looked at.
    """
    share = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .withColumns({"key": F.xxhash64("text"), "check": F.hash("text")})
    often = docs.select("text").mapInArrow(_sketch, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    often = share(Bitmap(often.where("n > 1").select("cell"), WIDTH_BITS + DEPTH - 1))
    listed = saved(docs.select("text", "key", "check").mapInArrow(
        _list_stretches(often), "key long, check int, anchor long, whole1 long, whole2 int, start int, n int"))

    whole = ["anchor", "whole1", "whole2"]
    distinct = saved(listed.groupBy(*whole).agg(F.count("*").alias("times"), F.min("key").alias("key")))
    open_ = saved(distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("times").alias("least"))
                  .where("kinds > 1 and least = 1").select("anchor"))
    shown = distinct.join(open_, "anchor", "left_semi")
    windows = saved(docs.select("text", "key", "check").mapInArrow(
        _windows(share(Bitmap(shown.select(_cell(F.col("key"))), WIDTH_BITS)),
                 share(Bitmap(open_.select(_cell(F.col("anchor"))), WIDTH_BITS))),
        "key long, check int, window1 long, window2 int, start int"))
    again = windows.groupBy("window1", "window2").agg(F.count("*").alias("times")).where("times > 1")
    single = windows.join(again, ["window1", "window2"], "left_semi").select("key", "check", "start", F.lit(1).alias("n"))
    covered = listed.join(distinct.where("times > 1"), whole, "left_semi").select("key", "check", "start", "n")
    found = saved(covered.unionByName(single).groupBy("key", "check")
                  .agg(F.collect_set(F.struct("start", "n")).alias("stretches")))

    touched = share(Bitmap(found.select(_cell(F.col("key"))), WIDTH_BITS))
    kept = "id long, n_words long, n_removed long, kept_text string"
    untouched = docs.withColumn("stretches", F.lit(None).cast(_STRETCHES)) \
        .mapInArrow(lambda batches: _remove(_picked(batches, touched, False)), kept)
    others = docs.mapInArrow(lambda batches: _picked(batches, touched, True), docs.schema) \
        .join(found.hint("merge"), ["key", "check"], "left").select("id", "text", "stretches")
    return untouched.unionByName(others.mapInArrow(_remove, kept)).withColumnRenamed("id", id_col)
