"""Exact token counts by a public tokenizer, whole texts of any length.

Works for tokenizers (``tokenizers`` JSON files) that drop white space, so that no token spans it.

* A text of up to ``CHUNK`` bytes is counted by its words: each distinct word is encoded once and
  its count remembered, within a fixed number.
* A longer text is encoded in overlapping chunks with offsets. Neighbouring chunks are spliced at
  a place in their overlap where both start a token right after white space: what stands on one
  side of such a place can't change the tokens on the other. If the overlap holds no such place,
  it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import words as W

CHUNK, OVERLAP = 1 << 15, 1 << 9
REMEMBERED = 2_000_000


class TokenCounter:
    """Counts tokens as ``encode(text, add_special_tokens=False)`` of the tokenizer would."""

    def __init__(self, tokenizer_json: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.encode(" \n\t ", add_special_tokens=False).ids:
            raise ValueError("the tokenizer must drop white space")
        self.chunk, self.overlap = chunk, overlap
        self.known, self.sizes = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

    def _token_starts(self, text: str, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of ``text[a:b]`` start, and which of them follow white space."""
        spans = np.array(self.tokenizer.encode(text[a:b], add_special_tokens=False).offsets,
                         dtype=np.int64).reshape(-1, 2)
        apart = np.zeros(len(spans), dtype=bool)
        follows = np.flatnonzero(spans[1:, 0] > spans[:-1, 1]) + 1
        apart[follows] = [text[a + i - 1].isspace() for i in spans[follows, 0].tolist()]
        return spans[:, 0] + a, apart

    def count_long(self, text: str) -> int:
        total, begin, since = 0, 0, 0  # since: the splice from which this chunk counts
        while True:
            end, overlap = begin + self.chunk, self.overlap
            following = end
            while True:
                starts, apart = self._token_starts(text, begin, end + overlap)
                if end + overlap >= len(text):
                    return total + int((starts >= since).sum())
                others, others_apart = self._token_starts(text, following, end + overlap)
                common = np.intersect1d(starts[apart], others[others_apart])
                if len(common):
                    break
                overlap *= 2
            total += int(((starts >= since) & (starts < common[0])).sum())
            begin, since = following, int(common[0])

    def _count_words(self, texts: pa.Array) -> np.ndarray:
        words = W.split(texts)
        hashes, one, each = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = np.ones(len(hashes), dtype=bool)
        if len(self.known):
            new = self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] != hashes
        if len(self.known) + int(new.sum()) > REMEMBERED:
            new[:] = True
            self.known, self.sizes = self.known[:0], self.sizes[:0]
        raw, first = words.data.tobytes(), one[new]
        unseen = [raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        sizes = [len(e.ids) for e in self.tokenizer.encode_batch_fast(unseen, add_special_tokens=False)]
        where = np.searchsorted(self.known, hashes[new])
        self.known = np.insert(self.known, where, hashes[new])
        self.sizes = np.insert(self.sizes, where, np.array(sizes, dtype=np.int64))
        ends = np.concatenate([[0], np.cumsum(self.sizes[np.searchsorted(self.known, hashes)][each])])
        return np.diff(ends[words.first])

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes and the tokens of each text; a null counts as empty."""
        _, at = W.utf8(texts)
        n_bytes = np.diff(at)
        long = np.flatnonzero(n_bytes > self.chunk)
        if not len(long):
            return n_bytes, self._count_words(texts)
        short = pa.array(n_bytes <= self.chunk)
        n_tokens = np.zeros(len(n_bytes), dtype=np.int64)
        n_tokens[n_bytes <= self.chunk] = self._count_words(texts.filter(short))
        for i in long.tolist():
            n_tokens[i] = self.count_long(texts[i].as_py())
        return n_bytes, n_tokens


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Return ``(id_col, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``tokenizer_json`` is the content of the tokenizer's file. A null or empty text has no tokens.
    Ids may be null or repeated; other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not hasattr(shared, "counter"):
            shared.counter = TokenCounter(shared.value)
        for batch in batches:
            for rows in W.slices(batch):
                n_bytes, n_tokens = shared.counter.count(rows.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit)],
                    ["id", "n_bytes", "n_tokens", "over_limit"])

    return docs.mapInArrow(count, f"id {docs.schema['id'].dataType.simpleString()}, n_bytes long, "
                                  "n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)
