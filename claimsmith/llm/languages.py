"""Language identification with hyperdimensional n-gram profiles.

Every letter has a random vector of ``DIMENSIONS`` signs. A run of three letters is bound into one
vector: the first letter's vector rotated twice, times the second's rotated once, times the
third's. The runs of a text are bundled, that is, summed, into its profile; the sum of the
(normalised) profiles of known texts is the language's prototype. A text gets the language whose
prototype has the highest cosine with its profile.

Letters are lower-cased; whatever is no letter separates words and counts as one blank. Letters
fall into ``SYMBOLS`` classes: a-z have their own, all others are hashed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import words as W
from claimsmith.llm.frames import saved

DIMENSIONS = 1024
SYMBOLS = 128
UNKNOWN = "und"
PER_LANGUAGE = 2000
MAX_LANGUAGES = 2000
_SLICE = 1 << 19
_TASK_TEXTS = 500  # texts that one task bundles
_RUNS = 1 << 13  # distinct letter runs bound at a time: texts in large scripts have very many


@functools.cache
def _symbols() -> np.ndarray:
    """The class of every code point: 0 for what is no letter."""
    table = np.zeros(0x110000, dtype=np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low * 40503 % 65521 % (SYMBOLS - 27)
    return table


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' sign vectors, rotated twice, once and not at all."""
    signs = np.random.Generator(np.random.PCG64(17)).integers(0, 2, (SYMBOLS, DIMENSIONS), dtype=np.int8)
    signs = 2 * signs - 1
    return np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1), signs


def profiles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bundled vector of each text, and whether it has a letter."""
    first, second, third = _letters()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    codes = _symbols()[points]
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    has_letter = np.bincount(text_of[codes > 0], minlength=len(texts)) > 0
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0  # of a run of other characters, only the first stays
    codes, text_of = codes[keep].astype(np.int64), text_of[keep]
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    if len(codes) < 1:
        return out, has_letter
    # Each text is read as if blanks stood around it, so that one letter makes a run too.
    before = np.concatenate([[0], np.where(text_of[1:] == text_of[:-1], codes[:-1], 0)])
    after = np.concatenate([np.where(text_of[1:] == text_of[:-1], codes[1:], 0), [0]])
    runs = (before * SYMBOLS + codes) * SYMBOLS + after
    runs, text_of = runs[codes > 0], text_of[codes > 0]
    seen = np.zeros(SYMBOLS ** 3, dtype=bool)
    seen[runs] = True
    distinct = np.flatnonzero(seen)
    place = np.empty(SYMBOLS ** 3, dtype=np.int32)
    place[distinct] = np.arange(len(distinct))
    places = place[runs]
    for low in range(0, len(distinct), _RUNS):
        some = distinct[low:low + _RUNS]
        bound = (first[some // SYMBOLS ** 2] * second[some // SYMBOLS % SYMBOLS]
                 * third[some % SYMBOLS]).astype(np.float32)
        here = (places >= low) & (places < low + len(some))
        column, row = places[here] - low, text_of[here]
        begins = np.searchsorted(row, np.arange(len(texts) + 1))
        step = max(1, (1 << 21) // len(some))
        for i in range(0, len(texts), step):
            j = min(len(texts), i + step)
            part = slice(begins[i], begins[j])
            counts = np.bincount((row[part] - i) * len(some) + column[part], minlength=(j - i) * len(some))
            out[i:j] += counts.reshape(j - i, -1).astype(np.float32) @ bound
    return out, has_letter


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _texts(batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for rows in W.slices(batch, text_col, _SLICE):
            yield rows, [t or "" for t in rows.column(text_col).to_pylist()]


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partial prototype per language seen in the partition."""
    sums: dict[str, np.ndarray] = {}
    for rows, texts in _texts(batches):
        vectors, has_letter = profiles(texts)
        vectors = _unit(vectors)
        langs = np.array(rows.column("lang").to_pylist(), dtype=object)
        for lang in set(langs[has_letter].tolist()):
            sums[lang] = sums.get(lang, 0) + vectors[(langs == lang) & has_letter].sum(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float32()))],
        ["lang", "profile"])


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     per_language: int = PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Learn a prototype for each language from about ``per_language`` of its distinct texts (all, if
    there are fewer), picked by a hash of the text. However many copies a text has, it counts once.
    Rows without text or language are passed over.

    Prototypes are small and come to the driver; over ``MAX_LANGUAGES`` distinct labels are an error.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count_distinct("hash").alias("n"))
             .limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} distinct languages: is {lang_col} the right column?")
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    tasks = -(-sum(min(n, per_language) for n in sizes.values()) // _TASK_TEXTS)
    picked = labelled.where((F.pmod("hash", F.lit(1 << 20)) / float(1 << 20)) < share[F.col("lang")]) \
        .dropDuplicates(["lang", "hash"]).select("text", "lang").repartition(tasks)
    total: dict[str, np.ndarray] = {}
    parts = saved(picked.mapInArrow(_bundle, "lang string, profile array<float>"))
    merged = parts.select("lang", F.posexplode("profile").alias("i", "v")).groupBy("lang", "i") \
        .agg(F.sum("v").alias("v")).groupBy("lang") \
        .agg(F.array_sort(F.collect_list(F.struct("i", "v"))).getField("v").alias("profile"))
    for row in merged.toLocalIterator():
        total[row.lang] = np.array(row.profile, dtype=np.float32)
    return dict(sorted(total.items()))


class Identifier:
    """Compares texts with the prototypes of languages."""

    def __init__(self, prototypes: dict[str, np.ndarray]):
        self.names = np.array(list(prototypes), dtype=object)
        self.matrix = _unit(np.stack(list(prototypes.values()))).astype(np.float32) if prototypes else None

    def identify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and its cosine."""
        if self.matrix is None:
            return np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        vectors, has_letter = profiles(texts)
        cosines = _unit(vectors) @ self.matrix.T
        return (np.where(has_letter, self.names[cosines.argmax(axis=1)], UNKNOWN),
                np.where(has_letter, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(np.float64))


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Return ``(id_col, lang_pred, score)`` for every row of ``docs``; ``score`` is the cosine with
    the language's prototype, 0 to 1.

    A null text or one without a letter gets ``und`` and 0, as does every text if there are no
    prototypes. Of languages with equal cosines, the first in alphabetical order wins. Ids may be
    null or repeated; other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Identifier(prototypes))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts(batches):
            lang, score = shared.value.identify(texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(lang.tolist(), pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    return docs.mapInArrow(identify, f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double") \
        .withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text", lang_col: str = "lang",
                    languages: set[str] | None = None) -> DataFrame:
    """Identify the language of every text, write it to ``lang_col`` in place of what is there, and return
    the rows whose text has one of ``languages`` or, by default, any language at all.

    Texts that are null or without a letter have none and go. Without prototypes, all others are ``und``.
    The other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(Identifier(prototypes))
    docs = docs.withColumn(lang_col, F.col(lang_col).cast("string"))
    place = docs.columns.index(lang_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts(batches, text_col):
            lang, _ = shared.value.identify(texts)
            rows = rows.set_column(place, lang_col, pa.array(lang.tolist(), pa.string()))
            yield rows if languages is None else rows.filter(pa.array([x in languages for x in lang], pa.bool_()))

    return docs.where(F.col(text_col).rlike(r"\p{L}")).mapInArrow(keep, docs.schema)
