"""A learned quality score for documents.

* Random indexing gives words their vectors: every word and every word form has a fixed random index
  vector, and a word's context vector is the sum of the index vectors around it in all documents,
  labelled or not. Words are hashed into ``BUCKETS``. Nothing but sums is learned here: they are
  whole numbers, taken up in every partition and then added.
* A document is pooled into the mean context vector of its words, the mean index vector of their
  forms (capitals, last character, length, whether the word before is the same) and its length.
* A network of two layers turns that into a probability. It is trained on four fifths of the sample;
  the last fifth sets the temperature that calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import words as W

BUCKETS, SIZE, FORMS = 1 << 15, 48, 512
REACH = 2  # words on either side that make a word's context
HIDDEN, PASSES, BATCH, RATE = 32, 30, 128, 0.003
SAMPLE_TEXTS = 8000
_PART = 1 << 17

_DRAW = np.random.Generator(np.random.PCG64(23))
_WORD_INDEX = (_DRAW.integers(0, 8, (BUCKETS, SIZE)) == 0) * _DRAW.choice([-1.0, 1.0], (BUCKETS, SIZE))
_FORM_INDEX = (_DRAW.integers(0, 4, (FORMS, SIZE)) == 0) * _DRAW.choice([-1.0, 1.0], (FORMS, SIZE))
_SMALL_WORD_INDEX, _SMALL_FORM_INDEX = _WORD_INDEX.astype(np.int8), _FORM_INDEX.astype(np.int8)  # to add up few
_FORM_INDEX = _FORM_INDEX.astype(np.float32)


def _buckets_and_forms(split: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's bucket and form."""
    hashes, data = split.hashes(lower=True), split.data
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    last = data[split.ends - 1].astype(np.int64)
    letter = (last >= 97) & (last <= 122) | (last >= 128)
    capital = (data >= 65) & (data <= 90)
    capitals = np.add.reduceat(capital, split.starts, dtype=np.int64)  # blanks are no capitals
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    length = split.ends - split.starts
    form = (np.where(letter, 0, last) * 3 + np.minimum(capitals, 2)) * 2 + same
    return ((hashes >> np.uint64(40)).astype(np.int64) % BUCKETS,
            W.mix((form * 4 + np.minimum(length // 4, 3)).astype(np.uint64)).astype(np.int64) % FORMS)


def context_sums(texts: pa.Array, out: np.ndarray) -> None:
    """Add the index vectors around each word of the texts to its bucket's row of ``out``."""
    split = W.split(texts)
    words, forms = _buckets_and_forms(split)
    text_of = split.text_of()
    for begin in range(0, len(words), _PART):  # some words at a time, with those around them
        low, high = max(0, begin - REACH), min(len(words), begin + _PART + REACH)
        index, text = _SMALL_WORD_INDEX[words[low:high]] + _SMALL_FORM_INDEX[forms[low:high]], text_of[low:high]
        around = np.zeros_like(index)
        for d in range(1, REACH + 1):
            near = (text[d:] == text[:-d])[:, None]
            around[d:] += near * index[:-d]
            around[:-d] += near * index[d:]
        inner = words[begin:begin + _PART]
        order = np.argsort(inner, kind="stable")
        seen, begins = np.unique(inner[order], return_index=True)
        out[seen] += np.add.reduceat(around[begin - low:][order].astype(np.float32), begins, axis=0)


def _unit(sums: np.ndarray) -> np.ndarray:
    """Context vectors of length 1 or, for buckets never seen, 0."""
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The context sums of the buckets seen in the partition."""
    sums = np.zeros((BUCKETS, SIZE))
    for batch in batches:
        for rows in W.slices(batch):
            context_sums(rows.column("text"), sums)
    seen = np.flatnonzero(sums.any(axis=1))
    for some in np.array_split(seen, 8):
        yield pa.RecordBatch.from_arrays(
            [pa.array(some.astype(np.int32)), *(pa.array(c.astype(np.int64)) for c in sums[some].T)],
            ["bucket", *(f"s{i}" for i in range(SIZE))])


def learn_context(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The context vectors of all buckets, from every text of ``docs``. The sums of the buckets, some
    12 MB, come to the driver."""
    columns = [f"s{i}" for i in range(SIZE)]
    rows = docs.select(F.col(text_col).alias("text")).where("text is not null") \
        .mapInArrow(_partial_sums, "bucket int, " + ", ".join(f"{c} long" for c in columns)) \
        .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    sums = np.zeros((BUCKETS, SIZE))
    sums[rows["bucket"].to_numpy()] = np.stack([rows[c].to_numpy() for c in columns], axis=1)
    return _unit(sums)


def pool(texts: pa.Array, context: np.ndarray) -> np.ndarray:
    """The features of each text; zeros for one without words."""
    split = W.split(texts)
    words, forms = _buckets_and_forms(split)
    out = np.zeros((len(texts), 2 * SIZE + 1), dtype=np.float32)
    filled = np.flatnonzero(split.counts)
    begins, part = split.first[filled], 0
    while part < len(filled):  # some texts at a time, so that a word's vectors need little room
        stop = max(part + 1, int(np.searchsorted(begins, begins[part] + _PART)))
        a, b = int(begins[part]), int(split.first[filled[stop - 1] + 1])
        for column, table, codes in ((0, context, words), (SIZE, _FORM_INDEX, forms)):
            if stop - part > 1:
                sums = np.add.reduceat(table[codes[a:b]], begins[part:stop] - a, axis=0)
            else:  # one text of any length: count its codes first
                sums = np.bincount(codes[a:b], minlength=len(table)).astype(np.float32)[None] @ table
            out[filled[part:stop], column:column + SIZE] = sums
        part = stop
    counts = np.maximum(split.counts, 1)[:, None]
    out[:, :-1] /= counts
    out[:, -1] = np.log1p(split.counts) / 10
    return out


@dataclass
class QualityModel:
    context: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = np.clip((features - self.mean) / self.scale, -10, 10)
        return np.maximum(x @ w1 + b1, 0) @ w2 + b2

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is of good quality, 0 to 1."""
        return _sigmoid(self.logits(pool(texts, self.context)).astype(np.float64) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _train(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Two layers by Adam on the cross-entropy, with a little weight decay."""
    draw = np.random.Generator(np.random.PCG64(29))
    share = np.clip(y.mean(), 0.01, 0.99)
    layers = [draw.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              draw.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.array(np.log(share / (1 - share)))]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(PASSES):
        order = draw.permutation(len(x))
        for i in range(0, len(x), BATCH):
            some = order[i:i + BATCH]
            hidden = np.maximum(x[some] @ layers[0] + layers[1], 0)
            error = (_sigmoid(hidden @ layers[2] + layers[3]) - y[some]) / len(some)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[some].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                layers[k] = layers[k] - RATE * (first[k] / (1 - 0.9 ** step)) \
                    / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return [np.asarray(w, dtype=np.float32) for w in layers]


def fit_quality_model(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit on texts labelled 1 (good) or 0 alone, their context vectors included."""
    sums = np.zeros((BUCKETS, SIZE))
    context_sums(texts, sums)
    context = _unit(sums)
    return fit_features(pool(texts, context), labels, context)


def fit_features(x: np.ndarray, labels: np.ndarray, context: np.ndarray) -> QualityModel:
    """Fit on the features of texts labelled 1 (good) or 0. Without any, every score is 0.5."""
    y = np.asarray(labels, dtype=np.float64)
    if not len(y):
        width = 2 * SIZE + 1
        return QualityModel(context, np.zeros(width), np.ones(width),
                            [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())])
    check = np.arange(len(y)) % 5 == 4
    mean, scale = x[~check].mean(0), x[~check].std(0) + 1e-3
    model = QualityModel(context, mean, scale, _train(np.clip((x[~check] - mean) / scale, -10, 10), y[~check]))
    if check.any():
        logits, target = model.logits(x[check]).astype(np.float64), y[check]
        loss = lambda t: -np.mean(np.log(np.where(target > 0, _sigmoid(logits / t), _sigmoid(-logits / t)) + 1e-12))
        model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = SAMPLE_TEXTS) -> QualityModel:
    """Learn context vectors from all of ``docs``, and the network from about ``sample`` labelled texts
    of any length (all, if there are fewer), picked by a hash. Of these, only the features come to the
    driver. Null labels and texts are passed over."""
    context = learn_context(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(context)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch):
                x = pool(rows.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("hash"), rows.column("label"),
                     pa.array([v.tobytes() for v in x], pa.binary())], ["id", "hash", "label", "features"])

    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label is not null")
    share = min(1.0, sample / max(1, labelled.count()))
    picked = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null") \
        .join(picked, "id").select("id", F.xxhash64("text").alias("hash"), "label", "text")
    rows = texts.mapInArrow(features, f"id {texts.schema['id'].dataType.simpleString()}, hash long, label int, "
                            "features binary") \
        .toArrow().sort_by([("id", "ascending"), ("hash", "ascending"), ("label", "ascending")])
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), dtype=np.float32).reshape(-1, 2 * SIZE + 1)
    return fit_features(x, rows["label"].to_numpy(), context)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id_col, score)`` for every row of ``docs``. Null, empty and wordless texts get the
    score of a text of length 0. Ids may be null or repeated; other columns are not looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(shared.value.score(rows.column("text")))], ["id", "score"])

    return docs.mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, score double") \
        .withColumnRenamed("id", id_col)
