"""Rule filters whose thresholds follow the corpus.

Every document gets counts (words, symbols, repeated lines and words, capitals) and from them a few
rates. The rates of each language and source are summed up in quantile sketches, which merge across
partitions. A rate is an outlier if it lies further above the upper quartile than ``FENCE`` times
the distance between the quartiles, or than a least distance where the quartiles nearly coincide.
A group's thresholds are blended with those of its language, and these with those of the whole corpus,
whose sketches are merged from the groups'. The wider ones weigh as much as ``PRIOR_DOCS`` documents, so
small groups lean on them and no group's thresholds jump as it grows. The thresholds are then joined to
the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import words as W
from claimsmith.llm.frames import saved, small_side

FENCE = 6.0
PRIOR_DOCS = 200
#: The rates and the least distance above the upper quartile at which each is an outlier.
RATES = {"symbol_rate": 0.05, "dup_line_rate": 0.3, "repeat_rate": 0.2, "capital_rate": 0.3, "word_length": 6.0}

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True


def _per_text(marked: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many bytes are marked between each two offsets."""
    places = np.flatnonzero(marked)
    return np.diff(np.searchsorted(places, at))


def _apart(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Make the hashes of different texts different."""
    return W.mix(hashes + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def count_rules(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text; a null has none.

    ``n_dup_lines`` are the lines with a word that equal an earlier one, ``n_repeat_words`` the words
    within runs of three that occur twice or more in the text.
    """
    words = W.split(texts)
    data, n_texts = words.data, len(texts)
    _, at = W.utf8(texts)
    inner = (data & 0xC0) == 0x80
    in_words = np.cumsum(np.concatenate([[0], words.ends - words.starts]))[words.first]
    feeds = data == 10
    begins = np.concatenate([at[:-1], np.flatnonzero(feeds) + 1])
    stops = np.concatenate([np.flatnonzero(feeds), at[1:]])
    begins.sort()
    stops.sort()
    with_word = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, begins)
    begins, stops = begins[with_word], stops[with_word]
    text_of_line = np.searchsorted(at, begins, "right") - 1
    lines = _apart(W.Words(data, begins, stops, begins).hashes(), text_of_line)
    _, firsts = np.unique(lines, return_index=True)
    n_lines = np.bincount(text_of_line, minlength=n_texts)
    n_dup = n_lines - np.bincount(text_of_line[firsts], minlength=n_texts)

    hashes, text_of = words.hashes(), words.text_of()
    starts = W.in_one_text(words.first, 3)
    runs = _apart(W.window_hashes(hashes, 3)[starts], text_of[starts]) if len(starts) else np.empty(0, np.uint64)
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    again = np.zeros(len(runs), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    repeated = np.zeros(len(hashes), dtype=bool)
    for i in range(3):
        repeated[starts[again] + i] = True
    return {"n_words": words.counts, "word_chars": np.diff(in_words) - _per_text(inner, at),
            "n_symbols": _per_text(_SYMBOL[data], at), "n_dup_lines": n_dup,
            "n_repeat_words": np.diff(np.searchsorted(np.flatnonzero(repeated), words.first)),
            "n_lines": n_lines, "n_capitals": _per_text(_CAPITAL[data], at)}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in W.slices(batch):
            counts = count_rules(rows.column("text"))
            kept = [c for c in rows.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), *(pa.array(counts[c].astype(np.int64)) for c in _COUNTS)],
                [*kept, *_COUNTS])


def _rates() -> dict[str, Column]:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1)).cast("double")
    return {"symbol_rate": share("n_symbols", "word_chars"), "dup_line_rate": share("n_dup_lines", "n_lines"),
            "repeat_rate": share("n_repeat_words", "n_words"), "capital_rate": share("n_capitals", "word_chars"),
            "word_length": share("word_chars", "n_words")}


def _thresholds(counted: DataFrame) -> DataFrame:
    """The upper fence of every rate for each language and source."""
    sketches = saved(counted.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATES)))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATES)]
    fences = lambda df, *keys: df.select(*keys, F.struct("n", *(
        F.expr(f"""kll_sketch_get_quantile_double({r}, 0.75) + greatest({least}D, {FENCE}D *
            (kll_sketch_get_quantile_double({r}, 0.75) - kll_sketch_get_quantile_double({r}, 0.25)))""")
        .alias(r) for r, least in RATES.items())).alias("_".join(["by", *keys])))
    own = fences(sketches, "lang", "source")
    by_lang = fences(sketches.groupBy("lang").agg(*merged), "lang").withColumnRenamed("lang", "l")
    overall = fences(sketches.agg(*merged).where("n > 0"))
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).join(F.broadcast(overall))
    blend = lambda near, wide, rate: (F.col(f"{near}.n") * F.col(f"{near}.{rate}") + PRIOR_DOCS * wide) / (F.col(f"{near}.n") + PRIOR_DOCS)
    return joined.select("lang", "source", F.struct(*(
        blend("by_lang_source", blend("by_lang", F.col(f"by.{r}"), r), r).alias(r) for r in RATES)).alias("most"))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                        source_col: str = "source") -> DataFrame:
    """Return a row for every row of ``docs``: its id, its counts, ``base_failed`` (under 50 words, or
    over half of them in repeated runs), ``kept`` and ``reasons``, the rates that are outliers.

    Null languages and null sources form groups like any other value. A null text has no words and
    fails. Ids may be null or repeated; other columns are not looked at.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source"))
    counted = docs.mapInArrow(_count, f"id {docs.schema['id'].dataType.simpleString()}, lang string, source string, "
                              + ", ".join(f"{c} long" for c in _COUNTS))
    counted = saved(counted.withColumns({"base_failed": F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"),
                                         **_rates()}))
    most = saved(_thresholds(counted)).withColumnsRenamed({"lang": "l", "source": "s"})
    judged = counted.join(small_side(most, 200), F.col("lang").eqNullSafe(F.col("l"))
                          & F.col("source").eqNullSafe(F.col("s")), "left")
    reasons = F.array_compact(F.array(*(F.when(F.col(r) > F.col(f"most.{r}"), F.lit(r)) for r in RATES)))
    return judged.withColumn("reasons", reasons).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("reasons") == 0)).alias("kept"), "reasons")
