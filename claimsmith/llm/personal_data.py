"""Spans of personal data and credentials.

E-mail addresses, IP addresses, card and phone numbers are found by fixed patterns with checks on
their digits. Credentials have no fixed form, so they are learned without labelled data:

1. Every longer token with letters and digits that is no part of those spans is a candidate. Labelers vote on
   it or abstain: known credential forms (regular expressions), names of secrets before it (a
   gazetteer), assignment signs and quotes around it (context), and how letters and digits mix.
2. Candidates are counted by their votes and coarse features over the whole corpus. Expectation-
   maximisation on these counts estimates how reliable each labeler is, and how likely each
   pattern of votes means a credential.
3. A logistic classifier learns those likelihoods from the features; it decides in the end.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import words as W

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{8,}"
                        r"|(?<![A-Za-z0-9_-])A[KS]IA[A-Z]{12,}(?![A-Za-z0-9_-])")
_CREDENTIAL = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{12,}|gh[pousr]_\w{20,}|sk-[\w-]{16,}|[0-9a-f]{12,}|[0-9A-F]{12,}")
_NAMES = re.compile(r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|credential|auth|api[_ -]?key|key)\W{0,4}\Z", re.I)
_ASSIGNED = re.compile(r"[=:]\s?[\"']?\Z")
_TURNS = re.compile(r"[0-9]+|[A-Za-z]+")
LABELERS = ("form", "name", "context", "mix")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, sign = 0, text.find("@")
    while sign >= 0:
        begin = sign
        while begin > last and _MAILBOX.match(text[begin - 1]):
            begin -= 1
        if begin < sign and (domain := _DOMAIN.match(text, sign + 1)):
            yield begin, domain.end()
            last = domain.end()
            sign = text.find("@", last)
        else:
            last, sign = sign + 1, text.find("@", sign + 1)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of the spans with a fixed form, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def _votes(token: str, before: str) -> str:
    """One character per labeler: 1 for a credential, 0 against, - for no opinion."""
    turns = len(_TURNS.findall(token))
    return "".join((
        "1" if _CREDENTIAL.fullmatch(token) else "0",
        "1" if _NAMES.search(before) else "-",
        "1" if _ASSIGNED.search(before) else "0" if before[-1:].isalnum() or before[-1:] == "/" else "-",
        "1" if turns >= 5 else "0" if turns == 2 else "-"))


def _features(token: str, before: str) -> str:
    """Coarse features, one digit each: few enough combinations to count."""
    n, digits, capitals = len(token), sum(c.isdigit() for c in token), sum(c.isupper() for c in token)
    return "".join(map(str, (min(3, n // 8), min(3, 4 * digits // n), min(2, 3 * capitals // n),
                             min(3, len(_TURNS.findall(token)) // 2), int(bool(_ASSIGNED.search(before))),
                             int(bool(_NAMES.search(before))), int(bool(_CREDENTIAL.fullmatch(token))))))


def candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, str, str]]:
    """``(start, end, votes, features)`` of the tokens that may be credentials. A token that is part
    of one of ``spans`` is none; it may hold one, such as digits that pass for a card number."""
    if not _DIGIT.search(text) and "IA" not in text:
        return
    starts, reach = [a for a, _, _ in spans], list(accumulate((b for _, _, b in spans), max))
    for m in _CANDIDATE.finditer(text):
        # Only these can overlap: they start before its end, and one of them or of those before ends after its start.
        near = spans[bisect_right(reach, m.start()):bisect_left(starts, m.end())]
        if all(b <= m.start() or m.start() <= a and b <= m.end() and m.span() != (a, b) for a, _, b in near):
            before = text[max(0, m.start() - 16):m.start()]
            yield m.start(), m.end(), _votes(m[0], before), _features(m[0], before)


@dataclass
class SpanModel:
    """What was learned: each labeler's chances to vote 1 on credentials and on others, the share
    of credentials, and the feature combinations that the classifier accepts."""

    reliability: dict[str, tuple[float, float]]
    share: float
    weights: np.ndarray
    threshold: float = 0.5

    def accepts(self, features: str) -> bool:
        return _sigmoid(_indicators([features]) @ self.weights)[0] >= self.threshold


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _indicators(features: list[str]) -> np.ndarray:
    """A constant, then one indicator for each value of each feature."""
    codes = np.array([[int(c) for c in f] for f in features], dtype=np.int64).reshape(len(features), -1)
    return np.concatenate([np.ones((len(codes), 1)), (codes[:, :, None] == np.arange(4)).reshape(len(codes), -1)], axis=1)


def fit_span_model(counts: list[tuple[str, str, int]], rounds: int = 50) -> SpanModel:
    """Fit on ``(votes, features, count)`` rows. Starts from labelers that are right in 4 of 5 cases;
    as many made-up votes of that kind steady the estimates where data are few. Before any vote, a
    token is never taken to be likelier a credential than not."""
    votes = np.array([[{"1": 1.0, "0": 0.0, "-": np.nan}[v] for v in c[0]] for c in counts]).reshape(-1, len(LABELERS))
    n = np.array([c[2] for c in counts], dtype=float)
    says, yes = ~np.isnan(votes), np.nan_to_num(votes)
    right, wrong, share = np.full(len(LABELERS), 0.8), np.full(len(LABELERS), 0.2), 0.5
    likely = np.full(len(n), 0.5)
    for _ in range(rounds if len(n) else 0):
        odds = np.log(share / (1 - share)) + (says * (
            yes * np.log(right / wrong) + (1 - yes) * np.log((1 - right) / (1 - wrong)))).sum(axis=1)
        likely = _sigmoid(odds)
        hits, misses = (n * likely)[:, None] * says, (n * (1 - likely))[:, None] * says
        right = np.clip(((hits * yes).sum(0) + 8) / (hits.sum(0) + 10), 0.5, 0.999)
        wrong = np.clip(((misses * yes).sum(0) + 2) / (misses.sum(0) + 10), 0.001, 0.5)
        share = float(np.clip(((n * likely).sum() + 5) / (n.sum() + 10), 0.01, 0.5))
    x = _indicators([c[1] for c in counts]) if counts else np.zeros((0, 1 + 4 * 7))
    weights, scale = np.zeros(x.shape[1]), n / max(1.0, n.sum())
    for _ in range(40 if len(n) else 0):  # Newton steps of ridge-penalised logistic regression
        p = _sigmoid(x @ weights)
        slope = x.T @ (scale * (p - likely)) + 1e-4 * weights
        curve = (x * (scale * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    if not len(n):
        weights[0] = -1.0
    return SpanModel(dict(zip(LABELERS, zip(right.tolist(), wrong.tolist()))), share, weights)


def _count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[tuple[str, str], int] = {}
    for batch in batches:
        for text in batch.column("text"):
            text = text.as_py() or ""
            for _, _, votes, features in candidates(text, base_spans(text)):
                seen[votes, features] = seen.get((votes, features), 0) + 1
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.string()),
         pa.array(list(seen.values()), pa.int64())], ["votes", "features", "n"])


def learn_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learn from every text of ``docs``. Only counts per combination of votes and features come to
    the driver; there are at most some thousands of these, whatever the corpus."""
    counts = docs.select(F.col(text_col).alias("text")) \
        .mapInArrow(_count_candidates, "votes string, features string, n long") \
        .groupBy("votes", "features").agg(F.sum("n").alias("n")).orderBy("votes", "features").collect()
    return fit_span_model([tuple(r) for r in counts])


class SpanFinder:
    """Finds all spans of a text with a fitted model."""

    def __init__(self, model: SpanModel):
        self.model, self.accepted = model, {}

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        found = base_spans(text)
        more = []
        for start, end, _, features in candidates(text, found):
            if features not in self.accepted:
                self.accepted[features] = self.model.accepts(features)
            if self.accepted[features]:
                more.append((start, len(BASE_KINDS), end))
        return sorted(found + more) if more else found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id_col, spans)`` for every row of ``docs``: an array of ``kind``, ``start`` and
    ``end`` (code points, end exclusive) in the order of start, then kind. A null or empty text has
    none. Ids may be null or repeated; other columns are not looked at."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanFinder(model)
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in finder.spans(t.as_py() or "")]
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, _SPANS)], ["id", "spans"])

    return docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, "
                                 "spans array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", id_col)


def redact_text(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Put ``[KIND]`` in place of each span; spans that overlap become one, named for the first."""
    parts, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def redact_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Return ``docs`` with every span in ``text_col`` replaced by its kind in brackets. Null texts
    stay null; all other columns stay as they are."""
    place = docs.columns.index(text_col)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanFinder(model)
        for batch in batches:
            for rows in W.slices(batch, text_col):
                texts = [t and redact_text(t, finder.spans(t)) for t in rows.column(place).to_pylist()]
                columns = [*rows.columns]
                columns[place] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, rows.schema.names)

    return docs.mapInArrow(redact, docs.schema)
