"""The corpus jobs over a folder of small made-up tables: the columns they promise, and their digests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from claimsmith.llm import jobs
from tests.llm.test_text_operators import _prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _row int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _write(spark, folder: str, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(21)
    texts = {i: " ".join(_prose(rng, rng.randrange(40, 120))) for i in range(60)}
    # The address and the card number are made up.
    return texts | {60: texts[3], 61: None, 62: "", 63: "12 !", 64: "mail me@host.example.org 4539 1488 0343 6467 from 10.0.0.1 or +1 555 010 9999"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    documents = [(i, t, "xx" if i % 3 else "yy", "s", len(t or ""), i) for i, t in texts.items()]
    labels = [(i, i % 2, 0) for i in range(0, 60)]
    return _write(spark, str(tmp_path_factory.mktemp("tables")), documents=(documents, DOCUMENTS),
                  labels=(labels, "doc_id long, quality int, toxic int"), benchmark=([(1, texts[5])], "item_id long, text string"))


def test_folds_scores_and_predictions(spark, folder, texts):
    fold = lambda i, n: zlib.crc32(str(i).encode()) % n
    for row in jobs.language_predictions(spark, folder).collect():
        assert row.held_out == (fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (row.doc_id in (61, 62, 63))
    scored = jobs.quality_scores(spark, folder).collect()
    assert len(scored) == len(texts)
    for row in scored:
        assert row.held_out == (fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_digests_of_kept_words_and_spans(spark, folder, texts):
    kept = {r.doc_id: r for r in jobs.repeated_text_removal(spark, folder).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        left = [] if i in (3, 60) else words
        assert (kept[i].n_words, kept[i].n_removed, kept[i].kept_sha256) == (len(words), len(words) - len(left), sha256(" ".join(left)))
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    text, row = texts[64], found[64]
    place = lambda kind, part: f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"
    spans = ",".join([place("email", "me@host.example.org"), place("card", "4539 1488 0343 6467"), place("ip", "10.0.0.1"), place("phone", "+1 555 010 9999")])
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone, row.base_sha256, row.spans) == (1, 1, 1, 1, sha256(spans), spans)
    assert (row.n_secret, row.n_spans) == (0, 4) and found[61].n_spans == 0
    assert found[61].base_sha256 == found[62].base_sha256 == sha256("") and found[61].spans == ""


def test_the_whole_pipeline(spark, folder, texts):
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # A copy, three texts without letters, and a document that is a benchmark item go.
    assert set(left) == set(texts) - {60, 61, 62, 63, 5}
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in left.values())
    assert left[7].n_bytes == len(texts[7].encode()) and left[64].n_bytes < len(texts[64])


def test_empty_tables(spark, tmp_path):
    empty = _write(spark, str(tmp_path / "tables"), documents=([], DOCUMENTS), benchmark=([], "item_id long, text string"),
                   embeddings=([], "vec_id long, embedding array<float>, label int"))
    for job in (jobs.language_predictions, jobs.byte_bpe_round_trip, jobs.document_token_counts, jobs.compressed_vectors,
                jobs.written_token_files, jobs.benchmark_search, corpus_pipeline.run):
        assert job(spark, empty).count() == 0
