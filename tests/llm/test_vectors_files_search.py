"""Vector codes, token files and ranked search on small made-up rows, against plain versions."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from claimsmith.llm import ranked_search, token_files, vector_codes


def _plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes and errors by comparing every part with every entry, in Python's own integers."""
    kept = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // parts
    cut = {i: [[math.floor(4096 * x) for x in v[p * size:(p + 1) * size]] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    choose = lambda p, part: min((far(part, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        members = collections.defaultdict(list)
        for v in cut.values():
            for p in range(parts):
                members[p, choose(p, v[p])[1]].append(v[p])
        for (p, k), m in members.items():
            books[p][k] = [sum(x) // len(m) for x in zip(*m)]
    found = {i: [choose(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("width", [8, 24, 64])
def test_vector_codes_equal_comparing_all_entries(spark, width):
    rng = random.Random(width)
    rows = [(i, [rng.choice([-0.5, 0.25, rng.gauss(0, 0.2)]) for _ in range(width)]) for i in range(3, 150)]
    rows += [(i + 200, rows[5][1]) for i in range(60)]  # copies, so that entries tie
    odd = [(0, None), (1, [None] * width), (2, [math.nan] * width), (400, [math.inf] + [0.0] * (width - 1))]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(i, v, "x", i % 3) for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, id string, vector int").repartition(5)
    books = vector_codes.learn_codebooks(frame)
    want_books, want = _plain_codes(rows)
    assert books.entries.tolist() == want_books
    coded = vector_codes.encode_vectors(frame, books, keep=["vector"]).collect()
    assert {r.vec_id: (r.code, r.error) for r in coded} == want and all(r.vector == r.vec_id % 3 for r in coded)


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rng = np.random.Generator(np.random.PCG64(1))
    a, b = rng.integers(-5000, 5000, (2, 40, 11))
    x, y = vector_codes.walsh_transform(a), vector_codes.walsh_transform(b)
    assert (((x - y) ** 2).sum(axis=1) == 16 * ((a - b) ** 2).sum(axis=1)).all()
    rows = vector_codes.walsh_transform(np.eye(16, dtype=np.int64)).T
    assert (rows[:, 1:] != rows[:, :-1]).sum(axis=1).tolist() == list(range(16))


def test_few_uneven_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(None, [1.0] * 9), (7, [0.5]), (7, [0.5]), (3, [])], schema)
    books = vector_codes.learn_codebooks(few)
    assert books.entries.shape == (8, 4, 2)
    assert all(r.error == 0 for r in vector_codes.encode_vectors(few, books).collect())
    for rows in ([], [(1, None)]):
        none = spark.createDataFrame(rows, schema)
        assert vector_codes.learn_codebooks(none) is None
        assert vector_codes.encode_vectors(none, None).collect() == []


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _odd_texts(rng: random.Random, n: int) -> list[str]:
    plain = ["a", "B ", " ", "\n", "é", "É", "ß", "<|ENDOFTEXT|>", "'S", "'re", "'", "1", "!", "_", "ƻ", "Ł", "x" * 20]
    odd = ["<|endoftext|>", "²", "日本", "\x85", "\x1c", "İ", "Σ", "H\u0331", "e\u0301", "ŉ", "Ǆ", "ª", "·"]
    return ["".join(rng.choices(plain + odd * (i % 2), k=rng.randrange(40))) for i in range(n)]


def test_words_are_encoded_as_the_library_does(tokenizer_json, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_str(tokenizer_json)
    texts = [*_odd_texts(random.Random(5), 3000), None, ""]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    coded = lambda encoder: [np.frombuffer(encoder.encode((t or "").encode()), encoder.form).tolist() for t in texts]
    encoder = token_files.WordEncoder(tokenizer_json)
    assert encoder.in_pieces and coded(encoder) == want
    monkeypatch.setattr(token_files, "REMEMBERED", 30)  # forgets again and again
    assert coded(token_files.WordEncoder(tokenizer_json)) == want


def test_token_files_read_back_in_order(spark, tokenizer_json, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_str(tokenizer_json)
    texts = [*_odd_texts(random.Random(6), 300), None, "", "word " * 300000]
    ids = [*range(-5, len(texts) - 7), 3, None]  # one repeated, one missing
    rows = list(zip(ids, texts))
    random.Random(7).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, name string, part int").repartition(7)
    folder = str(tmp_path / "tokens")
    index = token_files.write_token_files(docs, tokenizer_json, folder, end_id=2).orderBy("part").collect()
    got = token_files.read_token_files(spark, folder, with_ids=True).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted(ids, key=lambda i: (i is not None, i))
    want = collections.defaultdict(list)
    for i, text in rows:
        want[i].append([*library.encode(text or "", add_special_tokens=False).ids, 2])
    start = 0
    for row in got:
        assert row.token_ids in want[row.doc_id] and row.start == start and row.n_tokens == len(row.token_ids)
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        start += row.n_tokens
    assert [f.documents_before for f in index] == [sum(g.n_documents for g in index[:i]) for i in range(len(index))]
    flat = np.concatenate([np.fromfile(f"{folder}/{f.name}.tokens", "<u2") for f in index])
    assert flat.tolist() == [t for r in got for t in r.token_ids]


def test_no_documents_make_no_token_files(spark, tokenizer_json, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.write_token_files(none, tokenizer_json, str(tmp_path / "none"), end_id=2).count() == 0
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _plain_ranks(docs, items, best=20):
    split = lambda t: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, collections.Counter(w), len(w)) for i, t in docs if (w := split(t))]
    n_docs, n_all = len(held), sum(n for *_, n in held)
    df = collections.Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, count, n in held:
            m = 100 - 25 + (25 * n * n_docs) // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * count[t]) // (1000 * count[t] + 12 * m))
                        for t in split(text) if count[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 900])
def test_ranks_equal_scoring_every_pair(spark, shard_bytes, monkeypatch):
    monkeypatch.setattr(ranked_search, "_BLOCK", 2000)
    rng = random.Random(9)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 90}" for _ in range(400)] + ["é", "A-b", "日本_x", "W3"]
    draw = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = [(i, draw(rng.randrange(1, 60))) for i in range(400)] + [(400 + i, "w1 w2 w3") for i in range(60)]
    docs += [(900, None), (901, " .,\n"), (902, "w5 " * 20000)]
    items = [(i, draw(rng.randrange(1, 40))) for i in range(30)] + [(50, "w1 w2 w3"), (51, "w1 w2 w3 w1"), (52, "unheard"), (53, None), (54, "-")]
    rng.shuffle(docs)
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(6)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.rank_documents(frame, bench.union(bench.limit(3)), shard_bytes=shard_bytes).collect()
    assert sorted(map(tuple, got)) == _plain_ranks(docs, items)


def test_shared_terms_are_summed_once_and_exactly():
    rng = random.Random(10)
    common = rng.sample(range(50), 12)
    queries = [common + rng.choices(range(50), k=rng.randrange(6)) for _ in range(40)]
    plan = ranked_search.share_terms(queries, 50)
    scores = np.array([[rng.randrange(100) for _ in range(7)] for _ in range(50)])
    assert plan.sums(scores).tolist() == [scores[q].sum(axis=0).tolist() for q in queries]
    additions = plan.n_rows - plan.n_terms + len(plan.rows)
    assert additions < sum(map(len, queries)) / 2
    assert ranked_search.share_terms([[3]], 4).sums(np.arange(8).reshape(4, 2)).tolist() == [[6, 7]]


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, items.limit(0)).collect() == []
    assert ranked_search.rank_documents(docs.limit(0), items).collect() == []
    assert [(r.rank, r.doc_id) for r in ranked_search.rank_documents(docs, items).orderBy("rank").collect()] == [(1, 1), (2, None)]
