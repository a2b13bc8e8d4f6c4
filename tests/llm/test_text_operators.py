"""Each operator on small rows made up here, against a plain version of its definition."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from claimsmith.llm import (byte_bpe, chat_format, contamination, languages, near_duplicates,
                            personal_data, quality_model, quality_rules, repeated_text, token_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string"  # a clashing extra column
SYLLABLES = ["ka", "lo", "mi", "ter", "san", "do", "vi", "ru", "pel", "ga", "zon", "fi", "che", "bar", "ny"]


def _prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: unique ones, copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(7)
    base, passage = _prose(rng, 120), _prose(rng, 40)
    out: list[str | None] = [" ".join(_prose(rng, rng.randrange(5, 200))) for _ in range(40)]
    out += [" ".join(base)] * 3
    for _ in range(25):
        words = base[:]
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = "new"
        out.append(" ".join(words))
    out += [" ".join([*_prose(rng, 30), *passage, *_prose(rng, 9)]) for _ in range(6)]
    out += [None, "", " \n\t", "one", "ONE", "of " * 90, "a b c " * 40, "x" * 5000, "é ü ß 日本", " ".join(_prose(rng, 20000))]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i else None, t, None if i % 7 == 0 else "xx", f"s{i % 2}", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _reachable(links: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("block", [4000, 5])
def test_near_duplicates_equal_all_pairs(docs, texts, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)  # 5: the large group is split
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, j in itertools.combinations(range(1, len(sets)), 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    least = _reachable(links, list(range(1, len(sets))))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {None: (len(sets[0]), None, True),
                   **{i: (len(sets[i]), least[i], least[i] == i) for i in range(1, len(sets))}}


def test_a_large_group_of_near_copies_takes_few_comparisons(monkeypatch):
    rng = np.random.Generator(np.random.PCG64(1))
    base = np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64))
    compared, count = [], np.bitwise_count
    monkeypatch.setattr(near_duplicates.np, "bitwise_count", lambda x: compared.append(len(x)) or count(x))
    for n in (200, 2000):
        compared.clear()
        sets = [np.unique(np.append(base[rng.random(len(base)) > 0.02], rng.integers(0, 2**63, 4, dtype=np.uint64))) for _ in range(n)]
        assert len(near_duplicates.connecting_links(sets, 85)) == n - 1
        assert sum(compared) < 3 * n


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(12)
    one, two, three = (" ".join(_prose(rng, 60)) for _ in range(3))
    rows = [(5, one), (5, one), (None, one), (4, one), (7, two), (4, three), (None, two), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert collections.Counter(map(tuple, left.collect())) == collections.Counter(
        [(4, one), (7, two), (4, three), (8, None), (8, None)])


def test_repeated_text_equals_counting_all_windows(docs, texts):
    split = [WORD.findall(t or "") for t in texts]
    count = collections.Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = []
    for words in split:
        gone = {i + k for i in range(len(words) - 34) if count[tuple(words[i:i + 35])] > 1 for k in range(35)}
        want.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = {r.doc_id or 0: (r.n_words, r.n_removed, r.kept_text) for r in repeated_text.remove_repeated_text(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_many_equal_rows_share_what_is_found_in_their_text(spark):
    rng = random.Random(13)
    text, other = " ".join(_prose(rng, 200)), " ".join(_prose(rng, 50))
    rows = [(5, text)] * 2000 + [(i, text) for i in range(10, 30)] + [(7, other)]
    got = collections.Counter((r.doc_id, r.n_words, r.n_removed) for r in repeated_text.remove_repeated_text(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {(5, 200, 200): 2000, (7, 50, 0): 1, **{(i, 200, 200): 1 for i in range(10, 30)}}


def test_quality_counts_and_thresholds(spark, docs, texts):
    counts = quality_rules.count_rules(pa.array([*texts, "a b\n\na b\nc", "#a <b> %\n \n"]))
    for i, text in enumerate([*texts, "a b\n\na b\nc", "#a <b> %\n \n"]):
        words, seen, dup = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                dup += line in seen
                seen.add(line)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert [int(counts[c][i]) for c in quality_rules._COUNTS[:5]] == [
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(again)], text
    rng = random.Random(1)
    noisy = [(i, " ".join(w + ("%%%" if i < 5 else "") for w in _prose(rng, 80)), "xx", "s", "") for i in range(300)]
    got = quality_rules.apply_quality_rules(spark.createDataFrame(noisy, SCHEMA)).where("not kept").collect()
    assert sorted(r.doc_id for r in got) == [0, 1, 2, 3, 4] and all("symbol_rate" in r.reasons for r in got)
    assert quality_rules.apply_quality_rules(docs).count() == len(texts)


def test_thresholds_change_little_as_a_group_grows(spark):
    rng = random.Random(15)
    rows = [(_prose(rng, 60), "xx", "large") for _ in range(1000)] + [([w.upper() for w in _prose(rng, 60)], "xx", "small") for _ in range(201)]
    docs = spark.createDataFrame([(i, " ".join(w), lang, source, "") for i, (w, lang, source) in enumerate(rows)], SCHEMA)
    got = [{r.doc_id: r.kept for r in quality_rules.apply_quality_rules(docs.where(f"doc_id < {n}")).collect()} for n in (1199, 1200, 1201)]
    assert got[0].items() <= got[1].items() <= got[2].items()


@pytest.mark.parametrize("share", [0.0, 0.1, 0.2])
def test_contamination_finds_edited_passages(spark, share):
    rng = random.Random(int(share * 100))
    items = [_prose(rng, rng.randrange(14, 60)) for _ in range(30)]
    rows = []
    for i in range(300):
        words = items[i % 30][:]
        for _ in range(int(share * len(words))):
            k = rng.randrange(len(words))
            words[k:k + 1] = rng.choice([[], ["other"], [words[k], "more"]])
        rows.append((i, " ".join(_prose(rng, 50) + words + _prose(rng, 50))))
    rows += [(1000 + i, " ".join(_prose(rng, 200))) for i in range(100)] + [(None, None), (2000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in enumerate(items)] + [(98, None), (99, "too short")],
                                  "item_id long, text string")
    for size in (1 << 20, 2000):  # the second deals the benchmark into shards
        found = {(r.doc_id, r.item_id) for r in contamination.contaminated_passages(docs, bench, shard_bytes=size).collect()}
        assert all(d is not None and d < 1000 for d, _ in found)
        assert sum((i, i % 30) in found for i in range(300)) >= (300 if share == 0 else 285)
        left = contamination.drop_contaminated(docs, bench, shard_bytes=size)
        assert left.count() == len(rows) - len({d for d, _ in found})


def test_short_items_are_found_unchanged(spark):
    rows = [(1, "so we met Old Blue eyes again"), (2, "old grey eyes"), (3, "blue"), (4, "a b c d"), (5, "a b x d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, "old blue EYES"), (8, "Blue"), (9, "a b c d"), (10, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in contamination.contaminated_passages(docs, bench).collect()}
    assert got == {(1, 7, 0), (1, 8, 0), (3, 8, 0), (4, 9, 0)}
    assert contamination.drop_contaminated(docs, bench).count() == 5
    assert {r.doc_id for r in contamination.drop_contaminated(docs, bench, least_words=3).collect()} == {2, 3, 5}


def test_languages_on_held_out_texts(spark, docs):
    rng, kinds = random.Random(2), {"aa": SYLLABLES[:8], "bb": SYLLABLES[7:]}
    rows = [(i, " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(25)), lang)
            for i, lang in enumerate(["aa", "bb"] * 150)]
    known = spark.createDataFrame(rows[:200], "doc_id long, text string, lang string")
    prototypes = languages.learn_prototypes(known)
    fresh = spark.createDataFrame([*rows[200:], (-1, None, None), (-2, "12 !", None)], known.schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify_languages(fresh, prototypes).collect()}
    assert got[-1] == got[-2] == ("und", 0.0)
    assert sum(got[i][0] == lang for i, _, lang in rows[200:]) >= 97
    assert all(0 <= s <= 1 for _, s in got.values())
    assert languages.keep_identified(fresh, prototypes).count() == 100
    assert {r.lang_pred for r in languages.identify_languages(docs, {}).collect()} == {"und"}


def test_every_kept_document_carries_its_language(spark):
    # The words are made up; one text in six has no label or a wrong one.
    rng, kinds = random.Random(4), {"aa": SYLLABLES[:8], "bb": SYLLABLES[7:]}
    true = {i: "aa" if i % 2 else "bb" for i in range(240)}
    label = lambda i: None if i % 12 == 0 else "aa" if i % 12 == 4 else true[i]
    rows = [(i, " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(40)), label(i)) for i, lang in true.items()]
    docs = spark.createDataFrame([*rows, (-1, "12 !", "aa")], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert set(kept) == set(true) and sum(kept[i] == lang for i, lang in true.items()) >= 235


def test_copies_of_a_text_count_once_in_its_language(spark):
    rows = [("ka lo mi", "aa")] * 300 + [("ter san do", "aa"), ("vi ru pel", "bb")]
    once = languages.learn_prototypes(spark.createDataFrame(sorted(set(rows)), "text string, lang string"))
    for few in (2000, 2):  # 2: as many as there are distinct texts, but far fewer than rows
        got = languages.learn_prototypes(spark.createDataFrame(rows, "text string, lang string"), per_language=few)
        assert list(got) == ["aa", "bb"] and all(np.allclose(got[x], once[x], atol=1e-5) for x in got)


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "é", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_byte_bpe_equals_the_library(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    marks = [" ", "  ", "\n", "\xa0", "'", "s", "ll", "re", "x", "é", "1", "²", "!", "日", "<|endoftext|>", "\x1c", "\x85"]
    rows = [t for t in texts] + ["".join(rng.choices(marks, k=rng.randrange(50))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    for row in coded.collect():
        text = rows[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert sorted(byte_bpe.encode_and_decode(docs, ranks).collect()) == sorted(coded.collect())


def test_token_counts_equal_the_library(texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(6)
    marks = ["a", "b ", " ", "\n", "é", "<|endoftext|>", "'s", "1", "!", "日本", "\x85", "İ", "ß", "x" * 20]
    rows = [*texts, *("".join(rng.choices(marks, k=rng.randrange(300))) for _ in range(300)), "y" * 2000 + " z"]
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in rows]
    with open(path, encoding="utf-8") as file:
        content = file.read()
    for chunk, overlap in ((1 << 15, 512), (100, 8)):  # the second splices nearly every text
        assert token_counts.TokenCounter(content, chunk, overlap).count(pa.array(rows))[1].tolist() == want


def test_quality_model_on_held_out_texts():
    rng = random.Random(8)
    rows = [(" ".join(w.upper() + "!!" if i % 4 == 0 else w for w in _prose(rng, 40)), int(i % 4 > 0)) for i in range(600)]
    model = quality_model.fit_quality_model(pa.array([t for t, _ in rows[:400]]), np.array([y for _, y in rows[:400]]))
    scores = model.score(pa.array([*(t for t, _ in rows[400:]), None, ""]))
    assert np.mean((scores[:-2] >= 0.5) == np.array([y for _, y in rows[400:]])) > 0.97
    assert scores[-1] == scores[-2] and ((scores >= 0) & (scores <= 1)).all()


def test_quality_model_learns_words_of_unlabelled_and_long_texts(spark, monkeypatch):
    rows = [(1, "ka lo mi " * 30000), (2, "ter san do"), (3, "vi ru pel"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    fitted, fit = [], quality_model.fit_features
    monkeypatch.setattr(quality_model, "fit_features", lambda x, y, c: fitted.append(len(x)) or fit(x, y, c))
    model = quality_model.learn_quality(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert fitted == [2]  # the long one too
    sums = np.zeros_like(model.context, dtype=np.float64)
    for _, text in rows:  # the same sums, one text after the other
        quality_model.context_sums(pa.array([text], pa.string()), sums)
    assert np.array_equal(model.context, quality_model._unit(sums))
    assert quality_model.pool(pa.array(["vi ru pel"]), model.context)[0, :quality_model.SIZE].any()


def test_personal_data_spans(spark):
    # All addresses, numbers and credentials here are made up.
    secret = "9f8e7d6c5b4a39281706f5e4"
    rows = [(i, f"password={secret[i % 8:]} and so on") for i in range(40)]
    rows += [(100, "write to ann.lee@mail.example.com or +1 (555) 010-9999, host 10.0.0.255"), (101, None), (102, ""),
             (103, "card 4539 1488 0343 6467 but not 4539 1488 0343 6468 nor 300.1.1.1"), (104, "release v2beta10x only")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.learn_span_model(docs)
    found = {r.doc_id: [(s.kind, rows_text[s.start:s.end]) for s in r.spans] for r in
             personal_data.find_personal_data(docs, model).collect() for rows_text in [dict(rows)[r.doc_id]]}
    assert all(found[i] == [("secret", secret[i % 8:])] for i in range(40))
    assert found[100] == [("email", "ann.lee@mail.example.com"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255")]
    assert found[103] == [("card", "4539 1488 0343 6467")] and found[101] == found[102] == found[104] == []
    redacted = dict(map(tuple, personal_data.redact_personal_data(docs, model).collect()))
    assert redacted[0] == "password=[SECRET] and so on" and redacted[101] is None and redacted[104] == dict(rows)[104]


def test_reliability_tells_good_labelers_from_bad():
    # Made-up votes: a third are credentials. The first two labelers are right in 9 of 10 cases, the others guess.
    rng, counts = random.Random(14), collections.Counter()
    for _ in range(6000):
        true = rng.random() < 1 / 3
        votes = [true if rng.random() < 0.9 else not true for _ in range(2)] + [rng.random() < 0.5 for _ in range(2)]
        counts["".join(str(int(v)) for v in votes), f"{int(true)}000000"] += 1
    model = personal_data.fit_span_model([(*k, n) for k, n in sorted(counts.items())])
    gain = [right - wrong for right, wrong in model.reliability.values()]
    assert min(gain[:2]) > 0.6 and max(gain[2:]) < 0.25
    assert model.accepts("1000000") and not model.accepts("0000000")


def test_candidates_of_a_long_text_full_of_spans():
    # Made up: addresses and tokens in turn. Twice the text may take about twice the time, not four times.
    piece = "host 10.0.0.1 key4word77 me@mail.example.com 4a5b6c7d8e9f "
    spans = personal_data.base_spans(piece)
    want = [(a, b) for a, b, *_ in personal_data.candidates(piece, spans)]
    text = piece * 20000
    got = [(a, b) for a, b, *_ in personal_data.candidates(text, personal_data.base_spans(text))]
    assert got == [(a + i * len(piece), b + i * len(piece)) for i in range(20000) for a, b in want] and want


def test_base_spans_equal_plain_patterns():
    rng = random.Random(9)
    marks = ["a", "@", "@", ".", ".", "-", "1", "2", "0", "4539", "+1", " ", "(", ")", "é", "b.c", "_", "1.2.3.4"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5000):
        text = "".join(rng.choices(marks, k=rng.randrange(30)))
        assert [(a, b) for a, k, b in personal_data.base_spans(text) if k == 0] == [m.span() for m in email.finditer(text)]


def test_conversations_read_back(spark):
    # Made-up turns full of control strings and of what looks like escapes.
    rng = random.Random(10)
    marks = ["a", "\n", "\\", "<", "|", "<|", "|>", "<|im_end|>", "<|im_start|>assistant\n", "<\\|", "é"]
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb\\"]), "".join(rng.choices(marks, k=rng.randrange(7))))
            for c in range(60) for t in range(rng.randrange(1, 6))]
    frame = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.read_conversations(chat_format.format_conversations(frame)).collect()}
    for conv, turns in itertools.groupby(rows, key=lambda r: r[0]):
        turns = [(r[2], r[3]) for r in turns]
        assert [(t.role, t.text) for t in got[conv].turns] == turns
        assert got[conv].loss_text == "".join(t for r, t in turns if r == "assistant")
    assert [tuple(t) for t in got[None].turns] == [("", "")]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeated_text(none).count() == 0
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert languages.learn_prototypes(none) == {}
    assert personal_data.find_personal_data(none, personal_data.learn_span_model(none)).count() == 0
    assert contamination.contaminated_passages(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.score_quality(none, quality_model.learn_quality(none, labels)).count() == 0


def test_language_profile_of_a_text_with_very_many_letter_runs(monkeypatch):
    """Letter runs are bound in blocks; a text's profile is the sum of its words' profiles."""
    # Words made up for the test, of three letters each.
    letters = [chr(0x4E00 + i) for i in range(3000)]
    words = [a + b + c for a, b, c in zip(letters, letters[7:] + letters[:7], letters[31:] + letters[:31])]
    whole, _ = languages.profiles([" ".join(words)])
    assert np.array_equal(whole[0], languages.profiles(words)[0].sum(axis=0))
    monkeypatch.setattr(languages, "_RUNS", 50)
    assert np.array_equal(languages.profiles([" ".join(words)])[0], whole)
