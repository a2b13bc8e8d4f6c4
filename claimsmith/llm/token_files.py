"""Token ids of a corpus in flat binary files, for training jobs that map them into memory.

Documents are put in the order of their ids and dealt into files. Each file has three parts:

* ``<name>.tokens``   the ids of its documents one after the other: unsigned integers of 16 bits if the
  vocabulary fits, else of 32
* ``<name>.offsets``  where each document starts in it, and the end: unsigned 64-bit integers
* ``<name>.documents`` the documents' own ids: signed 64-bit integers, the least for none

All are little-endian. The Parquet table ``index`` beside them lists the files in order, with the
number of documents and of token ids in all files before each: prefix sums over one row per file. A
task names its files anew each time it runs, and only the index makes them count. So what lost
executors or repeated tasks leave behind does no harm.

Texts are encoded exactly as the ``tokenizers`` library does it, by a tokenizer that drops white space,
so that no token spans it. Each Python worker encodes a distinct word once and remembers it. Text in
basic and accented Latin letters, digits and signs is lower-cased and cut at the tokenizer's own split
pattern first, so that words share their pieces whatever capitals and punctuation they have.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsmith.llm import words as W
from claimsmith.session import let_workers_import

REMEMBERED = 1_000_000
NO_ID = -2 ** 63
_INDEX = "part int, name string, id_bytes int, n_documents long, n_tokens long"
_DOCUMENTS_READ = 10_000  # read back at a time

# Characters that lower-casing and composition leave in their place, and the split pattern for them
# once they are lower-cased: letters, which are the most frequent, come first.
_PLAIN = re.compile("[\t-\r -~À-ÖØ-öø-įı-ňŊ-ǃ]*")
_LATIN_SPLIT = re.compile("[a-zß-öø-ǃ]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^\t-\r 0-9a-zß-öø-ǃ]+")
_KNOWN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordEncoder:
    """Encodes texts as ``encode(text, add_special_tokens=False)`` of the tokenizer would."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.encode(" \n\t ", add_special_tokens=False).ids:
            raise ValueError("the tokenizer must drop white space")
        described = json.loads(tokenizer_json)
        self.special = [t["content"].encode() for t in described["added_tokens"]]
        suffix = described["model"].get("end_of_word_suffix")
        lowers = '"Lowercase"' in json.dumps(described["normalizer"])
        self.in_pieces = bool(suffix) and lowers and _KNOWN_SPLIT in json.dumps(
            described["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\")
        if self.in_pieces:
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.form = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=self.form).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _together(self, pieces: list[str]) -> list[bytes]:
        """Encode pieces as one text: each ends in the one token that closes a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, dtype=self.form)
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) != len(pieces) or stops[-1] != len(ids):
            return self._each(pieces)
        raw, stops = ids.tobytes(), (stops * self.form.itemsize).tolist()
        return [raw[a:b] for a, b in zip([0, *stops], stops)]

    def _look_up(self, wanted: list[str], known: dict[str, bytes], learn: Callable[[list[str]], list[bytes]]) -> bytes:
        new = set(wanted).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(wanted)
        new = list(new)
        for at in range(0, len(new), 1000):
            known.update(zip(new[at:at + 1000], learn(new[at:at + 1000])))
        return b"".join(map(known.__getitem__, wanted))

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as bytes, in integers of the type ``form``."""
        coded = []
        for run in W.runs(text):
            plain = run.decode()
            if self.in_pieces and _PLAIN.fullmatch(plain) and not any(s in run for s in self.special):
                coded.append(self._look_up(_LATIN_SPLIT.findall(plain.lower()), self.pieces, self._together))
            else:
                coded.append(self._look_up([w.decode() for w in run.split()], self.words, self._each))
        return b"".join(coded)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it; local files are mapped into memory."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(folder)


def _write(folder: str, shared, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not hasattr(shared, "encoder"):
            shared.encoder = WordEncoder(shared.value)
        encoder, part = shared.encoder, TaskContext.get().partitionId()
        end = np.array([end_id], dtype=encoder.form).tobytes()
        name, ids, sizes = f"{part:06d}-{uuid.uuid4().hex}", [], []
        store, path = _store(folder)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in batches:
                for rows in W.slices(batch):
                    ids.append(rows.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
                    for text in rows.column("text").cast(pa.binary()).to_pylist():
                        coded = encoder.encode(text or b"") + end
                        out.write(coded)
                        sizes.append(len(coded) // len(end))
        offsets = np.cumsum([0, *sizes], dtype="<u8")
        for kind, values in (("offsets", offsets), ("documents", np.concatenate([np.empty(0, "<i8"), *ids]))):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "name": name, "id_bytes": len(end), "n_documents": len(sizes), "n_tokens": int(offsets[-1])}] if sizes else [],
            schema=pa.schema([("part", pa.int32()), ("name", pa.string()), ("id_bytes", pa.int32()), ("n_documents", pa.int64()),
                              ("n_tokens", pa.int64())]))
    return write


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text of ``docs``, add ``end_id``, and write the ids to the new ``folder``, which all
    executors must reach. Return the index of the files.

    ``tokenizer_json`` is the content of the tokenizer's file. Documents stand in ascending order of
    their ids (integers), those without id first; rows with equal ids keep the table's order. A null or
    empty text has the end id only. An empty table gives an empty index. Other columns are not looked at.
    """
    spark = docs.sparkSession
    let_workers_import(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    order = [F.col("id").asc_nulls_first(), F.col("row")]
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text") \
        .mapInArrow(_write(folder, spark.sparkContext.broadcast(tokenizer_json), end_id), _INDEX)
    files.write.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    spark.read.schema(_INDEX).parquet(f"{folder}/files").select(
        "*", *(F.coalesce(F.sum(f"n_{what}").over(before), F.lit(0)).alias(f"{what}_before") for what in ("documents", "tokens"))) \
        .write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


class TokenFile:
    """One file of a folder, mapped into memory if it is local."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        store, path = _store(folder)
        read = lambda kind, form: np.frombuffer(store.open_input_file(f"{path}/{name}.{kind}").read_buffer(), dtype=form)
        self.tokens, self.offsets, self.documents = read("tokens", f"<u{id_bytes}"), read("offsets", "<u8"), read("documents", "<i8")

    def __len__(self) -> int:
        return len(self.documents)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.tokens[int(self.offsets[i]):int(self.offsets[i + 1])]


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)`` for every document in the files: how many ids
    stand before its own in the whole corpus, how many it has, and the CRC-32 of their bytes as 32-bit
    integers; ``with_ids`` adds the ids themselves as ``token_ids``."""
    let_workers_import(spark)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<long>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(folder, entry["name"], entry["id_bytes"])
            for a in range(0, len(file), _DOCUMENTS_READ):
                some = range(a, min(a + _DOCUMENTS_READ, len(file)))
                ids, at = file.documents[a:some.stop], file.offsets[a:some.stop + 1].astype(np.int64)
                columns = [pa.array(ids, mask=ids == NO_ID), pa.array(at[:-1] + entry["tokens_before"]), pa.array(np.diff(at)),
                           pa.array([zlib.crc32(file[i].astype("<u4")) for i in some], pa.int64())]
                if with_ids:
                    columns.append(pa.array([file[i].astype(np.int64) for i in some], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "token_ids"][:len(columns)])

    index = spark.read.parquet(f"{folder}/index").select("name", "id_bytes", "tokens_before")
    return index.repartition(max(1, index.count())).mapInArrow(read, schema)
