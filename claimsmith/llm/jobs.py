"""The operators with their standard parameters, over a folder of Parquet tables.

Every function takes the session and the folder of ``<name>.parquet`` tables and returns a
DataFrame with one row per document (or conversation), unless it says otherwise. Tokenizer files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm import (byte_bpe, chat_format, contamination, languages, near_duplicates, personal_data,
                            quality_model, quality_rules, ranked_search, repeated_text, token_counts, token_files,
                            vector_codes)
from claimsmith.llm.frames import fold, saved, small_side, table
from claimsmith.session import fresh_location

BYTE_BPE_FILE, WORD_BPE_FILE = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"
DOCUMENT_END = 2  # the token id that closes each document in token files


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones;
    ``held_out`` marks the others."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    prototypes = languages.learn_prototypes(docs.where(~F.coalesce(held_out, F.lit(False))))
    return languages.identify_languages(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the base rules and the thresholds of their language and source."""
    return quality_rules.apply_quality_rules(table(spark, tables_dir, "documents"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document belong to repeated passages, and a digest of the others."""
    kept = repeated_text.remove_repeated_text(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for every document and benchmark item of which it holds a passage."""
    return contamination.contaminated_passages(table(spark, tables_dir, "documents"),
                                               table(spark, tables_dir, "benchmark"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document; digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_FILE))
    return byte_bpe.encode_and_decode(table(spark, tables_dir, "documents"), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels; ``held_out`` marks
    the documents of the others."""
    docs, held_out = table(spark, tables_dir, "documents"), fold("doc_id", 5) == 0
    model = quality_model.learn_quality(docs, table(spark, tables_dir, "labels").where(~held_out))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 2048."""
    with open(tokenizer_file(WORD_BPE_FILE), encoding="utf-8") as file:
        return token_counts.count_tokens(table(spark, tables_dir, "documents"), file.read())


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of personal data in every document, and where all spans are."""
    docs = table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_span_model(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind.isin(*personal_data.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
                        _digest(written(base)).alias("base_sha256"), written(F.col("spans")).alias("spans"),
                        count("secret").alias("n_secret"), F.size("spans").cast("long").alias("n_spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one of each group is kept."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations as training text and reads them back: digests of the turns and of what
    a model learns to write. One row per conversation."""
    read = chat_format.read_conversations(chat_format.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), _digest(turns).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), _digest(F.col("loss_text")).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable embedding and its error, with the error summed over each label and a
    digest of the codebooks. One row per vector."""
    vectors = table(spark, tables_dir, "embeddings")
    books = vector_codes.learn_codebooks(vectors)
    coded = saved(vector_codes.encode_vectors(vectors, books, keep=["label"]))
    by_label = saved(coded.groupBy(F.col("label").alias("l")).agg(F.sum("error").alias("label_error")))
    numbers = ",".join(map(str, books.entries.ravel().tolist())) if books else ""
    return coded.join(small_side(by_label, 24), F.col("label").eqNullSafe(F.col("l")), "left").select(
        "vec_id", "code", "error", "label_error", _digest(F.lit(numbers)).alias("codebooks_sha256"))


def written_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents to flat files in the shared folder and reads them back:
    where each document starts, how many ids it has, and their checksum."""
    folder = fresh_location(spark, "token_files")
    with open(tokenizer_file(WORD_BPE_FILE), encoding="utf-8") as file:
        token_files.write_token_files(table(spark, tables_dir, "documents"), file.read(), folder, DOCUMENT_END)
    return token_files.read_token_files(spark, folder)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
