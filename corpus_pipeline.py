"""A corpus for language-model training, from raw documents to token ids, in five stages.

Each stage takes the session, the documents that the one before it left, and the folder of tables.
All but the last return the columns of ``documents``. Between stages, documents are written to the
shared folder as Parquet and read again, so a lost executor costs no more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm import byte_bpe, contamination, languages, near_duplicates, personal_data
from claimsmith.llm.frames import saved, small_side, table
from claimsmith.llm.jobs import BYTE_BPE_FILE, tokenizer_file
from claimsmith.session import fresh_location, let_workers_import

SIMILARITY = 80
LANGUAGES: set[str] | None = None  # name some to keep only documents identified as one of them


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Identify the language of each text and keep it in ``lang``. Documents in none of ``LANGUAGES`` go;
    by default every language is welcome, and only null texts and texts without a letter go."""
    let_workers_import(spark)
    return languages.keep_identified(docs, languages.learn_prototypes(docs), languages=LANGUAGES)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates (80 % of their five-word shingles), that with the
    least id. Rows are told apart by a number of their own: repeated rows and rows without id are
    compared like any others, and different texts may share an id."""
    let_workers_import(spark)
    row = "_row"
    while row in docs.columns:  # a name of its own
        row += "_"
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()))
    found = near_duplicates.near_duplicates(rows, id_col=row, threshold=SIMILARITY)
    others = saved(found.where("not kept").select(row, F.col("component_id").alias("_group")))
    members = saved(others.union(others.select("_group", "_group").distinct()))
    ranked = rows.select(row, "doc_id").join(small_side(members, 32), row) \
        .select(row, "_group", F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("rank"))
    first = ranked.groupBy("_group").agg(F.min("rank").getField(row).alias(row))
    extra = saved(members.select(row).join(first, row, "left_anti"))
    return rows.join(small_side(extra, 16), row, "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind in brackets in place of personal data and credentials; no document goes."""
    let_workers_import(spark)
    redacted = personal_data.redact_personal_data(docs, personal_data.learn_span_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text. ``n_bytes`` counts the bytes that its tokens decode to; ``lang`` is its language."""
    let_workers_import(spark)
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_FILE))
    named = docs.select(F.struct("doc_id", "lang").alias("name"), "text")
    return byte_bpe.encode_and_decode(named, ranks, id_col="name").select(
        "name.doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.octet_length("decoded").alias("n_bytes"), "name.lang")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one makes."""
    folder = fresh_location(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
