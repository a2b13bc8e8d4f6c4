"""The received-date backfill kept current as legacy received-date records arrive.

Each micro-batch of legacy records is first landed in an append-only log, dealt into buckets by
legacy number; later batches read only the buckets they need. The licences it can affect are the undated licences with a chain (class, agent, alias) whose lookup key
received a record; only those are re-evaluated, over every landed record of every key of
those licences, so a record that changes a licence's candidates (an earlier valid date,
or an agent record that removes the chain) is applied and nothing else is touched.
Malformed dates are quarantined, until a later record removes their chain. A licence's fill is recorded only when its chosen date
changes, so the time stamped on it is the time of its last change. The licence table
itself is read as it stands; a licence is filled only while its own received date is
missing, so dates set by anyone else are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimsmith.params import BackfillParams
from claimsmith.plans.backfill import (
    CORRECTED_CLASSES, LEGACY_CLASSES, _chains, malformed_candidates, received_date_candidates,
)
from claimsmith.sources.schemas import LEGACY_RECEIVED
from claimsmith.streaming.runner import (
    BATCH, BUCKET, UPDATED_AT, JobPaths, _log, latest_rows, read_feed, rows_of_keys, start, write_batch,
)

LANDED = T.StructType([*LEGACY_RECEIVED.fields, T.StructField(BUCKET, T.IntegerType())])
FILLS = T.StructType([T.StructField("license_id", T.LongType()),
                      T.StructField("received_date", T.DateType())])
SET_ASIDE = T.StructType([T.StructField("license_id", T.LongType()),
                          T.StructField("raw_dates", T.ArrayType(T.StringType()))])


def backfill_query(spark: SparkSession, legacy_feed: str, license: DataFrame,
                   license_class: DataFrame, agent: DataFrame, identity_alias: DataFrame,
                   p: BackfillParams, paths: JobPaths, files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    legacy = read_feed(spark, legacy_feed, LEGACY_RECEIVED, files_per_trigger)
    landed_path, fills_path = paths.output("legacy_landed"), paths.output("fills")
    quarantine_path = paths.output("quarantine")
    classes = CORRECTED_CLASSES if p.all_classes else LEGACY_CLASSES
    chains = _chains(license, license_class, agent, identity_alias, p.jurisdiction_id, classes) \
        .select("license_id", "lookup_key")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, landed_path, batch_id, bucket_by=["pridno"])
        landed = _log(spark, landed_path, LANDED).where(F.col(BATCH) <= batch_id)
        keys = batch.select(F.col("pridno").alias("lookup_key")).distinct()
        touched = chains.join(keys, "lookup_key", "left_semi").select("license_id").distinct()
        their_keys = chains.join(touched, "license_id", "left_semi") \
            .select(F.col("lookup_key").alias("pridno")).distinct().persist()
        records = rows_of_keys(landed, their_keys, ["pridno"]).select(*LEGACY_RECEIVED.fieldNames())
        cands = received_date_candidates(license.join(touched, "license_id", "left_semi"),
                                         license_class, agent, identity_alias, records, p)
        bad = touched.join(malformed_candidates(cands), "license_id", "left")
        write_batch(bad.groupBy("license_id").agg(F.collect_set("st_raw_date").alias("raw_dates")), quarantine_path, batch_id)
        best = (touched.join(cands.where(F.col("st_received_date").isNotNull()), "license_id", "left")
                .groupBy("license_id").agg(F.min("st_received_date").alias("received_date")))
        before = _fills_before(spark, fills_path, batch_id)
        prev = before.select("license_id", F.col("received_date").alias("prev"))
        changed = (best.join(prev, "license_id", "left")
                   .where(~F.col("received_date").eqNullSafe(F.col("prev")))
                   .select("license_id", "received_date"))
        write_batch(changed, fills_path, batch_id)
        their_keys.unpersist()

    writer = legacy.writeStream.foreachBatch(sink)
    return start(writer, paths.checkpoint("legacy"), available_now)


def _fills_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    log = _log(spark, path, FILLS).where(F.col(BATCH) < batch_id)
    return log.groupBy("license_id").agg(
        F.max_by(F.struct("received_date", UPDATED_AT), F.col(BATCH)).alias("r")).select(
        "license_id", "r.*")


def backfill_table(spark: SparkSession, license: DataFrame, paths: JobPaths,
                   p: BackfillParams) -> DataFrame:
    """The licence table with the fills applied: a filled licence carries the job's user and
    process type and the time of its last change."""
    fills = latest_rows(spark, paths.output("fills"), FILLS, ["license_id"]).select(
        "license_id", F.col("received_date").alias("__fill"), F.col(UPDATED_AT).alias("__at"))
    j = license.join(fills, "license_id", "left")
    hit = F.col("received_date").isNull() & F.col("__fill").isNotNull()
    return j.select(
        "license_id", "agent_id", "jurisdiction_id", "license_class_id", "license_status_code",
        F.when(hit, F.col("__fill")).otherwise(F.col("received_date")).alias("received_date"),
        F.when(hit, F.lit(p.user)).otherwise(F.col("user_last_modified")).alias("user_last_modified"),
        F.when(hit, F.col("__at")).otherwise(F.col("date_last_modified")).alias("date_last_modified"),
        F.when(hit, F.lit(p.process_type)).otherwise(F.col("process_type")).alias("process_type"))


def quarantine_table(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """The malformed dates that each licence has among its candidates as of its latest change."""
    return latest_rows(spark, paths.output("quarantine"), SET_ASIDE, ["license_id"]) \
        .select("license_id", F.explode("raw_dates").alias("st_raw_date"))
