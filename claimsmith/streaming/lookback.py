"""The pharmacy-to-professional look-back shares kept current as claims arrive.

A share counts (Rx claim, distinct day gap) rows, so all that matters per member key
(member, population, source) is how many distinct Rx claims fall on each day and on which
days the member had professional claims. The job keeps exactly that, as a day profile:

1. Repeated claim rows are removed by a streaming de-duplication on the distinct claim row
   (Rx) or member day (professional), whose state is spread by that row, not by member.
2. Each micro-batch is pre-aggregated to one row per member key, kind and day (map-side
   combined), and appended to the profile log, which is dealt into buckets by member key.
3. Only the member keys the batch touched are re-evaluated, and only their buckets read: their bucket counts over the
   profile before and after the batch (the batch bucket logic, in the JVM) are subtracted
   and the difference, summed per source and population, goes to an additive change log.

No member's claims are ever gathered in one task: a member's profile is bounded by the
window lengths (about 730 Rx days and 1,100 professional days), however many claims it
carries. A professional claim arriving after the Rx claims it precedes changes their
member's buckets in the batch it arrives in. Replaying a batch rewrites its own partitions
with the same rows, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimsmith.params import LookbackParams
from claimsmith.plans.lookback import (
    MEMBER_KEY, _shares, buckets_of_days, professional_claims_in_window, rx_claims_in_window,
)
from claimsmith.sources.schemas import PH_F_CLAIM
from claimsmith.streaming.runner import (
    BATCH, BUCKET, JobPaths, _log, read_feed, rows_of_keys, start, summed_rows, write_batch,
)

SHARE_KEY = ["source_description", "population_id"]

BUCKETS = T.StructType([
    T.StructField("source_description", T.StringType()),
    T.StructField("population_id", T.StringType()),
    T.StructField("within", T.LongType()), T.StructField("beyond", T.LongType()),
    T.StructField("none", T.LongType()),
])

PROFILE = T.StructType([
    T.StructField("empi_id", T.StringType()), T.StructField("population_id", T.StringType()),
    T.StructField("source_description", T.StringType()), T.StructField("is_rx", T.BooleanType()),
    T.StructField("day", T.DateType()), T.StructField("n", T.LongType()),
    T.StructField(BUCKET, T.IntegerType()),
])


def lookback_arrivals(claims: DataFrame, p: LookbackParams) -> DataFrame:
    """Distinct Rx claims and distinct professional member days, in one shape."""
    rx = rx_claims_in_window(claims, p).select(
        *MEMBER_KEY, F.lit(True).alias("is_rx"), "claim_uid",
        F.col("rx_incurred_from_date").alias("day"))
    prof = professional_claims_in_window(claims, p).select(
        *MEMBER_KEY, F.lit(False).alias("is_rx"), F.lit(None).cast("string").alias("claim_uid"),
        F.col("p_incurred_from_date").alias("day"))
    return rx.unionByName(prof).dropDuplicates()


def _share_counts(profile: DataFrame, within_days: int) -> DataFrame:
    """Bucket totals per source and population of the member keys in ``profile``."""
    rx_days = (profile.where(F.col("is_rx"))
               .groupBy(*MEMBER_KEY, F.col("day").alias("rx_incurred_from_date"))
               .agg(F.sum("n").alias("rx_claims")))
    keyed = F.col("empi_id").isNotNull() & F.col("population_id").isNotNull() & \
        F.col("source_description").isNotNull()
    profiles = (profile.where(~F.col("is_rx") & keyed).select(*MEMBER_KEY, "day").distinct()
                .groupBy(*MEMBER_KEY)
                .agg(F.array_sort(F.collect_list(F.struct("day", F.lit(1).cast("long").alias("n"))))
                     .alias("p_days")))
    c = buckets_of_days(rx_days, profiles, within_days)
    n = F.col("rx_claims")
    return c.groupBy(*SHARE_KEY).agg(
        F.sum(F.col("within") * n).alias("within"), F.sum(F.col("beyond") * n).alias("beyond"),
        F.sum(F.col("none") * n).alias("none"))


def lookback_query(spark: SparkSession, claims_feed: str, p: LookbackParams, paths: JobPaths,
                   files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    claims = read_feed(spark, claims_feed, PH_F_CLAIM, files_per_trigger)
    arrivals = lookback_arrivals(claims, p)
    profile_path, log_path = paths.output("lookback_profile"), paths.output("lookback")

    def sink(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy(*MEMBER_KEY, "is_rx", "day").agg(F.count(F.lit(1)).alias("n"))
        write_batch(days, profile_path, batch_id, bucket_by=MEMBER_KEY)
        log = _log(spark, profile_path, PROFILE).where(F.col(BATCH) <= batch_id)
        # The touched members' profile rows serve both the before and the after counts.
        new = log.where(F.col(BATCH) == batch_id)
        mine = rows_of_keys(log, new, MEMBER_KEY).persist()
        before = _share_counts(mine.where(F.col(BATCH) < batch_id), p.within_days)
        after = _share_counts(mine, p.within_days)
        negated = before.select(*SHARE_KEY,
                                *[(-F.col(c)).alias(c) for c in ("within", "beyond", "none")])
        delta = (after.unionByName(negated).groupBy(*SHARE_KEY)
                 .agg(F.sum("within").alias("within"), F.sum("beyond").alias("beyond"),
                      F.sum("none").alias("none")))
        write_batch(delta, log_path, batch_id)
        mine.unpersist()

    writer = arrivals.writeStream.outputMode("append").foreachBatch(sink)
    return start(writer, paths.checkpoint("lookback"), available_now)


def lookback_table(spark: SparkSession, paths: JobPaths) -> DataFrame:
    t = summed_rows(spark, paths.output("lookback"), BUCKETS, SHARE_KEY)
    t = t.where((F.col("within") + F.col("beyond") + F.col("none")) > 0)
    return _shares(t, F.col("within"), F.col("beyond"), F.col("none"),
                   F.col("within") + F.col("beyond") + F.col("none"))
