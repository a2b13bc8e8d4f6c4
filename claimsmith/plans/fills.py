"""Pharmacy claims that follow professional claims.

Scale design: no professional claim is ever paired with its pharmacy claims. A pharmacy claim counts
for every day of the 30 before it. So each adds one step up and one step down to its member's count by
day, and a running sum gives the count for every day at once. Professional claims then look up their
own day. The work grows with claims and days, not with pairs, and a member with a tenth of all claims
costs no more than one with a claim every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.columns import PHARMACY_FORM, PROFESSIONAL_FORM

MEMBER = ["population_id", "source_description", "empi_id"]


def distinct_in_days_after(points: DataFrame, events: DataFrame, keys: list[str], at: str, what: str, days: int) -> DataFrame:
    """For each distinct ``keys`` and date ``at`` of ``points``: ``n``, the number of distinct ``what`` that
    ``events`` with the same keys have from that date to ``days`` later, and ``first``, the earliest such
    date. NULL keys and dates match nothing and are left out."""
    usable = lambda df: df.dropna(subset=[*keys, at])
    dates = usable(events).select(*keys, at, what).distinct()
    # A later date of the same event only adds the days that the one before it doesn't reach.
    before = F.lag(at).over(Window.partitionBy(*keys, what).orderBy(at))
    step = lambda day, change, first: F.struct(day.alias("day"), (F.lit(change) if isinstance(change, int) else change).alias("change"), first.alias("first"), F.lit(False).alias("asked"))
    none = F.lit(None).cast("date")
    steps = dates.withColumn("before", before).select(*keys, F.explode(F.array(
        step(F.greatest(F.date_sub(at, days), F.date_add("before", 1)), F.when(F.col(what).isNotNull(), 1).otherwise(0), none),
        step(F.date_add(at, 1), F.when(F.col(what).isNotNull(), -1).otherwise(0), none),
        step(F.col(at), 0, F.col(at)))).alias("step")).select(*keys, "step.*")
    asked = usable(points).select(*keys, F.col(at).alias("day"), F.lit(0).alias("change"), none.alias("first"), F.lit(True).alias("asked"))
    by_day = steps.unionByName(asked).groupBy(*keys, "day").agg(
        F.sum("change").alias("change"), F.min("first").alias("first"), F.max("asked").alias("asked"))
    in_order = Window.partitionBy(*keys).orderBy("day")
    return by_day.select(
        *keys, F.col("day").alias(at), "asked",
        F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
        F.min("first").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("first")) \
        .where("asked").drop("asked") \
        .withColumn("first", F.when(F.datediff("first", at) <= days, F.col("first")))


def rx_fills_after_professional_claim(claims: DataFrame, days: int = 30) -> DataFrame:
    """For each professional claim: how many pharmacy claims of the member follow within ``days`` days,
    the same day included, and the days to the first."""
    visits = (claims.where(F.col("form_type") == PROFESSIONAL_FORM)
              .select("claim_uid", *MEMBER, "incurred_from_date").dropDuplicates(["claim_uid"]))
    found = distinct_in_days_after(visits, claims.where(F.col("form_type") == PHARMACY_FORM), MEMBER,
                                   "incurred_from_date", "claim_id", days)
    return visits.join(found, [*MEMBER, "incurred_from_date"], "left").select(
        "claim_uid", *MEMBER, "incurred_from_date", F.coalesce("n", F.lit(0)).alias("fill_count"),
        F.datediff("first", "incurred_from_date").alias("days_to_first_fill"))
