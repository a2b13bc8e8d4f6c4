"""What claims cost in the end: run-off estimates, restatements between two closing dates, and how
cost concentrates on few members.

Scale design: each result takes one shuffle by claim, which collapses copies and versions map-side.
What follows works on sums per source and month, or on one row per member and year. Members are ranked
by cost with a distributed sort, never in one task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.operators.changes import assign_ids
from claimsmith.params import ReportParams
from claimsmith.plans.claims import eligible_claim_rows
from claimsmith.plans.coverage import UNRESOLVED_MEMBER

SOURCE = ["population_id", "source_description"]


def _month_number(d: date | Column) -> int | Column:
    return F.year(d) * 12 + F.month(d) if isinstance(d, Column) else d.year * 12 + d.month


def eligible_claim_versions(claims: DataFrame, member_info: DataFrame, p: ReportParams) -> DataFrame:
    """Eligible claims, exact copies once."""
    return eligible_claim_rows(claims, member_info, p).dropDuplicates(["claim_uid"])


def incurred_claims_estimate(claims: DataFrame, member_info: DataFrame, p: ReportParams) -> DataFrame:
    """The paid amount that each incurred month will reach once all its claims are paid.

    Older months show how payments develop: per source, the amount paid up to ``k + 1`` months after
    the incurred month, divided by that up to ``k`` months, over all months old enough to know both. A
    month's amount to date is multiplied by the factors of all steps still ahead of it, up to the age of
    the oldest month of the run.
    """
    now = _month_number(p.paid_through)
    youngest, oldest = now - _month_number(p.end), now - _month_number(p.begin)
    age = F.lit(now) - _month_number(F.col("incurred_from_month"))
    delay = _month_number(F.col("paid_date")) - _month_number(F.col("incurred_from_month"))
    paid_by = lambda k: F.coalesce(F.sum(F.when(delay <= k, F.col("total_paid_charge"))), F.lit(0))
    months = (eligible_claim_versions(claims, member_info, p)
              .groupBy(*SOURCE, "incurred_from_month_id", age.alias("age"))
              .agg(*(paid_by(k).alias(f"paid_{k}") for k in range(youngest, oldest + 1))))
    older = lambda k, paid: F.coalesce(F.sum(F.when(F.col("age") > k, F.col(f"paid_{paid}"))), F.lit(0)).cast("double")
    steps = [F.when(older(k, k) != 0, older(k, k + 1) / older(k, k)).otherwise(1.0) for k in range(youngest, oldest)]
    factors = months.groupBy(*SOURCE).agg(F.array(*steps).cast("array<double>").alias("steps")) \
        .withColumnsRenamed({"population_id": "p", "source_description": "s"})
    ahead = F.slice("steps", F.col("age") - youngest + 1, F.lit(max(1, oldest - youngest)))
    to_date = F.coalesce(*(F.when(F.col("age") == k, F.col(f"paid_{k}")) for k in range(youngest, oldest + 1)))
    return (months.join(factors, F.col("population_id").eqNullSafe(F.col("p")) & F.col("source_description").eqNullSafe(F.col("s")))
            .select(*SOURCE, "incurred_from_month_id", to_date.cast("decimal(38,2)").alias("paid_to_date"),
                    F.aggregate(ahead, F.lit(1.0), lambda done, step: done * step).alias("completion_factor"))
            .withColumn("estimated_paid", F.col("paid_to_date").cast("double") * F.col("completion_factor")))


def _version_at(closing: date) -> Column:
    """The version of a claim that was current at the end of a day: the one loaded last."""
    known = F.col("load_ts") < F.lit(closing + timedelta(days=1)).cast("timestamp_ntz")
    return F.max(F.when(known, F.struct("load_ts", "claim_uid", "claim_status", "source_description",
                                        "incurred_from_month_id", "total_paid_charge")))


def claim_restatements(claims: DataFrame, first: date, second: date) -> DataFrame:
    """The paid total of each source and incurred month as it was known at two closing dates, and how
    many claims were added, withdrawn or revised in between.

    A claim counts at a date if its version of that date is paid or has no status. If its source or
    month has changed since, it is withdrawn from one row and added to another.
    """
    versions = claims.groupBy("population_id", "claim_id").agg(_version_at(first).alias("old"), _version_at(second).alias("new"))
    counts = lambda v: F.col(v).isNotNull() & F.coalesce(F.col(f"{v}.claim_status") == "A", F.lit(True))
    was, is_ = counts("old"), counts("new")
    stays = was & is_ & F.struct("old.source_description", "old.incurred_from_month_id").eqNullSafe(
        F.struct("new.source_description", "new.incurred_from_month_id"))
    paid = lambda v: F.coalesce(f"{v}.total_paid_charge", F.lit(0)).cast("decimal(18,2)")
    none = F.lit(0).cast("decimal(18,2)")

    def part(version: str, first_paid: Column, second_paid: Column, **changes: Column) -> Column:
        return F.struct(F.col(f"{version}.source_description"), F.col(f"{version}.incurred_from_month_id"),
                        first_paid.alias("first_paid"), second_paid.alias("second_paid"),
                        *(F.coalesce(changes.get(c, F.lit(False)), F.lit(False)).cast("long").alias(c)
                          for c in ("added_claims", "withdrawn_claims", "revised_claims")))

    parts = F.array_compact(F.array(
        F.when(stays, part("new", paid("old"), paid("new"), revised_claims=F.col("old.claim_uid") != F.col("new.claim_uid"))),
        F.when(was & ~stays, part("old", paid("old"), none, withdrawn_claims=F.lit(True))),
        F.when(is_ & ~stays, part("new", none, paid("new"), added_claims=F.lit(True)))))
    return (versions.select("population_id", F.explode(parts).alias("part")).select("population_id", "part.*")
            .groupBy(*SOURCE, "incurred_from_month_id")
            .agg(*(F.sum(c).cast("decimal(38,2)").alias(c) for c in ("first_paid", "second_paid")),
                 *(F.sum(c).alias(c) for c in ("added_claims", "withdrawn_claims", "revised_claims"))))


def member_cost_concentration(claims: DataFrame, member_info: DataFrame, p: ReportParams) -> DataFrame:
    """How much of each year's paid amount falls on each hundredth of the members, the costliest first.
    Claims of unresolved persons are left out."""
    costs = (eligible_claim_versions(claims, member_info, p).where(F.col("empi_id") != UNRESOLVED_MEMBER)
             .groupBy(F.year("incurred_from_date").alias("incurred_year"), "empi_id")
             .agg(F.coalesce(F.sum("total_paid_charge"), F.lit(0)).cast("decimal(38,2)").alias("cost")))
    ranked = assign_ids(costs, "place", 1, ["incurred_year", -F.col("cost")])
    years = costs.groupBy("incurred_year").agg(F.count(F.lit(1)).alias("members"), F.sum("cost").alias("total"))
    earlier = F.sum("members").over(Window.orderBy("incurred_year").rowsBetween(Window.unboundedPreceding, -1))
    years = years.withColumn("earlier", F.coalesce(earlier, F.lit(0)))  # one row per year
    percentile = F.expr("(100 * (place - earlier) + members - 1) div members").cast("int")
    groups = (ranked.join(years, "incurred_year")
              .groupBy("incurred_year", percentile.alias("percentile"), "total")
              .agg(F.count(F.lit(1)).alias("member_count"), F.sum("cost").cast("decimal(38,2)").alias("paid_amount")))
    so_far = F.sum("paid_amount").over(Window.partitionBy("incurred_year").orderBy("percentile"))
    return groups.select("incurred_year", "percentile", "member_count", "paid_amount",
                         F.when(F.col("total") != 0, so_far.cast("double") / F.col("total").cast("double")).alias("cumulative_share"))
