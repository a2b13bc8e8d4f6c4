"""Membership over time: members and member months at any level of detail, and how members join,
leave and move.

Scale design: a member's months in a source and payer are the bits of one number. Bits of several
sources or payers are merged by OR, so members are counted exactly at every level, for quarters, years
and totals too, without going back to the monthly rows. Members with the same months are counted
together before any period is looked at, and what is left are a few rows per group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.columns import contains_ignore_case
from claimsmith.params import ReportParams
from claimsmith.plans.claims import member_month_filter

CELL = ["population_id", "source_description", "payer"]
MOST_MONTHS = 62  # bits of a month set, with one to spare for the month after


def _months(p: ReportParams) -> list[date]:
    first, last = (d.year * 12 + d.month - 1 for d in (p.begin, p.end))
    if last - first >= MOST_MONTHS:
        raise ValueError(f"a run covers at most {MOST_MONTHS} months")
    return [date(n // 12, n % 12 + 1, 1) for n in range(first, last + 1)]


def member_month_sets(mm: DataFrame, p: ReportParams) -> DataFrame:
    """One row per population, source, payer and member with the months enrolled, those with a medical
    and those with a pharmacy benefit: bit ``i`` stands for the ``i``-th month of the run."""
    place = F.year("month") * 12 + F.month("month") - (p.begin.year * 12 + p.begin.month)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    with_benefit = lambda word: F.coalesce(F.bit_or(F.when(contains_ignore_case("benefit_type", word), bit)), F.lit(0))
    return (mm.where(member_month_filter(p, p.enrollment_sources) & F.col("empi_id").isNotNull())
            .groupBy("population_id", F.col("claim_source_description").alias("source_description"),
                     F.col("payer_name").alias("payer"), "empi_id")
            .agg(F.bit_or(bit).alias("enrolled"), with_benefit("medical").alias("medical"),
                 with_benefit("pharmacy").alias("pharmacy")))


def _periods(p: ReportParams) -> Column:
    """Every month, quarter and year of the run with the set of its months."""
    sets: dict[tuple[str, date], int] = {}
    for i, month in enumerate(_months(p)):
        for period, start in (("month", month), ("quarter", date(month.year, (month.month - 1) // 3 * 3 + 1, 1)),
                              ("year", date(month.year, 1, 1))):
            sets[period, start] = sets.get((period, start), 0) | 1 << i
    return F.array(*(F.struct(F.lit(period).alias("period"), F.lit(start).alias("period_start"),
                              F.lit(months).cast("long").alias("months")) for (period, start), months in sets.items()))


def member_month_rollup(mm: DataFrame, p: ReportParams) -> DataFrame:
    """Distinct members and member months for each source or all, each payer or all, and each month,
    quarter and year."""
    levels = F.array(*(F.struct(F.lit(s).alias("all_sources"), F.lit(q).alias("all_payers")) for s in (0, 1) for q in (0, 1)))
    level = ["population_id", "all_sources", "source_description", "all_payers", "payer"]
    kinds = ["enrolled", "medical", "pharmacy"]
    members = (member_month_sets(mm, p).withColumn("level", F.explode(levels)).select("*", "level.*")
               .withColumns({"source_description": F.when(F.col("all_sources") == 0, F.col("source_description")),
                             "payer": F.when(F.col("all_payers") == 0, F.col("payer"))})
               .groupBy(*level, "empi_id").agg(*(F.bit_or(k).alias(k) for k in kinds)))
    alike = members.groupBy(*level, *kinds).agg(F.count(F.lit(1)).alias("n"))
    within = lambda kind: F.col(kind).bitwiseAND(F.col("at.months"))
    rows = alike.withColumn("at", F.explode(F.filter(_periods(p), lambda x: F.col("enrolled").bitwiseAND(x["months"]) != 0)))
    return rows.groupBy(*level, "at.period", "at.period_start").agg(
        *(F.sum(F.when(within(k) != 0, F.col("n")).otherwise(0)).alias(f"{k}_members") for k in kinds[1:]),
        *(F.sum(F.bit_count(within(k)) * F.col("n")).alias(f"{k}_member_months") for k in kinds[1:]))


def enrollment_movement(mm: DataFrame, p: ReportParams) -> DataFrame:
    """For each source, payer and month after the first: members at its start and end, and how many
    joined, left, or moved from or to another source or payer."""
    anywhere = F.bit_or("enrolled").over(Window.partitionBy("population_id", "empi_id"))
    alike = (member_month_sets(mm, p).withColumn("anywhere", anywhere)
             .groupBy(*CELL, "enrolled", "anywhere").agg(F.count(F.lit(1)).alias("n")))
    months = F.array(*(F.struct(F.lit(month).alias("month"), F.lit(1 << i).cast("long").alias("bit"), F.lit(1 << i - 1).cast("long").alias("before"))
                       for i, month in enumerate(_months(p)) if i))
    held = lambda kind, at, when: F.col(kind).bitwiseAND(at[when]) != 0
    rows = alike.withColumn("at", F.explode(F.filter(months, lambda x: held("enrolled", x, "bit") | held("enrolled", x, "before"))))
    at = F.col("at")
    here, was_here = held("enrolled", at, "bit"), held("enrolled", at, "before")
    known, was_known = held("anywhere", at, "bit"), held("anywhere", at, "before")
    counts = {"opening": was_here, "joined": here & ~was_known, "moved_in": here & ~was_here & was_known,
              "left": was_here & ~known, "moved_out": was_here & ~here & known, "closing": here}
    return rows.groupBy(*CELL, "at.month").agg(
        *(F.sum(F.when(c, F.col("n")).otherwise(0)).alias(f"{name}_members") for name, c in counts.items()))
