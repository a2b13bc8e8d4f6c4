"""Members' coverage and what follows from it: unbroken coverage spans, why claims found no
enrolment, and admissions and visits per 1000 member years.

Scale design: enrolment is reduced before it meets anything else. Spans work on at most one row
per member, source, benefit and month of the report. Claims meet one row per member, which holds
the distinct months, sources and benefits enrolled; the placeholder for unresolved persons is told
apart before that join, so its claims never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.columns import contains_ignore_case, in_list, is_medical_form, month_of_id
from claimsmith.operators.changes import update_from
from claimsmith.params import ReportParams
from claimsmith.plans.claims import member_month_filter, unenrolled_claim_rows
from claimsmith.plans.payer import REPORT_KEY, admission_rollup, visit_rollup

UNRESOLVED_MEMBER = "00000000-0000-0000-0000-000000000000"
SPAN_KEY = ["population_id", "source_description", "empi_id", "benefit"]

# Rate column -> the report's count it is made from.
RATES = {
    "acute_admits_per_1000_mbr_yrs": "acute_admit_count",
    "acute_days_per_1000_mbr_yrs": "acute_days",
    "er_admits_per_1000_mbr_yrs": "er_admit_count",
    "accountable_provider_visits_per_1000_mbr_yrs": "accountable_provider_visit_count",
    "non_specialist_visits_per_1000_mbr_yrs": "non_specialist_visit_count",
    "specialist_visits_per_1000_mbr_yrs": "specialist_visit_count",
}


def member_coverage_spans(mm: DataFrame, p: ReportParams) -> DataFrame:
    """One row per longest run of covered months of a member, source and benefit, with the
    uncovered months since the span before it (NULL for the first)."""
    benefits = F.array_compact(F.array(
        F.when(contains_ignore_case("benefit_type", "medical"), F.lit("medical")),
        F.when(contains_ignore_case("benefit_type", "pharm"), F.lit("pharmacy"))))
    months = (mm.where(member_month_filter(p, p.enrollment_sources))
              .select("population_id", F.col("claim_source_description").alias("source_description"),
                      "empi_id", F.explode(benefits).alias("benefit"),
                      F.trunc("month", "month").alias("month"))
              .distinct()
              .withColumn("n", F.year("month") * 12 + F.month("month")))
    # Months in a row keep the same distance to their rank.
    run = F.col("n") - F.row_number().over(Window.partitionBy(*SPAN_KEY).orderBy("n"))
    spans = (months.withColumn("run", run).groupBy(*SPAN_KEY, "run")
             .agg(F.min("month").alias("start_month"), F.max("month").alias("end_month"),
                  F.count(F.lit(1)).alias("month_count"), F.min("n").alias("first"),
                  F.max("n").alias("last")))
    before = F.lag("last").over(Window.partitionBy(*SPAN_KEY).orderBy("first"))
    return spans.select(*SPAN_KEY, "start_month", "end_month", "month_count",
                        (F.col("first") - before - 1).cast("long").alias("gap_months_before"))


def payer_utilization_rates(mm: DataFrame, admissions: DataFrame, encounters: DataFrame,
                            p: ReportParams) -> DataFrame:
    """Admissions, acute days and visits per 1000 member years by source and month. A member of
    several payers counts once. A count that the payer report leaves at 0 is 0 here too: one missing
    from its feed, and visits of sources that the report has no visits for."""
    members = (mm.where(member_month_filter(p, p.enrollment_sources))
               .groupBy("population_id", F.col("claim_source_description").alias("source_description"),
                        "month_date_id", "empi_id")
               .agg(F.max(contains_ignore_case("benefit_type", "medical")).alias("medical"))
               .groupBy(*REPORT_KEY)
               .agg(F.count_if(F.col("medical") & F.col("empi_id").isNotNull())
                    .alias("medical_member_months")))
    counts = list(RATES.values())
    rows = members.select("*", *[F.lit(0).cast("long").alias(c) for c in counts])
    for feed, columns, condition in (
            (admission_rollup(admissions, p), counts[:3], None),
            (visit_rollup(encounters, p), counts[3:], in_list("source_description", p.sources))):
        rows = update_from(rows, feed.where(F.col("member_enrolled_ind") == 1), REPORT_KEY,
                           {c: c for c in columns}, condition)
    n = F.col("medical_member_months")
    return rows.select(
        "population_id", "source_description", month_of_id("month_date_id").alias("month"), n,
        *[F.when(n > 0, F.col(count).cast("double") * 12000 / n).alias(rate)
          for rate, count in RATES.items()])


def unenrolled_claims_by_reason(claims: DataFrame, mm: DataFrame, p: ReportParams) -> DataFrame:
    """Claims without matching enrolment and their paid amount, per source, month and the first
    thing that no enrolment row of the member fits."""
    rows = unenrolled_claim_rows(claims, mm, p).select(
        "claim_uid", "claim_id", "population_id", "source_description", "empi_id", "form_type",
        "incurred_from_month_id", "total_paid_charge").distinct()
    unresolved = F.col("empi_id").isNull() | (F.col("empi_id") == UNRESOLVED_MEMBER)
    enrolled = (mm.where(F.col("empi_id") != UNRESOLVED_MEMBER)
                .groupBy(F.col("empi_id").alias("member"))
                .agg(F.collect_set(F.struct(
                    "population_id", "month_date_id", "claim_source_description",
                    contains_ignore_case("benefit_type", "medical").alias("medical"),
                    contains_ignore_case("benefit_type", "pharm").alias("pharmacy"))).alias("rows")))
    resolved = rows.where(~unresolved)
    steps = [
        ("other_population", lambda r: r["population_id"] == F.col("population_id")),
        ("other_month", lambda r: r["month_date_id"] == F.col("incurred_from_month_id")),
        ("other_source", lambda r: r["claim_source_description"] == F.col("source_description")),
        ("other_benefit", lambda r: F.when(is_medical_form("form_type"), r["medical"])
         .otherwise(r["pharmacy"])),
    ]
    explained = (resolved.join(enrolled, resolved["empi_id"] == enrolled["member"], "left")
                 .withColumn("reason", F.when(F.col("member").isNull(), F.lit("never_enrolled"))))
    for reason, fits in steps:
        explained = (explained.withColumn("rows", F.filter("rows", fits))
                     .withColumn("reason", F.coalesce("reason", F.when(F.size("rows") == 0, F.lit(reason)))))
    explained = explained.withColumn("reason", F.coalesce("reason", F.lit("excluded")))
    key = ["source_description", "incurred_from_month_id", "reason"]
    every = explained.select(*key, "claim_id", "total_paid_charge").unionByName(
        rows.where(unresolved).withColumn("reason", F.lit("unresolved_member"))
        .select(*key, "claim_id", "total_paid_charge"))
    return (every.groupBy(*key, "claim_id").agg(F.sum("total_paid_charge").alias("paid"))
            .groupBy(*key).agg(F.count("claim_id").alias("claim_count"),
                               F.sum("paid").cast("decimal(38,2)").alias("paid_amount")))
