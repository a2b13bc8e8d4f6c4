"""Monthly payer report: member months, enrolled claim totals and per-member-per-month
(PMPM) cost per population, source, payer and month, then admissions, visits and claims
of persons without coverage filled in from their feeds.

Semantics kept from the legacy report:

* Claim totals carry no payer, so every payer of a source shows the whole source's
  totals; summing over payers double-counts.
* Medical members have a benefit containing 'medical'; pharmacy members one containing
  'pharmacy' (so 'Pharm D' counts in neither), each ignoring case.
* The six per-1000-member-year rates stay 0; length of stay is a plain mean of averages.
* PMPM is NULL when there are no members (the legacy report had no guard and would fail).
* The no-coverage update keys on population as well, so populations never mix.

Scale design: member months are counted per member first (a map-side-combined
aggregation), then per group, which avoids the row expansion of several distinct
counts in one aggregate. The claim metrics, admission, visit and no-coverage inputs are
per-group aggregates, so the three updates are joins against small tables that adaptive
execution broadcasts once their measured size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.columns import (
    contains_ignore_case, distinct_estimate, in_list, month_id, month_of_id, rounded_ratio,
)
from claimsmith.operators.changes import update_from
from claimsmith.params import ReportParams
from claimsmith.plans.claims import claim_metrics_from, member_month_filter
from claimsmith.sources.schemas import PAYER_METRICS

ROLLUP_KEY = ["population_id", "source_description", "month_date_id", "member_enrolled_ind"]
REPORT_KEY = ["population_id", "source_description", "month_date_id"]

ZERO_COUNTS = ["claim_count_for_persons_with_no_coverage",
               "claim_line_count_for_persons_with_no_coverage",
               "accountable_provider_visit_count", "acute_admit_count", "acute_days",
               "er_admit_count", "non_specialist_visit_count", "specialist_visit_count"]
ZERO_RATES = ["accountable_provider_visits_per_1000_mbr_yrs", "acute_avg_los",
              "acute_admits_per_1000_mbr_yrs", "acute_days_per_1000_mbr_yrs",
              "er_admits_per_1000_mbr_yrs", "non_specialist_visits_per_1000_mbr_yrs",
              "specialist_visits_per_1000_mbr_yrs"]


def _population(c: str, population_id: str | None):
    return F.lit(True) if population_id is None else (F.col(c) == F.lit(population_id))


def payer_member_months(mm: DataFrame, p: ReportParams) -> DataFrame:
    """Distinct enrolment rows counted as member months (enrolment source list)."""
    return (mm.where(member_month_filter(p, p.enrollment_sources))
            .select("population_id", "claim_source_description", "plan_name", "payer_name",
                    "month_date_id", "empi_id", "benefit_type", "month")
            .distinct())


def member_month_counts_keyed(mm: DataFrame, p: ReportParams) -> DataFrame:
    """Distinct medical and pharmacy members per population, source, payer and month id."""
    rows = mm.where(member_month_filter(p, p.enrollment_sources))
    per_member = (rows.groupBy(F.col("population_id"),
                               F.col("claim_source_description").alias("source_description"),
                               F.col("payer_name").alias("payer"), F.col("month_date_id"),
                               F.col("empi_id"))
                  .agg(F.max(contains_ignore_case("benefit_type", "medical")).alias("med"),
                       F.max(contains_ignore_case("benefit_type", "pharmacy")).alias("ph")))
    return (per_member.groupBy("population_id", "source_description", "payer", "month_date_id")
            .agg(F.count_if("med").alias("medical_member_months"),
                 F.count_if("ph").alias("pharmacy_member_months")))


def member_month_counts(mm: DataFrame, p: ReportParams) -> DataFrame:
    """The member months of the payer report."""
    k = member_month_counts_keyed(mm, p)
    return k.select("population_id", "source_description", "payer",
                    month_of_id("month_date_id").alias("month"),
                    "medical_member_months", "pharmacy_member_months")


def member_month_counts_approx(mm: DataFrame, p: ReportParams, lg_config_k: int = 14) -> DataFrame:
    """Estimated member months from mergeable HLL sketches (one shuffle, map-side merged, no
    per-member state). Small groups are counted exactly (the sketch keeps hash coupons until
    it fills); larger ones have a relative standard error of about 1.04 / 2^(lg_config_k/2),
    under 1 % at the default. Empty categories give exactly 0."""
    rows = mm.where(member_month_filter(p, p.enrollment_sources))
    med = contains_ignore_case("benefit_type", "medical")
    ph = contains_ignore_case("benefit_type", "pharmacy")
    return (rows.groupBy(F.col("population_id"),
                         F.col("claim_source_description").alias("source_description"),
                         F.col("payer_name").alias("payer"),
                         month_of_id("month_date_id").alias("month"))
            .agg(distinct_estimate(F.when(med, F.col("empi_id")), lg_config_k)
                 .alias("medical_member_months_est"),
                 distinct_estimate(F.when(ph, F.col("empi_id")), lg_config_k)
                 .alias("pharmacy_member_months_est")))


_MONEY = [("paid", "paid"), ("allowed", "allowed"), ("billed", "billed")]


def payer_pmpm_keyed(mm: DataFrame, claim_metrics: DataFrame, p: ReportParams) -> DataFrame:
    """The report before its feed updates, with the helper key ``month_date_id``."""
    return pmpm_from_counts(member_month_counts_keyed(mm, p), claim_metrics, p)


def pmpm_from_counts(counts: DataFrame, claim_metrics: DataFrame, p: ReportParams,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """The report before its feed updates, from member month counts keyed by month id. ``by`` names
    report columns that both inputs are split by as well."""
    cm = claim_metrics.where(F.col("member_enrolled_ind") == 1).drop(
        "snapshot_dt_tm", "client_schema", "member_enrolled_ind")
    j = counts.join(cm, [*REPORT_KEY, *by], "left")
    values = {
        "snapshot_dt_tm": F.lit(p.now).cast("timestamp_ntz"),
        "client_schema": F.lit(p.client_schema),
        "platform": F.lit(p.platform),
        "plan": F.lit(None).cast("string"),
        "month": month_of_id("month_date_id"),
        "benefit_type": F.lit(None).cast("string"),
        "medical_claim_count": F.col("total_med_claim_count"),
        "medical_claim_line_count": F.col("total_med_claim_line_count"),
        "pharmacy_claim_count": F.col("total_rx_claim_count"),
        "pharmacy_claim_line_count": F.col("total_rx_claim_line_count"),
    }
    for kind, suffix, members in (("medical", "med", "medical_member_months"),
                                  ("pharmacy", "rx", "pharmacy_member_months")):
        for label, _ in _MONEY:
            total = F.col(f"hdr_ttl_{label}_{suffix}")
            values[f"{kind}_total_{label}_amount"] = total
            values[f"{kind}_{label}_pmpm"] = rounded_ratio(total, members, 2, 2)
            values[f"{kind}_service_{label}_amount"] = F.col(f"svc_ttl_{label}_{suffix}")
    for c in by:
        values.pop(c)
    for c in ZERO_COUNTS:
        values[c] = F.lit(0)
    for c in ZERO_RATES:
        values[c] = F.lit(0.0)
    out = []
    for f in PAYER_METRICS.fields:
        expr = values.get(f.name, F.col(f.name))
        out.append(expr.cast(f.dataType).alias(f.name))
    return j.select(*out, "month_date_id")


def payer_pmpm(mm: DataFrame, claim_metrics: DataFrame, p: ReportParams) -> DataFrame:
    return payer_pmpm_keyed(mm, claim_metrics, p).drop("month_date_id")


def admission_partials(admissions: DataFrame, p: ReportParams) -> DataFrame:
    """Additive admission sums per population, source, month and flag (the mean length of
    stay is kept as its sum and count)."""
    return (admissions.where(_population("population_id", p.population_id))
            .groupBy(*ROLLUP_KEY)
            .agg(F.sum("acute_count").alias("acute_admit_count"),
                 F.sum("acute_days_total").alias("acute_days"),
                 F.sum("acute_days_avg").alias("los_sum"),
                 F.count("acute_days_avg").alias("los_n"),
                 F.sum("ed_admit_to_ip_count").alias("er_admit_count")))


def admission_rollup(admissions: DataFrame, p: ReportParams) -> DataFrame:
    """Admission totals and mean length of stay per population, source, month and flag."""
    return admission_finish(admission_partials(admissions, p))


def admission_finish(partials: DataFrame) -> DataFrame:
    return (partials
            .select(*ROLLUP_KEY, F.col("acute_admit_count").cast("long"),
                    F.col("acute_days").cast("long"),
                    rounded_ratio("los_sum", "los_n", 2, 1, as_double=True).alias("acute_avg_los"),
                    F.col("er_admit_count").cast("long")))


def visit_rollup(encounters: DataFrame, p: ReportParams) -> DataFrame:
    """Visit totals per population, source, month and enrolled flag."""
    return (encounters.where(_population("population_id", p.population_id))
            .groupBy(*ROLLUP_KEY)
            .agg(*[F.sum(c).cast("long").alias(c) for c in
                   ("accountable_provider_visit_count", "non_specialist_visit_count",
                    "specialist_visit_count")]))


def uncovered_claim_counts(claim_metrics: DataFrame, p: ReportParams) -> DataFrame:
    """Claims and lines of unenrolled rows of the listed sources, per population,
    source and month. A NULL line-count term gives a NULL total."""
    cm = claim_metrics.where(in_list("source_description", p.sources)
                             & (F.col("member_enrolled_ind") == 0))
    return cm.select(
        "population_id", "source_description", "month_date_id",
        month_of_id("month_date_id").alias("month"),
        (F.col("total_med_claim_count") + F.col("total_rx_claim_count")).cast("long")
        .alias("claim_count_for_persons_with_no_coverage"),
        (F.col("total_med_claim_line_count") + F.col("total_rx_claim_line_count")).cast("long")
        .alias("claim_line_count_for_persons_with_no_coverage")).distinct()


def payer_metrics(mm: DataFrame, claim_metrics: DataFrame, admissions: DataFrame,
                  encounters: DataFrame, p: ReportParams) -> DataFrame:
    """The full payer report (48 columns)."""
    return report_from(member_month_counts_keyed(mm, p), claim_metrics,
                       admission_rollup(admissions, p), visit_rollup(encounters, p), p)


def report_from(counts: DataFrame, claim_metrics: DataFrame, admissions: DataFrame,
                visits: DataFrame, p: ReportParams) -> DataFrame:
    """The payer report from its four per-group inputs: member month counts keyed by month
    id, claim metrics, the admission roll-up and the visit roll-up."""
    return _with_feeds(pmpm_from_counts(counts, claim_metrics, p), claim_metrics, admissions, visits, p)


def _with_feeds(report: DataFrame, claim_metrics: DataFrame, admissions: DataFrame, visits: DataFrame,
                p: ReportParams) -> DataFrame:
    """The report with admissions, visits and claims without coverage filled in."""
    adm = admissions.where(F.col("member_enrolled_ind") == 1)
    report = update_from(report, adm, REPORT_KEY, {
        "acute_admit_count": "acute_admit_count", "acute_days": "acute_days",
        "acute_avg_los": "acute_avg_los", "er_admit_count": "er_admit_count"})
    vis = visits.where(F.col("member_enrolled_ind") == 1)
    report = update_from(report, vis, REPORT_KEY, {
        "accountable_provider_visit_count": "accountable_provider_visit_count",
        "non_specialist_visit_count": "non_specialist_visit_count",
        "specialist_visit_count": "specialist_visit_count"},
        condition=in_list("source_description", p.sources))
    unc = uncovered_claim_counts(claim_metrics, p).drop("month_date_id")
    report = update_from(report, unc, ["population_id", "source_description", "month"], {
        "claim_count_for_persons_with_no_coverage": "claim_count_for_persons_with_no_coverage",
        "claim_line_count_for_persons_with_no_coverage":
            "claim_line_count_for_persons_with_no_coverage"})
    return report.drop("month_date_id")


def payer_metrics_by_benefit(mm: DataFrame, claims: DataFrame, lines: DataFrame, claim_metrics: DataFrame,
                             admissions: DataFrame, encounters: DataFrame, p: ReportParams) -> DataFrame:
    """The payer report split by the benefit that members hold in a source and month: 'medical',
    'pharmacy' or 'both', over all their payers and however the feeds write it.

    Member months and claim totals are those of the members with that benefit. Admissions, visits and
    claims without coverage (from ``claim_metrics``) know no benefit and repeat the payer report's values.
    """
    holds = lambda word: F.coalesce(F.max(contains_ignore_case("benefit_type", word)), F.lit(False))
    member = ["population_id", "source_description", "month_date_id", "empi_id"]
    rows = (mm.where(member_month_filter(p, p.enrollment_sources))
            .withColumnsRenamed({"claim_source_description": "source_description", "payer_name": "payer"})
            .select(*member, "payer", "benefit_type").repartition(*member)  # once for all steps by member
            .groupBy(*member, "payer").agg(holds("medical").alias("med"), holds("pharm").alias("ph")))
    anywhere = Window.partitionBy(*member)  # a member's payers of one source and month
    med, ph = (F.max(c).over(anywhere) for c in ("med", "ph"))
    rows = rows.withColumn("benefit_type", F.when(med & ph, "both").when(med, "medical").when(ph, "pharmacy")) \
        .where("benefit_type is not null")
    counts = rows.groupBy("population_id", "source_description", "payer", "month_date_id", "benefit_type").agg(
        F.count_if("med").alias("medical_member_months"), F.count_if("ph").alias("pharmacy_member_months"))
    held = rows.select(*member, "benefit_type").distinct().withColumnRenamed("month_date_id", "incurred_from_month_id")
    theirs = claims.join(held, ["population_id", "source_description", "incurred_from_month_id", "empi_id"])
    by = ("benefit_type",)
    report = pmpm_from_counts(counts, claim_metrics_from(theirs, lines, mm, p, by=by), p, by)
    return _with_feeds(report, claim_metrics, admission_rollup(admissions, p), visit_rollup(encounters, p), p)


__all__ = ["payer_member_months", "member_month_counts", "member_month_counts_approx",
           "payer_pmpm", "admission_rollup", "visit_rollup", "uncovered_claim_counts",
           "payer_metrics", "payer_metrics_by_benefit", "month_id"]
