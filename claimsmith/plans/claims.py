"""Monthly claim metrics: claim counts, header totals and service-line totals per
population, source and month, split by whether the member had matching enrolment.

Semantics kept from the legacy reporting job:

* The claim side is every non-denied claim row of any population, source, month or form
  (the eligibility filters are not applied to it); pass ``eligible_claims`` output instead
  for the evidently intended report.
* A claim row that matches ``k`` enrolment rows is counted ``k`` times in every sum
  (enrolment rows are distinct on columns that are not join keys), while distinct claim
  counts stay exact. ``single_match=True`` weighs every row once.
* Line counts are 0 for groups with only other forms but NULL when all matching claims
  are lineless; NULLs are never filled.

Scale design: enrolment is reduced to one row per member, population, source and month
holding the number of medical and pharmacy rows, so the claim join is many-to-one and
never multiplies claim rows; the multiplicity becomes a weight. Only claims of the reported
population and sources are looked up there. Claims and service lines are then dealt out by
claim, once each: the lines are added up, joined and counted per claim where they are, and
only totals per group move again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.columns import (
    contains_ignore_case, distinct_estimate, in_list, is_medical_form, is_pharmacy_form,
    not_denied, not_in_list,
)
from claimsmith.params import ReportParams
from claimsmith.sources.schemas import CLAIM_METRICS

CLAIM_KEY = ["population_id", "source_description", "claim_id"]
LINE_KEY = ["population_id", "claim_id", "empi_id", "source_description"]
GROUP_KEY = ["population_id", "source_description", "month_date_id", "member_enrolled_ind"]
MATCH_KEY = ["empi_id", "population_id", "source_description", "month_date_id"]
EXCLUSION_REASON = "CMS_ACO_EXCLUSION_REASON"


def _population(c: str, population_id: str | None) -> Column:
    return F.lit(True) if population_id is None else (F.col(c) == F.lit(population_id))


def _reported(p: ReportParams) -> Column:
    """Rows of the reported population and sources; only these have enrolment and service lines."""
    return _population("population_id", p.population_id) & in_list("source_description", p.sources)


def member_month_filter(p: ReportParams, sources) -> Column:
    """Enrolment rows the reports use: population, plan, listed source, month range and
    no CMS exclusion (a NULL exclusion flag drops the row as well)."""
    return (_population("population_id", p.population_id)
            & F.col("plan_name").isNotNull()
            & not_in_list("plan_name", p.excluded_plans)
            & in_list("claim_source_description", sources)
            & F.col("month").between(F.lit(p.begin), F.lit(p.end))
            & (F.col("cms_exclusion_ind") != 1))


def eligible_member_month_rows(mm: DataFrame, p: ReportParams) -> DataFrame:
    """Enrolment rows that claims may match, copies not yet removed."""
    return (mm.where(member_month_filter(p, p.sources))
            .select("population_id", "enrollment_source_description", "claim_source_description",
                    "benefit_type", "month_date_id", "empi_id"))


def eligible_member_months(mm: DataFrame, p: ReportParams) -> DataFrame:
    """Distinct enrolment rows that claims may match."""
    return eligible_member_month_rows(mm, p).distinct()


def enrollment_match_counts(eligible_mm: DataFrame) -> DataFrame:
    """Per member, population, source and month: matching distinct medical and pharmacy rows.

    A medical claim matches rows whose benefit contains 'medical', a pharmacy claim rows
    whose benefit contains 'pharm', both ignoring case. Within one key, distinct enrolment
    rows differ only in enrolment source and benefit, so the counts are the sizes of those
    pairs' sets. A key's set is bounded by that member's enrolment rows for the month and is
    combined map-side, so copies in the input cost no extra shuffle.
    """
    pair = F.struct("enrollment_source_description", "benefit_type")

    def distinct_pairs(word: str):
        return F.size(F.collect_set(F.when(contains_ignore_case("benefit_type", word), pair)))

    return (eligible_mm.groupBy(F.col("empi_id"), F.col("population_id"),
                                F.col("claim_source_description").alias("source_description"),
                                F.col("month_date_id"))
            .agg(distinct_pairs("medical").cast("long").alias("n_medical"),
                 distinct_pairs("pharm").cast("long").alias("n_pharmacy")))


def match_enrollment(claims: DataFrame, eligible_mm: DataFrame) -> DataFrame:
    """Non-denied claim rows with ``match_count`` and ``member_enrolled_ind`` attached.

    NULL keys match nothing; form types other than exactly I, P and Rx match nothing.
    """
    return match_enrollment_counts(claims, enrollment_match_counts(eligible_mm))


def match_enrollment_counts(claims: DataFrame, counts: DataFrame) -> DataFrame:
    """``match_enrollment`` against enrolment already reduced by ``enrollment_match_counts``."""
    return with_match_count(claims.where(not_denied("claim_status"))
                            .withColumn("month_date_id", F.col("incurred_from_month_id")), counts)


def with_match_count(claims: DataFrame, counts: DataFrame) -> DataFrame:
    """Claim rows keyed by ``MATCH_KEY`` with ``match_count`` and ``member_enrolled_ind`` attached."""
    joined = claims.join(counts, MATCH_KEY, "left")
    match_count = (F.when(is_medical_form("form_type"), F.coalesce("n_medical", F.lit(0)))
                   .when(is_pharmacy_form("form_type"), F.coalesce("n_pharmacy", F.lit(0)))
                   .otherwise(F.lit(0))).cast("long")
    return (joined.withColumn("match_count", match_count)
            .withColumn("member_enrolled_ind", (F.col("match_count") > 0).cast("int"))
            .drop("n_medical", "n_pharmacy"))


def claim_enrollment_match(claims: DataFrame, mm: DataFrame, p: ReportParams) -> DataFrame:
    """Every non-denied claim row flagged as enrolled or not, with its match count."""
    m = match_enrollment(claims, eligible_member_month_rows(mm, p))
    return m.select("claim_uid", "claim_id", "population_id", "source_description", "empi_id",
                    "form_type", "incurred_from_month_id", "match_count", "member_enrolled_ind")


def service_line_totals(lines: DataFrame, p: ReportParams) -> DataFrame:
    """Per population, claim, member and source: distinct line numbers and exact sums of
    non-denied lines of the listed sources (decimal, not yet converted).

    The lines are shuffled once, as they are, by ``CLAIM_KEY``. Line numbers and then members are
    added up in place, and the result stays dealt out by claim.
    """
    cond = _reported(p) & not_denied("service_status")
    amounts = {"service_paid_amount": "paid_amount", "service_billed_amount": "billed_amount",
               "service_allowed_amount": "service_allowed_amount"}
    per_number = (lines.where(cond).select(*LINE_KEY, "line_number", *amounts.values()).repartition(*CLAIM_KEY)
                  .groupBy(*LINE_KEY, "line_number").agg(*[F.sum(c).alias(name) for name, c in amounts.items()]))
    return per_number.groupBy(*LINE_KEY).agg(F.count("line_number").alias("service_line_count"),
                                             *[F.sum(name).alias(name) for name in amounts])


def service_line_rollup(lines: DataFrame, p: ReportParams) -> DataFrame:
    """Per claim and member: distinct line count and paid, billed and allowed sums."""
    t = service_line_totals(lines, p)
    return t.select(*LINE_KEY, F.col("service_line_count").cast("long"),
                    *[F.col(c).cast("double").alias(c) for c in
                      ("service_paid_amount", "service_billed_amount", "service_allowed_amount")])


def eligible_claims_filter(p: ReportParams) -> Column:
    return (_population("population_id", p.population_id)
            & F.col("form_type").isin("I", "P", "Rx")
            & (in_list("claim_status", p.claim_statuses) | F.col("claim_status").isNull())
            & F.col("incurred_from_month").between(F.lit(p.begin), F.lit(p.end))
            & (F.col("paid_date") <= F.lit(p.paid_through)))


def _exclusions(member_info: DataFrame) -> DataFrame:
    return (member_info.where(F.col("cms_member_info_type") == F.lit(EXCLUSION_REASON))
            .select(F.col("empi_id").alias("x_empi_id"),
                    F.col("effective_period_start_dt_id").alias("x_month_id")))


def _exclusion_match(claims: DataFrame, exclusions: DataFrame) -> Column:
    return ((claims["empi_id"] == exclusions["x_empi_id"])
            & (claims["incurred_from_month_id"] == exclusions["x_month_id"]))


ELIGIBLE_CLAIM_COLUMNS = ["population_id", "source_description", "incurred_from_month_id",
                          "empi_id", "form_type", "claim_id", "total_paid_charge",
                          "total_billed_charge", "adjudicated_payer_allowed_amount"]


def eligible_claim_rows(claims: DataFrame, member_info: DataFrame, p: ReportParams) -> DataFrame:
    """Eligible claim rows with every column kept (used as a claim side)."""
    c = claims.where(eligible_claims_filter(p))
    x = _exclusions(member_info)
    return c.join(x, _exclusion_match(c, x), "left_anti")


def eligible_claims(claims: DataFrame, member_info: DataFrame, p: ReportParams) -> DataFrame:
    """Claims of the population and months, paid by the cut-off, not excluded that month.

    The exclusion ignores population; a NULL member matches no exclusion and is kept.
    """
    return eligible_claim_rows(claims, member_info, p).select(*ELIGIBLE_CLAIM_COLUMNS)


def claims_with_aco_exclusion(claims: DataFrame, member_info: DataFrame,
                              p: ReportParams) -> DataFrame:
    """Claims removed from eligibility only because of an exclusion reason that month."""
    c = claims.where(eligible_claims_filter(p))
    x = _exclusions(member_info)
    return c.join(x, _exclusion_match(c, x), "left_semi").select(*ELIGIBLE_CLAIM_COLUMNS)


def _weighted_rows(claims: DataFrame, lines: DataFrame, mm: DataFrame, p: ReportParams,
                   single_match: bool, by: tuple[str, ...] = ()) -> DataFrame:
    """Claim rows with enrolment flag, weight and line roll-up attached, dealt out by ``CLAIM_KEY``."""
    reported = F.coalesce(_reported(p), F.lit(False))
    matched = match_enrollment(claims.where(reported), eligible_member_month_rows(mm, p))
    others = (claims.where(~reported & not_denied("claim_status"))
              .withColumns({"match_count": F.lit(0).cast("long"), "member_enrolled_ind": F.lit(0)}))
    weight = F.lit(1) if single_match else F.greatest("match_count", F.lit(1))
    narrow = [*LINE_KEY, "form_type", "incurred_from_month_id", "member_enrolled_ind", *(c for _, c in _HEADER), *by,
              weight.cast("long").alias("w")]
    rows = matched.select(*narrow).unionByName(others.select(*narrow)).repartition(*CLAIM_KEY)
    totals = service_line_totals(lines, p).withColumnRenamed("empi_id", "line_empi_id")
    # The member is compared as a range: as a join key, it would have both sides shuffled again.
    same_member = F.col("c.empi_id").between(F.col("t.line_empi_id"), F.col("t.line_empi_id"))
    same = [F.col(f"c.{k}") == F.col(f"t.{k}") for k in CLAIM_KEY]
    return (rows.alias("c").join(totals.alias("t"), [*same, same_member], "left")
            .select("c.*", "t.service_line_count", *(f"t.{c}" for _, c in _SERVICE)))


_HEADER = [("paid", "total_paid_charge"), ("billed", "total_billed_charge"),
           ("allowed", "adjudicated_payer_allowed_amount")]
_SERVICE = [("paid", "service_paid_amount"), ("billed", "service_billed_amount"),
            ("allowed", "service_allowed_amount")]


def _per_claim_measures(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """First level: one row per group, kind of form and claim id with weighted partial sums."""
    kind = F.when(is_medical_form("form_type"), "med").when(is_pharmacy_form("form_type"), "rx")
    sums = [F.sum(F.col(c) * F.col("w")).alias(c)
            for c in ("service_line_count", *(c for _, c in _HEADER), *(c for _, c in _SERVICE))]
    return (rows.withColumns({"month_date_id": F.col("incurred_from_month_id"), "kind": kind})
            .groupBy(*GROUP_KEY, *by, "kind", "claim_id").agg(*sums))


def _group_measures() -> list[Column]:
    """Second level: the measures of a group from its claims' partial sums."""
    aggs = [F.sum("service_line_count").alias("service_line_count")]
    for kind in ("med", "rx"):
        of_kind = F.col("kind") == kind
        aggs += [F.count_if(of_kind).alias(f"total_{kind}_claim_count"),
                 F.sum(F.when(of_kind, F.col("service_line_count")).otherwise(0)).alias(f"total_{kind}_claim_line_count")]
        aggs += [F.sum(F.when(of_kind, F.col(c))).alias(f"{total}_{label}_{kind}")
                 for total, amounts in (("hdr_ttl", _HEADER), ("svc_ttl", _SERVICE)) for label, c in amounts]
    return aggs + [F.sum(c).alias(f"hdr_ttl_{label}") for label, c in _HEADER] + [F.sum(c).alias(c) for _, c in _SERVICE]


def _finish(groups: DataFrame, p: ReportParams, by: tuple[str, ...] = ()) -> DataFrame:
    out = []
    for f in CLAIM_METRICS.fields:
        if f.name == "snapshot_dt_tm":
            out.append(F.lit(p.now).cast("timestamp_ntz").alias(f.name))
        elif f.name == "client_schema":
            out.append(F.lit(p.client_schema).alias(f.name))
        else:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return groups.select(*out, *by)


def claim_metrics_from(claims: DataFrame, lines: DataFrame, mm: DataFrame, p: ReportParams,
                       single_match: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Claim metrics over any claim side (raw claims, or eligible claim rows); ``by`` names columns of
    it that split the groups further and follow the usual columns."""
    per_claim = _per_claim_measures(_weighted_rows(claims, lines, mm, p, single_match, by), by)
    groups = per_claim.groupBy(*GROUP_KEY, *by).agg(*_group_measures())
    return _finish(groups, p, by)


def claim_metrics(claims: DataFrame, lines: DataFrame, mm: DataFrame, p: ReportParams,
                  single_match: bool = False) -> DataFrame:
    """The monthly claim metrics (29 columns)."""
    return claim_metrics_from(claims, lines, mm, p, single_match)


def claim_metrics_eligible_claims(claims: DataFrame, lines: DataFrame, mm: DataFrame,
                                  member_info: DataFrame, p: ReportParams) -> DataFrame:
    """Claim metrics restricted to eligible claims, as the report evidently intends."""
    return claim_metrics_from(eligible_claim_rows(claims, member_info, p), lines, mm, p)


def latest_claim_versions(claims: DataFrame) -> DataFrame:
    """The rows of each claim's latest version: per population and claim id, the claim_uid
    loaded last (the larger claim_uid on equal load times), copies of it included.

    The latest version is found by a grouped ``max_by``, which collapses copies map-side,
    and kept by a semi join on claim_uid; no claim's rows are gathered in one window.
    """
    latest = (claims.groupBy("population_id", "claim_id")
              .agg(F.max_by("claim_uid", F.struct("load_ts", "claim_uid")).alias("claim_uid"))
              .select("claim_uid"))
    return claims.join(latest, "claim_uid", "left_semi")


def claim_metrics_latest_version(claims: DataFrame, lines: DataFrame, mm: DataFrame,
                                 p: ReportParams) -> DataFrame:
    """Claim metrics over each claim's latest version only, so a reversal or re-adjudication
    is not summed beside the version it replaces."""
    return claim_metrics_from(latest_claim_versions(claims), lines, mm, p)


def claim_metrics_approx_counts(claims: DataFrame, lines: DataFrame, mm: DataFrame,
                                p: ReportParams, lg_config_k: int = 14) -> DataFrame:
    """Claim metrics keys with estimated distinct claim counts (mergeable HLL sketches,
    combined map-side and merged in one shuffle; exact for small groups) and the exact
    header paid total."""
    rows = _weighted_rows(claims, lines, mm, p, single_match=False)
    med = is_medical_form("form_type")
    rx = is_pharmacy_form("form_type")
    return (rows.withColumn("month_date_id", F.col("incurred_from_month_id"))
            .groupBy(*GROUP_KEY)
            .agg(distinct_estimate(F.when(med, F.col("claim_id")), lg_config_k)
                 .alias("total_med_claim_count_est"),
                 distinct_estimate(F.when(rx, F.col("claim_id")), lg_config_k)
                 .alias("total_rx_claim_count_est"),
                 F.sum(F.col("total_paid_charge") * F.col("w"))
                 .cast("decimal(38,2)").alias("hdr_ttl_paid")))


def unenrolled_claim_rows(claims: DataFrame, mm: DataFrame, p: ReportParams) -> DataFrame:
    """In-scope claim rows that found no matching enrolment, with every column kept."""
    m = match_enrollment(claims, eligible_member_month_rows(mm, p))
    first = p.begin.year * 10000 + p.begin.month * 100 + 1
    last = p.end.year * 10000 + p.end.month * 100 + 1
    return m.where((F.col("member_enrolled_ind") == 0)
                   & _population("population_id", p.population_id)
                   & in_list("source_description", p.sources)
                   & F.col("form_type").isin("I", "P", "Rx")
                   & F.col("incurred_from_month_id").between(first, last))


def unenrolled_claims(claims: DataFrame, mm: DataFrame, p: ReportParams) -> DataFrame:
    """In-scope claim rows that found no matching enrolment."""
    return unenrolled_claim_rows(claims, mm, p).select(
        "claim_uid", "claim_id", "population_id", "source_description", "empi_id", "form_type",
        "incurred_from_month_id")


def claim_header_line_reconciliation(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Each claim version's header paid amount against the sum of its service lines.

    Versions are gathered per claim id as a set of (version, header paid), which drops
    copies map-side and is bounded by the claim's few versions; both sides are then
    partitioned by claim id, so the join needs no further shuffle.
    """
    versions = (claims.groupBy("claim_id")
                .agg(F.collect_set(F.struct("claim_uid", F.col("total_paid_charge")
                                            .alias("header_paid"))).alias("versions")))
    line_totals = (lines.groupBy("claim_id")
                   .agg(F.sum("paid_amount").alias("line_paid"), F.count(F.lit(1)).alias("line_rows")))
    j = (versions.join(line_totals, "claim_id", "left")
         .select("claim_id", F.explode("versions").alias("v"), "line_paid", "line_rows")
         .select("v.claim_uid", "claim_id", "v.header_paid", "line_paid", "line_rows"))
    return j.select(
        "claim_uid", "claim_id", F.col("header_paid").cast("decimal(18,2)"),
        F.col("line_paid").cast("decimal(38,2)"),
        F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows"),
        (F.col("header_paid") - F.col("line_paid")).cast("decimal(38,2)").alias("paid_difference"))
