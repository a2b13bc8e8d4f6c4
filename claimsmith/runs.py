"""Ready-to-run jobs over a folder of Parquet tables, with the standard parameters.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir/<table>.parquet`` and returns the job's result as a DataFrame. Jobs that
persist results (snapshots, logs, new table states) write them under the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from claimsmith.params import (
    STANDARD_BACKFILL, STANDARD_LOOKBACK, STANDARD_MIGRATION, STANDARD_REPORT, ReportParams,
)
from claimsmith.plans import (
    backfill, claims, coverage, estimates, fills, lookback, membership, migration, payer, quality, reporting,
)
from claimsmith.session import location
from claimsmith.sources import Tables

P = STANDARD_REPORT
ALL = STANDARD_REPORT.with_population(None)

# --- claim metrics stages ----------------------------------------------------------------


def eligible_member_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.eligible_member_months(Tables(spark, tables_dir).di_pr_member_months, P)


def service_line_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.service_line_rollup(Tables(spark, tables_dir).ph_f_claim_detail, P)


def claim_enrollment_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.claim_enrollment_match(t.ph_f_claim, t.di_pr_member_months, P)


def eligible_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.eligible_claims(t.ph_f_claim, t.ph_f_cms_member_info, P)


def claims_with_aco_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.claims_with_aco_exclusion(t.ph_f_claim, t.ph_f_cms_member_info, P)


def unenrolled_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.unenrolled_claims(t.ph_f_claim, t.di_pr_member_months, P)


def claim_header_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.claim_header_line_reconciliation(t.ph_f_claim, t.ph_f_claim_detail)


def claim_metrics_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.claim_metrics_latest_version(t.ph_f_claim, t.ph_f_claim_detail,
                                               t.di_pr_member_months, P)


def claim_metrics_approx_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims.claim_metrics_approx_counts(t.ph_f_claim, t.ph_f_claim_detail,
                                              t.di_pr_member_months, P)


# --- claim metrics snapshots -------------------------------------------------------------

def _claim_metrics_of(t: Tables, p: ReportParams, variant: str):
    if variant == "eligible_claims":
        return lambda: claims.claim_metrics_eligible_claims(
            t.ph_f_claim, t.ph_f_claim_detail, t.di_pr_member_months, t.ph_f_cms_member_info, p)
    return lambda: claims.claim_metrics(t.ph_f_claim, t.ph_f_claim_detail, t.di_pr_member_months,
                                        p, single_match=(variant == "single_match"))


_CLAIM_TABLES = {"standard": "di_f_agg_claim_metrics",
                 "all_populations": "di_f_agg_claim_metrics_all_populations",
                 "single_match": "di_f_agg_claim_metrics_single_match",
                 "eligible_claims": "di_f_agg_claim_metrics_eligible_claims"}
_REPORT_TABLES = {k: v.replace("claim_metrics", "payer_metrics") for k, v in _CLAIM_TABLES.items()}


def _claim_snapshot(spark: SparkSession, tables_dir: str, variant: str, fresh: bool) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = ALL if variant == "all_populations" else P
    table = _CLAIM_TABLES[variant]
    compute = _claim_metrics_of(t, p, variant)
    ns = reporting.dataset_namespace(tables_dir)
    inputs = reporting.input_identity(spark, tables_dir)
    if fresh:
        return reporting.store_snapshot(spark, compute(), table, p, ns, inputs)
    return reporting.claim_snapshot(spark, table, p, ns, inputs, compute)


def claim_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and write this month's claim metrics snapshot; return it as written."""
    return _claim_snapshot(spark, tables_dir, "standard", fresh=True)


def claim_metrics_all_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _claim_snapshot(spark, tables_dir, "all_populations", fresh=True)


def claim_metrics_single_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _claim_snapshot(spark, tables_dir, "single_match", fresh=True)


def claim_metrics_eligible_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _claim_snapshot(spark, tables_dir, "eligible_claims", fresh=True)


# --- payer report ------------------------------------------------------------------------


def payer_member_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer.payer_member_months(Tables(spark, tables_dir).di_pr_member_months, P)


def member_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer.member_month_counts(Tables(spark, tables_dir).di_pr_member_months, P)


def member_month_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer.member_month_counts_approx(Tables(spark, tables_dir).di_pr_member_months, P)


def admission_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer.admission_rollup(Tables(spark, tables_dir).di_f_agg_hosp_adm, P)


def visit_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer.visit_rollup(Tables(spark, tables_dir).di_f_agg_encounter_detail, P)


def uncovered_claim_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cm = claims.claim_metrics(t.ph_f_claim, t.ph_f_claim_detail, t.di_pr_member_months, P)
    return payer.uncovered_claim_counts(cm, P)


def payer_pmpm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cm = claims.claim_metrics(t.ph_f_claim, t.ph_f_claim_detail, t.di_pr_member_months, P)
    return payer.payer_pmpm(t.di_pr_member_months, cm, P)


def _payer_report(spark: SparkSession, tables_dir: str, variant: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = ALL if variant == "all_populations" else P
    cm = _claim_snapshot(spark, tables_dir, variant, fresh=False)
    report = payer.payer_metrics(t.di_pr_member_months, cm, t.di_f_agg_hosp_adm,
                                 t.di_f_agg_encounter_detail, p)
    return reporting.store_report(spark, report, _REPORT_TABLES[variant], p,
                                  reporting.dataset_namespace(tables_dir))


def monthly_claims_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One monthly run: claim snapshot (resumed if already committed), then the report."""
    return _payer_report(spark, tables_dir, "standard")


def payer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payer_report(spark, tables_dir, "standard")


def payer_metrics_all_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payer_report(spark, tables_dir, "all_populations")


def payer_metrics_single_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payer_report(spark, tables_dir, "single_match")


def payer_metrics_eligible_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payer_report(spark, tables_dir, "eligible_claims")


def payer_metrics_by_benefit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payer report split by the benefit members hold, kept in a table of its own."""
    t = Tables(spark, tables_dir)
    report = payer.payer_metrics_by_benefit(
        t.di_pr_member_months, t.ph_f_claim, t.ph_f_claim_detail, _claim_snapshot(spark, tables_dir, "standard", fresh=False),
        t.di_f_agg_hosp_adm, t.di_f_agg_encounter_detail, P)
    return reporting.store_report(spark, report, "di_f_agg_payer_metrics_by_benefit", P, reporting.dataset_namespace(tables_dir))


# --- coverage ----------------------------------------------------------------------------


def member_coverage_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.member_coverage_spans(Tables(spark, tables_dir).di_pr_member_months, P)


def payer_utilization_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.payer_utilization_rates(t.di_pr_member_months, t.di_f_agg_hosp_adm,
                                            t.di_f_agg_encounter_detail, P)


def unenrolled_claims_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.unenrolled_claims_by_reason(t.ph_f_claim, t.di_pr_member_months, P)


def member_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return membership.member_month_rollup(Tables(spark, tables_dir).di_pr_member_months, P)


def enrollment_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return membership.enrollment_movement(Tables(spark, tables_dir).di_pr_member_months, P)


# --- claim cost and quality --------------------------------------------------------------


def incurred_claims_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return estimates.incurred_claims_estimate(t.ph_f_claim, t.ph_f_cms_member_info, P)


def claim_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid totals as known at the end of 2021 and three months later."""
    return estimates.claim_restatements(Tables(spark, tables_dir).ph_f_claim, date(2021, 12, 31), date(2022, 3, 31))


def member_cost_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return estimates.member_cost_concentration(t.ph_f_claim, t.ph_f_cms_member_info, P)


def claim_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the claims that fail each check; the failing ones are written aside for repair."""
    t = Tables(spark, tables_dir)
    return quality.claim_quality_checks(t.ph_f_claim, t.ph_f_claim_detail)[0]


def rx_fills_after_professional_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fills.rx_fills_after_professional_claim(Tables(spark, tables_dir).ph_f_claim)


# --- look-back check ---------------------------------------------------------------------


def rx_claims_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookback.rx_claims_in_window(Tables(spark, tables_dir).ph_f_claim, STANDARD_LOOKBACK)


def professional_claims_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookback.professional_claims_in_window(Tables(spark, tables_dir).ph_f_claim,
                                                  STANDARD_LOOKBACK)


def lookback_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    claims = Tables(spark, tables_dir).ph_f_claim
    return lookback.lookback_gaps(lookback.rx_claims_in_window(claims, STANDARD_LOOKBACK),
                                  lookback.professional_claims_in_window(claims, STANDARD_LOOKBACK))


def rx_professional_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookback.rx_professional_lookback(Tables(spark, tables_dir).ph_f_claim, STANDARD_LOOKBACK)


def rx_lookback_all_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookback.rx_professional_lookback(Tables(spark, tables_dir).ph_f_claim,
                                             replace(STANDARD_LOOKBACK, population_id=None))


def rx_lookback_per_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookback.rx_lookback_per_claim(Tables(spark, tables_dir).ph_f_claim, STANDARD_LOOKBACK)


def rx_lookback_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookback.rx_lookback_trend(Tables(spark, tables_dir).ph_f_claim, STANDARD_LOOKBACK)


def rx_claims_lacking_recent_professional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookback.rx_claims_lacking_recent_professional(Tables(spark, tables_dir).ph_f_claim,
                                                          STANDARD_LOOKBACK)


# --- licence-class migration -------------------------------------------------------------


def license_type_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return migration.license_type_crosswalk(Tables(spark, tables_dir).legacy_code)


def license_description_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return migration.license_description_cleanup(Tables(spark, tables_dir).legacy_code)


def license_class_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return migration.license_class_candidates(t.legacy_code, t.license_class,
                                              STANDARD_MIGRATION.jurisdiction_id)


def license_class_gaps_by_jurisdiction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return migration.license_class_gaps_by_jurisdiction(t.legacy_code, t.license_class)


def _migration_log(spark: SparkSession, tables_dir: str) -> str:
    return location(spark, reporting.WAREHOUSE, reporting.dataset_namespace(tables_dir),
                    "migration_log")


def _migrate(spark: SparkSession, tables_dir: str, p) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return migration.run_migration(t.legacy_code, t.license_class, p,
                                   _migration_log(spark, tables_dir))


def license_class_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the migration (log, new table state) and return the new licence-class table."""
    return _migrate(spark, tables_dir, STANDARD_MIGRATION)[0]


def license_class_migration_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the migration and return the START and END rows it appended to the log."""
    return _migrate(spark, tables_dir, STANDARD_MIGRATION)[1]


def license_class_migration_mapped_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _migrate(spark, tables_dir, replace(STANDARD_MIGRATION, drop_unmapped=True))[0]


def license_class_migration_all_jurisdictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _migrate(spark, tables_dir, replace(STANDARD_MIGRATION, jurisdiction_id=None))[0]


def license_class_migration_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the migration twice, the second time a day later over the first run's output."""
    t = Tables(spark, tables_dir)
    return migration.run_migration_again(t.legacy_code, t.license_class, STANDARD_MIGRATION,
                                         STANDARD_MIGRATION.now + timedelta(days=1), _migration_log(spark, tables_dir))


def license_class_migration_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: the rows the migration would insert or change. Writes nothing."""
    t = Tables(spark, tables_dir)
    return migration.migration_preview(t.legacy_code, t.license_class, STANDARD_MIGRATION)


# --- received-date backfill --------------------------------------------------------------


def _licensing(t: Tables) -> tuple:
    return t.license, t.license_class, t.agent, t.identity_alias, t.legacy_received


def legacy_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.legacy_date_parse(Tables(spark, tables_dir).legacy_received)


def legacy_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.legacy_date_quality(Tables(spark, tables_dir).legacy_received)


def licensee_legacy_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return backfill.licensee_legacy_lookup(t.agent, t.identity_alias, t.legacy_received)


def received_date_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.received_date_candidates(*_licensing(Tables(spark, tables_dir)),
                                             STANDARD_BACKFILL)


def received_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.received_date_conflicts(received_date_candidates(spark, tables_dir))


def licenses_with_legacy_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.licenses_with_legacy_dates(*_licensing(Tables(spark, tables_dir)),
                                               STANDARD_BACKFILL.jurisdiction_id)


def received_date_backfill_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: licences the backfill would fill and with which date. Writes nothing."""
    return backfill.backfill_preview(received_date_candidates(spark, tables_dir))


def _backfill(spark: SparkSession, tables_dir: str, p) -> DataFrame:
    return backfill.run_backfill(*_licensing(Tables(spark, tables_dir)), p)[0]


def received_date_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy-compatible backfill: fails without writing when a chosen date is malformed."""
    return _backfill(spark, tables_dir, STANDARD_BACKFILL)


def received_date_backfill_skip_bad_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir, replace(STANDARD_BACKFILL, on_bad_date="skip"))


def received_date_backfill_all_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir,
                     replace(STANDARD_BACKFILL, on_bad_date="skip", all_classes=True))


def received_date_backfill_all_jurisdictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir,
                     replace(STANDARD_BACKFILL, on_bad_date="skip", jurisdiction_id=None))


def undated_licenses_after_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.undated_licenses(*_licensing(Tables(spark, tables_dir)), STANDARD_BACKFILL.jurisdiction_id)


def received_date_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.received_date_verification(*_licensing(Tables(spark, tables_dir)), STANDARD_BACKFILL.jurisdiction_id)


def licensee_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.licensee_identity_groups(Tables(spark, tables_dir).identity_alias)
