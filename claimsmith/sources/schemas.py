"""Declared schemas of every table the jobs read or write.

Tables are read with these schemas rather than inferred ones, so a feed that changes a
column type fails at the scan instead of silently changing results downstream.
Money is DECIMAL(18,2); month ids are INT ``yyyyMM01``; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()
MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(38, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# --- claims reporting inputs -------------------------------------------------------------

PH_F_CLAIM = struct(
    ("claim_uid", S), ("claim_id", S), ("population_id", S), ("source_description", S),
    ("empi_id", S), ("form_type", S), ("claim_status", S), ("incurred_from_date", D),
    ("incurred_from_month", D), ("incurred_from_month_id", I), ("paid_date", D),
    ("total_billed_charge", MONEY), ("adjudicated_payer_allowed_amount", MONEY),
    ("total_paid_charge", MONEY), ("load_ts", TS),
)

PH_F_CLAIM_DETAIL = struct(
    ("claim_id", S), ("population_id", S), ("source_description", S), ("empi_id", S),
    ("line_number", I), ("service_status", S), ("billed_amount", MONEY),
    ("service_allowed_amount", MONEY), ("paid_amount", MONEY),
)

DI_PR_MEMBER_MONTHS = struct(
    ("empi_id", S), ("population_id", S), ("claim_source_description", S),
    ("enrollment_source_description", S), ("benefit_type", S), ("plan_name", S),
    ("payer_name", S), ("month", D), ("month_date_id", I), ("cms_exclusion_ind", I),
)

PH_F_CMS_MEMBER_INFO = struct(
    ("empi_id", S), ("cms_member_info_type", S), ("effective_period_start_dt_id", I),
    ("cms_member_info_value", S), ("population_id", S),
)

DI_F_AGG_HOSP_ADM = struct(
    ("population_id", S), ("source_description", S), ("month_date_id", I),
    ("member_enrolled_ind", I), ("facility_id", S), ("acute_count", L),
    ("acute_days_total", L), ("acute_days_avg", MONEY), ("ed_admit_to_ip_count", L),
)

DI_F_AGG_ENCOUNTER_DETAIL = struct(
    ("population_id", S), ("source_description", S), ("month_date_id", I),
    ("member_enrolled_ind", I), ("provider_group_id", S),
    ("accountable_provider_visit_count", L), ("non_specialist_visit_count", L),
    ("specialist_visit_count", L),
)

# --- licensing inputs --------------------------------------------------------------------

LEGACY_CODE = struct(
    ("cddmn_name", S), ("ddval_cd", S), ("long_dscr", S), ("beg_dte", D), ("end_dte", D),
)

LICENSE_CLASS = struct(
    ("license_class_id", L), ("jurisdiction_id", L), ("license_class", S),
    ("license_class_desc", S), ("isactive", S), ("effective_date", D),
    ("termination_date", D), ("user_created", S), ("date_created", TS),
    ("user_last_modified", S), ("date_last_modified", TS), ("process_type", S),
    ("version_ol", L),
)

LICENSE = struct(
    ("license_id", L), ("agent_id", L), ("jurisdiction_id", L), ("license_class_id", L),
    ("license_status_code", S), ("received_date", D), ("user_last_modified", S),
    ("date_last_modified", TS), ("process_type", S),
)

AGENT = struct(
    ("agent_id", L), ("individual_id", L), ("global_entity_id", L), ("organization_id", L),
    ("oin", S), ("npn", S),
)

IDENTITY_ALIAS = struct(("global_entity_id", L), ("scn", S))

LEGACY_RECEIVED = struct(
    ("pridno", S), ("legacy_table", S), ("received_raw", S), ("record_status", S),
)

MIGRATION_LOG = struct(
    ("migration_log_id", L), ("jurisdiction_id", L), ("script_name", S),
    ("script_timestamp", TS), ("activity", S), ("process_type", S), ("version_ol", L),
)

TABLES: dict[str, T.StructType] = {
    "ph_f_claim": PH_F_CLAIM,
    "ph_f_claim_detail": PH_F_CLAIM_DETAIL,
    "di_pr_member_months": DI_PR_MEMBER_MONTHS,
    "ph_f_cms_member_info": PH_F_CMS_MEMBER_INFO,
    "di_f_agg_hosp_adm": DI_F_AGG_HOSP_ADM,
    "di_f_agg_encounter_detail": DI_F_AGG_ENCOUNTER_DETAIL,
    "legacy_code": LEGACY_CODE,
    "license_class": LICENSE_CLASS,
    "license": LICENSE,
    "agent": AGENT,
    "identity_alias": IDENTITY_ALIAS,
    "legacy_received": LEGACY_RECEIVED,
    "migration_log": MIGRATION_LOG,
}

# --- job outputs -------------------------------------------------------------------------

CLAIM_METRICS = struct(
    ("snapshot_dt_tm", TS), ("client_schema", S), ("population_id", S),
    ("source_description", S), ("month_date_id", I), ("member_enrolled_ind", I),
    ("total_med_claim_count", L), ("total_med_claim_line_count", L),
    ("total_rx_claim_count", L), ("total_rx_claim_line_count", L),
    ("hdr_ttl_paid", MONEY_TOTAL), ("hdr_ttl_billed", MONEY_TOTAL),
    ("hdr_ttl_allowed", MONEY_TOTAL), ("hdr_ttl_paid_med", MONEY_TOTAL),
    ("hdr_ttl_paid_rx", MONEY_TOTAL), ("hdr_ttl_billed_med", MONEY_TOTAL),
    ("hdr_ttl_billed_rx", MONEY_TOTAL), ("hdr_ttl_allowed_med", MONEY_TOTAL),
    ("hdr_ttl_allowed_rx", MONEY_TOTAL), ("service_line_count", L),
    ("service_paid_amount", DBL), ("service_billed_amount", DBL),
    ("service_allowed_amount", DBL), ("svc_ttl_paid_med", DBL), ("svc_ttl_paid_rx", DBL),
    ("svc_ttl_billed_med", DBL), ("svc_ttl_billed_rx", DBL), ("svc_ttl_allowed_med", DBL),
    ("svc_ttl_allowed_rx", DBL),
)

PAYER_METRICS = struct(
    ("snapshot_dt_tm", TS), ("client_schema", S), ("platform", S), ("source_description", S),
    ("payer", S), ("plan", S), ("month", D),
    ("medical_member_months", L), ("medical_total_paid_amount", MONEY_TOTAL),
    ("medical_total_allowed_amount", MONEY_TOTAL), ("medical_total_billed_amount", MONEY_TOTAL),
    ("medical_paid_pmpm", MONEY_TOTAL), ("medical_allowed_pmpm", MONEY_TOTAL),
    ("medical_billed_pmpm", MONEY_TOTAL), ("medical_claim_count", L),
    ("medical_claim_line_count", L),
    ("pharmacy_member_months", L), ("pharmacy_total_paid_amount", MONEY_TOTAL),
    ("pharmacy_total_allowed_amount", MONEY_TOTAL),
    ("pharmacy_total_billed_amount", MONEY_TOTAL),
    ("pharmacy_paid_pmpm", MONEY_TOTAL), ("pharmacy_allowed_pmpm", MONEY_TOTAL),
    ("pharmacy_billed_pmpm", MONEY_TOTAL), ("pharmacy_claim_count", L),
    ("pharmacy_claim_line_count", L),
    ("claim_count_for_persons_with_no_coverage", L),
    ("claim_line_count_for_persons_with_no_coverage", L),
    ("accountable_provider_visit_count", L),
    ("accountable_provider_visits_per_1000_mbr_yrs", DBL),
    ("acute_admit_count", L), ("acute_days", L), ("acute_avg_los", DBL),
    ("acute_admits_per_1000_mbr_yrs", DBL), ("acute_days_per_1000_mbr_yrs", DBL),
    ("er_admit_count", L), ("er_admits_per_1000_mbr_yrs", DBL),
    ("non_specialist_visit_count", L), ("non_specialist_visits_per_1000_mbr_yrs", DBL),
    ("specialist_visit_count", L), ("specialist_visits_per_1000_mbr_yrs", DBL),
    ("benefit_type", S), ("population_id", S),
    ("medical_service_paid_amount", DBL), ("medical_service_allowed_amount", DBL),
    ("medical_service_billed_amount", DBL), ("pharmacy_service_paid_amount", DBL),
    ("pharmacy_service_allowed_amount", DBL), ("pharmacy_service_billed_amount", DBL),
)

LOOKBACK_SHARES = struct(
    ("source_description", S), ("population_id", S), ("within_year_perc", DBL),
    ("not_within_year_perc", DBL), ("no_p_claim_perc", DBL), ("total_p_claims", L),
)

QUARANTINE = struct(("license_id", L), ("st_raw_date", S))


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
