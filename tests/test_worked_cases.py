"""The claim and payer reports on a few rows each, with results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimsmith.params import STANDARD_REPORT as P
from claimsmith.plans import claims, payer
from claimsmith.sources import schemas

SOURCE, MONTH, MONTH_ID = "CLAIMS_COMMERCIAL", date(2020, 5, 1), 20200501
PLACE = {"population_id": P.population_id, "source_description": SOURCE}
CLAIM = PLACE | {
    "claim_uid": "u1", "claim_id": "c1", "empi_id": "m1", "form_type": "P", "claim_status": "A",
    "incurred_from_date": date(2020, 5, 10), "incurred_from_month": MONTH,
    "incurred_from_month_id": MONTH_ID, "paid_date": date(2020, 6, 1), "total_paid_charge": Decimal(100)}
LINE = PLACE | {"claim_id": "c1", "empi_id": "m1", "line_number": 1, "service_status": "A", "paid_amount": Decimal(90)}
ENROLLED = {"empi_id": "m1", "population_id": P.population_id, "claim_source_description": SOURCE,
            "enrollment_source_description": SOURCE, "benefit_type": "Medical", "plan_name": "GOLD",
            "payer_name": "A", "month": MONTH, "month_date_id": MONTH_ID, "cms_exclusion_ind": 0}


def frame(spark, schema, *rows):
    """A table of the given rows; columns that a row doesn't name are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def metrics(spark, claim=(CLAIM,), lines=(LINE,), enrolment=(ENROLLED,), **options):
    found = claims.claim_metrics(
        frame(spark, schemas.PH_F_CLAIM, *claim), frame(spark, schemas.PH_F_CLAIM_DETAIL, *lines),
        frame(spark, schemas.DI_PR_MEMBER_MONTHS, *enrolment), P, **options).collect()
    assert len(found) <= 1
    return found[0] if found else None


def test_a_claim_counts_in_sums_once_for_each_enrolment_source(spark):
    twice = (ENROLLED, ENROLLED | {"enrollment_source_description": "CLAIMS_MEDICAID"})
    row = metrics(spark, enrolment=twice)
    assert (row.member_enrolled_ind, row.total_med_claim_count, row.total_med_claim_line_count) == (1, 1, 2)
    assert (row.hdr_ttl_paid_med, row.svc_ttl_paid_med) == (200, 180.0)
    once = metrics(spark, enrolment=twice, single_match=True)
    assert (once.total_med_claim_count, once.total_med_claim_line_count, once.hdr_ttl_paid_med) == (1, 1, 100)


def test_a_pharmacy_claim_needs_a_pharmacy_benefit(spark):
    row = metrics(spark, claim=[CLAIM | {"form_type": "Rx"}])
    assert (row.member_enrolled_ind, row.total_rx_claim_count, row.hdr_ttl_paid_rx) == (0, 1, 100)


def test_a_group_without_lines_has_no_medical_line_count(spark):
    row = metrics(spark, lines=[])
    assert (row.total_med_claim_count, row.total_med_claim_line_count) == (1, None)
    assert (row.total_rx_claim_line_count, row.hdr_ttl_paid_rx) == (0, None)


def test_claims_of_another_population_are_listed_as_unenrolled_without_lines(spark):
    other = {"population_id": "another"}
    row = metrics(spark, claim=[CLAIM | other], lines=[LINE | other], enrolment=[ENROLLED | other])
    assert (row.population_id, row.member_enrolled_ind, row.hdr_ttl_paid_med) == ("another", 0, 100)
    assert (row.service_paid_amount, row.svc_ttl_paid_med) == (None, None)


def test_denied_claims_go_and_claims_without_status_stay(spark):
    assert metrics(spark, claim=[CLAIM | {"claim_status": "D"}]) is None
    assert metrics(spark, claim=[CLAIM | {"claim_status": None}]).total_med_claim_count == 1


def test_enrolment_without_exclusion_flag_matches_nothing(spark):
    assert metrics(spark, enrolment=[ENROLLED | {"cms_exclusion_ind": None}]).member_enrolled_ind == 0


@pytest.fixture(scope="module")
def report(spark):
    """The payer report, by payer, of one source and month with 900 paid for medical claims and 50
    for pharmacy claims of enrolled members."""
    def run(admissions=(), enrolment=(), unenrolled=()):
        key = PLACE | {"month_date_id": MONTH_ID}
        members = [ENROLLED, ENROLLED | {"empi_id": "m2"}, ENROLLED | {"empi_id": "m3", "payer_name": "B"}]
        paid = key | {"member_enrolled_ind": 1, "hdr_ttl_paid_med": Decimal(900), "hdr_ttl_paid_rx": Decimal(50)}
        rows = payer.payer_metrics(
            frame(spark, schemas.DI_PR_MEMBER_MONTHS, *members, *enrolment),
            frame(spark, schemas.CLAIM_METRICS, paid, *(key | {"member_enrolled_ind": 0} | x for x in unenrolled)),
            frame(spark, schemas.DI_F_AGG_HOSP_ADM, *(key | {"member_enrolled_ind": 1} | x for x in admissions)),
            frame(spark, schemas.DI_F_AGG_ENCOUNTER_DETAIL), P).collect()
        return {r.payer: r for r in rows}
    return run


def test_every_payer_shows_the_totals_of_the_whole_source(report):
    found = report()
    assert {k: (r.medical_member_months, r.medical_total_paid_amount, r.medical_paid_pmpm) for k, r in found.items()} \
        == {"A": (2, 900, Decimal("450.00")), "B": (1, 900, Decimal("900.00"))}


def test_an_abbreviated_pharmacy_benefit_gives_no_pharmacy_members(report):
    row = report(enrolment=[ENROLLED | {"benefit_type": "Pharm D"}])["A"]
    assert (row.pharmacy_member_months, row.pharmacy_total_paid_amount, row.pharmacy_paid_pmpm) == (0, 50, None)


def test_length_of_stay_is_the_plain_mean_of_averages(report):
    row = report(admissions=[{"acute_count": 9, "acute_days_total": 18, "acute_days_avg": Decimal(2)},
                             {"acute_count": 1, "acute_days_total": 10, "acute_days_avg": Decimal(10)}])["A"]
    assert (row.acute_admit_count, row.acute_days, row.acute_avg_los) == (10, 28, 6.0)


def test_days_stay_0_without_admissions_and_are_unknown_if_admissions_lack_them(report):
    assert report()["A"].acute_days == 0
    assert report(admissions=[{"acute_count": 1}])["A"].acute_days is None


def test_unknown_medical_lines_make_the_uncovered_line_count_unknown(report):
    row = report(unenrolled=[{"total_med_claim_count": 1, "total_rx_claim_count": 0, "total_rx_claim_line_count": 0}])["A"]
    assert row.claim_count_for_persons_with_no_coverage == 1
    assert row.claim_line_count_for_persons_with_no_coverage is None
