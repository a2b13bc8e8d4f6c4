"""Estimates, restatements, fills and membership on a few rows each, with results worked out by hand."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from claimsmith.params import STANDARD_REPORT as P
from claimsmith.plans import coverage, estimates, fills, membership, quality, reporting
from claimsmith.sources import schemas
from tests.test_worked_cases import CLAIM, ENROLLED, LINE, PLACE, SOURCE, frame


def _claim(n: int, month: int, paid: date, amount: float, **other):
    day = date(2020, month, 10)
    return CLAIM | {"claim_uid": f"u{n}", "claim_id": f"c{n}", "incurred_from_date": day, "incurred_from_month": day.replace(day=1),
                    "incurred_from_month_id": 20200001 + 100 * month, "paid_date": paid, "total_paid_charge": Decimal(amount)} | other


def test_a_months_amount_grows_as_older_months_did(spark):
    # Known until June. January: 100 within a month, 150 within four; February: 200, then 220 within three.
    p = replace(P, begin=date(2020, 1, 1), end=date(2020, 5, 31), paid_through=date(2020, 6, 30))
    rows = [_claim(1, 1, date(2020, 2, 1), 100), _claim(2, 1, date(2020, 5, 31), 50), _claim(3, 2, date(2020, 2, 20), 200),
            _claim(4, 2, date(2020, 5, 1), 20), _claim(5, 5, date(2020, 6, 30), 10), _claim(6, 5, date(2020, 7, 1), 99)]
    got = estimates.incurred_claims_estimate(frame(spark, schemas.PH_F_CLAIM, *rows, rows[0]),
                                             frame(spark, schemas.PH_F_CMS_MEMBER_INFO), p).collect()
    # From 1 to 2 months nothing came; from 2 to 3 (100 + 200 to 100 + 220); from 3 to 4 (100 + 220 to 150 + 220); then nothing.
    factor = 320 / 300 * 370 / 320
    assert {r.incurred_from_month_id: (r.paid_to_date, pytest.approx(r.completion_factor)) for r in got} == {
        20200101: (150, 1.0), 20200201: (220, 1.0), 20200501: (10, factor)}
    assert {r.incurred_from_month_id: r.estimated_paid for r in got}[20200501] == pytest.approx(10 * factor)


def test_a_claim_that_changes_its_month_is_withdrawn_and_added(spark):
    old, new = datetime(2021, 6, 1), datetime(2022, 2, 1)
    at = lambda n, version, when, **other: _claim(n, 1, date(2020, 3, 1), 100, load_ts=when, claim_uid=f"{n}-{version}") | other
    rows = [at(1, 1, old), at(1, 2, new, total_paid_charge=Decimal(70)),  # revised
            at(2, 1, old), at(2, 2, new, claim_status="R"),  # withdrawn
            at(3, 1, old), at(3, 2, new, incurred_from_month_id=20200301),  # moved
            at(4, 1, new, claim_status=None), at(4, 1, new, claim_status=None),  # added; a copy changes nothing
            at(5, 1, old), at(5, 2, datetime(2022, 4, 1))]  # the second version comes too late
    got = estimates.claim_restatements(frame(spark, schemas.PH_F_CLAIM, *rows), date(2021, 12, 31), date(2022, 3, 31)).collect()
    assert {r.incurred_from_month_id: tuple(r)[3:] for r in got} == {
        20200101: (400, 270, 1, 2, 1), 20200301: (0, 100, 1, 0, 0)}


def test_costliest_members_come_first(spark):
    rows = [_claim(n, 1, date(2020, 3, 1), cost, empi_id=f"m{n}") for n, cost in enumerate([0, 10, 30, 60])]
    rows += [_claim(9, 1, date(2020, 3, 1), 999, empi_id=who) for who in (None, coverage.UNRESOLVED_MEMBER)]
    got = estimates.member_cost_concentration(frame(spark, schemas.PH_F_CLAIM, *rows), frame(spark, schemas.PH_F_CMS_MEMBER_INFO), P)
    assert sorted(map(tuple, got.collect())) == [(2020, 25, 1, 60, 0.6), (2020, 50, 1, 30, 0.9), (2020, 75, 1, 10, 1.0), (2020, 100, 1, 0, 1.0)]


def test_fills_in_the_days_after_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = [_claim(i, 1, date(2020, 3, 1), 1, claim_id=f"c{rng.randrange(60)}", form_type=rng.choice(["P", "Rx"]),
                   empi_id=rng.choice(["m1", "m1", "m2", None]), incurred_from_date=date(2020, rng.randrange(1, 7), rng.randrange(1, 29)))
            for i in range(300)]
    got = fills.rx_fills_after_professional_claim(frame(spark, schemas.PH_F_CLAIM, *rows, *rows[:50]))
    want = {}
    for visit in (r for r in rows if r["form_type"] == "P"):
        after = [(r["claim_id"], (r["incurred_from_date"] - visit["incurred_from_date"]).days) for r in rows
                 if r["form_type"] == "Rx" and r["empi_id"] == visit["empi_id"] is not None]
        after = [(c, d) for c, d in after if 0 <= d <= 30]
        want[visit["claim_uid"]] = len({c for c, _ in after}), min((d for _, d in after), default=None)
    assert {r.claim_uid: (r.fill_count, r.days_to_first_fill) for r in got.collect()} == want


def test_members_of_several_payers_and_months_count_once_in_totals(spark):
    month = lambda m, **other: ENROLLED | {"month": date(2020, m, 1), "month_date_id": 20200001 + 100 * m} | other
    rows = [month(1), month(1), month(2, payer_name="B"), month(2, empi_id="m2", payer_name=None), month(7, empi_id="m2", benefit_type=None)]
    mm = frame(spark, schemas.DI_PR_MEMBER_MONTHS, *rows)
    got = {tuple(r)[1:7]: tuple(r)[7:] for r in membership.member_month_rollup(mm, P).collect()}
    first = date(2020, 1, 1)
    assert got[0, SOURCE, 0, "A", "month", first] == (1, 0, 1, 0)
    assert got[0, SOURCE, 0, None, "quarter", first] == (1, 0, 1, 0)
    assert got[1, None, 1, None, "quarter", first] == got[1, None, 1, None, "year", first] == (2, 0, 3, 0)
    assert got[1, None, 0, "A", "month", date(2020, 7, 1)] == (0, 0, 0, 0)
    moves = {(r.payer, r.month.month): tuple(r)[4:] for r in membership.enrollment_movement(mm, P).collect()}
    # opening, joined, moved in, left, moved out, closing
    assert moves == {("A", 2): (1, 0, 0, 0, 1, 0), ("B", 2): (0, 0, 1, 0, 0, 1), (None, 2): (0, 1, 0, 0, 0, 1),
                     ("B", 3): (1, 0, 0, 1, 0, 0), (None, 3): (1, 0, 0, 1, 0, 0), ("A", 7): (0, 1, 0, 0, 0, 1), ("A", 8): (1, 0, 0, 1, 0, 0)}


def test_visits_of_sources_without_visits_in_the_report_give_rate_0(spark):
    other = "CLAIMS_MEDICARE_ADV"  # counted as enrolment, but the report has no visits for it
    rows = [ENROLLED, ENROLLED | {"claim_source_description": other}]
    visits = [PLACE | {"source_description": s, "month_date_id": 20200501, "member_enrolled_ind": 1, "specialist_visit_count": 3}
              for s in (SOURCE, other)]
    stays = [PLACE | {"source_description": other, "month_date_id": 20200501, "member_enrolled_ind": 1, "acute_count": 2}]
    got = {r.source_description: r for r in coverage.payer_utilization_rates(
        frame(spark, schemas.DI_PR_MEMBER_MONTHS, *rows), frame(spark, schemas.DI_F_AGG_HOSP_ADM, *stays),
        frame(spark, schemas.DI_F_AGG_ENCOUNTER_DETAIL, *visits), P).collect()}
    assert (got[SOURCE].specialist_visits_per_1000_mbr_yrs, got[other].specialist_visits_per_1000_mbr_yrs) == (36000.0, 0.0)
    assert (got[SOURCE].acute_admits_per_1000_mbr_yrs, got[other].acute_admits_per_1000_mbr_yrs) == (0.0, 24000.0)


def test_failing_claims_are_set_aside_with_their_checks(spark):
    amounts = {"total_billed_charge": Decimal(1), "adjudicated_payer_allowed_amount": Decimal(1)}
    good = CLAIM | amounts
    rows = [good, good | {"claim_uid": "u2", "claim_id": "c2", "form_type": "p"}, good | {"claim_uid": "u3", "empi_id": None, "paid_date": None}]
    counts, aside = quality.claim_quality_checks(frame(spark, schemas.PH_F_CLAIM, *rows, rows[2]), frame(spark, schemas.PH_F_CLAIM_DETAIL, LINE))
    assert {r.claim_uid: set(r.failed) for r in aside.collect()} == {
        "u2": {"form", "no_lines"}, "u3": {"repeated", "member", "paid_date", "other_lines"}}
    assert {r.check_name: (r.checked_claims, r.failed_claims) for r in counts.collect()} == {
        c: (3, int(c != "amount")) for c in quality.CHECKS}


def test_every_parameter_makes_another_run():
    changes = [{"end": date(2020, 3, 31)}, {"sources": ("PBM_RX",)}, {"excluded_plans": ()}, {"now": datetime(2022, 2, 1)}, {"platform": "x"}]
    keys = {reporting.run_key(p) for p in [P, *(replace(P, **c) for c in changes)]}
    assert len(keys) == 1 + len(changes) and reporting.run_key(replace(P)) in keys
