"""The payer report by benefit: worked by hand on a few members, and against the payer report."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from claimsmith import runs
from claimsmith.params import STANDARD_REPORT as P
from claimsmith.plans import claims, payer
from claimsmith.sources import schemas
from tests.test_worked_cases import CLAIM, ENROLLED, LINE, frame


def test_members_and_their_claims_by_benefit(spark):
    who = lambda m, benefit, name="A": ENROLLED | {"empi_id": m, "benefit_type": benefit, "payer_name": name}
    mm = frame(spark, schemas.DI_PR_MEMBER_MONTHS, who("m1", "MEDICAL"), who("m1", "Pharm D", "B"), who("m2", "medical - x"),
               who("m3", "Pharmacy"), who("m4", "Dental"))
    paid = {"m1": 100, "m2": 30, "m3": 7, "m4": 1}
    rows = [CLAIM | {"claim_uid": m, "claim_id": m, "empi_id": m, "total_paid_charge": Decimal(x), "form_type": "Rx" if m == "m3" else "P"}
            for m, x in paid.items()]
    claim, lines = frame(spark, schemas.PH_F_CLAIM, *rows), frame(spark, schemas.PH_F_CLAIM_DETAIL, LINE)
    got = payer.payer_metrics_by_benefit(
        mm, claim, lines, claims.claim_metrics(claim, lines, mm, P), frame(spark, schemas.DI_F_AGG_HOSP_ADM),
        frame(spark, schemas.DI_F_AGG_ENCOUNTER_DETAIL), P)
    assert got.columns == schemas.PAYER_METRICS.names
    assert {(r.payer, r.benefit_type): (r.medical_member_months, r.pharmacy_member_months, r.medical_total_paid_amount,
                                        r.pharmacy_total_paid_amount, r.medical_paid_pmpm,
                                        r.claim_count_for_persons_with_no_coverage) for r in got.collect()} == {
        ("A", "both"): (1, 0, 100, None, 100, 1), ("B", "both"): (0, 1, 100, None, None, 1),
        ("A", "medical"): (1, 0, 30, None, 30, 1), ("A", "pharmacy"): (0, 1, None, 7, None, 1)}


def test_medical_member_months_add_up_to_the_payer_report(spark, sf0001):
    key = ["source_description", "payer", "month"]
    parts = runs.payer_metrics_by_benefit(spark, sf0001).groupBy(*key).agg(F.sum("medical_member_months").alias("n"), F.max("acute_days"))
    whole = runs.payer_metrics(spark, sf0001).where("medical_member_months > 0").select(*key, "medical_member_months", "acute_days")
    parts = parts.where("n > 0")
    assert sorted(map(str, map(tuple, parts.collect()))) == sorted(map(str, map(tuple, whole.collect()))) != []
