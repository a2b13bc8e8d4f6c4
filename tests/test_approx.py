"""The approximate-count jobs cover the same groups as their exact counterparts, stay within
5 % of each exact count, and give 0 exactly where the exact count is 0."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimsmith import runs
from claimsmith.params import STANDARD_REPORT
from claimsmith.plans import claims
from claimsmith.sources import Tables

CASES = {
    "member_month_counts_approx": (
        ["population_id", "source_description", "payer", "month"],
        {"medical_member_months_est": "medical_member_months",
         "pharmacy_member_months_est": "pharmacy_member_months"}),
    "claim_metrics_approx_counts": (
        ["population_id", "source_description", "month_date_id", "member_enrolled_ind"],
        {"total_med_claim_count_est": "total_med_claim_count",
         "total_rx_claim_count_est": "total_rx_claim_count",
         "hdr_ttl_paid": "hdr_ttl_paid"}),
}


def _exact(spark, name, tables_dir):
    if name == "member_month_counts_approx":
        return runs.member_month_counts(spark, tables_dir)
    t = Tables(spark, tables_dir)
    return claims.claim_metrics(t.ph_f_claim, t.ph_f_claim_detail, t.di_pr_member_months,
                                STANDARD_REPORT)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_estimates_close_to_exact(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    key, pairs = CASES[name]
    est = getattr(runs, name)(spark, tables_dir)
    exact = _exact(spark, name, tables_dir).select(
        *key, *[F.col(e).alias(f"x_{e}") for e in pairs.values()])
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in key], "full_outer").collect()
    assert joined and len(joined) == est.count() == exact.count()
    for row in joined:
        for est_col, exact_col in pairs.items():
            got, want = row[est_col], row[f"x_{exact_col}"]
            if est_col == exact_col:
                assert got == want
            elif want is None or want == 0:
                assert got == 0
            else:
                assert abs(float(got) - float(want)) <= 0.05 * float(want)
