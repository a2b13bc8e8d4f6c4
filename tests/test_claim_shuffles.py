"""How often the claim jobs move their rows: once for each step's key, and never as wide totals per claim."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from claimsmith.params import STANDARD_REPORT
from claimsmith.plans import claims, payer
from claimsmith.sources import Tables


@pytest.fixture
def tables(spark, sf0001):
    """The tables, with every join shuffled as large inputs are."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield Tables(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _shuffle_keys(df) -> list[set[str]]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#\d+", keys)) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_claims_and_lines_are_dealt_out_by_claim_once(tables):
    found = _shuffle_keys(claims.claim_metrics(tables.ph_f_claim, tables.ph_f_claim_detail, tables.di_pr_member_months, STANDARD_REPORT))
    assert [keys for keys in found if "claim_id" in keys] == [set(claims.CLAIM_KEY)] * 2


def test_enrolment_is_not_dealt_out_by_member_and_payer(tables):
    metrics = claims.claim_metrics(tables.ph_f_claim, tables.ph_f_claim_detail, tables.di_pr_member_months, STANDARD_REPORT)
    found = _shuffle_keys(payer.payer_metrics_by_benefit(
        tables.di_pr_member_months, tables.ph_f_claim, tables.ph_f_claim_detail, metrics, tables.di_f_agg_hosp_adm,
        tables.di_f_agg_encounter_detail, STANDARD_REPORT))
    assert any("empi_id" in keys for keys in found) and not any({"empi_id", "payer"} <= keys for keys in found)
