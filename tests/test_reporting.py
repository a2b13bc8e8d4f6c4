"""The monthly reporting run: each population keeps its own snapshot, an unchanged rerun resumes,
and changed input or a stop while writing lead to new figures."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimsmith import runs
from claimsmith.params import STANDARD_REPORT as P
from claimsmith.plans import claims, reporting
from claimsmith.sources import Tables
from claimsmith.sources.schemas import PAYER_METRICS
from tests.sqlcheck import normalised

TABLE = "di_f_agg_claim_metrics"


def _stored(spark, tables_dir, p=P):
    return reporting.current_snapshot(spark, TABLE, p, reporting.dataset_namespace(tables_dir))


def _never():
    raise AssertionError("an unchanged rerun must not compute the claim metrics again")


def test_reruns_keep_one_snapshot_and_resume_gives_the_same_report(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    first = runs.claim_metrics(spark, tables_dir).collect()
    again = runs.claim_metrics(spark, tables_dir).collect()
    assert normalised(first) == normalised(again) == normalised(_stored(spark, tables_dir).collect())

    ns, inputs = reporting.dataset_namespace(tables_dir), reporting.input_identity(spark, tables_dir)
    resumed = reporting.claim_snapshot(spark, TABLE, P, ns, inputs, _never)
    assert normalised(resumed.collect()) == normalised(first)
    report = runs.monthly_claims_reporting(spark, tables_dir)
    stored = reporting.current_snapshot(spark, "di_f_agg_payer_metrics", P, ns, PAYER_METRICS)
    assert report.count() > 0 and normalised(report.collect()) == normalised(stored.collect())


def test_a_run_for_one_population_leaves_the_others_alone(spark, sf0001):
    t, ns = Tables(spark, sf0001), reporting.dataset_namespace(sf0001)
    runs.claim_metrics(spark, sf0001)
    before = normalised(_stored(spark, sf0001).collect())
    other = t.ph_f_claim.where(F.col("population_id") != P.population_id).first().population_id
    q = replace(P, population_id=other)
    theirs = claims.claim_metrics(t.ph_f_claim, t.ph_f_claim_detail, t.di_pr_member_months, q)
    reporting.store_snapshot(spark, theirs, TABLE, q, ns)
    assert normalised(_stored(spark, sf0001).collect()) == before
    assert normalised(_stored(spark, sf0001, q).collect()) == normalised(theirs.collect()) != before


def test_changed_input_and_a_stop_while_writing_are_computed_anew(spark, sf0001, tmp_path, monkeypatch):
    tables_dir = str(tmp_path / "tables")
    shutil.copytree(sf0001, tables_dir, copy_function=shutil.copyfile)
    os.chmod(tables_dir, 0o755)
    with monkeypatch.context() as m:  # stops after the snapshot's files, before the commit
        m.setattr(reporting, "append", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            runs.claim_metrics(spark, tables_dir)
    assert _stored(spark, tables_dir) is None
    full = normalised(runs.monthly_claims_reporting(spark, tables_dir).collect())

    half = Tables(spark, sf0001).ph_f_claim.where("crc32(claim_id) % 2 = 0")
    path = os.path.join(tables_dir, "ph_f_claim.parquet")
    pq.write_table(half.toArrow(), path)
    spark.catalog.refreshByPath(path)
    changed = normalised(runs.monthly_claims_reporting(spark, tables_dir).collect())
    t = Tables(spark, tables_dir)
    direct = claims.claim_metrics(half, t.ph_f_claim_detail, t.di_pr_member_months, P)
    assert changed != full
    assert normalised(_stored(spark, tables_dir).collect()) == normalised(direct.collect())
