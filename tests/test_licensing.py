"""Licence-class migration and received-date backfill on the small and odd tables."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from claimsmith.params import STANDARD_MIGRATION
from claimsmith.plans import migration
from claimsmith.session import child_names, location
from claimsmith.sources import Tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Tables(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def small(spark, sf001):
    return Tables(spark, sf001)


def _log_path() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="migration-log-"), "log")


def test_mapped_only_migration_is_idempotent(small):
    p = replace(STANDARD_MIGRATION, drop_unmapped=True)
    log = _log_path()
    first, log1 = migration.run_migration(small.legacy_code, small.license_class, p, log)
    second, log2 = migration.run_migration(small.legacy_code, first, p, log)
    assert first.count() > small.license_class.count()
    assert sorted(first.collect()) == sorted(second.collect())
    assert sorted(r.migration_log_id for r in log1.collect()) == [1, 2]
    assert sorted(r.migration_log_id for r in log2.collect()) == [3, 4]


def test_new_ids_are_unique_and_continue_after_the_largest(small):
    before_max = small.license_class.agg(F.max("license_class_id")).first()[0]
    out, _ = migration.run_migration(small.legacy_code, small.license_class, STANDARD_MIGRATION,
                                     _log_path())
    ids = [r.license_class_id for r in out.collect()]
    assert len(ids) == len(set(ids))
    new = sorted(i for i in ids if i > before_max)
    assert new == list(range(before_max + 1, before_max + 1 + len(new)))


def test_preview_lists_exactly_what_the_run_changes(small):
    preview = migration.migration_preview(small.legacy_code, small.license_class,
                                          STANDARD_MIGRATION)
    out, _ = migration.run_migration(small.legacy_code, small.license_class, STANDARD_MIGRATION,
                                     _log_path())
    before = {r.license_class_id: r for r in small.license_class.collect()}
    changed = {r.license_class_id for r in out.collect() if before.get(r.license_class_id) != r}
    kinds = {r.change_kind for r in preview.collect()}
    assert kinds <= {"insert", "update"}
    assert preview.count() == len(changed)


def test_every_jurisdiction_gets_only_classes_it_lacks(small):
    gaps = migration.license_class_gaps_by_jurisdiction(small.legacy_code, small.license_class)
    have = {(r.jurisdiction_id, r.license_class) for r in small.license_class.collect()}
    for r in gaps.collect():
        assert (r.jurisdiction_id, r.license_class) not in have


def _strict_args(t):
    return t.license, t.license_class, t.agent, t.identity_alias


def _saved_states(spark):
    return sorted(child_names(spark, location(spark, "states", "license")))


def test_dry_run_reports_start_and_end_messages(spark):
    jurisdictions = spark.createDataFrame([(37,)], "jurisdiction_id long")
    out = sorted((r.activity, r.message) for r in
                 migration.dry_run_messages(jurisdictions, STANDARD_MIGRATION).collect())
    assert out == [("END", "END >> 01/15/22 12:00:00.000"),
                   ("START", "START >> 01/15/22 12:00:00.000")]
