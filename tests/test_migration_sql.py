"""The migrated licence-class tables equal their plain-SQL statements, apart from the ids of
new rows, which must be unique and above every id the table had before."""

from __future__ import annotations

import os

import duckdb
import pytest

from claimsmith import runs
from claimsmith.plans import expand_sql, migration
from claimsmith.sources import Tables
from tests.sqlcheck import assert_same_rows, normalised

CASES = {
    "license_class_migration": migration.LICENSE_CLASS_AFTER_MIGRATION_SQL,
    "license_class_migration_mapped_only": migration.LICENSE_CLASS_AFTER_MAPPED_MIGRATION_SQL,
    "license_class_migration_all_jurisdictions":
        migration.LICENSE_CLASS_AFTER_MIGRATION_ALL_JURISDICTIONS_SQL,
    "license_class_migration_rerun": migration.LICENSE_CLASS_AFTER_SECOND_MIGRATION_SQL,
}


def _sql_rows(statement: str, tables_dir: str):
    con = duckdb.connect()
    for table in ("legacy_code", "license_class"):
        path = os.path.join(tables_dir, f"{table}.parquet")
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return normalised(con.sql(expand_sql(statement)).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_migrated_table_matches_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    old_ids = {r[0] for r in Tables(spark, tables_dir).license_class.select("license_class_id").collect()}
    rows = getattr(runs, name)(spark, tables_dir).collect()
    new_ids = [r.license_class_id for r in rows if r.license_class_id not in old_ids]
    assert len(new_ids) == len(set(new_ids)) and all(i > max(old_ids) for i in new_ids)
    blanked = [(None if r.license_class_id not in old_ids else r.license_class_id, *r[1:])
               for r in rows]
    assert_same_rows(blanked, _sql_rows(CASES[name], tables_dir), f"{name} on {folder}")
