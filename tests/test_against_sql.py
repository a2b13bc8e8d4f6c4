"""Each job that has a plain-SQL statement of its result returns exactly that result, on
the regular tables and on the small tables full of NULLs, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from claimsmith import runs
from claimsmith.plans import reference_sql_names
from tests.sqlcheck import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    got = getattr(runs, name)(spark, tables_dir).collect()
    assert_same_rows(got, duckdb_rows(name, tables_dir), f"{name} on {folder}")
