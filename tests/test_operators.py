"""Set-based table-change operators on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimsmith.operators import (
    assign_ids, fill_missing, insert_missing, preview_changes, update_from, update_where,
)


def test_update_from_overwrites_matches_and_skips_null_keys(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "c", 30)],
                                   "k int, s string, v int")
    source = spark.createDataFrame([(1, None), (1, None), (None, 99), (3, 7)], "k int, nv int")
    out = sorted(update_from(target, source, ["k"], {"v": "nv"}).collect(), key=lambda r: r.s)
    assert [(r.k, r.s, r.v) for r in out] == [(1, "a", None), (2, "b", 20), (None, "c", 30)]


def test_update_from_refuses_conflicting_sources(spark):
    target = spark.createDataFrame([(1, 0)], "k int, v int")
    source = spark.createDataFrame([(1, 5), (1, 6)], "k int, nv int")
    with pytest.raises(PySparkException):
        update_from(target, source, ["k"], {"v": "nv"}).collect()


def test_update_from_condition(spark):
    target = spark.createDataFrame([(1, "x", 0), (2, "y", 0)], "k int, s string, v int")
    source = spark.createDataFrame([(1, 5), (2, 6)], "k int, nv int")
    out = update_from(target, source, ["k"], {"v": "nv"}, condition=F.col("s") == "y")
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, 0), (2, 6)]


def test_update_where_sees_old_row(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = update_where(df, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")}).first()
    assert (out.a, out.b) == (2, 1)


def test_fill_missing_earliest_and_rerun_is_noop(spark):
    target = spark.createDataFrame([(1, None, "u"), (2, 5, "u"), (3, None, "u")],
                                   "id int, d int, who string")
    cands = spark.createDataFrame([(1, 9), (1, 4), (1, None), (2, 1), (3, None)], "id int, c int")
    once = fill_missing(target, cands, "id", "d", "c", stamps={"who": "filler"})
    assert sorted((r.id, r.d, r.who) for r in once.collect()) == [
        (1, 4, "filler"), (2, 5, "u"), (3, None, "u")]
    twice = fill_missing(once, cands, "id", "d", "c", stamps={"who": "again"})
    assert sorted(once.collect()) == sorted(twice.collect())


def test_insert_missing(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    rows = spark.createDataFrame([(1, "dup"), (2, "b"), (None, "n")], "k int, v string")
    out = insert_missing(target, rows, ["k"]).collect()
    assert sorted(out, key=lambda r: (r.k is None, r.k)) == [(1, "a"), (2, "b"), (None, "n")]


def test_assign_ids_are_consecutive_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("x")).repartition(5)
    out = assign_ids(df, "new_id", 100, ["x"], partitions=4).collect()
    assert sorted((r.x, r.new_id) for r in out) == [(x, 100 + x) for x in range(1000)]


def test_preview_changes(spark):
    before = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "k int, v string")
    out = sorted(preview_changes(before, after, ["k"]).collect())
    assert [(r.change_kind, r.k) for r in out] == [("insert", 4), ("update", 2)]


def test_update_from_accepts_copies_of_a_null_source_row(spark):
    target = spark.createDataFrame([(1, 0)], "k int, v int")
    source = spark.createDataFrame([(1, None), (1, None)], "k int, nv int")
    out = update_from(target, source, ["k"], {"v": "nv"}).collect()
    assert [(r.k, r.v) for r in out] == [(1, None)]
