"""Shared column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsmith.functions.columns import month_id, not_in_list, rounded_ratio
from claimsmith.functions.licensing import (
    active_flag, legacy_date_kind, license_class_description, license_class_of, parse_legacy_date,
)


def test_rounded_ratio_half_away_from_zero(spark):
    rows = [(Decimal("1.00"), 8), (Decimal("-1.00"), 8), (Decimal("0.05"), 2),
            (Decimal("-0.05"), 2), (Decimal("10.00"), 3), (None, 3), (Decimal("1.00"), 0),
            (Decimal("2.50"), None)]
    df = spark.createDataFrame(rows, "num decimal(18,2), den int")
    out = df.select(rounded_ratio("num", "den", 2, 2).alias("r")).collect()
    # 0.125 -> 0.13, -0.125 -> -0.13, 0.025 -> 0.03, -0.025 -> -0.03, 3.333.. -> 3.33
    assert [r.r for r in out] == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.03"),
                                  Decimal("-0.03"), Decimal("3.33"), None, None, None]


def test_rounded_ratio_to_fewer_places_as_double(spark):
    df = spark.createDataFrame([(Decimal("3.05"), 1), (Decimal("3.04"), 1), (Decimal("7"), 2)],
                               "num decimal(18,2), den int")
    out = [r.r for r in df.select(rounded_ratio("num", "den", 2, 1, as_double=True).alias("r")).collect()]
    assert out == [3.1, 3.0, 3.5]


def test_month_id(spark):
    df = spark.createDataFrame([(dt.date(2021, 2, 28),), (dt.date(2020, 12, 1),), (None,)], "d date")
    assert [r.m for r in df.select(month_id("d").alias("m")).collect()] == [20210201, 20201201, None]


def test_not_in_list_refuses_null(spark):
    with pytest.raises(ValueError):
        not_in_list("x", ["a", None])


def test_parse_legacy_date_and_kind(spark):
    raws = ["20200229", "20210229", "00000000", None, "2020-01-01", " 20200101", "2020010", "abcdefgh"]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    out = df.select(parse_legacy_date("raw").alias("d"), legacy_date_kind("raw").alias("k")).collect()
    assert [r.d for r in out] == [dt.date(2020, 2, 29)] + [None] * 7
    assert [r.k for r in out] == ["valid", "malformed", "unknown", "missing", "malformed",
                                  "malformed", "malformed", "malformed"]


def test_crosswalk_and_descriptions(spark):
    rows = [(" BANR", "Gen  Bail Bond Individual Individual", None),
            ("npaj", "Ind Adjust - Designate", dt.date(2000, 1, 1)),
            ("TRPRDCR", "  Ind Adjust - Designate  ", None),
            ("MGA", "Single", None), ("ZZZ", None, None)]
    df = spark.createDataFrame(rows, "code string, dscr string, end_dte date")
    out = df.select(license_class_of("code").alias("c"), license_class_description("dscr").alias("d"),
                    active_flag("end_dte").alias("a")).collect()
    assert [r.c for r in out] == ["BB", None, "TMP", "MGA", None]
    assert [r.d for r in out] == ["Bail Bond", "Adjust", "Adjust", None, None]
    assert [r.a for r in out] == ["Y", "N", "Y", "Y", "Y"]


def test_expressions_stay_in_codegen(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("raw"))
    plan = df.select(legacy_date_kind("raw"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
