"""Datasets survive being saved and loaded, and merges touch only what changed; all rows are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows
from test_jobs import submissions
from tonnage.operators import upsert as UP
from tonnage.plans.catalog import Inputs
from tonnage.sinks import versions


def described(text, unit="kg"):
    return [("/", 0, "Wind", "On", text, unit, "MW", "steel", 2.0), ("/", 0, "Wind", "On", "plain", "kg", "MW", "tin", 2.0)]


def test_merged_submissions_touch_only_changed_scenarios(spark, scratch):
    table = f"{scratch}/table"
    first = submissions(spark).unionByName(submissions(spark).withColumn("scenario", F.lit("T")))
    expected = UP.values_only(UP.merge_latest(None, UP.to_long(UP.latest_rows(first, UP.IAM_SERIES_KEY), UP.IAM_SERIES_KEY, ["unit"]), UP.IAM_SERIES_KEY))
    early, late = first.filter("row_id < 4"), first.filter("row_id >= 4")
    assert rows(versions.merge_submissions(late, table), *expected.columns) != rows(expected)
    assert rows(versions.merge_submissions(early, table), *expected.columns) == rows(expected)
    before = versions.versions(spark, table)
    for again in (early, late, first):
        assert rows(versions.merge_submissions(again, table), *expected.columns) == rows(expected)
    assert versions.versions(spark, table) == before
    revised = first.filter("scenario = 'T' AND row_id = 7").withColumns({"y2020": F.lit(4.0), "row_id": F.lit(9).cast("long")})
    merged = versions.merge_submissions(revised, table)
    assert rows(merged.filter("row_id = 9"), "scenario", "region", "value") == [("T", "CCC", 4.0)] and merged.count() == expected.count()
    assert rows(spark.read.parquet(f"{table}/version={before[-1] + 1}").select("scenario").distinct()) == [("T",)]
