"""Jobs that write: the run, its restartable form, exports, upserts and streams."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows
from test_small_trees import world_tree
from tonnage.operators import upsert as UP
from tonnage.operators.calculate import MaterialModel
from tonnage.sources.tables import StoredTree
from tonnage.streaming import latest
from tonnage.streaming.leaf_demand import leaf_demand_stream


SERIES_SCHEMA = ("row_id bigint, model string, scenario string, region string, variable string, unit string, "
                 "y2020 double, y2030 double, source_format string, submitted_at timestamp")


def _t(day):
    return datetime.datetime(2026, 1, day)


def submissions(spark):
    # Made-up submissions: a revised series, an exact tie broken by row id, a null key and a blank series.
    data = [
        (1, "M", "S", "AAA", "Capacity|Electricity|Wind", "GW", 1.0, 2.0, "tiam", _t(1)),
        (2, "M", "S", "AAA", "Capacity|Electricity|Wind", "GW", 5.0, None, "tiam", _t(3)),
        (3, "M", "S", "BBB", "Capacity|Electricity|Wind", "GW", 7.0, 8.0, "tiam", _t(2)),
        (4, "M", "S", "BBB", "Capacity|Electricity|Wind", "GW", 9.0, 9.5, "tiam", _t(2)),
        (5, "M", "S", None, "Capacity|Electricity|Wind", "GW", 1.0, 1.0, "tiam", _t(5)),
        (6, "M", "S", "CCC", "Capacity|Electricity|Solar", "GW", None, None, "tiam", _t(1)),
        (7, "M", "S", "CCC", "Capacity|Electricity|Solar", "GW", 3.0, None, "tiam", _t(1)),
    ]
    return spark.createDataFrame(data, SERIES_SCHEMA)


def _merge(existing, batch):
    return UP.merge_latest(existing, UP.to_long(UP.latest_rows(batch, UP.IAM_SERIES_KEY), UP.IAM_SERIES_KEY, ["unit"]),
                           UP.IAM_SERIES_KEY)


def test_latest_submission_wins_in_any_order(spark):
    rows_df = submissions(spark)
    whole = UP.values_only(_merge(None, rows_df))
    got = {(r.region, r.year): (r.value, r.row_id) for r in whole.collect()}
    assert got == {("AAA", 2020): (5.0, 2), ("BBB", 2020): (9.0, 4), ("BBB", 2030): (9.5, 4), ("CCC", 2020): (3.0, 7)}
    a, b = rows_df.filter("row_id % 2 = 0"), rows_df.filter("row_id % 2 = 1")
    forward = UP.values_only(_merge(_merge(None, a), b))
    backward = UP.values_only(_merge(_merge(None, b), a))
    redelivered = UP.values_only(_merge(_merge(_merge(None, a), b), a))
    assert rows(forward) == rows(backward) == rows(redelivered) == rows(whole)


def test_submission_stream_restarts_without_loss_or_duplicates(spark, scratch):
    src = os.path.join(scratch, "src")
    all_rows = submissions(spark)
    for i, ids in enumerate(([1, 3], [2, 6], [4, 5, 7])):
        all_rows.filter(F.col("row_id").isin(ids)).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    source = os.path.join(src, "*")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    first = latest.scenario_submissions(spark, source, table, ckpt, schema=all_rows.schema)
    expected = UP.values_only(_merge(None, all_rows)).select(*first.columns)
    assert rows(first) == rows(expected)
    again = latest.scenario_submissions(spark, source, table, ckpt, schema=all_rows.schema)
    assert rows(again) == rows(expected)
    late = spark.createDataFrame([(8, "M", "S", "AAA", "Capacity|Electricity|Wind", "GW", 6.0, 6.5, "tiam", _t(9))],
                                 SERIES_SCHEMA)
    late.coalesce(1).write.parquet(os.path.join(src, "part3"))
    after = {(r.region, r.year): r.value for r in
             latest.scenario_submissions(spark, source, table, ckpt, schema=all_rows.schema).collect()}
    assert after[("AAA", 2020)] == 6.0 and after[("AAA", 2030)] == 6.5


def test_leaf_demand_stream_equals_the_batch_run(spark, scratch):
    tree = world_tree(spark)
    src = os.path.join(scratch, "targets")
    raw = tree.targets.select(F.col("path").alias("node_path"), "category", "specific", "year", "target")
    raw.filter("node_path like '%Germany'").coalesce(1).write.parquet(os.path.join(src, "a"))
    raw.filter("node_path like '%UK'").coalesce(1).write.parquet(os.path.join(src, "b"))
    # A later file adds a child under the UK node, so the UK node stops being a leaf.
    child = raw.filter("node_path like '%UK' and category = 'Global'").withColumn(
        "node_path", F.lit("/Europe/UK/Wales"))
    child.coalesce(1).write.parquet(os.path.join(src, "c"))
    out = leaf_demand_stream(spark, os.path.join(src, "*"), tree.intensities, tree.indicators,
                             os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), schema=raw.schema)
    targets = tree.targets.unionByName(child.withColumnRenamed("node_path", "path"))
    expected = MaterialModel(StoredTree(targets, tree.intensities, tree.indicators)).demand
    assert rows(out) == rows(expected)
    assert {r.path for r in out.collect()} == {"/Europe/Germany", "/Europe/UK/Wales"}
    again = leaf_demand_stream(spark, os.path.join(src, "*"), tree.intensities, tree.indicators,
                               os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), schema=raw.schema)
    assert rows(again) == rows(expected)
