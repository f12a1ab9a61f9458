"""Hot-key joins, the broadcast bound and interpolation edge cases."""

import pytest
from pyspark.sql import functions as F

from conftest import make_tree, rows
from tonnage.operators.calculate import MaterialModel
from tonnage.operators.joins import broadcast_if_small, bucket_counts, fan_out_join


def test_fan_out_join_equals_a_plain_join_and_spreads_a_hot_key(spark):
    members = spark.range(1000).select(F.concat(F.lit("/g/"), F.col("id").cast("string")).alias("leaf"),
                                       F.lit("/").alias("ancestor"))
    members = members.unionByName(spark.createDataFrame([("/g/1", "/g")], "leaf string, ancestor string"))
    cells = spark.createDataFrame([("/", "a"), ("/", "b"), ("/", "c"), ("/g", "d")], "ancestor string, cell string")
    salted = fan_out_join(cells, members, ["ancestor"], "leaf", members_per_bucket=100)
    assert rows(salted, "ancestor", "cell", "leaf") == rows(cells.join(members, "ancestor"), "ancestor", "cell", "leaf")
    buckets = {r.ancestor: r._buckets for r in bucket_counts(members, ["ancestor"], 100).collect()}
    assert buckets == {"/": 10, "/g": 1}


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert "ResolvedHint" in small.hint("broadcast")._jdf.queryExecution().analyzed().toString()
    hinted = broadcast_if_small(small, max_rows=10)._jdf.queryExecution().analyzed().toString()
    not_hinted = broadcast_if_small(small, max_rows=9)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" in hinted and "ResolvedHint" not in not_hinted


def test_nulls_before_the_first_anchor_and_explicit_first_year_anchor(spark):
    targets = [("/", "T", "A", y, 1) for y in (2020, 2030, 2040)] + [("/", "T", "B", y, 1) for y in (2020, 2030, 2040)]
    intensities = [("/", 0, "T", "A", "steel", None), ("/", 2030, "T", "A", "steel", 3.0),
                   ("/", 0, "T", "B", "steel", 1.0), ("/", 2020, "T", "B", "steel", 5.0),
                   ("/", 2040, "T", "B", "steel", 7.0), ("/", 2050, "T", "B", "steel", 100.0)]
    tree = make_tree(spark, targets, intensities, [("/", 0, "steel", "CO2", 1.0)])
    got = {(r.specific, r.year): r.intensity for r in MaterialModel(tree).resolved_intensities.collect()}
    assert got == {("A", 2020): None, ("A", 2030): 3.0, ("A", 2040): 3.0,
                   ("B", 2020): 5.0, ("B", 2030): 6.0, ("B", 2040): 7.0}
    rebased = {(r.specific, r.year): (r.intensity, r.from_base) for r in MaterialModel(tree).rebased.collect()}
    assert rebased == {("A", 2020): (None, True), ("B", 2020): (5.0, False)}


def test_base_cell_of_a_child_does_not_hide_an_ancestor_yearly_anchor(spark):
    targets = [("/x", "T", "A", y, 2) for y in (2020, 2030)]
    intensities = [("/", 0, "T", "A", "steel", 1.0), ("/", 2030, "T", "A", "steel", 9.0),
                   ("/x", 0, "T", "A", "steel", 4.0)]
    tree = make_tree(spark, targets, intensities, [("/", 0, "steel", "CO2", 1.0)])
    got = {r.year: r.demand for r in MaterialModel(tree).demand.collect()}
    assert got == {2020: pytest.approx(8.0), 2030: pytest.approx(18.0)}


def test_bucketed_and_plain_inheritance_agree(spark):
    from test_small_trees import world_tree
    tree = world_tree(spark)
    plain = MaterialModel(tree)
    bucketed = MaterialModel(tree, members_per_bucket=1)
    assert not plain.hot_ancestors and bucketed.hot_ancestors
    assert rows(bucketed.impacts) == rows(plain.impacts)
    assert rows(bucketed.inherited_intensities) == rows(plain.inherited_intensities)
