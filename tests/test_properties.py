"""Laws of the model: linear in targets, blank overrides change nothing, input order does not matter."""

import pytest
from pyspark.sql import functions as F

from conftest import rows
from test_small_trees import world_tree
from tonnage.operators.calculate import MaterialModel
from tonnage.sources.tables import StoredTree


def test_demand_is_linear_in_targets(spark):
    tree = world_tree(spark)
    doubled = StoredTree(tree.targets.withColumn("target", F.col("target") * 3), tree.intensities, tree.indicators)
    a = {tuple(r[:5]): r[5] for r in MaterialModel(tree).demand.collect()}
    b = {tuple(r[:5]): r[5] for r in MaterialModel(doubled).demand.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k] == pytest.approx(3 * a[k])


def test_blank_override_changes_nothing(spark):
    tree = world_tree(spark)
    blank = tree.intensities.filter("path = '/' and file_year = 0").withColumn("path", F.lit("/Europe")).withColumn(
        "intensity", F.lit(None).cast("double"))
    overridden = StoredTree(tree.targets, tree.intensities.unionByName(blank), tree.indicators)
    assert rows(MaterialModel(tree).demand) == rows(MaterialModel(overridden).demand)


def test_row_order_and_partitioning_do_not_matter(spark):
    tree = world_tree(spark)
    shuffled = StoredTree(tree.targets.repartition(7).orderBy(F.rand(1)),
                          tree.intensities.repartition(5).orderBy(F.rand(2)),
                          tree.indicators.repartition(3).orderBy(F.rand(3)))
    assert rows(MaterialModel(tree).impacts) == rows(MaterialModel(shuffled).impacts)


def test_interpolated_values_lie_between_anchors(spark):
    m = MaterialModel(world_tree(spark))
    europe = m.resolved_intensities.filter("specific = 'Europe'").collect()
    for r in europe:
        lo, hi = {"Steel": (7.1, 9.1), "Silicon": (7.2, 9.2), "PVC": (7.3, 9.3)}[r.resource]
        assert lo - 1e-9 <= r.intensity <= hi + 1e-9


def test_conflicting_repeated_targets_fail(spark):
    tree = world_tree(spark)
    clash = tree.targets.limit(1).withColumn("target", F.col("target") + 1)
    bad = StoredTree(tree.targets.unionByName(clash), tree.intensities, tree.indicators)
    with pytest.raises(Exception, match="conflicting target"):
        MaterialModel(bad).demand.collect()
    same = StoredTree(tree.targets.unionByName(tree.targets), tree.intensities, tree.indicators)
    assert rows(MaterialModel(same).demand) == rows(MaterialModel(tree).demand)


def test_sums_skip_nulls_and_an_all_null_sum_is_zero(spark):
    from conftest import make_tree
    from tonnage.operators import reports as R
    targets = [("/", "T", "A", 2020, None), ("/", "T", "B", 2020, 2), ("/", "T", "A", 2030, None)]
    intensities = [("/", 0, "T", "A", "steel", 1.0), ("/", 0, "T", "B", "steel", 3.0), ("/", 0, "T", "A", "zinc", 1.0)]
    tree = make_tree(spark, targets, intensities, [("/", 0, "steel", "CO2", 1.0), ("/", 0, "zinc", "CO2", 1.0)])
    demand = MaterialModel(tree).demand
    assert demand.filter("demand is null").count() == 4
    totals = {(r.year, r.resource): r.demand for r in
              demand.groupBy("year", "resource").agg(F.coalesce(F.sum("demand"), F.lit(0.0)).alias("demand")).collect()}
    assert totals == {(2020, "steel"): 6.0, (2020, "zinc"): 0.0, (2030, "steel"): 0.0, (2030, "zinc"): 0.0}
    over_years = {(r.year, r.resource): r.demand for r in R.demand_over_years(demand).collect()}
    assert over_years == {(2020, "steel"): 6.0, (2030, "steel"): 0.0}


def test_tree_file_names_must_match_fully(spark, scratch):
    import os
    from tonnage.sources.files import read_tree_files
    os.makedirs(os.path.join(scratch, "t", "A"))
    with open(os.path.join(scratch, "t", "A", "targets.csv"), "w") as f:
        f.write("Category,Specific,2030\nT,X,4\n")
    with open(os.path.join(scratch, "t", "A", "targets.csv.bak"), "w") as f:
        f.write("Category,Specific,2030\nT,X,99\n")
    with open(os.path.join(scratch, "t", "A", "old_targets.csv"), "w") as f:
        f.write("Category,Specific,2030\nT,X,98\n")
    back = read_tree_files(spark, os.path.join(scratch, "t"))
    assert [(r.path, r.year, r.target) for r in back.targets.collect()] == [("/A", 2030, 4.0)]


def test_blank_next_to_a_value_is_no_conflict_for_coefficients(spark):
    from conftest import make_tree
    targets = [("/", "T", "A", 2020, 2)]
    intensities = [("/", 0, "T", "A", "steel", 1.5), ("/", 0, "T", "A", "steel", None)]
    tree = make_tree(spark, targets, intensities, [("/", 0, "steel", "CO2", 1.0), ("/", 0, "steel", "CO2", None)])
    assert [r.demand for r in MaterialModel(tree).demand.collect()] == [3.0]
    clash = make_tree(spark, targets, intensities + [("/", 0, "T", "A", "steel", 2.5)], [("/", 0, "steel", "CO2", 1.0)])
    with pytest.raises(Exception, match="conflicting intensity"):
        MaterialModel(clash).demand.collect()
