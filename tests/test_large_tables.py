"""What keeps the work in proportion to the tables: batches, shuffled rows and listed folders; all rows are made up."""

import os
import re

from pyspark.sql import functions as F

from test_jobs import submissions
from conftest import make_tree, rows
from tonnage.operators import audits as AU
from tonnage.operators import metadata as M
from tonnage.operators import rawdemand as RD
from tonnage.operators import reports as R
from tonnage.operators.calculate import MaterialModel, demand_of, impacts_of
from tonnage.plans import queries as Q
from tonnage.sinks import storage, versions
from tonnage.streaming import latest
from tonnage.streaming.leaf_demand import leaf_demand_stream


def wind_tree(spark):
    """Only wind power is targeted, in two countries and years."""
    targets = [(f"/G/{country}", "Power", "Wind", year, 2.0) for country in "AB" for year in (2020, 2030)]
    intensities = [("/", 0, "Power", tech, None, "kg", "MW", "steel", 3.0) for tech in ("Wind", "Solar")]
    return make_tree(spark, targets, intensities, [("/", 0, "steel", "CO2", 1.5)])


def shuffle_keys(df):
    return re.findall(r"hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())


def test_submission_stream_takes_small_files_together(spark, scratch):
    submissions(spark).repartition(4, "row_id").write.parquet(f"{scratch}/source")
    found = latest.scenario_submissions(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/checkpoint")
    assert found.count() == 4 and versions.versions(spark, f"{scratch}/table") == [0]


def test_leaf_demand_stream_takes_small_files_together(spark, scratch):
    tree = wind_tree(spark)
    tree.targets.withColumnRenamed("path", "node_path").repartition(4, "year", "node_path").write.parquet(f"{scratch}/source")
    found = leaf_demand_stream(spark, f"{scratch}/source", tree.intensities, tree.indicators, f"{scratch}/out", f"{scratch}/checkpoint")
    assert [r.demand for r in found.collect()] == [6.0] * 4 and versions.versions(spark, f"{scratch}/out/demand") == [0]


def test_first_submissions_are_written_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "materialize", None)
    assert versions.merge_submissions(submissions(spark), f"{scratch}/table").count() == 4


def test_nodes_inherit_only_targeted_technologies_for_demand(spark):
    model = MaterialModel(wind_tree(spark))
    assert {r.specific for r in model.node_intensity_series.collect()} == {"Wind"}
    assert {r.specific for r in model.inherited_intensities.collect()} == {"Wind", "Solar"}


def test_targets_find_the_deepest_node_with_intensities_without_being_shuffled(spark):
    places = ["/G/A/M/s", "/G/B/M/s", "/G", "/H/A/M/s", "/"]
    targets = spark.createDataFrame([("low", path, 2030, "Power", "Wind", 2.0) for path in places],
                                    "scenario string, path string, year int, category string, specific string, target double")
    inherited = spark.createDataFrame([("/G", "Power", "Wind", "steel", 3.0), ("/G/A", "Power", "Wind", "steel", 5.0)],
                                      "node string, category string, specific string, resource string, intensity double")
    factors = spark.createDataFrame([("steel", "CO2", 1.5)], "resource string, indicator string, factor double")
    demand = RD.demand_of_targets(targets, inherited, factors)
    assert rows(demand, "path", "demand") == [("/G", 6.0), ("/G/A/M/s", 10.0), ("/G/B/M/s", 6.0)]
    assert not any("path#" in keys for keys in shuffle_keys(demand))
    assert rows(RD.without_intensities(targets, inherited), "path") == [("/",), ("/H/A/M/s",)]
    rooted = inherited.unionByName(inherited.limit(1).withColumn("node", F.lit("/")))
    assert rows(RD.demand_of_targets(targets, rooted, factors), "path") == [(path,) for path in sorted(places)]


def test_demand_matrix_moves_no_single_cells(spark):
    matrix = R.demand_matrix(MaterialModel(wind_tree(spark)).demand, resources=["steel"])
    assert [r.steel for r in matrix.collect()] == [6.0] * 4
    assert not any(re.search(r"\byear#", keys) and "resource#" in keys for keys in shuffle_keys(matrix))


def test_years_of_submissions_are_not_shuffled(spark, data_dir):
    assert not any(re.search(r"\byear#", keys) for keys in shuffle_keys(Q.world_total_check(spark, os.path.join(data_dir, "sf0.001"))))
    assert not any(re.search(r"\byear#", keys) for keys in shuffle_keys(Q.Inputs.shared(spark, os.path.join(data_dir, "sf0.001")).iamc_targets()))


def test_results_are_written_by_year_without_a_second_sort(spark):
    model = MaterialModel(wind_tree(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        demand = demand_of(model.targets.localCheckpoint(), model.resolved_intensities.localCheckpoint())
        impacts = impacts_of(demand.localCheckpoint(), model.resolved_factors.localCheckpoint())
        for result in (demand, impacts):
            plan = result.sortWithinPartitions("year")._jdf.queryExecution().executedPlan().toString()
            assert plan.count("SortMergeJoin") == 1 and len(re.findall(r"\bSort \[", plan)) == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows(impacts, "path", "year", "demand", "impact") == [(f"/G/{c}", y, 6.0, 9.0) for c in "AB" for y in (2020, 2030)]


def test_change_of_demand_moves_yearly_rows_once_before_they_are_summed(spark):
    model = MaterialModel(wind_tree(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = AU.demand_change_drivers(model.resolved_intensities.localCheckpoint(), model.targets.localCheckpoint())
        keys = [re.sub(r"#\d+", "", k) for k in shuffle_keys(found)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_tech = "path, category, specific, 8"
    assert sorted(keys) == sorted(["path, year, resource, 8", by_tech, by_tech])


def test_only_targeted_technologies_get_the_metadata_of_nodes_above(spark):
    """Blank keys match nothing, and technologies or leaves without metadata stay, with nulls."""
    meta = spark.createDataFrame([("/", "Power", "Wind", "root", "kg", None), ("/G", "Power", "Wind", None, "t", None), ("/", "Power", "Solar", "sun", "kg", "MW")],
                                 "path string, category string, specific string, description string, material_unit string, production_unit string")
    closure = spark.createDataFrame([("/G", "/", 0), ("/G", "/G", 1)], "path string, ancestor string, depth int")
    leaves = spark.createDataFrame([("/G/A", "/G")], "path string, node string")
    techs = spark.createDataFrame([("/G/A", "Power", "Wind"), ("/G/A", "Power", "Tide"), ("/G/A", "Power", None), ("/H", "Power", "Wind")],
                                  "path string, category string, specific string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = M.leaf_tech_metadata(meta, closure, leaves, techs)
        assert not [k for k in shuffle_keys(found) if re.fullmatch(r"ancestor#\d+, 8", k)]
        assert rows(found) == [("/G/A", "Power", None, None, None, None), ("/G/A", "Power", "Tide", None, None, None),
                               ("/G/A", "Power", "Wind", "root", "t", None), ("/H", "Power", "Wind", None, None, None)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
