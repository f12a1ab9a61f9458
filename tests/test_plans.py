"""Shape of the physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

import os

from test_small_trees import world_tree
from tonnage.operators.calculate import MaterialModel
from tonnage.plans import queries as Q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_demand_and_impacts_plans_stay_in_the_jvm(spark):
    m = MaterialModel(world_tree(spark))
    for df in (m.demand, m.impacts, m.resolved_inputs):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_report_scans_read_only_needed_columns(spark, data_dir):
    df = Q.unpivot_iam_results(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "model" not in plan.split("ReadSchema:")[1].split("\n")[0]
