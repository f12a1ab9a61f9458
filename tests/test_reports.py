"""Reports on a few made-up rows whose results are worked out by hand.

Two leaves under one group: one scenario path and one plain country.  Glass is
never needed, tar has a negative factor, and one target is blank.
"""

import pytest

from conftest import make_tree, rows
from tonnage.operators import reports as R
from tonnage.operators.calculate import MaterialModel

LOW, PLAIN = "/g/a/M/low/P", "/g/b"


@pytest.fixture(scope="module")
def model(spark):
    targets = [(LOW, "Power", "Wind", 2020, 1), (LOW, "Power", "Sun", 2020, 2), (LOW, "Power", "Wind", 2030, 3),
               (LOW, "Power", "Sun", 2030, None), (PLAIN, "Power", "Wind", 2020, 5)]
    intensities = [("/", 0, "Power", "Wind", "steel", 2), ("/", 0, "Power", "Wind", "tar", 1), ("/", 0, "Power", "Wind", "glass", 0),
                   ("/", 0, "Power", "Sun", "steel", 1), ("/", 0, "Power", "Sun", "tar", 1), ("/", 0, "Power", "Sun", "glass", 0),
                   ("/g/b", 0, "Power", "Wind", "steel", 4), ("/g/b", 0, "Power", "Wind", "tar", None)]
    factors = [("/", 0, "steel", "CO2", 10), ("/", 0, "tar", "CO2", -1), ("/", 0, "glass", "CO2", 1)]
    return MaterialModel(make_tree(spark, targets, intensities, factors))


def test_demand_reports(model):
    assert rows(R.demand_over_years(model.demand), "path", "year", "resource", "demand") == [
        (LOW, 2020, "steel", 4.0), (LOW, 2020, "tar", 3.0), (LOW, 2030, "steel", 6.0), (LOW, 2030, "tar", 3.0),
        (PLAIN, 2020, "steel", 20.0), (PLAIN, 2020, "tar", 5.0)]
    assert rows(R.demand_by_resource(model.demand), "path", "resource", "demand") == [
        (LOW, "steel", 10.0), (LOW, "tar", 6.0), (PLAIN, "steel", 20.0), (PLAIN, "tar", 5.0)]
    assert rows(R.peak_demand_year(model.demand), "path", "resource", "peak_year", "peak_demand") == [
        (LOW, "steel", 2030, 6.0), (LOW, "tar", 2020, 3.0), (PLAIN, "steel", 2020, 20.0), (PLAIN, "tar", 2020, 5.0)]
    running = R.cumulative_material_demand(model.demand).filter("resource = 'steel'")
    assert rows(running, "path", "year", "cumulative") == [(LOW, 2020, 4.0), (LOW, 2030, 10.0), (PLAIN, 2020, 20.0)]


def test_impact_reports_keep_negative_values(model):
    by_resource = [(LOW, "steel", 100.0), (LOW, "tar", -6.0), (PLAIN, "steel", 200.0), (PLAIN, "tar", -5.0)]
    for impacts in (model.impacts, model.resource_impacts):
        assert rows(R.impact_by_resource(impacts), "path", "resource", "impact") == by_resource
        assert rows(R.group_impacts(impacts), "group", "year", "resource", "impact") == [
            ("g", 2020, "glass", 0.0), ("g", 2020, "steel", 240.0), ("g", 2020, "tar", -8.0),
            ("g", 2030, "glass", 0.0), ("g", 2030, "steel", 60.0), ("g", 2030, "tar", -3.0)]


def test_slices_carry_demand(model):
    assert rows(R.slice_results(model.results, years=[2030], paths=[LOW]).filter("resource = 'steel'"), "specific", "demand", "impact") == [
        ("Sun", None, None), ("Wind", 6.0, 60.0)]


def test_catalog_counts_leaves_and_years(model):
    row = R.result_catalog(model.demand, model.resource_impacts, model.grid).first()
    assert (row.indicators, row.years, row.n_paths, row.n_results) == (["CO2"], [2020, 2030], 2, 3)


def test_scenario_totals_leave_out_unlabelled_paths(model):
    assert rows(R.scenario_material_totals(model.demand).filter("demand > 0"), "scenario", "year", "resource", "demand") == [
        ("low", 2020, "steel", 4.0), ("low", 2020, "tar", 3.0), ("low", 2030, "steel", 6.0), ("low", 2030, "tar", 3.0)]


def test_top_technologies_break_ties_by_name(model):
    top = R.top_technologies_by_material(model.demand, number=1)
    # Both technologies need 2 of steel in 2020.
    assert rows(top, "year", "resource", "rank", "specific", "demand", "share") == [
        (2020, "steel", 1, "Sun", 2.0, 0.5), (2020, "tar", 1, "Sun", 2.0, 2 / 3),
        (2030, "steel", 1, "Wind", 6.0, 1.0), (2030, "tar", 1, "Wind", 3.0, 1.0)]


def test_data_origin_counts_local_and_inherited_values(model):
    assert rows(R.intensity_data_origin(model.intensity_origins).filter("resource != 'glass'"), "resource", "depth", "n_values", "share") == [
        ("steel", 0, 2, 2 / 3), ("steel", 2, 1, 1 / 3), ("tar", 0, 3, 1.0)]


def test_matrix_has_a_column_per_resource(model):
    assert rows(R.demand_matrix(model.demand, path=PLAIN), "specific", "glass", "steel", "tar") == [("Wind", 0.0, 20.0, 5.0)]
