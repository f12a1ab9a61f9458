"""The model on five small trees: products, inheritance, interpolation, both, rejection."""

import pytest

from conftest import make_tree, rows
from tonnage.operators.calculate import MaterialModel


def calculation_tree(spark):
    targets = [("/", "Tool", "Hammer", 2020, 5), ("/", "Tool", "Pliers", 2020, 50)]
    intensities = [("/", 0, "Tool", "Hammer", "Steel", 1), ("/", 0, "Tool", "Hammer", "Wood", 10),
                   ("/", 0, "Tool", "Pliers", "Steel", 2), ("/", 0, "Tool", "Pliers", "Wood", 20)]
    indicators = [("/", 0, "Steel", "CO2", 1.1), ("/", 0, "Steel", "PM25", 2.1),
                  ("/", 0, "Wood", "CO2", 2.1), ("/", 0, "Wood", "PM25", 2.2)]
    return make_tree(spark, targets, intensities, indicators)


def test_demand_and_impacts(spark):
    m = MaterialModel(calculation_tree(spark))
    demand = {(r.specific, r.resource): r.demand for r in m.demand.collect()}
    assert demand == {("Hammer", "Steel"): 5, ("Hammer", "Wood"): 50, ("Pliers", "Steel"): 100, ("Pliers", "Wood"): 1000}
    impacts = {(r.specific, r.resource, r.indicator): r.impact for r in m.impacts.collect()}
    expected = {("Hammer", "Steel", "CO2"): 5.5, ("Hammer", "Steel", "PM25"): 10.5,
                ("Hammer", "Wood", "CO2"): 105, ("Hammer", "Wood", "PM25"): 110,
                ("Pliers", "Steel", "CO2"): 110, ("Pliers", "Steel", "PM25"): 210,
                ("Pliers", "Wood", "CO2"): 2100, ("Pliers", "Wood", "PM25"): 2200}
    assert impacts.keys() == expected.keys()
    for k, v in expected.items():
        assert impacts[k] == pytest.approx(v)


def hierarchy_tree(spark):
    uk = "/Europe/UK"
    targets = [(uk, "Tech", t, y, 1) for t in ("L0", "L1", "L2") for y in (2010, 2020)]
    intensities = [("/", 0, "Tech", "L0", "Steel", 0), ("/", 0, "Tech", "L1", "Steel", 998),
                   ("/", 0, "Tech", "L2", "Steel", 999), ("/Europe", 0, "Tech", "L1", "Steel", 1),
                   (uk, 0, "Tech", "L2", "Steel", 2)]
    indicators = [("/", 0, "Steel", "CO2", 999), ("/", 0, "Cement", "CO2", 998), ("/", 0, "Coal", "CO2", 1),
                  ("/Europe", 0, "Cement", "CO2", 2), (uk, 0, "Steel", "CO2", 3)]
    return make_tree(spark, targets, intensities, indicators)


def test_hierarchy_override_and_resource_intersection(spark):
    m = MaterialModel(hierarchy_tree(spark))
    got = rows(m.resolved_intensities, "path", "year", "specific", "resource", "intensity")
    assert got == sorted([("/Europe/UK", y, t, "Steel", v) for y in (2010, 2020)
                          for t, v in (("L0", 0.0), ("L1", 1.0), ("L2", 2.0))], key=lambda t: tuple(map(str, t)))
    factors = rows(m.resolved_factors, "year", "resource", "indicator", "factor")
    assert factors == [(2010, "Steel", "CO2", 3.0), (2020, "Steel", "CO2", 3.0)]
    mismatched = m.factor_resources.join(m.intensity_resources, ["path", "resource"], "left_anti")
    assert sorted(r.resource for r in mismatched.collect()) == ["Cement", "Coal"]


def scaling_tree(spark):
    targets = [("/", "Tool", "Hammer", y, v) for y, v in ((2010, 1), (2011, 2), (2020, 10))] + \
              [("/", "Tool", "Pliers", y, v) for y, v in ((2010, 10), (2011, 20), (2020, 100))]
    intensities = [("/", 0, "Tool", "Hammer", "Steel", 5), ("/", 0, "Tool", "Hammer", "Wood", 1),
                   ("/", 0, "Tool", "Pliers", "Steel", 4), ("/", 0, "Tool", "Pliers", "Wood", 3),
                   ("/", 2020, "Tool", "Hammer", "Steel", 15), ("/", 2020, "Tool", "Hammer", "Wood", 11),
                   ("/", 2020, "Tool", "Pliers", "Steel", 5), ("/", 2020, "Tool", "Pliers", "Wood", 4)]
    indicators = [("/", 0, "Steel", "CO2", 20), ("/", 0, "Steel", "PM25", 100),
                  ("/", 0, "Wood", "CO2", 5), ("/", 0, "Wood", "PM25", 50)]
    return make_tree(spark, targets, intensities, indicators)


def test_root_leaf_interpolation(spark):
    m = MaterialModel(scaling_tree(spark))
    got = {(r.year, r.specific, r.resource): r.intensity for r in m.resolved_intensities.collect()}
    expected = {(2010, "Hammer", "Steel"): 5, (2011, "Hammer", "Steel"): 6, (2020, "Hammer", "Steel"): 15,
                (2010, "Hammer", "Wood"): 1, (2011, "Hammer", "Wood"): 2, (2020, "Hammer", "Wood"): 11,
                (2010, "Pliers", "Steel"): 4, (2011, "Pliers", "Steel"): 4.1, (2020, "Pliers", "Steel"): 5,
                (2010, "Pliers", "Wood"): 3, (2011, "Pliers", "Wood"): 3.1, (2020, "Pliers", "Wood"): 4}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)
    assert {r.year: r.factor for r in m.resolved_factors.filter("resource = 'Steel' and indicator = 'CO2'").collect()} \
        == {2010: 20, 2011: 20, 2020: 20}


def world_tree(spark):
    de, uk = "/Europe/Germany", "/Europe/UK"
    years = (2014, 2016, 2017, 2018)
    targets = [(de, c, s, y, 1) for c, s in (("Global", "Tech1"), ("Power plant", "Gas-country-override")) for y in years]
    targets += [(uk, c, s, y, 1) for c, s in (("Global", "Tech1"), ("Power plant", "Gas-country-override"),
                                               ("NotOverriden", "Europe")) for y in years]
    res = ("Steel", "Silicon", "PVC")

    def cells(path, year, c, s, values):
        return [(path, year, c, s, r, v) for r, v in zip(res, values)]

    intensities = (cells("/", 0, "Global", "Tech1", (1, 2, 3)) + cells("/", 0, "Power plant", "Gas-country-override", (4, 5, 6))
                   + cells("/", 0, "NotOverriden", "World", (6, 7, 8))
                   + cells("/Europe", 0, "NotOverriden", "Europe", (7.1, 7.2, 7.3))
                   + cells("/Europe", 2015, "NotOverriden", "Europe", (8.1, 8.2, 8.3))
                   + cells("/Europe", 2017, "NotOverriden", "Europe", (9.1, 9.2, 9.3))
                   + cells(de, 0, "Power plant", "Gas-country-override", (4.11, 5.11, 6.11))
                   + cells(de, 0, "German", "Tech 1", (7.11, 8.11, 9.11))
                   + cells(de, 2015, "German", "Tech 1", (8.11, 9.11, 10.11))
                   + cells(uk, 0, "Power plant", "Gas-country-override", (4.12, 5.12, 6.12))
                   + cells(uk, 0, "Global", "Tech1", (1.12, 2.12, 3.12)))
    indicators = [("/", 0, "Steel", "CO2", 20), ("/", 0, "Silicon", "CO2", 30), ("/", 0, "PVC", "CO2", 40)]
    return make_tree(spark, targets, intensities, indicators)


def test_two_leaves_inherited_anchors_off_grid_ignored(spark):
    m = MaterialModel(world_tree(spark))
    steel = {(r.path.rsplit("/", 1)[1], r.specific, r.year): r.intensity
             for r in m.resolved_intensities.filter("resource = 'Steel'").collect()}
    expected = {}
    for y in (2014, 2016, 2017, 2018):
        expected[("Germany", "Tech1", y)] = 1
        expected[("Germany", "Gas-country-override", y)] = 4.11
        expected[("UK", "Tech1", y)] = 1.12
        expected[("UK", "Gas-country-override", y)] = 4.12
    expected.update({("UK", "Europe", 2014): 7.1, ("UK", "Europe", 2016): 8.433333333,
                     ("UK", "Europe", 2017): 9.1, ("UK", "Europe", 2018): 9.1})
    assert steel.keys() == expected.keys()
    for k, v in expected.items():
        assert steel[k] == pytest.approx(v, rel=1e-6)
