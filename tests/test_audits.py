"""Audits of material demand on small trees, and name suggestions against a plain search."""

import os

import pytest

from conftest import make_tree, rows
from tonnage.operators import audits
from tonnage.operators.calculate import MaterialModel
from tonnage.operators.geography import suggest_names
from tonnage.sources.tables import StoredTree


@pytest.fixture(scope="module")
def model(spark):
    leaf = "/g/a"
    targets = [(leaf, "T", "A", y, v) for y, v in ((2020, 1), (2030, 2), (2040, None), (2050, 4))] + [(leaf, "T", "B", 2050, 3)]
    intensities = [("/", 0, "T", "A", "steel", 5), ("/g", 0, "T", "A", "steel", None), ("/", 2040, "T", "A", "steel", 9),
                   ("/g", 2040, "T", "A", "steel", 7), ("/", 2035, "T", "A", "steel", 100),
                   ("/", 0, "T", "B", "steel", None), ("/g", 2030, "T", "B", "steel", 0)]
    return MaterialModel(make_tree(spark, targets, intensities, [("/", 0, "steel", "CO2", 1)]))


def test_every_figure_names_the_cells_behind_it(model):
    found = audits.explain_demand(model)
    assert rows(found.drop("path", "category", "resource")) == [
        (2020, "A", 5.0, "given", "/", 0, 5.0, None, None, None),
        (2030, "A", 12.0, "interpolated", "/", 0, 5.0, "/g", 2040, 7.0),
        (2040, "A", None, "given", "/g", 2040, 7.0, None, None, None),
        (2050, "A", 28.0, "held", "/g", 2040, 7.0, None, None, None),
        (2050, "B", 0.0, "held", "/g", 2030, 0.0, None, None, None)]
    assert rows(found.select(*model.demand.columns)) == rows(model.demand)


def test_change_splits_into_production_and_intensities(model):
    drivers = audits.demand_change_drivers(model.resolved_intensities, model.targets)
    # B has no intensity in the first year.
    assert rows(drivers, "year", "production_part", "intensity_part", "n_left_out") == [
        (2030, 1 * 5.5, 1 * 1.5, 1), (2040, -1 * 6.0, 2 * 0.5, 1), (2050, 3 * 6.0, 2 * 2.5, 1)]


def test_change_counts_absent_and_yearless_targets_as_zero(spark):
    intensities = spark.createDataFrame([("/a", y, "T", t, "steel", 2.0) for y in (2020, 2030) for t in ("A", "B", "C")],
                                        "path string, year int, category string, specific string, resource string, intensity double")
    targets = spark.createDataFrame([("/a", "T", "A", 2030, 3.0), ("/a", "T", "A", None, 9.0), ("/a", "T", "B", None, 9.0), (None, "T", "C", 2030, 9.0)],
                                    "path string, category string, specific string, year int, target double")
    assert rows(audits.demand_change_drivers(intensities, targets)) == [("/a", 2030, "steel", 6.0, 0.0, 0)]


def test_replaced_base_intensities_change_demand(spark, model):
    stored = model.tree.intensities.filter("file_year = 0")
    same = audits.with_base_intensities(model, stored)
    assert all(r.old_demand == r.new_demand for r in audits.compare_demand(model.demand, same.demand).collect())
    # A new cell below the leaf doesn't make it an inner node.
    other = make_tree(spark, [], [("/", 0, "T", "A", "steel", 6), ("/g/a/x", 0, "T", "A", "steel", 1), ("/", 0, "T", "A", "tin", 1)],
                      [("/", 0, "tin", "CO2", 1)])
    tree = StoredTree(model.tree.targets, model.tree.intensities, model.tree.indicators.unionByName(other.indicators))
    old = MaterialModel(tree)
    found = audits.compare_demand(old.demand, audits.with_base_intensities(old, other.intensities).demand)
    assert rows(found, "resource", "year", "old_demand", "new_demand") == [
        ("steel", 2020, 5.0, 6.0), ("steel", 2030, 12.0, 13.0), ("steel", 2050, 28.0, 28.0),
        ("tin", 2020, None, 1.0), ("tin", 2030, None, 2.0), ("tin", 2050, None, 4.0)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_are_the_closest_names(spark):
    names, aliases = ["Żubria", "Norland", "Morland", "Isle of Ys"], ["Everywhere"]
    values = [" norlnd ", "ZUBRIA", "Qorland", "everywher", "", "日本"]
    paths = spark.createDataFrame([("name", n, "/x") for n in names] + [("alpha_2", "EV", "/x")], "identifier_kind string, identifier string, path string")
    sets = spark.createDataFrame([("alias", a) for a in aliases] + [("region", "everywher")], "kind string, member string")
    unplaced = spark.createDataFrame([(s, v, 3) for s in ("material_db", "iam_results") for v in values], "source string, value string, n_rows long")
    for row in suggest_names(unplaced, paths, sets).collect():
        known = names + (aliases if row.source == "material_db" else [])
        distance, name = min((edits(row.value.strip().lower(), n.lower()), n) for n in known)
        assert (row.suggestion, row.distance, row.n_rows) == (name, distance, 3)
