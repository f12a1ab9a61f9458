"""Adapters, dataset assembly and demand from raw inputs; all rows are made up for the tests."""

import datetime
import os

import pytest

from conftest import INTENSITY_SCHEMA, rows
from tonnage.operators import adapters as A
from tonnage.operators import reviews as RV
from tonnage.plans.catalog import Inputs

DAY, LATER = datetime.datetime(2026, 1, 5), datetime.datetime(2026, 6, 1)
CAPACITY = "Power Generation Capacity (Aggregate)"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two countries of one group, three technologies and one export of each model."""
    root = str(tmp_path_factory.mktemp("raw"))

    def table(name, schema, data):
        spark.createDataFrame(data, schema).write.parquet(os.path.join(root, f"{name}.parquet"))

    table("countries", "name string, alpha_2 string, alpha_3 string, region string, sub_region string, intermediate_region string",
          [("Arva", "AR", "ARV", "North", None, None), ("Namba", "NA", "NMB", "North", None, None)])
    table("country_sets", "rule_id int, set_name string, kind string, member string, alpha_2 string, alpha_3 string, path string",
          [(1, "Reach", "region", "North", None, None, None), (2, "__root__", "alias", "General", None, None, "/")])
    table("tech_codes", "sheet_row int, code string, energy_variable string, iam_variable string, tech_name string, category string",
          [(1, "a", "wind on", "Wind|On", "Wind", "Power"), (2, "b", "wind off", "Wind|Off", "Wind", "Power"),
           (3, "c", "sun", "Sun", "Solar", "Power")])
    table("material_db", "row_no int, technology_category string, technology_name string, technology_description string, "
          "units string, location string, total double, steel double, glass double, tar double",
          [(1, "Power", "Wind", None, "kg/MW", "General", 0.0, 9.0, 9.0, 1.0), (2, "Power", "Wind", "new", "kg/MW", "General", 0.0, 2.0, 1.0, 1.0),
           (3, "Power", "Wind", None, "kg", "ARV", 0.0, 0.0, None, None), (4, "Power", "Wind", None, None, "Nowhere", 0.0, 7.0, 7.0, 7.0)])
    table("material_factors", "factor_row int, material_code string, indicator string, value double",
          [(1, "steel", "CO2", 3.0), (2, "glass", "CO2", -1.0), (3, "tar", "CO2", None)])
    table("capacity_results", "row_id long, country string, scenario string, parameter string, variable string, y2030 double, submitted_at timestamp",
          [(1, "AR", "low", CAPACITY, "wind on", 5.0, DAY), (2, "AR", "low", CAPACITY, "wind on", 6.0, LATER),
           (3, "AR", "low", CAPACITY, "wind off", 1.0, DAY), (4, "NM", "high", CAPACITY, "wind on", 4.0, DAY),
           (5, "QZ", "low", CAPACITY, "wind on", 8.0, DAY), (6, "AR", "high", CAPACITY, "sun", 3.0, DAY)])
    iam = "row_id long, model string, scenario string, region string, variable string, unit string, y2030 double, source_format string, submitted_at timestamp"
    table("iam_results", iam,
          [(1, "M", "a/b", "AR", "Capacity|Electricity|Wind|On", "GW", 1.0, "tiam", DAY),
           (2, "M", "a/b", "ARV", "Capacity|Electricity|Wind|On", "GW", 2.0, "tiam", LATER),
           (3, "M", "s", " arva ", "Capacity Additions|Electricity|Wind|On", "GW/yr", 1.0, "iamc", DAY),
           (4, "M", "s", "ARV", "Capacity Additions|Electricity|Wind|Off", "MW", None, "iamc", DAY),
           (5, "M", "s", "Atlantis", "Capacity Additions|Electricity|Wind|On", "MW", 1.0, "iamc", DAY),
           (6, "M", "s", "World", "Capacity Additions|Electricity|Wind|On", "GW/yr", 4.0, "iamc", DAY),
           (7, "M", "s", "nmb", "Capacity Additions|Electricity|Wind|On", "GW/yr", 2.0, "iamc", DAY)])
    table("sdf_targets", "cell_id long, node_path string, category string, specific string, year int, target double",
          [(1, f"/Reach/Arva/{CAPACITY}", "Power", "Wind", 2020, 1.0), (2, "/Reach/Old", "Power", "Wind", 2020, 1.0),
           (3, "/Reach/Old", "Power", "Wind", 2020, None)])
    table("sdf_intensities", "cell_id long, node_path string, file_year int, category string, specific string, description string, "
          "material_unit string, production_unit string, resource string, intensity double",
          [(1, "/", 0, "Power", "Wind", None, None, None, "steel", 2.0)])
    table("sdf_indicators", "cell_id long, node_path string, file_year int, resource string, indicator string, factor double",
          [(1, "/", 0, "steel", "CO2", 3.0)])
    return root


def test_energy_targets_sum_latest_submissions_per_scenario(spark, folder):
    inputs = Inputs(spark, folder)
    assert rows(inputs.energy_targets(), "scenario", "path", "specific", "year", "target") == [
        ("high", f"/Reach/Arva/{CAPACITY}", "Solar", 2030, 3.0), ("high", f"/Reach/Namba/{CAPACITY}", "Wind", 2030, 4.0),
        ("low", f"/Reach/Arva/{CAPACITY}", "Wind", 2030, 7.0)]
    assert rows(inputs.energy_targets(scenario="low"), "target") == [(7.0,)]
    with pytest.raises(Exception, match="unknown country code: QZ"):
        inputs.energy_targets(strict=True).collect()


def test_assessment_targets_join_all_spellings_of_a_country(spark, folder):
    inputs = Inputs(spark, folder)
    assert rows(inputs.tiam_targets(), "path", "target") == [("/Reach/Arva/M/a-b/Capacity|Electricity", 2000.0)]
    assert rows(inputs.iamc_targets(), "path", "target") == [
        ("/Reach/Arva/M/s/Capacity Additions|Electricity", 1000.0), ("/Reach/Namba/M/s/Capacity Additions|Electricity", 2000.0)]


def test_materials_review_lists_only_differences(spark):
    cell = lambda path, year, resource, value: (path, year, "Power", "Wind", None, None, None, resource, value)
    old = spark.createDataFrame([cell("/", 0, "a", 1.0), cell("/", 0, "a", 1.0), cell("/", 0, "b", 0.0), cell("/", 0, "c", 3.0),
                                 cell("/", 2030, "d", 9.0), cell("/", 0, "e", None)], INTENSITY_SCHEMA)
    new = spark.createDataFrame([cell("/", 0, "a", 1.0), cell("/", 0, "b", 2.0), cell("/", 0, "c", None), cell("/", 0, "d", 4.0)], INTENSITY_SCHEMA)
    assert rows(RV.review_materials_update(old, new), "resource", "status", "old_value", "new_value") == [
        ("b", "changed", 0.0, 2.0), ("c", "removed", 3.0, None), ("d", "added", None, 4.0)]


def test_world_total_is_compared_with_its_countries(spark, folder):
    inputs = Inputs(spark, folder)
    results = A.with_normalised_regions(inputs.table("iam_results"), inputs.normalised_regions)
    # Atlantis is no country, and its unit differs.
    assert rows(RV.world_total_check(results, inputs.table("countries")), "year", "world_value", "country_sum", "n_countries", "difference") == [
        (2030, 4.0, 3.0, 2, 1.0)]
