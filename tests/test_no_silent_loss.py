"""Jobs report or refuse what they can't keep; all rows are made up for the tests."""

import os

import pytest
from tonnage.sinks import storage
from tonnage.sources.files import FILE_PATTERN
from tonnage.sources.raw import read_raw_csv

INTENSITIES = [("/", 0, "Wind", "On", "steel", 2.0), ("/", 0, "Sun", "Roof", "steel", 3.0)]
FACTORS = [("/", 0, "steel", "CO2 (kg/kg)", 1.5)]


def test_only_targets_csv_holds_targets():
    assert FILE_PATTERN.match("targets.csv") and FILE_PATTERN.match("intensities_2030.csv")
    assert not FILE_PATTERN.match("targets_2030.csv")


@pytest.mark.parametrize("title", ["", "An export\n"])
def test_raw_files_with_different_headers_keep_every_column(spark, scratch, title):
    for name, text in (("a", "x,y\n1,2\n"), ("b", "y,z\n3,4\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(title + text)
    rows = read_raw_csv(spark, scratch, numeric=["y"], skip_lines=title.count("\n")).select("x", "y", "z").collect()
    assert {tuple(r) for r in rows} == {("1", 2.0, None), (None, 3.0, "4")}


def test_a_refused_rename_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        storage.rename(spark, f"{scratch}/missing", f"{scratch}/there")


def test_findings_are_written_in_full(spark, scratch):
    storage.write_findings(spark.range(25), f"{scratch}/findings", "made-up findings")
    assert spark.read.parquet(f"{scratch}/findings").count() == 25
