"""Raw CSV exports, user-supplied sources and partitioned output."""

import os

import pytest

from conftest import rows
from test_small_trees import world_tree
from tonnage.operators.calculate import MaterialModel
from tonnage.sources import raw


def test_raw_csv_with_title_line_and_sniffed_separator(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Made-up materials sheet: a title line, then a header with spaces and a blank cell.
    with open(os.path.join(folder, "materials.csv"), "w") as f:
        f.write("Material intensities\nTechnology name;Location;steel;copper\nWind X;General;1.5;\nSolar Y;NA;2;0\n")
    df = raw.read_raw_csv(spark, folder, numeric=["steel", "copper"], skip_lines=1)
    assert rows(df) == [("Solar Y", "NA", 2.0, 0.0), ("Wind X", "General", 1.5, None)]
    plain = os.path.join(scratch, "plain")
    os.makedirs(plain)
    with open(os.path.join(plain, "a.csv"), "w") as f:
        f.write("model|region|y2020\nM|NA|3.5\nM|B|x\n")
    got = raw.read_raw_csv(spark, plain, numeric=["y2020"])
    assert rows(got) == [("M", "B", None), ("M", "NA", 3.5)]


def test_user_sources_are_checked(spark):
    tree = world_tree(spark)
    checked = raw.tree_from_sources(tree.targets, tree.intensities, tree.indicators)
    assert rows(MaterialModel(checked).demand) == rows(MaterialModel(tree).demand)
    with pytest.raises(ValueError, match="lacks columns"):
        raw.check_source(tree.targets.drop("year"), "targets")
