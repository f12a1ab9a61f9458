"""Column functions, country groups and the technology crosswalk on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tonnage.functions import paths as P
from tonnage.functions import units as U
from tonnage.operators import geography as G
from tonnage.operators import technologies as T


def test_path_functions(spark):
    df = spark.createDataFrame([("/",), ("/a",), ("/a/b c/d, e",)], "path string")
    got = df.select("path", P.depth("path").alias("d"), P.parent("path").alias("p"),
                    P.proper_ancestors("path").alias("a")).collect()
    assert [(r.path, r.d, r.p, list(r.a)) for r in got] == [
        ("/", 0, None, []), ("/a", 1, "/", ["/"]), ("/a/b c/d, e", 3, "/a/b c", ["/", "/a", "/a/b c"])]
    labels = df.select(*[c.alias(n) for n, c in P.split_labels("path").items()]).collect()
    assert labels[2].location == "/a/b c/d, e" and labels[2].model is None
    long = spark.createDataFrame([("/g/c/m/s/p",)], "path string").select(
        *[c.alias(n) for n, c in P.split_labels("path").items()]).first()
    assert (long.location, long.model, long.scenario, long.parameter) == ("/g/c", "m", "s", "p")
    built = spark.createDataFrame([("/", "x"), ("/g", "x")], "a string, b string").select(
        P.build_path("a", "b").alias("p")).collect()
    assert [r.p for r in built] == ["/x", "/g/x"]


def test_units_and_indicator_names(spark):
    df = spark.createDataFrame([("kg/MW",), ("t/km/yr",), ("kg",), (" kg / MW ",)], "u string")
    got = [(r.m, r.p) for r in df.select(U.material_unit(F.col("u")).alias("m"),
                                          U.production_unit(F.col("u")).alias("p")).collect()]
    assert got == [("kg", "MW"), ("t", "km/yr"), ("kg", None), (" kg ", " MW ")]
    names = spark.createDataFrame([("GWP100 (kgCO2e/kg)",), ("Wasser (m³/kg)",), ("Jobs",)], "n string")
    assert [r.u for r in names.select(U.indicator_unit(F.col("n")).alias("u")).collect()] == ["kgCO2e", "m³", "Jobs"]


def countries(spark):
    # Made-up country rows: 'NA' is a real code, one territory has no region, names hold commas and accents.
    data = [("Namibia", "NA", "NAM", "Africa", "Southern Africa", None),
            ("Côte d'Ivoire", "CI", "CIV", "Africa", "Western Africa", None),
            ("Korea, Republic of", "KR", "KOR", "Asia", "Eastern Asia", None),
            ("Antarctica", "AQ", "ATA", None, None, None)]
    return spark.createDataFrame(data, "name string, alpha_2 string, alpha_3 string, region string, "
                                       "sub_region string, intermediate_region string")


def rules(spark):
    data = [(1, "Africa", "region", "Africa", None, None, None),
            (2, "Asia", "sub_region", "Eastern Asia", None, None, None),
            (3, "Asia", "sub_region", "Nowhere Asia", None, None, None),
            (4, "Asia", "country", "Namibia", None, None, None),
            (5, "Africa", "country", "Namibia", None, None, None),
            (6, "Asia", "custom", "Asia Pool", None, "APL", None),
            (7, "__root__", "alias", "General", None, None, "/")]
    return spark.createDataFrame(data, "rule_id int, set_name string, kind string, member string, "
                                       "alpha_2 string, alpha_3 string, path string")


def test_country_groups_paths_and_checks(spark):
    expanded = G.expand_country_sets(rules(spark), countries(spark))
    assert rows(expanded) == rows(spark.createDataFrame(
        [("Africa", "Namibia", "NA", "NAM"), ("Africa", "Côte d'Ivoire", "CI", "CIV"),
         ("Asia", "Korea, Republic of", "KR", "KOR"), ("Asia", "Namibia", "NA", "NAM"),
         ("Asia", "Asia Pool", None, "APL")], "set_name string, name string, alpha_2 string, alpha_3 string"))
    checks = rows(G.check_country_sets(rules(spark), countries(spark), expanded), "check", "set_name", "detail")
    assert checks == [("overlap", "Africa", "Namibia"), ("unknown_member", "Asia", "Nowhere Asia")]
    assert [r.name for r in G.missing_countries(countries(spark), expanded).collect()] == ["Antarctica"]
    with pytest.raises(Exception, match="claimed by two country groups"):
        G.country_paths(expanded).collect()
    clean = expanded.filter(~((F.col("set_name") == "Asia") & (F.col("name") == "Namibia")))
    paths = {(r.identifier_kind, r.identifier): r.path for r in G.country_paths(clean).collect()}
    assert paths[("alpha_2", "NA")] == "/Africa/Namibia"
    assert paths[("alpha_3", "APL")] == "/Asia/Asia Pool"
    locations = spark.createDataFrame([("General",), ("NA",), ("KOR",), ("Atlantis",)], "location string")
    got = {r.location: (r.path, r.matched_by) for r in
           G.resolve_locations(locations, rules(spark), G.country_paths(clean)).collect()}
    assert got == {"General": ("/", "alias"), "NA": ("/Africa/Namibia", "alpha_2"),
                   "KOR": ("/Asia/Korea, Republic of", "alpha_3"), "Atlantis": (None, None)}


def test_region_names_are_normalised_loosely(spark):
    regions = spark.createDataFrame([("  namibia ",), ("civ",), ("Asia Pool",), ("Atlantis",), (None,)], "region string")
    got = {r.region: r.normalised for r in G.normalise_region_names(regions, countries(spark), rules(spark)).collect()}
    assert got == {"  namibia ": "NAM", "civ": "CIV", "Asia Pool": "APL", "Atlantis": "Atlantis"}


def test_crosswalk_last_row_wins_and_prefixes(spark):
    codes = spark.createDataFrame(
        [(1, "a", "E1", "Wind|X", "Wind X", "Wind"), (2, "b", "E1", None, "Wind Y", "Wind"),
         (3, "c", None, "Solar|Z", None, "Solar"), (4, "d", "E2", "Solar|Z", "Solar Z", "Solar")],
        "sheet_row int, code string, energy_variable string, iam_variable string, tech_name string, category string")
    m = {(r.system, r.variable): r.specific for r in T.build_tech_map(codes).collect()}
    assert m == {("energy", "E1"): "Wind Y", ("energy", "E2"): "Solar Z", ("iam", "Wind|X"): "Wind X",
                 ("iam", "Solar|Z"): "Solar Z"}
    df = spark.createDataFrame([("Capacity|Electricity|Wind|X",), ("Capacity|Electricity",),
                                ("Capacity Additions|Electricity|Solar|Z",), ("capacity|electricity|Wind|X",)], "variable string")
    got = [(r.parameter, r.suffix) for r in T.select_variable_prefix(df).collect()]
    assert got == [("Capacity|Electricity", "Wind|X"), ("Capacity Additions|Electricity", "Solar|Z")]
    with pytest.raises(ValueError):
        T.select_variable_prefix(df, ["Capacity", "Capacity|Electricity"])
