"""Country groups, tree paths of countries and location look-ups.

The country table and the group rules are small lookup tables (one row per
country, one per rule); they are broadcast behind a row-count check.  The
tables they are joined to (model results, databases) are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnage.operators.joins import broadcast_if_small

REGION_KINDS = ("region", "sub_region", "intermediate_region")
IDENTIFIER_KINDS = ("name", "alpha_2", "alpha_3")
ROOT_SET = "__root__"


def _fold(col: F.Column | str) -> F.Column:
    """Trimmed, case-folded text for loose matching."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def expand_country_sets(country_sets: DataFrame, countries: DataFrame) -> DataFrame:
    """(set_name, name, alpha_2, alpha_3) for each group member, pseudo-countries included."""
    rules = country_sets.select("set_name", "kind", "member", "alpha_2", "alpha_3")
    c = countries.select("name", "alpha_2", "alpha_3", *REGION_KINDS)
    by_region = c.select(
        "name", "alpha_2", "alpha_3",
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("member")) for k in REGION_KINDS])).alias("r"),
    ).select("name", "alpha_2", "alpha_3", "r.kind", "r.member").filter(F.col("member").isNotNull())
    by_name = c.select("name", "alpha_2", "alpha_3", F.lit("country").alias("kind"), F.col("name").alias("member"))
    country_members = broadcast_if_small(by_region.unionByName(by_name))
    members = rules.filter(F.col("kind").isin(*REGION_KINDS, "country")).select("set_name", "kind", "member").join(
        country_members, ["kind", "member"]).select("set_name", "name", "alpha_2", "alpha_3")
    custom = rules.filter(F.col("kind") == "custom").select(
        "set_name", F.col("member").alias("name"), "alpha_2", "alpha_3")
    both = members.unionByName(custom)
    return both.groupBy("set_name", "name").agg(F.min("alpha_2").alias("alpha_2"), F.min("alpha_3").alias("alpha_3"))


def set_path(set_name: F.Column, name: F.Column) -> F.Column:
    """'/<set>/<name>', or '/<name>' for the root set."""
    return F.when(set_name == ROOT_SET, F.concat(F.lit("/"), name)).otherwise(
        F.concat(F.lit("/"), set_name, F.lit("/"), name))


def country_paths(expanded: DataFrame) -> DataFrame:
    """(identifier_kind, identifier, path) for every name, alpha-2 and alpha-3 code.

    An identifier claimed by two groups fails the job.
    """
    ids = expanded.select(
        set_path(F.col("set_name"), F.col("name")).alias("path"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).alias("v")) for k in IDENTIFIER_KINDS])).alias("i"),
    ).select(F.col("i.k").alias("identifier_kind"), F.col("i.v").alias("identifier"), "path").filter(
        F.col("identifier").isNotNull())
    grouped = ids.groupBy("identifier_kind", "identifier").agg(
        F.min("path").alias("path"), F.count_distinct("path").alias("n"))
    message = F.concat(F.lit("identifier claimed by two country groups: "), F.col("identifier_kind"),
                       F.lit(" "), F.col("identifier"))
    return grouped.select("identifier_kind", "identifier",
                          F.when(F.col("n") > 1, F.raise_error(message)).otherwise(F.col("path")).alias("path"))


def location_lookup(country_sets: DataFrame, paths: DataFrame) -> DataFrame:
    """(identifier, path, matched_by, priority): aliases first, then name, alpha-2, alpha-3."""
    aliases = country_sets.filter(F.col("kind") == "alias").select(
        F.col("member").alias("identifier"), "path", F.lit("alias").alias("matched_by"), F.lit(0).alias("priority"))
    order = F.when(F.col("identifier_kind") == "name", 1).when(F.col("identifier_kind") == "alpha_2", 2).otherwise(3)
    codes = paths.select("identifier", "path", F.col("identifier_kind").alias("matched_by"), order.alias("priority"))
    return aliases.unionByName(codes)


def resolve_locations(locations: DataFrame, country_sets: DataFrame, paths: DataFrame, column: str = "location") -> DataFrame:
    """(location, path, matched_by) for each distinct location; nulls where nothing matches."""
    lookup = location_lookup(country_sets, paths)
    best = lookup.groupBy("identifier").agg(
        F.min(F.struct("priority", "path", "matched_by")).alias("b")
    ).select(F.col("identifier").alias(column), F.col("b.path").alias("path"), F.col("b.matched_by").alias("matched_by"))
    distinct = locations.select(column).filter(F.col(column).isNotNull()).distinct()
    return distinct.join(broadcast_if_small(best), column, "left")


def normalise_region_names(regions: DataFrame, countries: DataFrame, country_sets: DataFrame,
                           column: str = "region") -> DataFrame:
    """(region, normalised): alpha-3 (or alpha-2 without one) when the text names a country."""
    real = countries.select("name", "alpha_2", "alpha_3")
    custom = country_sets.filter(F.col("kind") == "custom").select(F.col("member").alias("name"), "alpha_2", "alpha_3")
    entities = real.withColumn("src", F.lit(0)).unionByName(custom.withColumn("src", F.lit(1)))
    code = F.coalesce(F.col("alpha_3"), F.col("alpha_2"))
    keys = entities.select(
        code.alias("code"), "src",
        F.explode(F.array(
            F.struct(_fold("name").alias("k"), F.lit(0).alias("p")),
            F.struct(_fold("alpha_3").alias("k"), F.lit(1).alias("p")),
            F.struct(_fold("alpha_2").alias("k"), F.lit(2).alias("p")),
        )).alias("e"),
    ).select(F.col("e.k").alias("k"), "code", F.struct("e.p", "src", "code").alias("rank")).filter(F.col("k").isNotNull())
    best = keys.groupBy("k").agg(F.min("rank").alias("rank")).select("k", F.col("rank.code").alias("code"))
    distinct = regions.select(column).filter(F.col(column).isNotNull()).distinct()
    return distinct.join(broadcast_if_small(best), _fold(F.col(column)) == F.col("k"), "left").select(
        column, F.coalesce(F.col("code"), F.col(column)).alias("normalised"))


def missing_countries(countries: DataFrame, expanded: DataFrame) -> DataFrame:
    """Countries that belong to no group."""
    return countries.select("name", "alpha_2", "alpha_3").join(expanded.select("name"), "name", "left_anti")


def check_country_sets(country_sets: DataFrame, countries: DataFrame, expanded: DataFrame) -> DataFrame:
    """Rules naming no existing region or country, and names placed in two groups."""
    rules = country_sets.filter(F.col("kind").isin(*REGION_KINDS, "country"))
    known = countries.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("member")) for k in REGION_KINDS],
                          F.struct(F.lit("country").alias("kind"), F.col("name").alias("member")))).alias("r")
    ).select("r.kind", "r.member").filter(F.col("member").isNotNull()).distinct()
    unknown = rules.join(broadcast_if_small(known), ["kind", "member"], "left_anti").select(
        F.lit("unknown_member").alias("check"), F.lit("error").alias("severity"), "set_name",
        F.col("member").alias("detail")).distinct()
    overlap = expanded.groupBy("name").agg(
        F.count_distinct("set_name").alias("n"), F.min("set_name").alias("set_name")
    ).filter(F.col("n") > 1).select(
        F.lit("overlap").alias("check"), F.lit("error").alias("severity"), "set_name", F.col("name").alias("detail"))
    return unknown.unionByName(overlap)


def suggest_names(unplaced: DataFrame, paths: DataFrame, country_sets: DataFrame) -> DataFrame:
    """The closest known name for every location that no tree node stands for: (source, value, n_rows, suggestion, distance).

    ``distance`` counts the characters to insert, delete or replace, case and
    surrounding spaces aside; equal distances go to the smallest name.  Names of
    aliases are known to the materials database only.  The known names are a
    lookup list, so each value is compared with all of them where it stands.
    """
    names = paths.filter("identifier_kind = 'name'").select(F.col("identifier").alias("name"), F.lit(False).alias("alias")).unionByName(
        country_sets.filter("kind = 'alias'").select(F.col("member").alias("name"), F.lit(True).alias("alias")))
    known = names.agg(F.collect_set(F.struct("name", _fold("name").alias("folded"), "alias"))).scalar()
    listed = unplaced.select("source", "value", "n_rows", _fold("value").alias("folded"), known.alias("known"))
    usable = F.filter("known", lambda n: ~n["alias"] | (F.col("source") == "material_db"))
    closest = F.array_min(F.transform(usable, lambda n: F.struct(F.levenshtein("folded", n["folded"]).alias("distance"), n["name"].alias("name"))))
    return listed.select("source", "value", "n_rows", closest["name"].alias("suggestion"), closest["distance"].alias("distance"))
