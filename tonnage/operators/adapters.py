"""Input adapters: turn raw model exports and databases into canonical cells.

materials database  -> base intensity cells routed by location
factor sheet        -> root base indicator cells
energy-model export -> target cells at '/<group>/<country>/<parameter>'
TIAM / IAMC exports -> target cells at '/<group>/<country>/<model>/<scenario>/<parameter>'
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tonnage.functions import paths as P
from tonnage.functions import units as U
from tonnage.operators import technologies as T
from tonnage.operators.joins import broadcast_if_small
from tonnage.operators.upsert import latest_rows

# Columns of the materials database that are bookkeeping, not intensities.
MATERIALS_BOOKKEEPING = (
    "row_no", "total", "comments", "data_collection_responsible", "data_collection_date",
    "updated_data_collection_responsible", "updated_on", "technology_primary_purpose",
)
MATERIALS_KEYS = ("technology_category", "technology_name", "technology_description", "units", "location")


def material_columns(material_db: DataFrame) -> list[str]:
    """The numeric material columns of a materials database, in table order."""
    skip = set(MATERIALS_BOOKKEEPING) | set(MATERIALS_KEYS)
    return [f.name for f in material_db.schema.fields if f.name not in skip and isinstance(f.dataType, NumericType)]


def split_units(material_db: DataFrame) -> DataFrame:
    """(units, material_unit, production_unit) for every distinct non-null unit text."""
    u = F.col("units")
    return material_db.select("units").filter(u.isNotNull()).distinct().select(
        "units", U.material_unit(u).alias("material_unit"), U.production_unit(u).alias("production_unit"))


def materials_db_intensities(material_db: DataFrame, locations: DataFrame, strict: bool = False) -> DataFrame:
    """Base intensity cells, one per node, technology and material column, null cells kept.

    ``locations`` is the (location, path, matched_by) table of
    ``geography.resolve_locations``.  Of several rows for one node and
    technology the one with the greatest ``row_no`` counts, blanks included.
    Rows with an unplaceable location are left to ``unplaced_materials``;
    with ``strict`` they fail the job.
    """
    materials = material_columns(material_db)
    u, path = F.col("units"), F.col("path")
    routed = material_db.join(broadcast_if_small(locations.select("location", "path")), "location", "left")
    if strict:
        routed = routed.withColumn("path", F.when(
            path.isNull(), F.raise_error(F.concat(F.lit("unknown location: "), F.col("location")))).otherwise(path))
    newest = routed.filter(path.isNotNull()).groupBy(
        "path", F.col("technology_category").alias("category"), F.col("technology_name").alias("specific"),
    ).agg(F.max(F.struct("row_no", F.col("technology_description").alias("description"), "units", *materials)).alias("row"))
    return newest.select("path", "category", "specific", "row.*").select(
        "path", F.lit(0).alias("file_year"), "category", "specific", "description",
        U.material_unit(u).alias("material_unit"), U.production_unit(u).alias("production_unit"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("resource"), F.col(m).cast("double").alias("intensity"))
                           for m in materials])))


def unplaced_materials(material_db: DataFrame, locations: DataFrame) -> DataFrame:
    """The whole rows of the materials database whose location names no node."""
    placed = locations.filter(F.col("path").isNotNull()).select("location")
    return material_db.join(broadcast_if_small(placed), "location", "left_anti").select(*material_db.columns)


def materials_factor_import(material_factors: DataFrame) -> DataFrame:
    """Root base indicator cells; a material with any missing factor is dropped whole."""
    rows = material_factors.select(F.col("material_code").alias("resource"), "indicator", "value").distinct()
    complete = rows.groupBy("resource").agg((F.count("value") == F.count(F.lit(1))).alias("ok")).filter("ok")
    return rows.join(complete, "resource", "left_semi").select(
        F.lit("/").alias("path"), F.lit(0).alias("file_year"), "resource", "indicator",
        F.col("value").cast("double").alias("factor"))


def unpivot_iam_results(iam_results: DataFrame) -> DataFrame:
    """(row_id, year, value) per non-null year cell, values scaled to the model's units."""
    fmt, unit = F.col("source_format"), F.col("unit")
    scale = (F.when(fmt == "tiam", U.unit_scale(unit, U.TIAM_UNIT_SCALE))
             .when(fmt == "iamc", U.unit_scale(unit, U.IAMC_UNIT_SCALE)).otherwise(F.lit(1.0)))
    long = U.unpivot_years(iam_results.withColumn("_scale", scale), ["row_id", "_scale"])
    return long.filter(F.col("value").isNotNull()).select(
        "row_id", F.col("year").cast("int").alias("year"), (F.col("value") * F.col("_scale")).alias("value"))


def _summed(submissions: DataFrame, series: list[str], keys: list[str]) -> DataFrame:
    """One target per key and year column: the sum of each series' latest submission over the variables that map to the technology.

    Years stay columns until they are summed, so that each submission moves as one row.
    """
    years = U.year_columns(submissions.columns)
    used = dict.fromkeys([*series, *keys, "scale", "submitted_at", "row_id", *[c for c, _ in years]])
    sums = latest_rows(submissions.select(*used), series).groupBy(*keys).agg(
        *[F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) * F.col("scale")).alias(c) for c, _ in years])
    return U.unpivot_years(sums, keys, value="target").select(*keys, F.col("year").cast("int").alias("year"), "target")


def usable(submissions: DataFrame) -> DataFrame:
    """Submitted rows that are complete and have a technology and a tree node."""
    return submissions.filter("complete AND category IS NOT NULL AND path IS NOT NULL")


def _country(column: str = "country") -> Column:
    """Energy models write NM for the country coded NA."""
    return F.when(F.col(column) == "NM", F.lit("NA")).otherwise(F.col(column)).alias(column)


#: What tells the series of the energy model and of assessment models apart; of their submissions only one counts.
ENERGY_SERIES, IAM_SERIES = ["scenario", "country", "variable"], ["path", "variable"]


def energy_submissions(capacity_results: DataFrame, tech_map: DataFrame, country_paths: DataFrame,
                       parameters: Sequence[str] = T.ENERGY_PARAMETERS) -> DataFrame:
    """All rows submitted for the parameters, with technology and path where these are known, and whether they are ``complete``."""
    params = T.check_parameters(parameters, prefixes=False)
    whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in capacity_results.columns])
    rows = capacity_results.filter(F.col("parameter").isin(params)).withColumns(
        {"complete": whole, "scale": F.lit(1.0), "country": _country()})
    alpha2 = broadcast_if_small(country_paths.filter(F.col("identifier_kind") == "alpha_2").select(
        F.col("identifier").alias("country"), F.col("path").alias("country_path")))
    mapped = rows.join(T.tech_map_for(tech_map, "energy"), "variable", "left").join(alpha2, "country", "left")
    path = F.when(F.col("country_path").isNotNull(), P.build_path(F.col("country_path"), F.col("parameter")))
    return mapped.withColumn("path", path).drop("country_path")


def energy_model_targets(capacity_results: DataFrame, tech_map: DataFrame, country_paths: DataFrame,
                         parameters: Sequence[str] = T.ENERGY_PARAMETERS, scenario: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Target cells at '<country path>/<parameter>' from energy-model capacity results.

    Scenarios share their paths, so ``scenario`` is part of the key.  The
    latest submission of a series counts.  Rows of unknown countries are left
    to ``unknown_countries``; with ``strict`` they fail the job.
    """
    rows = energy_submissions(capacity_results, tech_map, country_paths, parameters)
    if scenario is not None:
        rows = rows.filter(F.col("scenario") == scenario)
    if strict:
        message = F.concat(F.lit("unknown country code: "), F.col("country"))
        rows = rows.filter("complete AND category IS NOT NULL").withColumn("path", F.coalesce("path", F.raise_error(message).cast("string")))
    return _summed(usable(rows), ENERGY_SERIES, ["scenario", "path", "category", "specific"])


def unknown_countries(capacity_results: DataFrame, country_paths: DataFrame) -> DataFrame:
    """(value, n_rows) of energy-model country codes that no group holds."""
    alpha2 = country_paths.filter(F.col("identifier_kind") == "alpha_2").select(F.col("identifier").alias("value"))
    return capacity_results.groupBy(_country().alias("value")).agg(F.count(F.lit(1)).alias("n_rows")).join(
        broadcast_if_small(alpha2), "value", "left_anti")


def _iam_submissions(rows: DataFrame, tech_map: DataFrame, country_paths: DataFrame,
                     parameters: Sequence[str], scale: dict[str, float]) -> DataFrame:
    rows = T.select_variable_prefix(rows, parameters).withColumns({
        "complete": F.col("region").isNotNull() & F.col("scenario").isNotNull() & F.col("model").isNotNull(),
        "scale": U.unit_scale(F.col("unit"), scale)})
    codes = broadcast_if_small(country_paths.filter(F.col("identifier_kind").isin("alpha_2", "alpha_3")).groupBy(
        F.col("identifier").alias("region")).agg(F.min("path").alias("country_path")))
    # A slash within a name would add a level to the tree.
    segment = lambda name: F.translate(name, "/", "-")
    path = F.when(F.col("country_path").isNotNull() & F.col("complete"), P.build_path(
        F.col("country_path"), segment("model"), segment("scenario"), F.col("parameter")))
    techs = T.tech_map_for(tech_map, "iam").withColumnRenamed("variable", "suffix")
    return rows.join(techs, "suffix", "left").join(codes, "region", "left").withColumn("path", path).drop("country_path")


def tiam_submissions(iam_results: DataFrame, tech_map: DataFrame, country_paths: DataFrame,
                     parameters: Sequence[str] = T.TIAM_PARAMETERS) -> DataFrame:
    """All TIAM-format rows submitted for the parameters; see ``energy_submissions``."""
    return _iam_submissions(iam_results.filter(F.col("source_format") == "tiam"), tech_map, country_paths, parameters, U.TIAM_UNIT_SCALE)


def tiam_targets(iam_results: DataFrame, tech_map: DataFrame, country_paths: DataFrame,
                 parameters: Sequence[str] = T.TIAM_PARAMETERS) -> DataFrame:
    """Target cells from TIAM-format rows; unknown regions are left to ``unknown_regions``."""
    return iam_targets(tiam_submissions(iam_results, tech_map, country_paths, parameters))


def iam_targets(submissions: DataFrame) -> DataFrame:
    """Sum the latest submission of each variable at a path by technology."""
    return _summed(usable(submissions), IAM_SERIES, ["path", "category", "specific"])


def with_normalised_regions(iam_results: DataFrame, normalised: DataFrame) -> DataFrame:
    """The rows with free-text regions replaced by country codes where they name a country."""
    norm = broadcast_if_small(normalised.select("region", "normalised"))
    return iam_results.join(norm, "region", "left").withColumn(
        "region", F.coalesce(F.col("normalised"), F.col("region"))).drop("normalised")


def iamc_submissions(iam_results: DataFrame, tech_map: DataFrame, country_paths: DataFrame, normalised: DataFrame,
                     parameters: Sequence[str] = T.IAMC_PARAMETERS) -> DataFrame:
    """All IAMC-format rows submitted for the parameters, free-text regions normalised to codes first."""
    rows = with_normalised_regions(iam_results.filter(F.col("source_format") == "iamc"), normalised)
    return _iam_submissions(rows, tech_map, country_paths, parameters, U.IAMC_UNIT_SCALE)


def iamc_targets(iam_results: DataFrame, tech_map: DataFrame, country_paths: DataFrame, normalised: DataFrame,
                 parameters: Sequence[str] = T.IAMC_PARAMETERS) -> DataFrame:
    """Target cells from IAMC-format rows."""
    return iam_targets(iamc_submissions(iam_results, tech_map, country_paths, normalised, parameters))


def unknown_regions(iam_results: DataFrame, country_paths: DataFrame, normalised: DataFrame) -> DataFrame:
    """(value, n_rows) of model regions that are no alpha-2 or alpha-3 code after normalisation."""
    codes = country_paths.filter(F.col("identifier_kind").isin("alpha_2", "alpha_3")).select(
        F.col("identifier").alias("normalised")).distinct()
    counted = iam_results.filter(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.join(broadcast_if_small(normalised), "region").join(
        broadcast_if_small(codes), "normalised", "left_anti").select(F.col("region").alias("value"), "n_rows")
