"""Crosswalk from model variables to technologies, and variable prefixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnage.operators.joins import broadcast_if_small

# Default parameter prefixes of the assessment-model formats.
IAM_PARAMETERS = ("Capacity|Electricity", "Capacity Additions|Electricity")
TIAM_PARAMETERS = ("Capacity|Electricity",)
IAMC_PARAMETERS = ("Capacity Additions|Electricity",)
# Default parameter of the energy-system model results.
ENERGY_PARAMETERS = ("Power Generation Capacity (Aggregate)",)

SYSTEM_COLUMNS = {"energy": "energy_variable", "iam": "iam_variable"}


def check_parameters(parameters: Sequence[str], prefixes: bool) -> list[str]:
    """The parameter list must be non-empty; as prefixes, none may be a prefix of another."""
    params = list(parameters)
    if not params:
        raise ValueError("at least one parameter is required")
    if prefixes:
        for a in params:
            for b in params:
                if a != b and b.startswith(a):
                    raise ValueError(f"parameter {a!r} is a prefix of {b!r}")
    return params


def build_tech_map(tech_codes: DataFrame) -> DataFrame:
    """(system, variable, category, specific): the row with the greatest sheet_row wins per code."""
    parts = []
    for system, column in SYSTEM_COLUMNS.items():
        parts.append(tech_codes.select(
            F.lit(system).alias("system"), F.col(column).alias("variable"), "sheet_row",
            F.col("category"), F.col("tech_name").alias("specific")))
    rows = parts[0].unionByName(parts[1]).na.drop(subset=["variable", "category", "specific"])
    return rows.groupBy("system", "variable").agg(
        F.max_by(F.struct("category", "specific"), "sheet_row").alias("t")
    ).select("system", "variable", "t.category", "t.specific")


def tech_map_for(tech_map: DataFrame, system: str) -> DataFrame:
    return broadcast_if_small(tech_map.filter(F.col("system") == system).select("variable", "category", "specific"))


def select_variable_prefix(df: DataFrame, parameters: Sequence[str] = IAM_PARAMETERS,
                           column: str = "variable") -> DataFrame:
    """Keep rows whose variable starts with ``prefix + '|'``; add ``parameter`` and ``suffix``."""
    params = check_parameters(parameters, prefixes=True)
    v = F.col(column)
    parameter = F.lit(None).cast("string")
    for p in reversed(params):
        parameter = F.when(v.startswith(p + "|"), F.lit(p)).otherwise(parameter)
    out = df.withColumn("parameter", parameter).filter(F.col("parameter").isNotNull())
    return out.withColumn("suffix", F.expr(f"substring(`{column}`, length(parameter) + 2)"))


def map_technologies(df: DataFrame, tech_map: DataFrame, system: str, column: str) -> DataFrame:
    """Replace ``column`` by (category, specific); rows without a mapping are dropped."""
    m = tech_map_for(tech_map, system).withColumnRenamed("variable", column)
    return df.join(m, column)


def unmapped_variables(iam_results: DataFrame, capacity_results: DataFrame, tech_map: DataFrame,
                       iam_parameters: Sequence[str] = IAM_PARAMETERS) -> DataFrame:
    """Variables without a technology, per source, with the number of source rows."""
    energy = capacity_results.groupBy("variable").agg(F.count(F.lit(1)).alias("n_rows")).join(
        tech_map_for(tech_map, "energy"), "variable", "left_anti").select(
        F.lit("capacity_results").alias("source"), "variable", "n_rows")
    suffixes = select_variable_prefix(iam_results.select("variable"), iam_parameters)
    iam = suffixes.groupBy(F.col("suffix").alias("variable")).agg(F.count(F.lit(1)).alias("n_rows")).join(
        tech_map_for(tech_map, "iam"), "variable", "left_anti").select(
        F.lit("iam_results").alias("source"), "variable", "n_rows")
    return energy.unionByName(iam)
