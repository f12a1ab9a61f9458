"""The data-quality report: every finding of a load and run in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnage.operators import geography as G
from tonnage.operators import technologies as T
from tonnage.operators import validation as V
from tonnage.plans.catalog import Inputs
from tonnage.plans.run import tree_findings
from tonnage.sinks import storage


def quality_findings(inputs: Inputs) -> DataFrame:
    """(check, severity, path, detail) for all checks; ``detail`` is each finding's key as text."""
    m = inputs.model
    tree = inputs.tree
    dup = V.duplicate_targets(tree.targets).select(
        F.lit("duplicate_targets").alias("check"), F.lit("error").alias("severity"), "path",
        F.concat_ws(" | ", F.concat_ws("/", "category", "specific"), F.col("year").cast("string")).alias("detail"))
    sets = G.check_country_sets(inputs.table("country_sets"), inputs.table("countries"), inputs.expanded_sets).select(
        F.lit("check_country_sets").alias("check"), "severity", G.set_path(F.col("set_name"), F.lit("")).alias("path"),
        F.concat_ws(" | ", "check", "detail").alias("detail"))
    unknown = inputs.unplaced_locations.select(
        F.lit("unknown_locations").alias("check"), "severity", F.col("source").alias("path"),
        F.col("value").alias("detail"))
    unmapped = T.unmapped_variables(inputs.table("iam_results"), inputs.table("capacity_results"), inputs.tech_map).select(
        F.lit("unmapped_variables").alias("check"), F.lit("warning").alias("severity"), F.col("source").alias("path"),
        F.col("variable").alias("detail"))
    mismatched = V.mismatched_resources(m.intensity_resources, m.factor_resources).select(
        F.lit("mismatched_resources").alias("check"), F.lit("warning").alias("severity"),
        F.explode("paths").alias("path"),
        F.concat(F.lit("only intensities: "), F.array_join("only_intensities", ", "),
                 F.lit("; only factors: "), F.array_join("only_factors", ", ")).alias("detail"))
    non_leaf = V.non_leaf_targets(tree).select(
        F.lit("non_leaf_targets").alias("check"), F.lit("warning").alias("severity"), "path",
        F.lit("targets on a node with children are ignored").alias("detail"))
    return (tree_findings(m).unionByName(dup).unionByName(sets).unionByName(unknown).unionByName(unmapped)
            .unionByName(mismatched).unionByName(non_leaf).distinct())


def write_quality_report(inputs: Inputs, dest: str, strict: bool = True) -> DataFrame:
    """Write the report, then fail when it holds an error, unless ``strict`` is off."""
    written = storage.write_once(quality_findings(inputs), dest)
    if strict:
        V.raise_on_errors(written, what="quality report")
    return written
