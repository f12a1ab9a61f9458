"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame.  Jobs that also
validate and write (a full run, exports) are in ``tonnage.plans.run`` and
``tonnage.sinks``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnage.functions import paths as P
from tonnage.functions import units as U
from tonnage.operators import adapters as A
from tonnage.operators import audits as AU
from tonnage.operators import geography as G
from tonnage.operators import hierarchy as H
from tonnage.operators import metadata as M
from tonnage.operators import reports as R
from tonnage.operators import reviews as RV
from tonnage.operators import technologies as T
from tonnage.operators import upsert as UP
from tonnage.plans.catalog import Inputs
from tonnage.plans.quality import write_quality_report
from tonnage.sinks import storage
from tonnage.sinks.versions import merge_submissions


def _m(spark: SparkSession, root: str):
    return Inputs.shared(spark, root).model


# --- the stored tree ------------------------------------------------------------

def leaf_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Leaves of the stored tree with their sorted target years and number of targeted techs."""
    m = _m(spark, root)
    return m.leaf_target_cells.groupBy("path").agg(
        F.sort_array(F.collect_set("year")).alias("years"),
        F.count_distinct("category", "specific").alias("n_techs"))


def node_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every node with each proper ancestor and their distance."""
    return H.node_ancestors(H.node_table(Inputs.shared(spark, root).tree))


def read_stored_cells(spark: SparkSession, root: str) -> DataFrame:
    """All stored cells in one long table; cells repeated exactly count once."""
    tree = Inputs.shared(spark, root).tree
    null = F.lit(None).cast("string")
    t = tree.targets.select(F.lit("target").alias("kind"), "path", "year", "category", "specific",
                            null.alias("resource"), null.alias("indicator"), F.col("target").alias("value"))
    i = tree.intensities.select(F.lit("intensity").alias("kind"), "path", F.col("file_year").alias("year"),
                                "category", "specific", "resource", null.alias("indicator"),
                                F.col("intensity").alias("value"))
    f = tree.indicators.select(F.lit("factor").alias("kind"), "path", F.col("file_year").alias("year"),
                               null.alias("category"), null.alias("specific"), "resource", "indicator",
                               F.col("factor").alias("value"))
    return t.unionByName(i).unionByName(f).distinct()


def path_tree(spark: SparkSession, root: str) -> DataFrame:
    """Prefix tree of all leaf paths: depth, number of children and leaf flag per node."""
    leaves = _m(spark, root).leaves
    nodes = leaves.select(F.explode(P.ancestors_or_self("path")).alias("a")).select(
        F.col("a.ancestor").alias("node")).distinct()
    children = nodes.select(P.parent("node").alias("node")).filter(F.col("node").isNotNull()).groupBy(
        "node").agg(F.count(F.lit(1)).alias("n_children"))
    flagged = leaves.select(F.col("path").alias("node"), F.lit(True).alias("is_leaf"))
    return nodes.join(children, "node", "left").join(flagged, "node", "left").select(
        "node", P.depth("node").alias("depth"), F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.coalesce("is_leaf", F.lit(False)).alias("is_leaf"))


def common_ancestor(spark: SparkSession, root: str) -> DataFrame:
    """Each leaf path relative to the lowest common ancestor of all leaves.

    The common prefix of all segment arrays is the common prefix of their
    lexicographic minimum and maximum, computed in one global aggregation and
    used as a scalar subquery.
    """
    leaves = _m(spark, root).leaves.select("path", P.segments("path").alias("segs"))
    bounds = leaves.agg(F.min("segs").alias("lo"), F.max("segs").alias("hi"))
    n_common = F.aggregate(
        F.zip_with("lo", "hi", lambda a, b: a == b), F.struct(F.lit(True).alias("run"), F.lit(0).alias("n")),
        lambda acc, eq: F.struct((acc["run"] & F.coalesce(eq, F.lit(False))).alias("run"),
                                 (acc["n"] + F.when(acc["run"] & F.coalesce(eq, F.lit(False)), 1).otherwise(0)).alias("n")),
    )["n"]
    prefix = bounds.select(F.slice("lo", F.lit(1), n_common).alias("p")).scalar()
    anc = F.when(F.size(prefix) == 0, F.lit("/")).otherwise(F.concat(F.lit("/"), F.array_join(prefix, "/")))
    rel = F.array_join(F.slice("segs", F.size(prefix) + 1, F.greatest(F.size("segs") - F.size(prefix), F.lit(0))), "/")
    return leaves.select("path", anc.alias("ancestor"), rel.alias("relative"))


def split_path_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each leaf path split into location, model, scenario and parameter."""
    labels = P.split_labels("path")
    return _m(spark, root).leaves.select("path", *[c.alias(n) for n, c in labels.items()])


def year_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each leaf's target years with its first year."""
    return _m(spark, root).grid


# --- inheritance and resolution ----------------------------------------------

def inherit_intensities(spark: SparkSession, root: str) -> DataFrame:
    """Every declared intensity key of every leaf, resolved to the deepest non-null value."""
    return _m(spark, root).inherited_intensities


def inherit_factors(spark: SparkSession, root: str) -> DataFrame:
    """Every declared factor key of every leaf, resolved to the deepest non-null value."""
    return _m(spark, root).inherited_factors


def common_resources(spark: SparkSession, root: str) -> DataFrame:
    """Per leaf, resources that both intensity and factor cells declare on its path."""
    return _m(spark, root).common_resources


def rebase_base_year(spark: SparkSession, root: str) -> DataFrame:
    """Inherited base intensities placed at each leaf's first target year."""
    return _m(spark, root).rebased


def resolve_intensities(spark: SparkSession, root: str) -> DataFrame:
    """Dense intensities per leaf, grid year, targeted tech and common resource."""
    return _m(spark, root).resolved_intensities


def resolve_factors(spark: SparkSession, root: str) -> DataFrame:
    """Dense impact factors per leaf, grid year, common resource and indicator."""
    return _m(spark, root).resolved_factors


def resolved_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Targets, intensities and factors of every leaf-year in one long table."""
    return _m(spark, root).resolved_inputs


# --- run results and reports ----------------------------------------------------


def material_impacts(spark: SparkSession, root: str) -> DataFrame:
    """Impact of every material demand per indicator."""
    return _m(spark, root).impacts


def demand_over_years(spark: SparkSession, root: str) -> DataFrame:
    return R.demand_over_years(_m(spark, root).demand)


def demand_by_tech(spark: SparkSession, root: str) -> DataFrame:
    return R.demand_by_tech(_m(spark, root).demand)


def demand_by_resource(spark: SparkSession, root: str) -> DataFrame:
    return R.demand_by_resource(_m(spark, root).demand)


def impact_over_years(spark: SparkSession, root: str) -> DataFrame:
    return R.impact_over_years(_m(spark, root).resource_impacts)


def impact_by_tech(spark: SparkSession, root: str) -> DataFrame:
    return R.impact_by_tech(_m(spark, root).impacts)


def impact_by_resource(spark: SparkSession, root: str) -> DataFrame:
    return R.impact_by_resource(_m(spark, root).resource_impacts)


def active_materials(spark: SparkSession, root: str) -> DataFrame:
    return R.active_materials(_m(spark, root).demand)


def rank_materials(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_materials(_m(spark, root).demand)


def co2_by_material_year(spark: SparkSession, root: str) -> DataFrame:
    """CO2 per leaf, year and material, summed over technologies."""
    return R.co2_by_material_year(_m(spark, root).resource_impacts)


def result_catalog(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return R.result_catalog(m.demand_keys, m.impact_keys, m.grid)


def slice_results(spark: SparkSession, root: str, years=None, paths=None, indicator=None) -> DataFrame:
    return R.slice_results(_m(spark, root).results, years, paths, indicator)


def scenario_material_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.scenario_material_totals(_m(spark, root).demand)


def scenario_spread(spark: SparkSession, root: str) -> DataFrame:
    return R.scenario_spread(_m(spark, root).demand)


def group_material_demand(spark: SparkSession, root: str) -> DataFrame:
    return R.group_material_demand(_m(spark, root).demand)


def group_impacts(spark: SparkSession, root: str) -> DataFrame:
    """Impacts per country group, indicator, year and material."""
    return R.group_impacts(_m(spark, root).resource_impacts)


def top_technologies_by_material(spark: SparkSession, root: str) -> DataFrame:
    """The five technologies that drive each scenario's demand for each material and year."""
    return R.top_technologies_by_material(_m(spark, root).demand)


def intensity_data_origin(spark: SparkSession, root: str) -> DataFrame:
    """How many intensities are local data and how many inherited defaults, per country group and material."""
    return R.intensity_data_origin(_m(spark, root).intensity_origins)


def cumulative_material_demand(spark: SparkSession, root: str) -> DataFrame:
    return R.cumulative_material_demand(_m(spark, root).demand)


def peak_demand_year(spark: SparkSession, root: str) -> DataFrame:
    return R.peak_demand_year(_m(spark, root).demand)


def demand_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each leaf's material demand from its previous target year."""
    return R.demand_change(_m(spark, root).demand)


def tech_impact_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Impact per unit of production of each targeted technology, per leaf, year and indicator."""
    m = _m(spark, root)
    return R.tech_impact_intensity(m.resolved_intensities, m.resolved_factors)


def explain_demand(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of material demand with the stored cells that it rests on."""
    return AU.explain_demand(_m(spark, root))


def demand_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much of each change in demand comes from production, and how much from changing intensities."""
    m = _m(spark, root)
    return AU.demand_change_drivers(m.resolved_intensities, m.targets)


def approx_demand_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_demand_quantiles(_m(spark, root).demand)


def demand_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Technology-by-resource demand matrix of every leaf-year."""
    m = _m(spark, root)
    return R.demand_matrix(m.demand, resources=m.demand_resources())


def indicator_unit(spark: SparkSession, root: str) -> DataFrame:
    """Unit label of every indicator name of the stored cells and the factor sheet."""
    inputs = Inputs.shared(spark, root)
    names = inputs.tree.indicators.select("indicator").unionByName(
        inputs.table("material_factors").select("indicator")).distinct()
    return names.select("indicator", U.indicator_unit(F.col("indicator")).alias("unit"))


# --- metadata -------------------------------------------------------------------

def node_tech_metadata(spark: SparkSession, root: str) -> DataFrame:
    return M.node_tech_metadata(Inputs.shared(spark, root).tree.intensities)


def leaf_tech_metadata(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return M.leaf_tech_metadata(M.node_tech_metadata(m.tree.intensities), m.node_closure, m.leaf_nodes, m.targeted_techs)


def global_tech_metadata(spark: SparkSession, root: str) -> DataFrame:
    return M.global_tech_metadata(leaf_tech_metadata(spark, root))


# --- checks ---------------------------------------------------------------------


# --- geography and technologies ---------------------------------------------

def expand_country_sets(spark: SparkSession, root: str) -> DataFrame:
    return Inputs.shared(spark, root).expanded_sets


def country_paths(spark: SparkSession, root: str) -> DataFrame:
    return Inputs.shared(spark, root).country_paths


def resolve_location(spark: SparkSession, root: str) -> DataFrame:
    return Inputs.shared(spark, root).material_locations


def normalise_region_names(spark: SparkSession, root: str) -> DataFrame:
    return Inputs.shared(spark, root).normalised_regions


def missing_countries(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.shared(spark, root)
    return G.missing_countries(inputs.table("countries"), inputs.expanded_sets)


def check_country_sets(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.shared(spark, root)
    return G.check_country_sets(inputs.table("country_sets"), inputs.table("countries"), inputs.expanded_sets)


def unknown_locations(spark: SparkSession, root: str) -> DataFrame:
    """Raw-input locations that cannot be routed to a tree node, with row counts."""
    return Inputs.shared(spark, root).unplaced_locations


def suggest_location_names(spark: SparkSession, root: str) -> DataFrame:
    """The closest known name for every location that can't be placed, to correct it at the source."""
    inputs = Inputs.shared(spark, root)
    return G.suggest_names(inputs.unplaced_locations, inputs.country_paths, inputs.table("country_sets"))


def build_tech_map(spark: SparkSession, root: str) -> DataFrame:
    return Inputs.shared(spark, root).tech_map


def map_technologies(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.shared(spark, root)
    rows = T.select_variable_prefix(inputs.table("iam_results").select("row_id", "variable"), T.IAM_PARAMETERS)
    return T.map_technologies(rows, inputs.tech_map, "iam", "suffix").select("row_id", "parameter", "category", "specific")


def unmapped_variables(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.shared(spark, root)
    return T.unmapped_variables(inputs.table("iam_results"), inputs.table("capacity_results"), inputs.tech_map)


def select_variable_prefix(spark: SparkSession, root: str) -> DataFrame:
    rows = Inputs.shared(spark, root).table("iam_results").select("row_id", "variable")
    return T.select_variable_prefix(rows, T.IAM_PARAMETERS).select("row_id", "parameter", "suffix")


# --- adapters -------------------------------------------------------------------

def split_units(spark: SparkSession, root: str) -> DataFrame:
    return A.split_units(Inputs.shared(spark, root).table("material_db"))


def unpivot_iam_results(spark: SparkSession, root: str) -> DataFrame:
    return A.unpivot_iam_results(Inputs.shared(spark, root).table("iam_results"))


def review_materials_update(spark: SparkSession, root: str) -> DataFrame:
    """What replacing the stored base intensities by the materials database would change."""
    inputs = Inputs.shared(spark, root)
    return RV.review_materials_update(inputs.tree.intensities, inputs.material_intensities)


def world_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Reported World totals beside the sums of their countries."""
    inputs = Inputs.shared(spark, root)
    rows = inputs.table("iam_results").na.drop(subset=["model", "region"])
    return RV.world_total_check(A.with_normalised_regions(rows, inputs.normalised_regions), inputs.table("countries"))


def materials_factor_import(spark: SparkSession, root: str) -> DataFrame:
    """Root factor cells of the factor sheet, as written."""
    factors = A.materials_factor_import(Inputs.shared(spark, root).table("material_factors"))
    return storage.write_once(factors, storage.scratch_folder(spark, "factors"))


def approx_distinct_series(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct series and regions per model, with exact row counts."""
    iam = Inputs.shared(spark, root).table("iam_results").filter(F.col("model").isNotNull())
    series = F.struct("scenario", "region", F.col("region").isNull().alias("no_region"), "variable")
    return iam.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(series, rsd).alias("n_series"),
        F.approx_count_distinct("region", rsd).alias("n_regions"))


# --- jobs with output folders ----------------------------------------------------
# These queries write into a fresh folder under the session's shared
# checkpoint folder and return what they wrote, read back.

def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every data-quality finding of a load and run as (check, severity, path, detail), as written."""
    return write_quality_report(Inputs.shared(spark, root), storage.scratch_folder(spark, "quality-report"), strict=False)


def upsert_scenario_targets(spark: SparkSession, root: str) -> DataFrame:
    """Latest submission of every assessment-model series merged into a new targets table."""
    rows = Inputs.shared(spark, root).table("iam_results")
    table = merge_submissions(rows, storage.scratch_folder(spark, "submissions"))
    return table.select(*UP.IAM_SERIES_KEY, "year", "value", "unit", "row_id", "submitted_at")


def stream_scenario_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Assessment-model results read as a stream, keeping the latest value per series and year."""
    from tonnage.streaming import latest
    base = storage.scratch_folder(spark, "scenario-stream")
    return latest.scenario_submissions(spark, f"{root.rstrip('/')}/iam_results.parquet", f"{base}/table",
                                       f"{base}/checkpoint")


def stream_capacity_targets(spark: SparkSession, root: str) -> DataFrame:
    """Energy-model results read as a stream, keeping each series' latest values."""
    from tonnage.streaming import latest
    base = storage.scratch_folder(spark, "capacity-stream")
    return latest.capacity_targets(spark, f"{root.rstrip('/')}/capacity_results.parquet", f"{base}/table",
                                   f"{base}/checkpoint")


def stream_leaf_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand recomputed for affected leaves as stored target cells arrive as a stream."""
    from tonnage.streaming.leaf_demand import leaf_demand_stream
    base = storage.scratch_folder(spark, "leaf-demand-stream")
    tree = Inputs.shared(spark, root).tree
    return leaf_demand_stream(spark, f"{root.rstrip('/')}/sdf_targets.parquet", tree.intensities, tree.indicators,
                              f"{base}/out", f"{base}/checkpoint")
