"""A folder of input tables and the shared lazy results built from it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnage.operators import adapters as A
from tonnage.operators import geography as G
from tonnage.operators import rawdemand as RD
from tonnage.operators import technologies as T
from tonnage.operators.calculate import MaterialModel
from tonnage.operators.hierarchy import dedupe_cells
from tonnage.sinks import storage
from tonnage.sinks.storage import materialize
from tonnage.sources.tables import (StoredTree, canonical_indicators, canonical_intensities, canonical_targets,
                                    read_table)


class Inputs:
    """Lazy access to the tables under ``root`` and to results derived from them."""

    _shared: dict[tuple, "Inputs"] = {}

    @classmethod
    def shared(cls, spark: SparkSession, root: str) -> "Inputs":
        """One ``Inputs`` per session and folder, reused while the folder's listing is unchanged.

        Queries run one after another then share the written structural
        tables and lookups instead of deriving them again.
        """
        key = (spark.sparkContext.applicationId, root.rstrip("/"))
        stamp = storage.fingerprint(spark, root)
        found = cls._shared.get(key)
        if found is not None and found._stamp == stamp:
            return found
        fresh = cls(spark, root)
        fresh._stamp = stamp
        cls._shared[key] = fresh
        return fresh

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}
        self._stamp: tuple = ()

    def table(self, name: str) -> DataFrame:
        """The table ``name``; its file listing and schema are read once."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def _solid(self, df: DataFrame, purpose: str = "lookup") -> DataFrame:
        """Write a small lookup derived from the lookup tables once, so its size check and reuse are cheap."""
        return materialize(df, purpose)

    @cached_property
    def tree(self):
        return StoredTree(canonical_targets(self.table("sdf_targets")),
                          canonical_intensities(self.table("sdf_intensities")),
                          canonical_indicators(self.table("sdf_indicators")))

    @cached_property
    def model(self) -> MaterialModel:
        return MaterialModel(self.tree)

    # --- geography and technologies ---------------------------------------
    @cached_property
    def expanded_sets(self) -> DataFrame:
        return self._solid(G.expand_country_sets(self.table("country_sets"), self.table("countries")))

    @cached_property
    def country_paths(self) -> DataFrame:
        return self._solid(G.country_paths(self.expanded_sets))

    @cached_property
    def material_locations(self) -> DataFrame:
        return G.resolve_locations(self.table("material_db"), self.table("country_sets"), self.country_paths)

    @cached_property
    def normalised_regions(self) -> DataFrame:
        return self._solid(G.normalise_region_names(self.table("iam_results"), self.table("countries"),
                                                    self.table("country_sets")))

    @cached_property
    def tech_map(self) -> DataFrame:
        return self._solid(T.build_tech_map(self.table("tech_codes")))

    # --- adapter outputs ------------------------------------------------------
    def energy_targets(self, **kw) -> DataFrame:
        return A.energy_model_targets(self.table("capacity_results"), self.tech_map, self.country_paths, **kw)

    def tiam_targets(self, **kw) -> DataFrame:
        return A.tiam_targets(self.table("iam_results"), self.tech_map, self.country_paths, **kw)

    def iamc_targets(self, **kw) -> DataFrame:
        return A.iamc_targets(self.table("iam_results"), self.tech_map, self.country_paths,
                              self.normalised_regions, **kw)

    def submissions(self) -> list[tuple[DataFrame, list[str]]]:
        """All rows submitted for the parameters that the adapters read, by source, with the columns that name a series."""
        energy = A.energy_submissions(self.table("capacity_results"), self.tech_map, self.country_paths)
        tiam = A.tiam_submissions(self.table("iam_results"), self.tech_map, self.country_paths)
        iamc = A.iamc_submissions(self.table("iam_results"), self.tech_map, self.country_paths, self.normalised_regions)
        return [(energy.withColumns({"source": F.lit("energy"), "model": F.lit(None).cast("string")}), A.ENERGY_SERIES),
                (tiam.withColumn("source", F.lit("tiam")), A.IAM_SERIES), (iamc.withColumn("source", F.lit("iamc")), A.IAM_SERIES)]

    @cached_property
    def imported_factors(self) -> DataFrame:
        return self._solid(A.materials_factor_import(self.table("material_factors")), "factors")

    @cached_property
    def imported_inheritance(self) -> DataFrame:
        """What holds at each node by the materials database alone."""
        return self._solid(RD.inherited_by_node(self.material_intensities), "inherited-intensities")

    @cached_property
    def material_intensities(self) -> DataFrame:
        return A.materials_db_intensities(self.table("material_db"), self.material_locations)

    @cached_property
    def unplaced_locations(self) -> DataFrame:
        """Raw-input locations that no tree node stands for, with row counts."""
        missing = self.material_locations.filter("path IS NULL").select("location")
        db = self.table("material_db").groupBy("location").agg(F.count(F.lit(1)).alias("n_rows")).join(
            missing, "location", "left_semi").withColumnRenamed("location", "value")
        iam = A.unknown_regions(self.table("iam_results"), self.country_paths, self.normalised_regions)
        energy = A.unknown_countries(self.table("capacity_results"), self.country_paths)
        found = lambda df, source, severity: df.select(
            F.lit(source).alias("source"), "value", F.lit(severity).alias("severity"), "n_rows")
        return found(db, "material_db", "error").unionByName(found(iam, "iam_results", "warning")).unionByName(
            found(energy, "capacity_results", "error"))

    @cached_property
    def raw_targets(self) -> DataFrame:
        """Targets of all models; ``scenario`` is null for assessment models, whose path names it."""
        paths = self.tiam_targets().unionByName(self.iamc_targets())
        columns = ["scenario", "path", "category", "specific", "year", "target"]
        return self.energy_targets().select(*columns).unionByName(
            paths.withColumn("scenario", F.lit(None).cast("string")).select(*columns))

    def target_sources(self) -> list[tuple[str, bool, DataFrame]]:
        """The ordered target sources of a dataset: stored cells, then the three adapters."""
        stored = dedupe_cells(self.tree.targets, ["path", "category", "specific", "year"], "target", "target")
        return [
            ("sdf_targets", True, stored),
            ("energy_model_targets", False, self.energy_targets()),
            ("tiam_targets", False, self.tiam_targets()),
            ("iamc_targets", False, self.iamc_targets()),
        ]
