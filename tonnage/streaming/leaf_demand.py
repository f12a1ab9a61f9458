"""Material demand kept up to date while stored target cells arrive as a stream.

Intensity and indicator cells are static.  Every micro-batch of target cells
is added to a table under its batch id.  The leaves whose targets changed, and
the nodes that became or stopped being leaves, are recomputed, and their demand
is added as one version of the demand table.  A replayed batch finds its
version there and skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonnage.operators import hierarchy as H
from tonnage.operators.calculate import MaterialModel
from tonnage.plans.run import DEMAND_COLUMNS
from tonnage.sinks import storage, versions
from tonnage.sources.tables import TARGET_COLUMNS, StoredTree, canonical_targets
from tonnage.streaming.latest import read_files

EMPTY_TARGETS = "path string, category string, specific string, year int, target double"
EMPTY_DEMAND = "path string, year int, category string, specific string, resource string, demand double"


def _targets(spark: SparkSession, base: str, upto: int) -> DataFrame:
    """The target cells of all batches up to one."""
    folders = [f"{base}/targets/version={v}" for v in versions.versions(spark, f"{base}/targets") if v <= upto]
    return spark.read.parquet(*folders).select(*TARGET_COLUMNS) if folders else spark.createDataFrame([], EMPTY_TARGETS)


def _merge(base: str, intensities: DataFrame, indicators: DataFrame):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions.publish(canonical_targets(batch), f"{base}/targets", batch_id)
        if storage.exists(spark, f"{base}/demand/version={batch_id}"):
            return
        new_cells = spark.read.parquet(f"{base}/targets/version={batch_id}")
        before = StoredTree(_targets(spark, base, batch_id - 1), intensities, indicators)
        after = StoredTree(_targets(spark, base, batch_id), intensities, indicators)
        old_leaves, new_leaves = H.leaves(before), storage.materialize(H.leaves(after), "leaves")
        changed = storage.materialize(
            new_cells.select("path").distinct().join(new_leaves, "path", "left_semi")
            .unionByName(new_leaves.join(old_leaves, "path", "left_anti"))
            .unionByName(old_leaves.join(new_leaves, "path", "left_anti")).distinct(), "changed-leaves")
        live = changed.join(new_leaves, "path", "left_semi")
        fresh = MaterialModel(StoredTree(after.targets.join(live, "path", "left_semi"), intensities, indicators), leaves=live).demand
        # A path without demand keeps a blank row, which replaces what it had before.
        versions.publish(changed.join(fresh, "path", "left").select(*DEMAND_COLUMNS), f"{base}/demand", batch_id)

    return merge


def leaf_demand_stream(spark: SparkSession, targets_source: str, intensities: DataFrame, indicators: DataFrame,
                       out_dir: str, checkpoint_dir: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all available target files and return the current demand table."""
    base = out_dir.rstrip("/")
    schema = schema or spark.read.parquet(targets_source).schema
    stream = read_files(spark, targets_source, schema, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(_merge(base, intensities, indicators))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_demand(spark, base)


def current_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest demand of every leaf."""
    found = versions.newest(spark, f"{out_dir.rstrip('/')}/demand", ["path"])
    return spark.createDataFrame([], EMPTY_DEMAND) if found is None else found.filter("year IS NOT NULL").select(*DEMAND_COLUMNS)
