"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tonnage.llm.tables import join_groups
from tonnage.sinks.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """Label every node of the links (``a``, ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``root``.  Each round gives a node the smallest label
    among its neighbours and then that label's own label, so that long chains
    shorten quickly.  Rounds are written to the shared folder.
    """
    both = materialize(
        links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "labels")
    while True:
        near = join_groups(both, labels.withColumnRenamed("node", "b"), ["b"], "inner").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("root").alias("far"))
        new = materialize(join_groups(lower, jump, ["mid"]).select("node", "old", F.least("mid", "far").alias("root")), "labels")
        labels = new.select("node", "root")
        if not new.filter("old != root").head(1):
            return labels
