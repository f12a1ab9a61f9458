"""Energy-model results as a stream of several small files; all rows are made up."""

from datetime import datetime

from tonnage.sinks import versions
from tonnage.streaming import latest


def test_capacity_stream_takes_small_files_together(spark, scratch):
    rows = [(i, "AA", "S", "Capacity", f"v{i % 2}", float(i), datetime(2026, 1, i + 1)) for i in range(4)]
    spark.createDataFrame(rows, "row_id long, country string, scenario string, parameter string, variable string, y2020 double, submitted_at timestamp"
                          ).repartition(4, "row_id").write.parquet(f"{scratch}/source")
    found = latest.capacity_targets(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/checkpoint")
    assert sorted((r.variable, r.value) for r in found.collect()) == [("v0", 2.0), ("v1", 3.0)]
    assert versions.versions(spark, f"{scratch}/table") == [0]
