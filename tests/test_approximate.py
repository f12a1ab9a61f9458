"""Approximate queries stay within their stated error of the exact answer."""

import bisect
import os

from pyspark.sql import functions as F

from tonnage.operators import reports as R
from tonnage.plans import queries as Q
from tonnage.plans.catalog import Inputs


def test_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    per_year = R.demand_over_years(Inputs(spark, folder).model.demand).filter(F.col("demand").isNotNull())
    exact = {}
    for r in per_year.collect():
        exact.setdefault((r.resource, r.year), []).append(r.demand)
    got = Q.approx_demand_quantiles(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        values = sorted(exact[(r.resource, r.year)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    iam = spark.read.parquet(os.path.join(folder, "iam_results.parquet")).filter("model is not null")
    exact = {r.model: (r.n_rows, r.n_series, r.n_regions) for r in iam.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("scenario", F.coalesce("region", F.lit("\u0000")), "variable")).alias("n_series"),
        F.count_distinct("region").alias("n_regions")).collect()}
    for r in Q.approx_distinct_series(spark, folder).collect():
        rows, series, regions = exact[r.model]
        assert r.n_rows == rows
        assert abs(r.n_series - series) <= 0.05 * series
        assert abs(r.n_regions - regions) <= 0.05 * regions
