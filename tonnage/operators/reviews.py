"""Reviews of raw inputs before they are used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnage.functions import units as U
from tonnage.operators.hierarchy import dedupe_cells
from tonnage.operators.joins import broadcast_if_small
from tonnage.operators.upsert import latest_rows

CELL = ["path", "category", "specific", "resource"]


def review_materials_update(stored: DataFrame, current: DataFrame) -> DataFrame:
    """What replacing the stored base intensities by the current ones would add, remove and change.

    Both tables hold intensity cells.  A blank cell counts as absent and zero
    as a value; equal values are left out.
    """
    old = dedupe_cells(stored.filter("file_year = 0"), CELL, "intensity", "intensity").filter("intensity IS NOT NULL")
    new = current.select(*CELL, F.col("intensity").alias("new_value")).filter("new_value IS NOT NULL")
    before, after = F.col("old_value"), F.col("new_value")
    status = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("changed")
    return old.withColumnRenamed("intensity", "old_value").join(new, CELL, "full").filter(
        ~before.eqNullSafe(after)).select(*CELL, status.alias("status"), "old_value", "new_value")


def world_total_check(results: DataFrame, countries: DataFrame) -> DataFrame:
    """World totals of assessment models beside the sums of their countries.

    ``results`` has normalised regions.  A large difference hints at an
    incomplete or doubled submission.  The latest submission of a series
    counts, and only countries in the unit of the total are added.
    """
    series = ["model", "scenario", "variable"]
    years = U.year_columns(results.columns)
    known = broadcast_if_small(countries.select(F.col("alpha_3").alias("region"), F.lit(True).alias("is_country")).distinct())
    used = results.join(known, "region", "left").filter("is_country OR region = 'World'").select(
        *series, "region", "is_country", "unit", "submitted_at", "row_id", *[c for c, _ in years])
    # Years stay columns until they are summed, so that each submission moves as one row.
    world, country = F.col("region") == "World", F.col("is_country")
    sums = latest_rows(used, [*series, "region"]).groupBy(*series, "unit").agg(*[total for c, _ in years for total in (
        F.max(F.when(world, F.col(c).cast("double"))).alias(f"{c}_world"), F.sum(F.when(country, F.col(c).cast("double"))).alias(f"{c}_sum"),
        F.count(F.when(country, F.col(c))).alias(f"{c}_n"))])
    cells = F.array(*[F.struct(F.lit(y).cast("int").alias("year"), F.col(f"{c}_world").alias("world_value"),
                               F.col(f"{c}_sum").alias("country_sum"), F.col(f"{c}_n").alias("n_countries")) for c, y in years])
    rows = sums.select(*series, "unit", F.inline(cells)).filter("world_value IS NOT NULL AND n_countries > 0")
    return rows.select(*series, "year", "unit", "world_value", "country_sum", "n_countries",
                       (F.col("world_value") - F.col("country_sum")).alias("difference"))
