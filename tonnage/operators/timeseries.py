"""Year grids, rebasing of base values and linear interpolation between anchors.

A leaf's grid is the set of years its target cells name.  Coefficient cells
are anchors at their file year; base cells (file year 0) are anchored at the
leaf's first grid year.  Anchors outside the grid are ignored, values between
two anchors are interpolated linearly in the year, the last anchor is held and
years before the first anchor stay null.

A series carries its few anchors as an array, and a leaf its years.  So values
are worked out within a row, without sorting or moving the years of a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_grid(leaf_targets: DataFrame) -> DataFrame:
    """(path, year, first_year, is_first) for each leaf and distinct target year."""
    years = leaf_targets.select("path", "year").distinct()
    first = years.groupBy("path").agg(F.min("year").alias("first_year"))
    return years.join(first, "path").select(
        "path", "year", "first_year", (F.col("year") == F.col("first_year")).alias("is_first")
    )


def series_of(inherited: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(*keys, anchors, has_base): the values that each series has in some file, by file year.

    ``inherited`` holds one row per key and file year, with the ``origin`` of
    its value.  ``has_base`` tells whether a base file declares the series,
    even if its cell is blank.
    """
    anchor = F.struct("file_year", F.col(value).alias("value"), "origin")
    return inherited.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), anchor))).alias("anchors"),
        F.bool_or(F.col("file_year") == 0).alias("has_base"))


def placed_anchors(anchors: Column, years: Column) -> Column:
    """The anchors at years of the grid, ordered by ``year``; the base value stands at the first year unless that has its own."""
    yearly = F.filter(anchors, lambda a: (a["file_year"] != 0) & F.array_contains(years, a["file_year"]))
    first = F.get(years, F.lit(0))
    given = F.coalesce(F.get(yearly, F.lit(0))["file_year"] == first, F.lit(False))
    base = F.filter(anchors, lambda a: (a["file_year"] == 0) & ~given)
    return F.transform(F.concat(base, yearly), lambda a: F.struct(
        F.when(a["file_year"] == 0, first).otherwise(a["file_year"]).alias("year"), a["value"].alias("value"),
        a["file_year"].alias("file_year"), a["origin"].alias("origin")))


def neighbours(points: Column, year: Column) -> tuple[Column, Column]:
    """The last placed anchor up to a year and the first one from it on; null where there is none."""
    return (F.try_element_at(F.filter(points, lambda p: p["year"] <= year), F.lit(-1)),
            F.get(F.filter(points, lambda p: p["year"] >= year), F.lit(0)))


def interpolated(before: Column, after: Column, year: Column) -> Column:
    """The value between two anchors; the earlier one's if it is the last, null without an earlier one."""
    y0, y1, y = (c.cast("double") for c in (before["year"], after["year"], year))
    return F.when(after.isNull() | (y0 == y), before["value"]).otherwise(
        before["value"] + (after["value"] - before["value"]) * (y - y0) / (y1 - y0))


def resolve_series(series: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(path, year, *keys, value) for every year of the grid; ``series`` has ``anchors`` and the leaf's ``years``."""
    points = series.withColumn("points", placed_anchors(F.col("anchors"), F.col("years")))

    def at(year: Column) -> Column:
        return F.struct(year.alias("year"), interpolated(*neighbours(F.col("points"), year), year).alias(value))

    return unfolded(points.select("path", *keys, F.transform("years", at).alias("_cells")), "_cells").select("path", "year", *keys, value)


def unfolded(series: DataFrame, cells: str) -> DataFrame:
    """One row per (year, ...) struct of an array column, in place of that column.

    The outer form keeps Spark from working out every array a second time, within
    the join below, just to see whether it is empty.
    """
    rest = [c for c in series.columns if c != cells]
    return series.select(*rest, F.inline_outer(cells)).filter("year IS NOT NULL")
