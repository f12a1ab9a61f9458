"""Column functions for units, indicator names and year columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def material_unit(units: Column) -> Column:
    """Text before the first '/' of 'material unit/production unit' (the whole text without a slash)."""
    return F.element_at(F.split(units, "/", 2), 1)


def production_unit(units: Column) -> Column:
    """Everything after the first '/' (further slashes kept); null without a slash."""
    return F.try_element_at(F.split(units, "/", 2), F.lit(2))


def indicator_unit(name: Column) -> Column:
    """The unit inside '(<unit>/kg)' of an indicator name, else the whole name.

    The unit is a run of word characters: any Unicode letter or number
    (superscripts such as '³' included) or underscore.
    """
    unit = F.regexp_extract(name, r"\(([\p{L}\p{N}_]+)/kg\)", 1)
    return F.coalesce(F.nullif(unit, F.lit("")), name)


# Scale factors to apply to assessment-model values, by export format and unit.
TIAM_UNIT_SCALE = {"EJ/yr": 31709.792, "GW": 1000.0}
IAMC_UNIT_SCALE = {"GW/yr": 1000.0}


def unit_scale(unit: Column, scale: dict[str, float]) -> Column:
    """Multiplier for ``unit`` from ``scale``; 1 for units it does not list."""
    if not scale:
        return F.lit(1.0)
    lookup = F.create_map(*[x for k, v in scale.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(lookup, unit), F.lit(1.0))


def year_columns(columns: list[str], prefix: str = "y") -> list[tuple[str, int]]:
    """(column, year) for every column named ``<prefix><digits>``."""
    out = []
    for c in columns:
        if c.startswith(prefix) and c[len(prefix):].isdigit():
            out.append((c, int(c[len(prefix):])))
    return out


def unpivot_years(df: DataFrame, id_cols: list[str], prefix: str = "y",
                  year: str = "year", value: str = "value") -> DataFrame:
    """One row per input row and year column, keeping null values."""
    cols = year_columns(df.columns, prefix)
    pairs = F.array(*[F.struct(F.lit(y).alias(year), F.col(c).cast("double").alias(value)) for c, y in cols])
    return df.select(*id_cols, F.inline(pairs))
