"""Numeric cleanup rules shared by the catalogue and the extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from xylem.functions.text import blank_to_null, parse_float

# Plausible elevations in metres; the archive writes -999 for "unknown".
ELEVATION_MIN_M = -10.0
ELEVATION_MAX_M = 6000.0
MISSING_CODE = -999.0


def header_float(text: Column) -> Column:
    """A header number: trimmed text as float; empty text or -999 give NULL."""
    v = parse_float(blank_to_null(text))
    return F.when(v != F.lit(MISSING_CODE), v).when(F.isnan(v), v)


def clean_elevation(value: Column) -> Column:
    """Elevation in metres, or NULL when missing, -999 or outside [-10, 6000]."""
    return F.when(value.between(ELEVATION_MIN_M, ELEVATION_MAX_M), value.cast("double"))


def coalesce_midpoint(a: Column, b: Column) -> Column:
    """Mean of two bounds when both exist, else whichever exists."""
    return F.coalesce((a + b) / 2.0, a, b)


def correlation(x: str, y: str, least: int) -> Column:
    """Pearson correlation over rows that have both values, an aggregate.

    NULL with under ``least`` such rows or where a side is constant, for which
    Spark's own ``corr`` fails in ANSI mode.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    sides = [F.when(both, F.col(c)) for c in (x, y)]
    varies = [F.max(c) > F.min(c) for c in sides]
    return F.when((F.count_if(both) >= least) & varies[0] & varies[1],
                  F.try_divide(F.covar_pop(x, y), F.stddev_pop(sides[0]) * F.stddev_pop(sides[1])))
