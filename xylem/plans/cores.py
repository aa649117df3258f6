"""Jobs over the forest-inventory cores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.operators import series
from xylem.sources.tables import read_table


def _t(spark, d, name):
    return read_table(spark, d, name)


def _joined(spark, d):
    return series.join_core_metadata(_t(spark, d, "core_rings"), _t(spark, d, "core_meta"))


def join_core_metadata(spark: SparkSession, d: str) -> DataFrame:
    return _joined(spark, d)


def find_gaps(spark: SparkSession, d: str) -> DataFrame:
    return series.find_gaps(_t(spark, d, "core_rings"))


def series_lengths(spark: SparkSession, d: str) -> DataFrame:
    return series.series_lengths(_t(spark, d, "core_rings"))


def outer_year_check(spark: SparkSession, d: str) -> DataFrame:
    return series.outer_year_check(_joined(spark, d))


def pivot_series(spark: SparkSession, d: str) -> DataFrame:
    return series.pivot_series(_t(spark, d, "core_rings"), _t(spark, d, "core_meta"))


def presence_matrix(spark: SparkSession, d: str) -> DataFrame:
    return series.presence_matrix(_t(spark, d, "core_rings"))


def yearly_growth_stats(spark: SparkSession, d: str) -> DataFrame:
    return series.yearly_growth_stats(_t(spark, d, "core_rings"))


def growth_by_elevation(spark: SparkSession, d: str) -> DataFrame:
    return series.growth_by_elevation(_joined(spark, d))


def unique_plots(spark: SparkSession, d: str, out_path: str | None = None) -> DataFrame:
    out = series.unique_plots(_joined(spark, d))
    if out_path:
        out.write.mode("overwrite").option("header", True).option("escape", '"').csv(out_path)
    return out


def first_core_coordinates(spark: SparkSession, d: str) -> DataFrame:
    return series.first_core_coordinates(_joined(spark, d))


def sampling_density(spark: SparkSession, d: str) -> DataFrame:
    pts = series.first_core_coordinates(_joined(spark, d)).select(
        F.col("LON_FUZZED").alias("x"), F.col("LAT_FUZZED").alias("y"))
    return series.sampling_density(pts)


def density_levels(spark: SparkSession, d: str) -> DataFrame:
    """Contour levels of the plot-location density: 50 shares of mass from 0.02 to 1."""
    return series.density_levels(sampling_density(spark, d))


def sample_cores(spark: SparkSession, d: str) -> DataFrame:
    return series.sample_cores(_t(spark, d, "core_rings"))


# Reference SQL (DuckDB) stating what the jobs above return, over the tables
# registered as views under their names.  The test suite compares each job
# with its statement.

CORE_ROWS_WITH_METADATA_SQL = """
SELECT r.ord, r.CN, r.Year, r.RW, m.OUTER_YEAR, m.STATECD, m.COUNTYCD, m.FIADBPLOT,
       m.LAT_FUZZED, m.LON_FUZZED, m.ELEV, m.SPCD
FROM core_rings r LEFT JOIN core_meta m ON r.CN = m.CN
"""

CORE_GAPS_SQL = """
WITH ordered AS (
    SELECT CN, Year - lag(Year) OVER (PARTITION BY CN ORDER BY Year) - 1 AS d, Year
    FROM core_rings
)
SELECT CN,
       coalesce(list(CAST(d AS INTEGER) ORDER BY Year) FILTER (WHERE d > 0), []) AS gaps,
       CAST(count(*) FILTER (WHERE d > 0) AS INTEGER) AS n_gaps
FROM ordered
GROUP BY CN
"""

CORE_SERIES_LENGTHS_SQL = """
SELECT CN, min(Year) AS start, max(Year) AS "end", count(*) AS n_years,
       CAST(max(Year) - min(Year) + 1 AS INTEGER) AS span
FROM core_rings
GROUP BY CN
"""

CORE_OUTER_YEAR_SQL = f"""
WITH j AS ({CORE_ROWS_WITH_METADATA_SQL})
SELECT CN, max(OUTER_YEAR) AS outer, max(Year) AS max_rw,
       CAST(max(Year) - max(OUTER_YEAR) AS INTEGER) AS diff
FROM j
GROUP BY CN
"""

YEARLY_GROWTH_SQL = """
SELECT Year, avg(RW) AS mean, stddev_samp(RW) AS sd, count(RW) AS n,
       avg(RW) - stddev_samp(RW) AS lower, avg(RW) + stddev_samp(RW) AS upper
FROM core_rings
WHERE RW IS NOT NULL
GROUP BY Year
"""

GROWTH_BY_ELEVATION_SQL = f"""
WITH j AS ({CORE_ROWS_WITH_METADATA_SQL}),
per AS (SELECT CN, avg(RW) AS mean_rw, max(ELEV) AS elev, max(SPCD) AS spcd FROM j GROUP BY CN)
SELECT CN, mean_rw, elev, spcd FROM per
WHERE mean_rw IS NOT NULL AND elev IS NOT NULL AND spcd IS NOT NULL
"""

PLOT_COORDINATES_SQL = f"""
WITH j AS ({CORE_ROWS_WITH_METADATA_SQL}),
firsts AS (
    SELECT STATECD, COUNTYCD, FIADBPLOT, arg_min(LAT_FUZZED, ord) AS lat,
           arg_min(LON_FUZZED, ord) AS lon
    FROM j
    WHERE LAT_FUZZED IS NOT NULL AND LON_FUZZED IS NOT NULL
    GROUP BY STATECD, COUNTYCD, FIADBPLOT
)
SELECT STATECD, COUNTYCD, FIADBPLOT, round_even(lat, 5) AS LAT, round_even(lon, 5) AS LON
FROM firsts
"""

FIRST_CORE_COORDINATES_SQL = f"""
WITH j AS ({CORE_ROWS_WITH_METADATA_SQL})
SELECT CN, arg_min(LAT_FUZZED, ord) AS LAT_FUZZED, arg_min(LON_FUZZED, ord) AS LON_FUZZED,
       arg_min(ELEV, ord) AS ELEV
FROM j
WHERE LAT_FUZZED IS NOT NULL AND LON_FUZZED IS NOT NULL AND ELEV IS NOT NULL
GROUP BY CN
"""
