"""Jobs over the daily and hourly climate grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.operators import climate, spatial
from xylem.plans.sites import catalogue_sites
from xylem.sources.sinks import write_table
from xylem.sources.tables import read_table


def _t(spark, d, name):
    return read_table(spark, d, name)


def annual_climate(spark: SparkSession, d: str, out_path: str | None = None) -> DataFrame:
    out = climate.annual_climate(_t(spark, d, "daily_grid"), _t(spark, d, "tree_sites"))
    if out_path:
        out.write.mode("overwrite").option("header", True).option("escape", '"').csv(out_path)
    return out


def derive_daily_climate(spark: SparkSession, d: str) -> DataFrame:
    return climate.derive_daily_climate(_t(spark, d, "daily_grid"))


def sample_grid_at_points(spark: SparkSession, d: str) -> DataFrame:
    return climate.sample_grid_at_points(_t(spark, d, "daily_grid"), _t(spark, d, "tree_sites"))


def monthly_climate(spark: SparkSession, d: str, out_path: str | None = None) -> DataFrame:
    long = climate.monthly_climate(_t(spark, d, "hourly_grid"), _t(spark, d, "tree_sites"))
    if out_path:
        climate.monthly_climate_wide(long).write.mode("overwrite").option(
            "header", True).option("escape", '"').csv(out_path)
    return long


def monthly_climate_wide(spark: SparkSession, d: str) -> DataFrame:
    """Monthly site climate in its export layout: one degree-day column per base."""
    long = climate.monthly_climate(_t(spark, d, "hourly_grid"), _t(spark, d, "tree_sites"))
    return climate.monthly_climate_wide(long)


def monthly_reduce(spark: SparkSession, d: str, band: str = "temperature_2m",
                   op: str = "mean") -> DataFrame:
    return climate.monthly_reduce(_t(spark, d, "hourly_grid"), band, op)


def monthly_degree_days(spark: SparkSession, d: str) -> DataFrame:
    return climate.monthly_degree_days(_t(spark, d, "hourly_grid"))


def monthly_degree_days_daily_sum(spark: SparkSession, d: str) -> DataFrame:
    """Degree days proper: daily mean exceedances summed over the month."""
    return climate.monthly_degree_days(_t(spark, d, "hourly_grid"), mode="daily_sum")


def hourly_zonal_site_climate(spark: SparkSession, d: str, out_path: str | None = None) -> DataFrame:
    """Hourly readings at every site with time stamps; with ``out_path``, also written as CSV."""
    out = climate.hourly_site_climate(_t(spark, d, "hourly_grid"), _t(spark, d, "tree_sites"))
    if out_path:
        write_table(out, out_path)
    return out


def degree_exceedance(spark: SparkSession, d: str) -> DataFrame:
    return climate.degree_exceedance(_t(spark, d, "hourly_grid"))


def add_time_columns(spark: SparkSession, d: str) -> DataFrame:
    return climate.add_time_columns(_t(spark, d, "hourly_grid"))


def zonal_region_climate(spark: SparkSession, d: str) -> DataFrame:
    return climate.zonal_region_climate(_t(spark, d, "hourly_grid"),
                                        _t(spark, d, "province_shapes"))


def export_by_year_chunks(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    return climate.export_by_year_chunks(_t(spark, d, "hourly_grid"), _t(spark, d, "tree_sites"),
                                         out_dir=out_dir)


def deaccumulated_precip(spark: SparkSession, d: str) -> DataFrame:
    return climate.deaccumulated_precip(_t(spark, d, "hourly_grid"))


def docs_to_annual_climate(spark: SparkSession, d: str) -> DataFrame:
    s = catalogue_sites(spark, d).select("site_id", "lat", "lon")
    return climate.annual_climate(_t(spark, d, "daily_grid"), s)


# Reference SQL (DuckDB) stating what the jobs above return, over the tables
# registered as views under their names, in a UTC session.  The test suite
# compares each job with its statement.

_SITE_CELLS_SQL = """
site_cells AS (
    SELECT site_id,
           CAST(floor((lon - (-141.0)) / 0.1 + 0.5) AS INTEGER) AS ix,
           CAST(floor((lat - 41.0) / 0.1 + 0.5) AS INTEGER) AS iy
    FROM tree_sites
    WHERE lat IS NOT NULL AND lon IS NOT NULL
)"""

ANNUAL_CLIMATE_SQL = f"""
WITH {_SITE_CELLS_SQL},
per_cell AS (
    SELECT ix, iy, CAST(year(ts) AS INTEGER) AS year,
           sum(CASE WHEN temperature_2m IS NOT NULL
                    THEN greatest(temperature_2m - 273.15 - 5.0, 0.0) END) AS gdd_sum_c,
           sum(total_precipitation_sum * 1000.0) AS pr_sum_mm,
           avg(temperature_2m - 273.15) AS t2m_mean_c
    FROM daily_grid
    WHERE ts >= TIMESTAMPTZ '1950-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY ix, iy, year(ts)
)
SELECT c.site_id, p.year, p.gdd_sum_c, p.pr_sum_mm, p.t2m_mean_c
FROM per_cell p JOIN site_cells c ON p.ix = c.ix AND p.iy = c.iy
"""

DAILY_CLIMATE_SQL = """
SELECT ix, iy, ts,
       temperature_2m - 273.15 AS t2m_c,
       total_precipitation_sum * 1000.0 AS pr_mm,
       CASE WHEN temperature_2m IS NOT NULL
            THEN greatest(temperature_2m - 273.15 - 5.0, 0.0) END AS gdd_day_c
FROM daily_grid
"""

GRID_AT_SITES_SQL = f"""
WITH {_SITE_CELLS_SQL}
SELECT c.site_id, g.ts, g.temperature_2m, g.total_precipitation_sum
FROM daily_grid g JOIN site_cells c ON g.ix = c.ix AND g.iy = c.iy
WHERE g.temperature_2m IS NOT NULL
"""

MONTHLY_MEAN_TEMPERATURE_SQL = """
SELECT ix, iy, date_trunc('month', ts) AS month_start, avg(temperature_2m) - 273.15 AS value
FROM hourly_grid
GROUP BY ix, iy, date_trunc('month', ts)
"""

MONTHLY_DEGREE_DAYS_SQL = """
SELECT ix, iy, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(b.base AS INTEGER) AS base_temp,
       avg(greatest(temperature_2m - 273.15 - b.base, 0.0)) AS degree_days
FROM hourly_grid, range(-20, 36) AS b(base)
WHERE temperature_2m IS NOT NULL
GROUP BY ix, iy, year(ts), month(ts), b.base
"""

HOURLY_EXCEEDANCE_SQL = """
SELECT ix, iy, ts, CAST(b.base AS INTEGER) AS base_temp,
       greatest(temperature_2m - 273.15 - b.base, 0.0) AS exceedance
FROM hourly_grid, range(-20, 36) AS b(base)
WHERE temperature_2m IS NOT NULL
"""

HOURLY_TIME_COLUMNS_SQL = """
SELECT ix, iy, ts, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofyear(ts) - 1 AS INTEGER) AS day_of_year,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS datetime,
       epoch_ms(ts) AS timestamp
FROM hourly_grid
"""

DEACCUMULATED_PRECIP_SQL = """
WITH hourly AS (
    SELECT g.ix, g.iy, g.ts,
           CASE WHEN hour(g.ts) = 1 THEN g.total_precipitation
                ELSE g.total_precipitation - p.total_precipitation END AS amount
    FROM hourly_grid g
    LEFT JOIN hourly_grid p
      ON p.ix = g.ix AND p.iy = g.iy AND p.ts = g.ts - INTERVAL 1 HOUR
)
SELECT ix, iy, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       sum(amount) * 1000.0 AS precip_mm, count(*) - count(amount) AS n_null
FROM hourly
GROUP BY ix, iy, year(ts), month(ts)
"""

MONTHLY_SITE_CLIMATE_SQL = f"""
WITH {_SITE_CELLS_SQL},
per_cell AS (
    SELECT ix, iy, date_trunc('month', ts) AS ms,
           max(temperature_2m - 273.15) AS max_temp,
           min(temperature_2m - 273.15) AS min_temp,
           avg(temperature_2m - 273.15) AS mean_temp,
           sum(total_precipitation) AS total_precip
    FROM hourly_grid
    GROUP BY ix, iy, date_trunc('month', ts)
),
per_base AS (
    SELECT ix, iy, date_trunc('month', ts) AS ms, b.base AS base_temp,
           avg(CASE WHEN temperature_2m IS NOT NULL
                    THEN greatest(temperature_2m - 273.15 - b.base, 0.0) END) AS dd
    FROM hourly_grid, range(-20, 36) AS b(base)
    GROUP BY ix, iy, date_trunc('month', ts), b.base
)
SELECT c.site_id, CAST(year(p.ms) AS INTEGER) AS year, CAST(month(p.ms) AS INTEGER) AS month,
       CAST(d.base_temp AS INTEGER) AS base_temp, p.max_temp, p.min_temp, p.mean_temp,
       p.total_precip, d.dd AS monthly_sum_degree_days,
       strftime(p.ms, '%Y-%m-%d %H:%M:%S') AS datetime, epoch_ms(p.ms) AS timestamp
FROM per_cell p
JOIN per_base d ON d.ix = p.ix AND d.iy = p.iy AND d.ms = p.ms
JOIN site_cells c ON c.ix = p.ix AND c.iy = p.iy
"""

HOURLY_SITE_READINGS_SQL = f"""
WITH {_SITE_CELLS_SQL}
SELECT site_id, ts, temperature_2m, total_precipitation, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofyear(ts) - 1 AS INTEGER) AS day_of_year, strftime(ts, '%Y-%m-%d %H:%M:%S') AS datetime, epoch_ms(ts) AS timestamp
FROM hourly_grid JOIN site_cells USING (ix, iy)
"""

DAILY_DEGREE_DAY_SUMS_SQL = """
WITH daily AS (
    SELECT ix, iy, ts::DATE AS day, b.base_temp, avg(greatest(temperature_2m - 273.15 - b.base_temp, 0)) AS exceedance
    FROM hourly_grid, range(-20, 36) b(base_temp) WHERE temperature_2m IS NOT NULL GROUP BY ALL
)
SELECT ix, iy, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, CAST(base_temp AS INTEGER) AS base_temp,
       sum(exceedance) AS degree_days
FROM daily GROUP BY ALL
"""
