"""Jobs over measurement tables: quality, profiles and growth beside climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.operators import climate, growth, profile, spatial
from xylem.sources.tables import read_table


def _t(spark, d, name):
    return read_table(spark, d, name)


def flag_quality(spark: SparkSession, d: str) -> DataFrame:
    return profile.flag_quality(_t(spark, d, "ring_widths")).select(
        "filename", "year", "tree_id", "ring_width_mm", "valid", "problematic")


def validate_measurements(spark: SparkSession, d: str, clean_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    out = profile.validate_measurements(_t(spark, d, "ring_widths"), clean_path,
                                        quarantine_path)
    return out.select("filename", "year", "tree_id", "ring_width_mm", "reason")


def site_chronology(spark: SparkSession, d: str) -> DataFrame:
    return profile.site_chronology(_t(spark, d, "ring_widths"))


def box_stats(spark: SparkSession, d: str) -> DataFrame:
    return profile.box_stats(_t(spark, d, "ring_widths"))


def histogram(spark: SparkSession, d: str) -> DataFrame:
    m = _t(spark, d, "ring_widths")
    return profile.histogram(m, "year").unionByName(profile.histogram(m, "ring_width_mm"))


def top_species_by_rows(spark: SparkSession, d: str) -> DataFrame:
    return profile.top_species_by_rows(_t(spark, d, "ring_widths"))


def sample_rows(spark: SparkSession, d: str, out_path: str | None = None) -> DataFrame:
    rows = read_table(spark, d, "ring_widths", spread=False)
    identity = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    s = profile.sample_rows(rows, out_path=out_path, row_key=identity)
    return s.select("filename", "year", "tree_id", "ring_width_mm", "site_code")


def dataset_summary(spark: SparkSession, d: str) -> DataFrame:
    return profile.dataset_summary(_t(spark, d, "ring_widths"))


def quality_profile(spark: SparkSession, d: str) -> DataFrame:
    return profile.quality_profile(_t(spark, d, "ring_widths"))


def write_site_parquet(spark: SparkSession, d: str, out_dir: str | None = None,
                       index_path: str | None = None) -> DataFrame:
    return profile.write_site_parquet(_t(spark, d, "ring_widths"), out_dir, index_path)


def approx_width_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return profile.approx_width_quantiles(_t(spark, d, "ring_widths"))


def approx_distinct_trees(spark: SparkSession, d: str) -> DataFrame:
    return profile.approx_distinct_trees(_t(spark, d, "ring_widths"))


def _site_climate(spark, d):
    sites = _t(spark, d, "tree_sites")
    return sites, climate.annual_climate(_t(spark, d, "daily_grid"), sites)


def growth_climate_correlation(spark: SparkSession, d: str) -> DataFrame:
    sites, clim = _site_climate(spark, d)
    return growth.growth_climate_correlation(_t(spark, d, "ring_widths"), sites, clim)


def growth_gdd_regression(spark: SparkSession, d: str) -> DataFrame:
    sites, clim = _site_climate(spark, d)
    return growth.growth_gdd_regression(_t(spark, d, "ring_widths"), sites, clim)


def site_climate_panel(spark: SparkSession, d: str) -> DataFrame:
    sites, clim = _site_climate(spark, d)
    return growth.site_climate_panel(_t(spark, d, "ring_widths"), sites, clim)


def region_chronology(spark: SparkSession, d: str) -> DataFrame:
    filled = spatial.backfill_location(_t(spark, d, "tree_sites"),
                                       _t(spark, d, "province_shapes"))
    return growth.region_chronology(_t(spark, d, "ring_widths"), filled)


# Reference SQL (DuckDB) stating what the jobs above return, over the tables
# registered as views under their names.  The test suite compares each job
# with its statement.

_VALID_SQL = ("year BETWEEN 1000 AND 2025 AND ring_width_mm > 0 AND ring_width_mm <= 10")

QUALITY_FLAGS_SQL = """
SELECT filename, year, tree_id, ring_width_mm,
       coalesce(year BETWEEN 1000 AND 2025 AND ring_width_mm > 0 AND ring_width_mm <= 10,
                false) AS valid,
       coalesce(year < 1000 OR year > 2025 OR ring_width_mm <= 0 OR ring_width_mm > 10,
                false) AS problematic
FROM ring_widths
"""

SITE_CHRONOLOGY_SQL = f"""
SELECT site_code, year, avg(ring_width_mm) AS mean_width, count(*) AS n
FROM ring_widths
WHERE {_VALID_SQL} AND site_code IS NOT NULL
GROUP BY site_code, year
"""

TOP_SPECIES_BY_ROWS_SQL = """
WITH counts AS (SELECT species_code, count(*) AS n FROM ring_widths
                WHERE species_code IS NOT NULL GROUP BY species_code)
SELECT CAST(row_number() OVER (ORDER BY n DESC, species_code) AS INTEGER) AS rank,
       species_code, n
FROM counts ORDER BY n DESC, species_code LIMIT 15
"""

QUALITY_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT site_code) AS sites, count(DISTINCT tree_id) AS trees,
       count(*) - count(site_code) AS sites_missing, count(*) - count(tree_id) AS trees_missing,
       min(year) AS year_min, max(year) AS year_max, avg(year) AS year_mean,
       quantile_cont(year, 0.5) AS year_median,
       min(ring_width_mm) AS width_min, max(ring_width_mm) AS width_max,
       avg(ring_width_mm) AS width_mean, quantile_cont(ring_width_mm, 0.5) AS width_median,
       count(*) FILTER (WHERE year < 0) AS n_year_neg,
       count(*) FILTER (WHERE year > 2025) AS n_year_future,
       count(*) FILTER (WHERE year < 1000) AS n_year_pre1000,
       count(*) FILTER (WHERE ring_width_mm <= 0) AS n_width_nonpos,
       count(*) FILTER (WHERE ring_width_mm > 10) AS n_width_gt10
FROM ring_widths
"""

WIDTH_BOX_STATS_SQL = f"""
WITH v AS (SELECT location, ring_width_mm AS x FROM ring_widths
           WHERE {_VALID_SQL} AND location IS NOT NULL),
q AS (
    SELECT location, count(*) AS n,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY location HAVING count(*) > 10
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.location, f.n, f.q1, f.median, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lo) AS whisker_low,
       max(v.x) FILTER (WHERE v.x <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS n_outliers
FROM f JOIN v ON v.location = f.location
GROUP BY f.location, f.n, f.q1, f.median, f.q3
"""

VALIDATED_MEASUREMENTS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY filename, year, tree_id, ring_width_mm, site_code, collection_id,
                     site_name, location, species_code, species_name, lat, lon,
                     elevation_m, units) AS copy
    FROM ring_widths
)
SELECT filename, year, tree_id, ring_width_mm,
       CASE WHEN copy > 1 THEN 'duplicate'
            WHEN year IS NULL OR year NOT BETWEEN 1000 AND 2025 THEN 'year'
            WHEN ring_width_mm IS NULL OR ring_width_mm <= 0 OR ring_width_mm > 10 THEN 'width'
            WHEN lat IS NULL OR lon IS NULL THEN 'coordinates' END AS reason
FROM numbered
"""

_LINKED_CHRONOLOGY_SQL = f"""
WITH site_cells AS (
    SELECT site_id,
           CAST(floor((lon - (-141.0)) / 0.1 + 0.5) AS INTEGER) AS ix,
           CAST(floor((lat - 41.0) / 0.1 + 0.5) AS INTEGER) AS iy
    FROM tree_sites WHERE lat IS NOT NULL AND lon IS NOT NULL
),
per_cell AS (
    SELECT ix, iy, CAST(year(ts) AS INTEGER) AS year,
           sum(CASE WHEN temperature_2m IS NOT NULL
                    THEN greatest(temperature_2m - 273.15 - 5.0, 0.0) END) AS gdd_sum_c,
           sum(total_precipitation_sum * 1000.0) AS pr_sum_mm,
           avg(temperature_2m - 273.15) AS t2m_mean_c
    FROM daily_grid
    WHERE ts >= TIMESTAMPTZ '1950-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY ix, iy, year(ts)
),
clim AS (
    SELECT c.site_id, p.year, p.gdd_sum_c, p.pr_sum_mm, p.t2m_mean_c
    FROM per_cell p JOIN site_cells c ON p.ix = c.ix AND p.iy = c.iy
),
chron AS (
    SELECT s.site_id, CAST(r.year AS INTEGER) AS year, avg(r.ring_width_mm) AS mean_width,
           count(*) AS n_rows
    FROM ring_widths r
    JOIN tree_sites s
      ON round_even(r.lat, 6) = round_even(s.lat, 6) AND round_even(r.lon, 6) = round_even(s.lon, 6)
    WHERE r.year BETWEEN 1000 AND 2025 AND r.ring_width_mm > 0 AND r.ring_width_mm <= 10
    GROUP BY s.site_id, r.year
)"""

SITE_CLIMATE_PANEL_SQL = f"""
{_LINKED_CHRONOLOGY_SQL}
SELECT coalesce(ch.site_id, cl.site_id) AS site_id, coalesce(ch.year, cl.year) AS year,
       ch.mean_width, ch.n_rows, cl.gdd_sum_c, cl.pr_sum_mm, cl.t2m_mean_c
FROM chron ch FULL JOIN clim cl ON ch.site_id = cl.site_id AND ch.year = cl.year
"""

GROWTH_CLIMATE_CORRELATION_SQL = f"""
{_LINKED_CHRONOLOGY_SQL},
pairs AS (
    SELECT ch.site_id, ch.mean_width AS y, cl.gdd_sum_c, cl.pr_sum_mm, cl.t2m_mean_c
    FROM chron ch JOIN clim cl ON ch.site_id = cl.site_id AND ch.year = cl.year
),
long AS (
    SELECT site_id, 'gdd_sum_c' AS indicator, gdd_sum_c AS x, y FROM pairs
    UNION ALL SELECT site_id, 'pr_sum_mm', pr_sum_mm, y FROM pairs
    UNION ALL SELECT site_id, 't2m_mean_c', t2m_mean_c, y FROM pairs
)
SELECT site_id, indicator, count(*) AS n,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r
FROM long
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY site_id, indicator
"""

GROWTH_GDD_REGRESSION_SQL = f"""
{_LINKED_CHRONOLOGY_SQL},
pairs AS (
    SELECT ch.site_id, cl.gdd_sum_c AS x, ch.mean_width AS y
    FROM chron ch JOIN clim cl ON ch.site_id = cl.site_id AND ch.year = cl.year
    WHERE cl.gdd_sum_c IS NOT NULL AND ch.mean_width IS NOT NULL
)
SELECT site_id, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_samp(y) > 0 THEN regr_r2(y, x) END AS r2
FROM pairs
GROUP BY site_id
HAVING count(*) >= 3 AND var_samp(x) > 0
"""
