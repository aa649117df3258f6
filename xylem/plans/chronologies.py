"""Jobs over standardised chronologies, and statements of their results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xylem.operators import chronology
from xylem.sources.tables import read_table


def site_index_chronology(spark: SparkSession, d: str) -> DataFrame:
    """Mean ring index per site and year, each tree freed of its age trend."""
    return chronology.site_index_chronology(read_table(spark, d, "ring_widths"))


def chronology_signal(spark: SparkSession, d: str) -> DataFrame:
    """How well each site's trees agree in successive windows."""
    return chronology.chronology_signal(read_table(spark, d, "ring_widths"))


def monthly_growth_response(spark: SparkSession, d: str) -> DataFrame:
    """Which months' temperature and rain go with growth, per site."""
    return chronology.monthly_growth_response(read_table(spark, d, "ring_widths"), read_table(spark, d, "daily_grid"))


def crossdate_cores(spark: SparkSession, d: str) -> DataFrame:
    """Cores compared with the other cores of their state at shifted years."""
    return chronology.crossdate_cores(read_table(spark, d, "core_rings"), read_table(spark, d, "core_meta"))


# Reference SQL (DuckDB) stating what the jobs above return, over the tables
# registered as views under their names.


def _ring_index_sql(series: str, source: str) -> str:
    return f"""
yearly AS (
    SELECT {series}, year, avg(DISTINCT ring_width_mm) AS width FROM {source}
    WHERE year BETWEEN 1000 AND 2025 AND ring_width_mm > 0 AND ring_width_mm <= 10
    GROUP BY {series}, year
),
fitted AS (
    SELECT {series}, regr_slope(width, year) AS slope, regr_intercept(width, year) AS at_0, avg(width) AS mean,
           min(year) AS first, max(year) AS last, min(width) < max(width) AS varies
    FROM yearly GROUP BY {series}
),
indices AS (
    SELECT {series}, year, varies, width / CASE
        WHEN first < last AND at_0 + slope * first > 0 AND at_0 + slope * last > 0 THEN at_0 + slope * year
        ELSE mean END AS ring_index
    FROM yearly JOIN fitted USING ({series})
)"""


RING_INDEX_CHRONOLOGY_SQL = f"""
WITH {_ring_index_sql("site_code, filename, tree_id", "ring_widths")}
SELECT site_code, year, avg(ring_index) AS ring_index, count(*) AS n_series FROM indices GROUP BY site_code, year
"""

COMMON_SIGNAL_SQL = f"""
WITH {_ring_index_sql("site_code, filename, tree_id", "ring_widths")},
windows AS (
    SELECT i.*, year // 25 * 25 - 25 * b AS window_start, filename || chr(0) || tree_id AS series
    FROM indices i, range(2) t(b) WHERE varies
),
whole AS (
    SELECT *, count(*) OVER (PARTITION BY site_code, series, window_start) AS n FROM windows
),
pairs AS (
    SELECT site_code, window_start, corr(a.ring_index, b.ring_index) AS r
    FROM (FROM whole WHERE n = 50) a JOIN (FROM whole WHERE n = 50) b USING (site_code, window_start, year)
    WHERE a.series < b.series GROUP BY site_code, window_start, a.series, b.series
),
agreement AS (
    SELECT site_code, window_start, CAST((1 + sqrt(1 + 8 * count(*))) / 2 AS BIGINT) AS n_series, avg(r) AS rbar
    FROM pairs GROUP BY site_code, window_start
)
SELECT *, CASE WHEN rbar > 0 THEN n_series * rbar / (1 + (n_series - 1) * rbar) END AS eps FROM agreement
"""

MONTHLY_RESPONSE_SQL = f"""
WITH placed AS (
    SELECT *, CAST(floor((lon + 141) / 0.1 + 0.5) AS INT) AS ix, CAST(floor((lat - 41) / 0.1 + 0.5) AS INT) AS iy
    FROM ring_widths WHERE lat IS NOT NULL AND lon IS NOT NULL
),
{_ring_index_sql("site_code, filename, tree_id, ix, iy", "placed")},
growth AS (SELECT site_code, ix, iy, year, avg(ring_index) AS ring_index FROM indices GROUP BY ALL),
monthly AS (
    SELECT ix, iy, year(ts) AS year, month(ts) AS month, avg(temperature_2m - 273.15) AS mean_temp,
           sum(total_precipitation_sum * 1000) AS total_precip
    FROM daily_grid GROUP BY ALL
),
long AS (UNPIVOT monthly ON mean_temp, total_precip INTO NAME indicator VALUE value),
asked AS (
    SELECT g.*, i.indicator, CAST(l.lag AS INT) AS lag, CAST(m.month AS INT) AS month
    FROM (FROM growth SEMI JOIN daily_grid USING (ix, iy)) g, (VALUES ('mean_temp'), ('total_precip')) i(indicator),
         range(2) l(lag), range(1, 13) m(month)
)
SELECT a.site_code, a.ix, a.iy, a.indicator, a.lag, a.month, count(value) AS n,
       CASE WHEN count(value) >= 3 AND min(value) < max(value)
                 AND min(ring_index) FILTER (value IS NOT NULL) < max(ring_index) FILTER (value IS NOT NULL)
            THEN corr(value, ring_index) END AS r
FROM asked a LEFT JOIN long c ON (c.ix, c.iy, c.month, c.indicator) = (a.ix, a.iy, a.month, a.indicator) AND c.year = a.year - a.lag
GROUP BY ALL
"""

CORE_DATING_SQL = """
WITH widths AS (
    SELECT CN, STATECD, Year AS year, arg_min(RW, ord) AS width FROM core_rings JOIN core_meta USING (CN)
    WHERE RW > 0 GROUP BY ALL
),
changes AS (
    SELECT b.CN, b.STATECD, b.year, ln(b.width / a.width) AS change
    FROM widths b JOIN widths a ON a.CN = b.CN AND a.year = b.year - 1
),
masters AS (
    SELECT a.CN, b.year, avg(b.change) AS master
    FROM (SELECT DISTINCT CN, STATECD FROM changes) a JOIN changes b ON a.STATECD = b.STATECD AND a.CN <> b.CN
    GROUP BY a.CN, b.year
),
fits AS (
    SELECT c.CN, CAST(s.shift AS INT) AS shift, corr(change, master) AS r, count(*) AS n_years
    FROM changes c, range(-10, 11) s(shift), masters m WHERE m.CN = c.CN AND m.year = c.year + s.shift
    GROUP BY c.CN, s.shift
    HAVING count(*) >= 30 AND min(change) < max(change) AND min(master) < max(master)
)
SELECT CN, max(r) FILTER (shift = 0) AS r_dated, arg_max(shift, (r, -abs(shift), -shift)) AS best_shift, max(r) AS best_r,
       arg_max(n_years, (r, -abs(shift), -shift)) AS n_years
FROM fits GROUP BY CN
"""
