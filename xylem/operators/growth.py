"""Ring growth beside climate: site chronologies, correlations, regressions, regions.

Measurements link to sites by coordinates rounded half-even to 6 decimals.
The measurement table is the largest one, so it is reduced to
(coordinates, year) sums and counts before any join; the joins then touch
one small row per site and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.functions.numeric import correlation
from xylem.operators.profile import valid_rows

INDICATORS = ["gdd_sum_c", "pr_sum_mm", "t2m_mean_c"]


def _coords(lat="lat", lon="lon"):
    return [F.bround(lat, 6).alias("clat"), F.bround(lon, 6).alias("clon")]


def site_year_widths(meas: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean valid width and row count per linked site and year."""
    v = valid_rows(meas).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    per = v.groupBy(*_coords(), "year").agg(F.sum("ring_width_mm").alias("s"),
                                          F.count(F.lit(1)).alias("n_rows"))
    s = sites.select("site_id", *_coords())
    return per.join(s, ["clat", "clon"]).select(
        "site_id", F.col("year").cast("int"), (F.col("s") / F.col("n_rows")).alias("mean_width"),
        "n_rows")


def site_climate_panel(meas: DataFrame, sites: DataFrame, climate: DataFrame) -> DataFrame:
    """Each site's yearly chronology full-joined with its annual climate."""
    chron = site_year_widths(meas, sites)
    c = climate.select("site_id", "year", *INDICATORS)
    return chron.join(c, ["site_id", "year"], "full").select(
        "site_id", "year", "mean_width", "n_rows", *INDICATORS)


def growth_climate_correlation(meas: DataFrame, sites: DataFrame,
                               climate: DataFrame, min_n: int = 3) -> DataFrame:
    """Pearson r of yearly mean width with each annual indicator, per site.

    ``r`` is NULL with fewer than ``min_n`` paired years or a zero variance.
    """
    chron = site_year_widths(meas, sites)
    j = chron.join(climate, ["site_id", "year"])
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("indicator"), F.col(k).alias("x"))
                                for k in INDICATORS]))
    long = j.select("site_id", "mean_width", pairs.alias("p")).select(
        "site_id", "p.indicator", "p.x", F.col("mean_width").alias("y"))
    long = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return long.groupBy("site_id", "indicator").agg(F.count(F.lit(1)).alias("n"), correlation("x", "y", min_n).alias("r"))


def growth_gdd_regression(meas: DataFrame, sites: DataFrame, climate: DataFrame,
                          min_n: int = 3) -> DataFrame:
    """Least-squares line of mean width on growing degree days, per site."""
    chron = site_year_widths(meas, sites)
    j = chron.join(climate, ["site_id", "year"]).where(
        F.col("gdd_sum_c").isNotNull() & F.col("mean_width").isNotNull())
    g = j.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("gdd_sum_c", "mean_width").alias("cxy"),
        F.var_samp("gdd_sum_c").alias("vx"), F.var_samp("mean_width").alias("vy"),
        F.avg("gdd_sum_c").alias("mx"), F.avg("mean_width").alias("my"))
    g = g.where((F.col("n") >= min_n) & (F.col("vx") > 0))
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return g.select("site_id", "n", slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"))


def region_chronology(meas: DataFrame, sites_backfilled: DataFrame) -> DataFrame:
    """Mean valid width, rows and distinct sites per (backfilled) location and year.

    Rows linked to a site take that site's location (the smallest when
    several sites share the coordinates); others keep their own.
    """
    v = valid_rows(meas)
    per = v.groupBy(*_coords(), F.col("location").alias("own"), "year", "site_code").agg(
        F.sum("ring_width_mm").alias("s"), F.count(F.lit(1)).alias("n"))
    loc = sites_backfilled.groupBy(*_coords()).agg(F.min("location").alias("site_loc"),
                                                   F.lit(True).alias("linked"))
    j = per.join(loc, ["clat", "clon"], "left")
    final = F.when(F.col("linked"), F.col("site_loc")).otherwise(F.col("own"))
    j = j.withColumn("loc", final).where(F.col("loc").isNotNull())
    return j.groupBy(F.col("loc").alias("location"), "year").agg(
        (F.sum("s") / F.sum("n")).alias("mean_width"), F.sum("n").alias("n_rows"),
        F.count_distinct("site_code").alias("n_sites"))

