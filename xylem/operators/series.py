"""Forest-inventory cores: ring series joined to core metadata, and their checks.

Ring rows are (CN, Year, RW, ord) where ``ord`` is the row's position in
the delivered file, used wherever "first" is meant.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xylem.operators.relational import DuplicateKeyError, check_unique  # re-exported

META_COLUMNS = ["OUTER_YEAR", "STATECD", "COUNTYCD", "FIADBPLOT", "LAT_FUZZED",
                "LON_FUZZED", "ELEV", "SPCD"]


def join_core_metadata(rings: DataFrame, meta: DataFrame, key: str = "CN") -> DataFrame:
    """Left join of ring rows to metadata, refusing metadata with a repeated key."""
    check_unique(meta, key)
    m = meta.select(key, *[F.col(c).cast(t) for c, t in zip(
        META_COLUMNS, ["int", "int", "int", "int", "double", "double", "double", "int"])])
    return rings.select("ord", key, "Year", "RW").join(m, key, "left").select(
        "ord", key, "Year", "RW", *META_COLUMNS)


def find_gaps(rings: DataFrame) -> DataFrame:
    """Missing-year gaps inside each core's series, in year order.

    Repeated years never make a gap, so years are deduplicated first (a
    partial aggregate, safe for a core with many repeated rows); the
    remaining years of one core are bounded by the calendar.
    """
    years = rings.groupBy("CN", "Year").agg(F.lit(1).alias("_x")).select("CN", "Year")
    per = years.groupBy("CN").agg(F.array_sort(F.collect_list("Year")).alias("ys"))
    n = F.size("ys")
    diffs = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                        lambda i: F.element_at("ys", i) - F.element_at("ys", i - 1) - 1)
    gaps = F.when(n >= 2, F.filter(diffs, lambda d: d > 0)).otherwise(
        F.array().cast("array<int>"))
    return per.select("CN", gaps.cast("array<int>").alias("gaps")).withColumn(
        "n_gaps", F.size("gaps").cast("int"))


def series_lengths(rings: DataFrame) -> DataFrame:
    """Start, end, row count and inclusive span of each core's series."""
    return rings.groupBy("CN").agg(
        F.min("Year").alias("start"), F.max("Year").alias("end"),
        F.count(F.lit(1)).alias("n_years")).withColumn(
        "span", (F.col("end") - F.col("start") + 1).cast("int"))


def outer_year_check(joined: DataFrame) -> DataFrame:
    """Per core: recorded outer year, latest measured year and their difference."""
    per = joined.groupBy("CN").agg(F.max("OUTER_YEAR").alias("outer"),
                                   F.max("Year").alias("max_rw"))
    return per.select("CN", F.col("outer").cast("int"), F.col("max_rw").cast("int"),
                      (F.col("max_rw") - F.col("outer")).cast("int").alias("diff"))


def first_width_per_year(rings: DataFrame) -> DataFrame:
    """The first non-NULL width (by ``ord``) of each core and year."""
    r = rings.where(F.col("RW").isNotNull())
    return r.groupBy("CN", "Year").agg(F.min_by("RW", "ord").alias("RW"))


def pivot_series(rings: DataFrame, meta: DataFrame) -> DataFrame:
    """Core-by-year matrix of first widths, with core metadata left-joined.

    A core's widths stay one map until the last step, so no row with a column
    for every year is ever grouped, sorted or shuffled.  The columns are the years
    that carry a width (collected as small metadata, bounded by the
    calendar), so all-NULL rows and columns never appear.  Cores with
    metadata but no rings stay, with NULL years.
    """
    first = first_width_per_year(rings)
    years = sorted(r["Year"] for r in first.select("Year").distinct().collect())
    widths = first.groupBy("CN").agg(F.map_from_entries(F.collect_list(F.struct("Year", "RW"))).alias("_widths"))
    check_unique(meta, "CN")
    width = lambda year: F.try_element_at("_widths", F.lit(year).cast(first.schema["Year"].dataType))
    return meta.join(widths, "CN", "left").select("CN", *[c for c in meta.columns if c != "CN"],
                                                  *[width(y).alias(str(y)) for y in years])


def sample_cores(rings: DataFrame, n: int = 150, seed: int = 0) -> DataFrame:
    """Every ring row of ``min(n, cores)`` distinct cores chosen by a seeded hash.

    The choice depends only on the seed and the core numbers, not on how
    the table is partitioned; a top-n of hashes is a bounded, distributed
    reduction.
    """
    cores = rings.select("CN").distinct()
    chosen = (cores.withColumn("_h", F.xxhash64(F.lit(seed), F.col("CN")))
              .orderBy("_h", "CN").limit(n).select("CN"))
    return rings.join(chosen, "CN", "left_semi").select("ord", "CN", "Year", "RW")


def presence_matrix(rings: DataFrame, n: int = 150, seed: int = 0) -> DataFrame:
    """1/0 year coverage of a seeded sample of cores, with each core's year range."""
    s = sample_cores(rings, n, seed)
    years = sorted(r["Year"] for r in s.select("Year").distinct().collect())
    wide = (s.groupBy("CN").pivot("Year", years).agg(F.max(F.lit(1))).fillna(0))
    rng = s.groupBy("CN").agg(F.min("Year").alias("year_min"), F.max("Year").alias("year_max"))
    return rng.join(wide, "CN")


def yearly_growth_stats(rings: DataFrame) -> DataFrame:
    """Per year: mean, sample SD, count of widths, and mean +/- SD."""
    r = rings.where(F.col("RW").isNotNull())
    per = r.groupBy("Year").agg(F.avg("RW").alias("mean"), F.stddev_samp("RW").alias("sd"),
                                F.count("RW").alias("n"))
    return per.select("Year", "mean", "sd", "n", (F.col("mean") - F.col("sd")).alias("lower"),
                      (F.col("mean") + F.col("sd")).alias("upper"))


def growth_by_elevation(joined: DataFrame) -> DataFrame:
    """Mean width per core with its elevation and species; incomplete rows dropped."""
    per = joined.groupBy("CN").agg(F.avg("RW").alias("mean_rw"), F.max("ELEV").alias("elev"),
                                   F.max("SPCD").cast("int").alias("spcd"))
    return per.dropna()


def unique_plots(joined: DataFrame, decimals: int = 5) -> DataFrame:
    """One coordinate row per plot: the first located row, rounded half-even."""
    j = joined.where(F.col("LAT_FUZZED").isNotNull() & F.col("LON_FUZZED").isNotNull())
    first = j.groupBy("STATECD", "COUNTYCD", "FIADBPLOT").agg(
        F.min_by(F.struct("LAT_FUZZED", "LON_FUZZED"), "ord").alias("p"))
    return first.select("STATECD", "COUNTYCD", "FIADBPLOT",
                        F.bround("p.LAT_FUZZED", decimals).alias("LAT"),
                        F.bround("p.LON_FUZZED", decimals).alias("LON"))


def first_core_coordinates(joined: DataFrame) -> DataFrame:
    """Per core, the first row (by ``ord``) with coordinates and elevation."""
    j = joined.where(F.col("LAT_FUZZED").isNotNull() & F.col("LON_FUZZED").isNotNull()
                     & F.col("ELEV").isNotNull())
    first = j.groupBy("CN").agg(F.min_by(F.struct("LAT_FUZZED", "LON_FUZZED", "ELEV"), "ord")
                                .alias("p"))
    return first.select("CN", "p.LAT_FUZZED", "p.LON_FUZZED", "p.ELEV")


def _kde_partials(bandwidth_inv, norm, xs, ys, batch=64):
    """mapInPandas body: each task adds its points' kernels onto the whole grid."""
    a, b, c = bandwidth_inv
    gx, gy = np.meshgrid(xs, ys, indexing="ij")
    gx, gy = gx.ravel(), gy.ravel()

    def run(frames):
        acc = np.zeros(gx.size)
        for pdf in frames:
            px, py, w = (pdf[k].to_numpy(dtype=float) for k in ("x", "y", "w"))
            for i in range(0, len(px), batch):
                dx = gx[None, :] - px[i:i + batch, None]
                dy = gy[None, :] - py[i:i + batch, None]
                q = a * dx * dx + 2 * b * dx * dy + c * dy * dy
                acc += (w[i:i + batch, None] * np.exp(-0.5 * q)).sum(axis=0)
        idx = np.arange(gx.size)
        yield pd.DataFrame({"cell": idx.astype("int64"), "s": acc * norm})
    return run


def sampling_density(points: DataFrame, gridsize: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of points (x, y) on a ``gridsize`` x ``gridsize`` grid.

    Bandwidth by Scott's rule: kernel covariance = sample covariance x
    n^(-1/3).  The grid spans ``cut`` bandwidths past the data on each axis.
    Identical points are merged with a weight first; then every task adds
    the kernels of its own points onto the (fixed-size) grid with NumPy and
    the per-task grids are summed by Spark, so no point-by-node pairs are
    ever materialised as rows.
    """
    spark = points.sparkSession
    s = points.agg(F.count(F.lit(1)).alias("n"), F.var_samp("x").alias("vx"),
                   F.var_samp("y").alias("vy"), F.covar_samp("x", "y").alias("cxy"),
                   F.min("x").alias("x0"), F.max("x").alias("x1"),
                   F.min("y").alias("y0"), F.max("y").alias("y1")).collect()[0]
    n = s["n"]
    schema = "gx int, gy int, x double, y double, density double"
    if not n or n < 2:
        return spark.createDataFrame([], schema)
    f2 = n ** (-1.0 / 3.0)
    hxx, hyy, hxy = s["vx"] * f2, s["vy"] * f2, s["cxy"] * f2
    det = hxx * hyy - hxy * hxy
    if det <= 1e-12 * hxx * hyy:
        raise ValueError("points on one line have no density in the plane")
    inv = (hyy / det, -hxy / det, hxx / det)
    norm = 1.0 / (n * 2 * math.pi * math.sqrt(det))
    bx, by = math.sqrt(hxx), math.sqrt(hyy)
    xs = np.linspace(s["x0"] - cut * bx, s["x1"] + cut * bx, gridsize)
    ys = np.linspace(s["y0"] - cut * by, s["y1"] + cut * by, gridsize)
    weighted = points.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("w"))
    partial = weighted.mapInPandas(_kde_partials(inv, norm, xs, ys), "cell long, s double")
    total = partial.groupBy("cell").agg(F.sum("s").alias("density"))
    gx = (F.col("cell") / gridsize).cast("int")
    gy = (F.col("cell") % gridsize).cast("int")
    x_at = F.element_at(F.array(*[F.lit(float(v)) for v in xs]), gx + 1)
    y_at = F.element_at(F.array(*[F.lit(float(v)) for v in ys]), gy + 1)
    return total.select(gx.alias("gx"), gy.alias("gy"), x_at.alias("x"), y_at.alias("y"),
                        "density")


def density_levels(density: DataFrame, levels: int = 50, thresh: float = 0.02) -> DataFrame:
    """Density cut-offs that leave shares of mass outside, evenly spaced from ``thresh`` to 1.

    For share p, the level is the density of the first node, in descending
    density order, at which the running share of mass reaches 1 - p.  The
    grid has a fixed size, so the running sum is a bounded window; each node
    picks the targets that fall within its step of the running mass.
    """
    shares = [float(v) for v in np.linspace(thresh, 1.0, levels)]
    w = Window.orderBy(F.desc("density"), "gx", "gy")
    d = density.select("gx", "gy", "density").withColumn(
        "cum", F.sum("density").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    d = d.withColumn("cum", F.col("cum") / F.sum("density").over(Window.partitionBy()))
    d = d.withColumn("prev", F.coalesce(F.lag("cum").over(w), F.lit(float("-inf"))))
    targets = F.array(*[F.struct(F.lit(i).alias("level"), F.lit(p).alias("share"),
                                 F.lit(1.0 - p).alias("target"))
                        for i, p in enumerate(shares)])
    hits = F.filter(targets, lambda t: (t["target"] > F.col("prev")) & (t["target"] <= F.col("cum")))
    return (d.select(F.explode(hits).alias("t"), "density")
            .select("t.level", "t.share", "density"))
