"""Standardised growth: ring indices, chronologies, their common signal, their answer to monthly climate, and dating.

A tree's rings get narrower with age whatever the weather.  Each series is
therefore divided by its own growth curve, and the indices that are left are averaged
over trees.  Widths are reduced to one value per series and year first; a
series is then no longer than the calendar, so it is fitted within one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xylem.functions.numeric import correlation
from xylem.operators.climate import DEFAULT_GRID, GridSpec, celsius, restrict_to_cells
from xylem.operators.profile import valid_rows
from xylem.session import materialize

#: What makes a series of rings.
SERIES = ["site_code", "filename", "tree_id"]
#: Valid measurements whose series are fitted in one task.
ROWS_PER_TASK = 400_000
#: Measurements that a task gathers before it packs them by series.
PACKED_TOGETHER = 200_000
#: Years in a window of the common signal, and between the starts of windows.
SIGNAL_YEARS, SIGNAL_STEP = 50, 25
#: Shifts tried when a core is dated, and the fewest years that a correlation needs.
MAX_SHIFT, MIN_DATED_YEARS = 10, 30


def packed_series(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the values of each series in arrays: one row per series, or several for one that isn't read in one go.

    Names of series take most of a measurement's memory.  Sent once for many
    measurements, they leave a task that reads millions of them enough memory to shuffle them without spilling.
    """
    values = [c for c in rows.columns if c not in keys]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> list[pa.RecordBatch]:
            lists = pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([(c, "list") for c in values])
            return lists.select([*keys, *(f"{c}_list" for c in values)]).rename_columns([*keys, *values]).to_batches()

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= PACKED_TOGETHER:
                yield from packed()
                held, size = [], 0
        if held:
            yield from packed()

    types = dict(rows.dtypes)
    return rows.select(*keys, *values).mapInArrow(pack, ", ".join(
        [*(f"`{c}` {types[c]}" for c in keys), *(f"`{c}` array<{types[c]}>" for c in values)]))


def ring_indices(meas: DataFrame, part: tuple[str, ...] = ()) -> DataFrame:
    """(series columns, ``part``, year, width, ring_index, varies) of each series and year with a valid width.

    A year's width is the mean of its distinct values, so repeated rows don't
    count.  The growth curve is the least-squares line of width on year, or
    the mean width where the line isn't positive in all years of the series or it has only
    one.  ``varies`` tells whether the series has different widths.  ``part`` names
    further columns that tell series apart.

    Rows are dealt by series once, and all further steps on a series need no shuffle.  Ranges of
    series keep the trees of a site together, so that means over them are mostly
    formed before they are shuffled, however many tasks there are.  To find the ranges
    Spark reads the rows once more than to deal them, so they are packed and stored before.
    """
    keys = [*SERIES, *part]
    packed = materialize(packed_series(valid_rows(meas).select(*keys, "year", "ring_width_mm"), keys))
    held = packed.agg(F.sum(F.size("year"))).first()[0] or 0
    tasks = max(meas.sparkSession.sparkContext.defaultParallelism, -(-held // ROWS_PER_TASK))
    series = packed.repartitionByRange(tasks, *keys)
    yearly = (series.select(*keys, F.inline(F.arrays_zip("year", "ring_width_mm"))).distinct()
              .groupBy(*keys, "year").agg(F.avg("ring_width_mm").alias("width")))
    fitted = yearly.groupBy(*keys).agg(
        F.regr_slope("width", "year").alias("slope"), F.regr_intercept("width", "year").alias("at_0"),
        F.avg("width").alias("mean"), F.min("year").alias("first"), F.max("year").alias("last"),
        (F.min("width") < F.max("width")).alias("varies"), F.collect_list(F.struct("year", "width")).alias("years"))
    line = lambda year: F.col("at_0") + F.col("slope") * F.col(year)
    positive = (F.col("first") < F.col("last")) & (line("first") > 0) & (line("last") > 0)
    rows = fitted.select(*keys, "slope", "at_0", "mean", "varies", positive.alias("positive"), F.inline("years"))
    return rows.select(*keys, "year", "width", (F.col("width") / F.when(F.col("positive"), line("year")).otherwise(F.col("mean")))
                       .alias("ring_index"), "varies")


def site_index_chronology(meas: DataFrame, part: tuple[str, ...] = ()) -> DataFrame:
    """Mean ring index and number of series per site code (and ``part``) and year."""
    return ring_indices(meas, part).groupBy("site_code", *part, "year").agg(
        F.avg("ring_index").alias("ring_index"), F.count(F.lit(1)).alias("n_series"))


def chronology_signal(meas: DataFrame) -> DataFrame:
    """How well the trees of a site agree, in overlapping windows of ``SIGNAL_YEARS`` years.

    ``rbar`` is the mean correlation of all pairs of series that have every year of
    the window.  No pair is formed: the squares of the yearly sums of
    standardised indices hold all products of two series.  Windows overlap, so years are gathered
    in blocks of ``SIGNAL_STEP`` first, and only full blocks are put into windows.  ``eps`` is the part of the
    chronology's variance that the trees share, NULL where ``rbar`` isn't positive.
    """
    block = (F.floor(F.col("year") / SIGNAL_STEP).cast("int") * SIGNAL_STEP).alias("block")
    blocks = ring_indices(meas).where("varies").groupBy(*SERIES, block).agg(
        F.count(F.lit(1)).alias("n"), F.avg("ring_index").alias("mean"), F.var_pop("ring_index").alias("variance"),
        F.min("ring_index").alias("low"), F.max("ring_index").alias("high"),
        F.collect_list(F.struct("year", "ring_index")).alias("years")).where(F.col("n") == SIGNAL_STEP)
    per_window = SIGNAL_YEARS // SIGNAL_STEP
    starts = F.explode(F.array(*[F.col("block") - SIGNAL_STEP * i for i in range(per_window)])).alias("window_start")
    whole = blocks.select("*", starts).groupBy(*SERIES, "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg("mean").alias("mean"), F.sqrt(F.avg("variance") + F.var_pop("mean")).alias("spread"),
        (F.min("low") < F.max("high")).alias("varies"), F.flatten(F.collect_list("years")).alias("years")).where(
        (F.col("n") == per_window) & F.col("varies") & (F.col("spread") > 0))
    standard = whole.select("site_code", "window_start", "mean", "spread", F.inline("years")).groupBy(
        "site_code", "window_start", "year").agg(F.sum((F.col("ring_index") - F.col("mean")) / F.col("spread")).alias("z"),
                                                F.count(F.lit(1)).alias("n"))
    agreement = standard.groupBy("site_code", "window_start").agg(
        F.first("n").alias("n_series"), (F.sum(F.col("z") * F.col("z")) / SIGNAL_YEARS).alias("squares")).where("n_series >= 2")
    n, rbar = F.col("n_series"), F.col("rbar")
    return agreement.select("site_code", "window_start", "n_series", ((F.col("squares") - n) / (n * (n - 1))).alias("rbar")).select(
        "*", F.when(rbar > 0, n * rbar / (1 + (n - 1) * rbar)).alias("eps"))


def monthly_site_climate(grid: DataFrame) -> DataFrame:
    """(ix, iy, year, month, mean_temp, total_precip) of each grid cell, in Celsius and mm."""
    return grid.groupBy("ix", "iy", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.avg(celsius(F.col("temperature_2m"))).alias("mean_temp"), F.sum(F.col("total_precipitation_sum") * 1000).alias("total_precip"))


def monthly_growth_response(meas: DataFrame, grid: DataFrame, spec: GridSpec = DEFAULT_GRID, least: int = 3) -> DataFrame:
    """Correlation of each site's ring index with each month's climate, of the same and of the previous year.

    A site is a site code within a grid cell.  Every site whose cell has any reading
    gets a row for each indicator, lag and month; ``n`` counts the years with both values,
    and ``r`` is NULL with under ``least`` of them or where either side is constant.
    """
    ix, iy = spec.cell_of(F.col("lat"), F.col("lon"))
    placed = meas.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumns({"ix": ix, "iy": iy})
    growth = site_index_chronology(placed, ("ix", "iy"))
    # One row per cell and year, with the months in an array: the panel has as many rows as the growth, twice.
    month = F.struct("month", "mean_temp", "total_precip")
    climate = monthly_site_climate(restrict_to_cells(grid, placed)).groupBy("ix", "iy", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("month", month))).alias("months"))
    lagged = growth.join(climate.select("ix", "iy").distinct(), ["ix", "iy"], "left_semi").select(
        "site_code", "ix", "iy", "ring_index", F.col("year").alias("ring_year"), F.explode(F.array(F.lit(0), F.lit(1))).alias("lag"))
    panel = lagged.withColumn("year", F.col("ring_year") - F.col("lag")).join(climate, ["ix", "iy", "year"], "left")
    values = [F.struct(F.lit(name).alias("indicator"), F.lit(m).alias("month"), F.try_element_at("months", F.lit(m))[name].alias("value"))
              for name in ("mean_temp", "total_precip") for m in range(1, 13)]
    return panel.select("site_code", "ix", "iy", "lag", "ring_index", F.inline(F.array(*values))).groupBy(
        "site_code", "ix", "iy", "indicator", "lag", "month").agg(
        F.count("value").alias("n"), correlation("value", "ring_index", least).alias("r"))


def crossdate_cores(rings: DataFrame, meta: DataFrame) -> DataFrame:
    """How well each core fits the other cores of its state, as dated and shifted by up to ``MAX_SHIFT`` years.

    Cores are compared by the logarithm of each ring's ratio to the one before.  The mean of
    all other cores is the state's sum less the core's own value, so no two
    cores are ever paired.  Returns r_dated (NULL without enough years), the
    shift with the greatest correlation, and that with its number of years; cores without any
    shift of ``MIN_DATED_YEARS`` years have no row.
    """
    widths = rings.where("RW > 0").groupBy("CN", F.col("Year").alias("year")).agg(F.min_by("RW", "ord").alias("width")).join(
        meta.select("CN", "STATECD"), "CN")
    by_year = Window.partitionBy("CN", "STATECD").orderBy("year")
    at = lambda column, shift: F.sum(column).over(by_year.rangeBetween(shift, shift))
    changes = widths.withColumn("change", F.log(F.col("width") / at("width", -1))).where(F.col("change").isNotNull())
    states = changes.groupBy("STATECD", "year").agg(F.sum("change").alias("total"), F.count(F.lit(1)).alias("cores"))
    # The core's own change in each shifted year, where it has one.
    shifts = F.array(*[F.struct(F.lit(s).alias("shift"), F.col(f"own_{s + MAX_SHIFT}").alias("own"))
                       for s in range(-MAX_SHIFT, MAX_SHIFT + 1)])
    shifted = changes.select("CN", "STATECD", "year", "change", *[
        at("change", s).alias(f"own_{s + MAX_SHIFT}") for s in range(-MAX_SHIFT, MAX_SHIFT + 1)]).select(
        "CN", "STATECD", "change", F.col("year").alias("ring_year"), F.inline(shifts))
    others = F.col("cores") - F.when(F.col("own").isNull(), 0).otherwise(1)
    compared = shifted.withColumn("year", F.col("ring_year") + F.col("shift")).join(states, ["STATECD", "year"]).where(
        others > 0).withColumn("master", (F.col("total") - F.coalesce("own", F.lit(0.0))) / others)
    fits = compared.groupBy("CN", "shift").agg(F.count(F.lit(1)).alias("n_years"), correlation("change", "master", MIN_DATED_YEARS)
                                               .alias("r")).where(F.col("r").isNotNull())
    best = F.max(F.struct("r", (-F.abs("shift")).alias("near"), (-F.col("shift")).alias("before"), "n_years"))
    return fits.groupBy("CN").agg(F.max(F.when(F.col("shift") == 0, F.col("r"))).alias("r_dated"), best.alias("best")).select(
        "CN", "r_dated", (-F.col("best.before")).alias("best_shift"), F.col("best.r").alias("best_r"), "best.n_years")
