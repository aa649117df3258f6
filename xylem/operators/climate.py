"""Climate indicators from gridded daily and hourly readings.

Grids are long tables of (ix, iy, ts, bands...).  Points are mapped to the
cell that holds them, the grid is semi-joined to the needed cells and
reduced over time per cell first (partial aggregation before the shuffle),
and only then joined back to the sites: several sites in one cell share one
reduction.  All 56 degree-day bases of the monthly job come from a single
aggregate over a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xylem.functions.time import DATETIME_FORMAT, day_of_year0, epoch_millis, month_start
from xylem.operators.spatial import point_in_region, project_points
from xylem.session import materialize

KELVIN = 273.15
DEFAULT_BASES = list(range(-20, 36))


@dataclass(frozen=True)
class GridSpec:
    """Regular latitude/longitude grid: cell (ix, iy) is centred on
    (lat0 + step * iy, lon0 + step * ix)."""

    lat0: float = 41.0
    lon0: float = -141.0
    step: float = 0.1

    def cell_of(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        ix = F.floor((lon - F.lit(self.lon0)) / F.lit(self.step) + F.lit(0.5)).cast("int")
        iy = F.floor((lat - F.lit(self.lat0)) / F.lit(self.step) + F.lit(0.5)).cast("int")
        return ix, iy

    def centre_of(self, ix: Column, iy: Column) -> tuple[Column, Column]:
        lat = F.lit(self.lat0) + F.lit(self.step) * iy
        lon = F.lit(self.lon0) + F.lit(self.step) * ix
        return lat, lon


DEFAULT_GRID = GridSpec()


def celsius(kelvin: Column) -> Column:
    return kelvin - F.lit(KELVIN)


def exceedance(temp_c: Column, base: float) -> Column:
    """max(0, temp - base), NULL when the reading is masked."""
    return F.when(temp_c.isNotNull(), F.greatest(temp_c - F.lit(float(base)), F.lit(0.0)))


def site_cells(sites: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """(site_id, ix, iy) of each site with coordinates."""
    ix, iy = spec.cell_of(F.col("lat"), F.col("lon"))
    return (sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("site_id", ix.alias("ix"), iy.alias("iy")))


# Largest number of distinct cells whose list is broadcast to every task
# (two ints per cell: a few tens of MB at most).  The cells are those of
# the sites, so their number is bounded by the grid's extent, not by the
# size of the climate tables; a larger list is semi-joined by shuffle.
BROADCAST_CELL_LIMIT = 2_000_000


def restrict_to_cells(grid: DataFrame, cells: DataFrame,
                      broadcast_limit: int = BROADCAST_CELL_LIMIT) -> DataFrame:
    """Grid rows of the given cells only.

    The cells' index ranges become plain range predicates that reach the
    Parquet scan (row groups outside them are skipped); the exact
    membership is a semi-join on (ix, iy), broadcast after checking the
    number of distinct cells.
    """
    wanted = cells.select("ix", "iy").where(F.col("ix").isNotNull() & F.col("iy").isNotNull()) \
        .distinct()
    b = wanted.agg(F.count(F.lit(1)).alias("n"), F.min("ix").alias("x0"),
                   F.max("ix").alias("x1"), F.min("iy").alias("y0"),
                   F.max("iy").alias("y1")).collect()[0]
    if not b["n"]:
        return grid.limit(0)
    g = grid.where(F.col("ix").between(b["x0"], b["x1"]) & F.col("iy").between(b["y0"], b["y1"]))
    side = F.broadcast(wanted) if b["n"] <= broadcast_limit else wanted
    return g.join(side, ["ix", "iy"], "left_semi")


def time_window(grid: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Readings with ``ts`` in [start, end); filters on ``ts`` reach the Parquet scan."""
    if start:
        grid = grid.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end:
        grid = grid.where(F.col("ts") < F.lit(end).cast("timestamp"))
    return grid


def derive_daily_climate(grid: DataFrame, base: float = 5.0) -> DataFrame:
    """Daily readings in Celsius and mm with the day's degree-day contribution."""
    t = celsius(F.col("temperature_2m"))
    return grid.select("ix", "iy", "ts", t.alias("t2m_c"),
                       (F.col("total_precipitation_sum") * 1000.0).alias("pr_mm"),
                       exceedance(t, base).alias("gdd_day_c"))


def sample_grid_at_points(grid: DataFrame, sites: DataFrame,
                          spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Readings of the cell holding each site; masked readings are dropped."""
    cells = site_cells(sites, spec)
    g = restrict_to_cells(grid.where(F.col("temperature_2m").isNotNull()), cells)
    return (g.join(cells, ["ix", "iy"])
            .select("site_id", "ts", "temperature_2m", "total_precipitation_sum"))


def annual_climate(grid: DataFrame, sites: DataFrame, base: float = 5.0,
                   years: tuple[int, int] = (1950, 2025),
                   spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Growing degree days, precipitation (mm) and mean temperature per site and year.

    Years are inclusive.  Partial years are not adjusted; masked readings
    are skipped; a site off the grid gives no rows.
    """
    cells = site_cells(sites, spec)
    g = time_window(grid, f"{years[0]}-01-01", f"{years[1] + 1}-01-01")
    daily = derive_daily_climate(restrict_to_cells(g, cells), base)
    per_cell = daily.groupBy("ix", "iy", F.year("ts").alias("year")).agg(
        F.sum("gdd_day_c").alias("gdd_sum_c"),
        F.sum("pr_mm").alias("pr_sum_mm"),
        F.avg("t2m_c").alias("t2m_mean_c"))
    return (per_cell.join(cells, ["ix", "iy"])
            .select("site_id", F.col("year").cast("int"), "gdd_sum_c", "pr_sum_mm",
                    "t2m_mean_c"))


def degree_exceedance(grid: DataFrame, bases=DEFAULT_BASES) -> DataFrame:
    """Hourly exceedance over each base, for readings with a temperature."""
    g = grid.where(F.col("temperature_2m").isNotNull())
    b = F.explode(F.array(*[F.lit(int(v)) for v in bases])).alias("base_temp")
    e = g.select("ix", "iy", "ts", "temperature_2m", b)
    return e.select("ix", "iy", "ts", "base_temp",
                    F.greatest(celsius(F.col("temperature_2m")) - F.col("base_temp"),
                               F.lit(0.0)).alias("exceedance"))


def add_time_columns(grid: DataFrame, name: str = "datetime",
                     fmt: str = DATETIME_FORMAT) -> DataFrame:
    """Hour, 0-based day of year, formatted date and epoch milliseconds (UTC)."""
    return grid.select("ix", "iy", "ts", F.hour("ts").alias("hour"),
                       day_of_year0(F.col("ts")).alias("day_of_year"),
                       F.date_format("ts", fmt).alias(name),
                       epoch_millis(F.col("ts")).alias("timestamp"))


_REDUCERS = {"max": F.max, "min": F.min, "mean": F.avg, "sum": F.sum}


def monthly_reduce(grid: DataFrame, band: str, op: str,
                   convert_first: bool = False) -> DataFrame:
    """One band reduced per cell and month by ``max``, ``min``, ``mean`` or ``sum``.

    For a temperature band 273.15 is subtracted once after reducing (also
    after a sum), as the original indicator job does; with
    ``convert_first`` each reading is converted to Celsius before reducing,
    which gives a true Celsius sum.
    """
    if op not in _REDUCERS:
        raise ValueError(f"unsupported reduction {op!r}; use one of {sorted(_REDUCERS)}")
    is_temperature = "temperature" in band
    if is_temperature and convert_first:
        value = _REDUCERS[op](celsius(F.col(band)))
    else:
        value = _REDUCERS[op](F.col(band))
        if is_temperature:
            value = value - F.lit(KELVIN)
    return (grid.groupBy("ix", "iy", month_start(F.col("ts")).alias("month_start"))
            .agg(value.alias("value")))


def _dd_name(base: int) -> str:
    return f"dd_{base}".replace("-", "m")


def monthly_cell_indicators(grid: DataFrame, bases=DEFAULT_BASES) -> DataFrame:
    """Per cell and month, in one aggregate: max, min and mean temperature (C),
    total precipitation as stored, and the mean hourly exceedance per base."""
    t = celsius(F.col("temperature_2m"))
    aggs = [F.max(t).alias("max_temp"), F.min(t).alias("min_temp"),
            F.avg(t).alias("mean_temp"), F.sum("total_precipitation").alias("total_precip")]
    aggs += [F.avg(exceedance(t, b)).alias(_dd_name(b)) for b in bases]
    return grid.groupBy("ix", "iy", month_start(F.col("ts")).alias("month_start")).agg(*aggs)


def _long_by_base(df: DataFrame, keys: list, bases, value: str) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(int(b)).alias("base_temp"),
                                         F.col(_dd_name(b)).alias(value)) for b in bases]))
    return df.select(*keys, stack.alias("_b")).select(*keys, "_b.base_temp", f"_b.{value}")


def monthly_degree_days(grid: DataFrame, bases=DEFAULT_BASES,
                        mode: str = "mean_hourly") -> DataFrame:
    """Degree days per cell, month and base.

    ``mode="mean_hourly"`` is the original indicator: the mean hourly
    exceedance over the month (a mean, though it is called a sum).
    ``mode="daily_sum"`` gives degree days proper: each day's mean
    exceedance over its readings, summed over the days of the month that
    have readings.  Both are partial aggregates per cell (the daily one in
    two steps, day then month), so no cell's series meets in one task.
    """
    g = grid.where(F.col("temperature_2m").isNotNull())
    t = celsius(F.col("temperature_2m"))
    month_keys = ["ix", "iy", F.year("ts").alias("year"), F.month("ts").alias("month")]
    if mode == "mean_hourly":
        per = g.groupBy(*month_keys).agg(
            *[F.avg(exceedance(t, b)).alias(_dd_name(b)) for b in bases])
    elif mode == "daily_sum":
        daily = g.groupBy(*month_keys, F.to_date("ts").alias("day")).agg(
            *[F.avg(exceedance(t, b)).alias(_dd_name(b)) for b in bases])
        per = daily.groupBy("ix", "iy", "year", "month").agg(
            *[F.sum(_dd_name(b)).alias(_dd_name(b)) for b in bases])
    else:
        raise ValueError(f"mode must be 'mean_hourly' or 'daily_sum', not {mode!r}")
    return _long_by_base(per, ["ix", "iy", "year", "month"], bases, "degree_days")


def monthly_climate(grid: DataFrame, sites: DataFrame, bases=DEFAULT_BASES,
                    start: str | None = None, end: str | None = None,
                    spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Monthly indicators per site in long form, one row per site, month and base.

    Months are those of the readings in [start, end) (the whole grid when
    not given).  ``total_precip`` is the sum of the stored accumulated band
    in metres and ``monthly_sum_degree_days`` the mean hourly exceedance,
    as the original indicator export computes them.
    """
    cells = site_cells(sites, spec)
    g = restrict_to_cells(time_window(grid, start, end), cells)
    per_cell = monthly_cell_indicators(g, bases)
    keys = ["ix", "iy", "month_start", "max_temp", "min_temp", "mean_temp", "total_precip"]
    long = _long_by_base(per_cell, keys, bases, "monthly_sum_degree_days")
    out = long.join(cells, ["ix", "iy"])
    ms = F.col("month_start")
    return out.select(
        "site_id", F.year(ms).alias("year"), F.month(ms).alias("month"),
        F.col("base_temp").cast("int"), "max_temp", "min_temp", "mean_temp", "total_precip",
        "monthly_sum_degree_days",
        F.date_format(ms, DATETIME_FORMAT).alias("datetime"),
        epoch_millis(ms).alias("timestamp"))


def monthly_climate_wide(monthly_long: DataFrame, bases=DEFAULT_BASES) -> DataFrame:
    """Export layout: one ``monthly_sum_degree_days_above_{base}`` column per base."""
    keys = ["site_id", "year", "month", "max_temp", "min_temp", "mean_temp", "total_precip",
            "datetime", "timestamp"]
    wide = (monthly_long.groupBy(*keys).pivot("base_temp", [int(b) for b in bases])
            .agg(F.first("monthly_sum_degree_days")))
    return wide.select(*keys, *[F.col(f"`{int(b)}`").alias(
        f"monthly_sum_degree_days_above_{int(b)}") for b in bases])


def year_blocks(year: Column, start: int, end: int, chunk: int) -> Column:
    """Label ``first-last`` of the block of ``chunk`` years holding ``year``."""
    first = F.lit(start) + F.floor((year - F.lit(start)) / F.lit(chunk)).cast("int") * chunk
    last = F.least(first + F.lit(chunk - 1), F.lit(end - 1))
    return F.concat(first.cast("string"), F.lit("-"), last.cast("string"))


def export_by_year_chunks(grid: DataFrame, sites: DataFrame, start: int = 2001,
                          end: int = 2004, chunk: int = 3, bases=DEFAULT_BASES,
                          out_dir: str | None = None) -> DataFrame:
    """Monthly climate for years in [start, end), labelled by block of ``chunk`` years.

    With ``out_dir``, writes one Parquet folder per block (``block=first-last``)
    in a single partitioned write, so every block is written exactly once.
    """
    m = monthly_climate(grid, sites, bases, start=f"{start}-01-01", end=f"{end}-01-01")
    out = m.select(year_blocks(F.col("year"), start, end, chunk).alias("block"), "site_id",
                   "year", "month", "base_temp", "monthly_sum_degree_days")
    if out_dir:
        out.write.mode("overwrite").partitionBy("block").parquet(out_dir)
    return out


def zonal_region_climate(grid: DataFrame, regions: DataFrame, base: float = 5.0,
                         spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Monthly mean temperature and degree days averaged over each region's cells.

    A cell belongs to a region when its centre, projected, lies in the
    polygon.  Only member cells are read in full, and time is reduced per cell first;
    the region mean is then over cells with values.  ``n_cells`` counts the member cells with readings in
    the month.
    """
    box = grid.agg(*[f(c).alias(f"{c}{i}") for c in ("ix", "iy") for i, f in enumerate((F.min, F.max))]).first()
    if box["ix0"] is None:
        box = {"ix0": 0, "ix1": 0, "iy0": 0, "iy1": 0}
    # All cells of the grid's extent; those without readings give no rows later.
    cells = grid.sparkSession.range(box["iy0"], box["iy1"] + 1).select(
        F.explode(F.sequence(F.lit(box["ix0"]), F.lit(box["ix1"]))).alias("ix"), F.col("id").cast("int").alias("iy"))
    lat, lon = spec.centre_of(F.col("ix"), F.col("iy"))
    centres = project_points(cells.select("ix", "iy", lat.alias("lat"), lon.alias("lon"))
                             .withColumn("cell", F.struct("ix", "iy")))
    member = materialize(point_in_region(centres, regions, key="cell").where(F.col("name").isNotNull())
                         .select(F.col("cell.ix").alias("ix"), F.col("cell.iy").alias("iy"), "name"))
    t = celsius(F.col("temperature_2m"))
    per_cell = restrict_to_cells(grid, member).groupBy("ix", "iy", F.year("ts").alias("year"),
                                                       F.month("ts").alias("month")).agg(
        F.avg(t).alias("mean_temp"), F.avg(exceedance(t, base)).alias("dd"))
    z = per_cell.join(member, ["ix", "iy"])
    return z.groupBy("name", "year", "month").agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg("mean_temp").alias("mean_temp"),
        F.avg("dd").alias(f"dd_{int(base)}"))


def deaccumulated_precip(grid: DataFrame) -> DataFrame:
    """Hourly precipitation from within-day accumulated values, summed per cell and month.

    The 01 UTC value is that hour's amount; later hours subtract the
    previous hour of the same accumulation day; the 00 UTC value closes the
    previous day.  The previous hour is looked up among the at most 24 readings of
    a cell and accumulation day, so the grid moves once; a missing or NULL previous
    reading gives a NULL amount.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    day = Window.partitionBy("ix", "iy", F.to_date(F.col("ts") - hour)).orderBy("ts")
    last = F.lag(F.struct("ts", "total_precipitation")).over(day)
    j = grid.select("ix", "iy", "ts", "total_precipitation", last.alias("last"))
    amount = F.when(F.hour("ts") == 1, F.col("total_precipitation")).otherwise(
        F.col("total_precipitation") - F.when(F.col("last.ts") == F.col("ts") - hour, F.col("last.total_precipitation")))
    h = j.withColumn("amount", amount)
    return h.groupBy("ix", "iy", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        (F.sum("amount") * 1000.0).alias("precip_mm"),
        F.count_if(F.col("amount").isNull()).alias("n_null"))


def hourly_site_climate(grid: DataFrame, sites: DataFrame, bands=("temperature_2m", "total_precipitation"),
                        spec: GridSpec = DEFAULT_GRID, broadcast_limit: int = BROADCAST_CELL_LIMIT) -> DataFrame:
    """Every reading of each site's cell, stamped with hour, day of year, text date and epoch milliseconds.

    A site covers one cell, which has one reading an hour, so the reading is
    the zone's mean and nothing has to be grouped.  The sites of a cell travel as one list
    to the grid's rows, which stay where they are; only a list of more than
    ``broadcast_limit`` sites makes them move.  Masked readings keep their row.
    """
    cells = site_cells(sites, spec)
    listed = cells.groupBy("ix", "iy").agg(F.collect_list("site_id").alias("site_ids"))
    small = cells.count() <= broadcast_limit
    readings = restrict_to_cells(grid.select("ix", "iy", "ts", *bands), cells).join(F.broadcast(listed) if small else listed, ["ix", "iy"])
    return readings.select(F.explode("site_ids").alias("site_id"), "ts", *bands, F.hour("ts").alias("hour"),
                           day_of_year0(F.col("ts")).alias("day_of_year"), F.date_format("ts", DATETIME_FORMAT).alias("datetime"),
                           epoch_millis(F.col("ts")).alias("timestamp"))


def select_bands(grid: DataFrame, bands: list | None = None, rename: list | None = None,
                 keys: tuple = ("ix", "iy", "ts")) -> DataFrame:
    """Keep chosen bands, in order, optionally renamed by position.

    ``bands`` None keeps every non-key column; ``rename`` gives new names
    for the kept bands in the same order.
    """
    kept = bands if bands is not None else [c for c in grid.columns if c not in keys]
    names = rename if rename is not None else kept
    if len(names) != len(kept):
        raise ValueError("rename must name every kept band")
    return grid.select(*keys, *[F.col(b).alias(n) for b, n in zip(kept, names)])


def zonal_stats(grid: DataFrame, membership: DataFrame, bands: list, reducer="mean",
                zone: str = "zone") -> DataFrame:
    """Per zone and time step, each band reduced over the zone's cells.

    ``membership`` maps ``zone`` to its cells (``ix``, ``iy``); build it with
    ``site_cells`` for points or ``point_in_region`` on cell centres for
    polygons.  ``reducer`` is ``mean``, ``sum``, ``median``, ``max``, ``min``
    or a ``Column -> Column`` aggregate.  Zones whose cells are all masked at
    a time step keep a row with NULL values; the result carries the
    ``hour``, ``day_of_year``, ``datetime`` and epoch ``timestamp`` stamps
    of the step.  The grid is semi-joined to member cells first.
    """
    from xylem.operators.relational import apply_reducer
    cells = membership.select(zone, "ix", "iy")
    g = restrict_to_cells(grid.select("ix", "iy", "ts", *bands), cells)
    j = g.join(cells, ["ix", "iy"])
    out = j.groupBy(zone, "ts").agg(*[apply_reducer(reducer, F.col(b)).alias(b)
                                      for b in bands])
    return out.select(zone, "ts", *bands, F.hour("ts").alias("hour"),
                      day_of_year0(F.col("ts")).alias("day_of_year"),
                      F.date_format("ts", DATETIME_FORMAT).alias("datetime"),
                      epoch_millis(F.col("ts")).alias("timestamp"))
