"""Properties: render-then-extract round trip, monotone degree days, layout independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import table_dir
from xylem.operators import climate
from xylem.sources.tables import read_table

MANIFEST_SCHEMA = ("path string, root string, filename string, url string, "
                   "file_size_bytes bigint, site_name string, location string, "
                   "collection_id string, species_code string, species_name string, "
                   "common_name string, lat double, lon double, elevation_m double, "
                   "year_start int, year_end int, units string, checksum string, "
                   "download_status string")

# a made-up series: per tree, a run of consecutive years with widths in
# hundredths of a millimetre (the archive's integer encoding)
series = st.lists(
    st.tuples(st.integers(min_value=1000, max_value=1900),
              st.lists(st.integers(min_value=1, max_value=1400), min_size=1, max_size=30)),
    min_size=1, max_size=4)


def render(trees):
    """A file text with an explicit header line and a 999 end marker."""
    first = min(y for y, _ in trees)
    last = max(y + len(w) - 1 for y, w in trees)
    names = [f"T{i:02d}" for i in range(len(trees))]
    lines = ["# Site_Name: Made-up Ridge", "age_CE\t" + "\t".join(names)]
    for year in range(first, last + 1):
        cells = []
        for start, widths in trees:
            k = year - start
            cells.append(str(widths[k]) if 0 <= k < len(widths) else "")
        lines.append(f"{year}\t" + "\t".join(cells))
    lines.append("999\t" + "\t".join(["999"] * len(trees)))
    return "\n".join(lines) + "\n", names


def test_degree_days_never_rise_with_the_base(spark):
    grid = read_table(spark, table_dir("sf0.01"), "hourly_grid")
    dd = climate.monthly_degree_days(grid)
    w = F.lag("degree_days").over(
        Window.partitionBy("ix", "iy", "year", "month").orderBy("base_temp"))
    rises = dd.select((F.col("degree_days") > w + 1e-12).alias("up")).where("up").count()
    assert rises == 0


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=13))
def test_repartitioning_changes_nothing(spark, parts):
    d = table_dir("sf0.01")
    grid = read_table(spark, d, "daily_grid")
    sites = read_table(spark, d, "tree_sites")
    a = climate.annual_climate(grid, sites).collect()
    b = climate.annual_climate(grid.repartition(parts), sites.repartition(parts)).collect()
    key = lambda r: (r["site_id"], r["year"])
    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert key(x) == key(y)
        for c in ("gdd_sum_c", "pr_sum_mm", "t2m_mean_c"):
            assert (x[c] is None and y[c] is None) or abs(x[c] - y[c]) <= 1e-9 * max(1, abs(x[c]))
    assert len(a) == len(b)


def test_daily_sum_degree_days_match_pandas(spark):
    import pandas as pd
    import pyarrow.parquet as pq
    grid = read_table(spark, table_dir("odd"), "hourly_grid")
    got = climate.monthly_degree_days(grid, bases=[0, 5], mode="daily_sum").toPandas()
    h = pq.read_table(f"{table_dir('odd')}/hourly_grid.parquet").to_pandas()
    h = h[h["temperature_2m"].notna()]
    rows = []
    for base in (0, 5):
        e = (h["temperature_2m"] - 273.15 - base).clip(lower=0)
        d = h.assign(e=e, day=h["ts"].dt.date, year=h["ts"].dt.year, month=h["ts"].dt.month)
        daily = d.groupby(["ix", "iy", "year", "month", "day"])["e"].mean().reset_index()
        m = daily.groupby(["ix", "iy", "year", "month"])["e"].sum().reset_index()
        rows.append(m.assign(base_temp=base))
    want = pd.concat(rows).set_index(["ix", "iy", "year", "month", "base_temp"])["e"]
    g = got.set_index(["ix", "iy", "year", "month", "base_temp"])["degree_days"]
    assert len(g) == len(want)
    assert ((g.sort_index() - want.sort_index()).abs() <= 1e-9 * want.sort_index().abs().clip(
        lower=1)).all()
