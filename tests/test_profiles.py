"""Profiles, samples, pivots and densities against NumPy and pandas statements."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from compare import plan_of
from conftest import table_dir
from xylem.operators.profile import box_stats
from xylem.plans import archive, climate, cores, measurements

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def frame(folder, table):
    return pq.read_table(f"{table_dir(folder)}/{table}.parquet").to_pandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_histogram_matches_numpy(spark, folder):
    m = frame(folder, "ring_widths")
    got = measurements.histogram(spark, table_dir(folder)).toPandas()
    for col in ("year", "ring_width_mm"):
        v = m[col].dropna().to_numpy(dtype=float)
        lo, hi = v.min(), v.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, edges = np.histogram(v, bins=50, range=(lo, hi))
        g = got[got["column"] == col].sort_values("bin")
        assert list(g["bin"]) == list(range(50))
        assert list(g["n"]) == list(counts)
        assert np.allclose(g["lo"], edges[:-1]) and np.allclose(g["hi"], edges[1:])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sampling_density_matches_direct_kernel_sum(spark, folder):
    pts = cores.first_core_coordinates(spark, table_dir(folder)).toPandas()
    x, y = pts["LON_FUZZED"].to_numpy(), pts["LAT_FUZZED"].to_numpy()
    n = len(x)
    cov = np.cov(np.vstack([x, y])) * n ** (-1 / 3)
    inv, det = np.linalg.inv(cov), np.linalg.det(cov)
    bx, by = math.sqrt(cov[0, 0]), math.sqrt(cov[1, 1])
    xs = np.linspace(x.min() - 3 * bx, x.max() + 3 * bx, 200)
    ys = np.linspace(y.min() - 3 * by, y.max() + 3 * by, 200)
    got = cores.sampling_density(spark, table_dir(folder)).toPandas()
    assert len(got) == 200 * 200
    for _, r in got.sample(200, random_state=1).iterrows():
        gx, gy = xs[int(r["gx"])], ys[int(r["gy"])]
        d = np.stack([gx - x, gy - y])
        q = np.einsum("ij,ik,kj->j", d, inv, d)
        want = np.exp(-0.5 * q).sum() / (n * 2 * math.pi * math.sqrt(det))
        assert r["x"] == pytest.approx(gx) and r["y"] == pytest.approx(gy)
        assert r["density"] == pytest.approx(want, rel=1e-6, abs=1e-300)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pivot_series_matches_pandas(spark, folder):
    rings = frame(folder, "core_rings").sort_values("ord")
    rings = rings[rings["RW"].notna()]
    first = rings.groupby(["CN", "Year"], as_index=False).first()
    wide = first.pivot(index="CN", columns="Year", values="RW")
    got = cores.pivot_series(spark, table_dir(folder)).toPandas().set_index("CN")
    years = [c for c in got.columns if c.isdigit()]
    assert sorted(int(c) for c in years) == sorted(int(c) for c in wide.columns)
    meta = frame(folder, "core_meta")
    # metadata rows are the spine: cores without metadata are not shown,
    # cores without rings show NULL years
    assert set(got.index) == set(meta["CN"])
    for cn, row in wide[wide.index.isin(meta["CN"])].iterrows():
        for yr, v in row.items():
            g = got.loc[cn, str(yr)]
            assert (pd.isna(v) and pd.isna(g)) or g == pytest.approx(v)


def test_sample_cores_and_presence(spark):
    d = table_dir("sf0.01")
    rings = frame("sf0.01", "core_rings")
    s = cores.sample_cores(spark, d).toPandas()
    chosen = set(s["CN"])
    assert len(chosen) == min(150, rings["CN"].nunique())
    assert len(s) == int(rings["CN"].isin(chosen).sum())
    again = cores.sample_cores(spark, d).toPandas()
    assert set(again["CN"]) == chosen
    p = cores.presence_matrix(spark, d).toPandas().set_index("CN")
    assert set(p.index) == chosen
    for cn, g in rings[rings["CN"].isin(chosen)].groupby("CN"):
        assert p.loc[cn, "year_min"] == g["Year"].min()
        assert all(p.loc[cn, str(y)] == 1 for y in g["Year"].unique())
        assert p.loc[cn, [c for c in p.columns if c.isdigit()]].sum() == g["Year"].nunique()


def test_sample_rows_is_exact_repeatable_and_whole(spark):
    d = table_dir("sf0.01")
    a = measurements.sample_rows(spark, d).collect()
    b = measurements.sample_rows(spark, d).collect()
    n_rows = pq.ParquetFile(f"{d}/ring_widths.parquet").metadata.num_rows
    assert len(a) == min(50000, n_rows)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_write_site_parquet_round_trip(spark, scratch_dir):
    from xylem.operators.profile import read_site_parquet, write_site_parquet
    from xylem.sources.tables import read_table
    d = table_dir("odd")
    meas = read_table(spark, d, "ring_widths")
    index = write_site_parquet(meas, f"{scratch_dir}/sites", f"{scratch_dir}/index").toPandas()
    back = read_site_parquet(spark, f"{scratch_dir}/sites", meas.schema).select(*meas.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, meas.collect()), key=repr)
    m = frame("odd", "ring_widths")
    m = m[m["site_code"].notna()]
    want = m.groupby("site_code").agg(rows=("year", "size"), trees=("tree_id", "nunique"))
    got = index.set_index("site_code")
    for sc, r in want.iterrows():
        assert got.loc[sc, "rows"] == r["rows"] and got.loc[sc, "trees"] == r["trees"]


def test_approximate_profiles_within_bounds(spark):
    d = table_dir("sf0.01")
    m = frame("sf0.01", "ring_widths")
    valid = m[(m["year"].between(1000, 2025)) & (m["ring_width_mm"] > 0)
              & (m["ring_width_mm"] <= 10) & m["site_code"].notna()]
    q = measurements.approx_width_quantiles(spark, d).toPandas().set_index("site_code")
    for sc, g in valid.groupby("site_code"):
        v = np.sort(g["ring_width_mm"].to_numpy())
        n = len(v)
        assert q.loc[sc, "n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = np.searchsorted(v, q.loc[sc, col], side="left")
            hi = np.searchsorted(v, q.loc[sc, col], side="right")
            assert lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1
    t = measurements.approx_distinct_trees(spark, d).toPandas()
    pairs = m[m["site_code"].notna() & m["tree_id"].notna()][["site_code", "tree_id"]]
    exact = pairs.drop_duplicates().groupby("site_code").size()
    per = t[t["site_code"].notna()].set_index("site_code")["trees"]
    for sc, e in exact.items():
        assert abs(per[sc] - e) <= 0.02 * e
    total = int(t[t["site_code"].isna()]["trees"].iloc[0])
    assert abs(total - len(pairs.drop_duplicates())) <= 0.02 * len(pairs.drop_duplicates())


def test_export_blocks_equal_monthly_climate(spark, scratch_dir):
    d = table_dir("sf0.01")
    out = climate.export_by_year_chunks(spark, d, out_dir=f"{scratch_dir}/blocks")
    rows = out.collect()
    assert {r["block"] for r in rows} == {"2001-2003"}
    m = climate.monthly_climate(spark, d).where("year >= 2001 AND year < 2004")
    assert len(rows) == m.count()
    back = spark.read.parquet(f"{scratch_dir}/blocks")
    assert back.count() == len(rows)


def test_merge_site_lookup_keeps_known_ids(spark):
    d = table_dir("sf0.01")
    old = frame("sf0.01", "tree_sites")
    merged = archive.merge_site_lookup(spark, d).toPandas()
    new = archive.build_site_lookup(spark, d).toPandas()
    key_old = {(r.lat, r.lon): r.site_id for r in old.itertuples()}
    assert merged["site_id"].is_unique
    top = max(int(s.rsplit("_", 1)[1]) for s in old["site_id"])
    fresh = merged[merged["is_new"]].sort_values(["lat", "lon"])
    assert list(fresh["site_id"]) == [f"site_{top + 1 + i:07d}" for i in range(len(fresh))]
    for r in merged[~merged["is_new"]].itertuples():
        assert key_old[(r.lat, r.lon)] == r.site_id
    assert len(merged) == len(old) + len(fresh)
    assert len(fresh) == sum(1 for r in new.itertuples() if (r.lat, r.lon) not in key_old)


def test_density_levels_match_sorted_cumulative_mass(spark):
    d = table_dir("odd")
    dens = cores.sampling_density(spark, d).toPandas()
    v = np.sort(dens["density"].to_numpy())[::-1]
    cum = np.cumsum(v) / v.sum()
    shares = np.linspace(0.02, 1.0, 50)
    want = np.take(v, np.searchsorted(cum, 1 - shares), mode="clip")
    got = cores.density_levels(spark, d).toPandas().sort_values("level")
    assert list(got["level"]) == list(range(50))
    assert np.allclose(got["share"], shares)
    assert np.allclose(got["density"], want, rtol=1e-9, atol=0)


def test_monthly_climate_wide_has_one_column_per_base(spark):
    d = table_dir("sf0.001")
    wide = climate.monthly_climate_wide(spark, d)
    base_cols = [c for c in wide.columns if c.startswith("monthly_sum_degree_days_above_")]
    assert base_cols == [f"monthly_sum_degree_days_above_{b}" for b in range(-20, 36)]
    long = climate.monthly_climate(spark, d).where("base_temp = 5").select(
        "site_id", "year", "month", "monthly_sum_degree_days").collect()
    w = {(r["site_id"], r["year"], r["month"]): r["monthly_sum_degree_days_above_5"]
         for r in wide.collect()}
    assert len(w) == len(long)
    for r in long:
        assert w[(r["site_id"], r["year"], r["month"])] == pytest.approx(
            r["monthly_sum_degree_days"])


def test_merge_site_lookup_writes_versions(spark, scratch_dir):
    from xylem.sources.sinks import latest_version, read_table_version
    d = table_dir("sf0.01")
    table = f"{scratch_dir}/sites"
    first = archive.merge_site_lookup(spark, d, table_path=table).toPandas()
    assert latest_version(spark, table) == 0
    stored = read_table_version(spark, table).toPandas()
    assert sorted(stored["site_id"]) == sorted(first["site_id"])
    # merging the same catalogue again changes no id and adds no site
    second = archive.merge_site_lookup(spark, d, table_path=table).toPandas()
    assert latest_version(spark, table) == 1
    assert not second["is_new"].any()
    assert sorted(second["site_id"]) == sorted(first["site_id"])
    assert read_table_version(spark, table, 0).count() == len(first)


def test_summary_and_reduce_options(spark):
    from pyspark.sql import functions as F
    from xylem.operators import climate as C
    from xylem.operators import profile as P
    from xylem.sources.tables import read_table
    m = frame("odd", "ring_widths")
    meas = read_table(spark, table_dir("odd"), "ring_widths")
    row = P.dataset_summary(meas, trees_by_site=True).collect()[0]
    pairs = m[m["tree_id"].notna()][["site_code", "tree_id"]].drop_duplicates()
    assert row["unique_trees"] == len(pairs)
    grid = read_table(spark, table_dir("odd"), "hourly_grid")
    once = {tuple(r[:3]): r[3] for r in C.monthly_reduce(grid, "temperature_2m", "sum").collect()}
    each = {tuple(r[:3]): r[3] for r in
            C.monthly_reduce(grid, "temperature_2m", "sum", convert_first=True).collect()}
    n = {tuple(r[:3]): r[3] for r in grid.groupBy(
        "ix", "iy", F.date_trunc("month", "ts")).agg(F.count("temperature_2m")).collect()}
    for k, v in once.items():
        if v is not None:
            assert each[k] == pytest.approx(v + 273.15 - 273.15 * n[k], rel=1e-9, abs=1e-6)


def test_site_folders_split_large_sites_only(spark, scratch_dir):
    import glob
    from xylem.operators.profile import write_site_parquet
    from xylem.sources.tables import read_table
    meas = read_table(spark, table_dir("sf0.01"), "ring_widths")
    index = write_site_parquet(meas, f"{scratch_dir}/sites", rows_per_file=5000).toPandas()
    for r in index.itertuples():
        files = glob.glob(f"{scratch_dir}/sites/site_code={r.site_code}/*.parquet")
        assert 1 <= len(files) <= -(-r.rows // 5000)
    big = index.sort_values("rows").iloc[-1]
    assert len(glob.glob(f"{scratch_dir}/sites/site_code={big.site_code}/*.parquet")) > 1


def test_box_stats_put_no_group_in_one_buffer(spark):
    draw = np.random.default_rng(4)
    groups = {"A": draw.uniform(0.001, 10, 5000), "B": np.round(draw.uniform(0.1, 0.2, 700), 2), "C": np.full(11, 0.5), "D": draw.uniform(1, 2, 10)}
    rows = [(1900, float(w), g) for g, ws in groups.items() for w in ws]
    got = box_stats(spark.createDataFrame(rows, "year int, ring_width_mm double, location string"))
    assert "percentile" not in plan_of(got)
    found = {r["location"]: r for r in got.collect()}
    assert set(found) == {"A", "B", "C"}
    for g, r in found.items():
        w = groups[g]
        q1, median, q3 = np.quantile(w, [0.25, 0.5, 0.75])
        inside = w[(w >= r["q1"] - 1.5 * (r["q3"] - r["q1"])) & (w <= r["q3"] + 1.5 * (r["q3"] - r["q1"]))]
        assert (r["n"], r["n_outliers"]) == (len(w), len(w) - len(inside))
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, median, q3), rel=1e-12)
        assert (r["whisker_low"], r["whisker_high"]) == (inside.min(), inside.max())


def test_pivot_groups_no_row_with_all_years(spark):
    assert "pivotfirst" not in plan_of(cores.pivot_series(spark, table_dir("sf0.001"))).lower()
