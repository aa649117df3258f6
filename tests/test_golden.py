"""Hand-worked cases: a golden archive file and one small case per reading rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from xylem.operators import catalog, climate, profile, series
from xylem.operators.relational import DuplicateKeyError

# a made-up archive file; '\t' separates the matrix cells
GOLDEN = ("# Site_Name: Test Ridge\n# Location: Canada\n# Northernmost_Latitude: 51.0\n"
          "# Southernmost_Latitude: 50.0\n# Easternmost_Longitude: -115.0\n"
          "# Elevation_m: 1200\n# Tree_Species_Code: PCGL\n# First_Year: 1900\n"
          "# Last_Year: 1903\n"
          "age_CE\tT1\tT2\n700\t50\t60\n1900\t120\tNA\n1901\t0\t85\n1902\t2000\n"
          "1903\t999\t40\t77\n")

DOCS = ("path string, root string, filename string, url string, file_size_bytes bigint, "
        "content binary")


def docs_of(spark, files):
    return spark.createDataFrame(
        [(f"/m/{name}", "measurements", name, f"http://h/{name}", len(text),
          bytearray(text.encode())) for name, text in files], DOCS)


def catalogued(spark, files, status="success"):
    docs = docs_of(spark, files)
    manifest = catalog.build_manifest(docs).withColumn("download_status", F.lit(status))
    return manifest, docs


def test_empty_header_value_takes_the_next_line(spark):
    df = spark.createDataFrame([("# Location:\n# Elevation: 5\n",)], "text string")
    spanning = catalog.header_fields(F.col("text"))["location"]
    same = catalog.header_fields(F.col("text"), same_line=True)["location"]
    row = df.select(spanning.alias("a"), same.alias("b")).collect()[0]
    assert (row["a"], row["b"]) == ("# Elevation: 5", None)


def test_only_success_is_usable(spark):
    rows = [(s, 50.0, -115.0) for s in ("success", "exists", "pending", "failed")]
    m = spark.createDataFrame(rows, "download_status string, lat double, lon double")
    assert catalog.filter_usable_manifest(m).count() == 1


def test_site_codes_from_filenames(spark):
    m = spark.createDataFrame([(None, "cana7-rwl-noaa.txt"), (None, "ab12-rwl-noaa.txt"),
                               ("  X9 ", "cana8-rwl-noaa.txt")],
                              "collection_id string, filename string")
    got = [r[0] for r in m.select(catalog.site_code(F.col("collection_id"),
                                                    F.col("filename"))).collect()]
    assert got == ["CANA7", "AB12", "X9"]


def test_elevation_bounds(spark):
    from xylem.functions.numeric import clean_elevation
    df = spark.createDataFrame([(v,) for v in (-999.0, -11.0, -10.0, 6000.0, 6001.0)], "e double")
    assert [r[0] for r in df.select(clean_elevation(F.col("e"))).collect()] == [
        None, None, -10.0, 6000.0, None]


def test_gaps_lengths_and_duplicate_metadata(spark):
    rings = spark.createDataFrame([("c", y, 1.0, i) for i, y in
                                   enumerate([2000, 2001, 2004, 2004, 2006])],
                                  "CN string, Year int, RW double, ord long")
    g = series.find_gaps(rings).collect()[0]
    assert (list(g["gaps"]), g["n_gaps"]) == ([2, 1], 2)
    n = series.series_lengths(rings).collect()[0]
    assert (n["n_years"], n["span"]) == (5, 7)
    meta = spark.createDataFrame([("c", 1), ("c", 2)], "CN string, OUTER_YEAR int")
    with pytest.raises(DuplicateKeyError):
        series.join_core_metadata(rings, meta.withColumns({c: F.lit(None) for c in (
            "STATECD", "COUNTYCD", "FIADBPLOT", "LAT_FUZZED", "LON_FUZZED", "ELEV", "SPCD")}))


def test_histogram_and_box_groups(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    assert [r["n"] for r in profile.histogram(df, "v", bins=2).orderBy("bin").collect()] == [1, 2]
    rows = [("small", 1900, 1.0 + i / 10) for i in range(10)] + \
           [("big", 1900, 1.0 + i / 10) for i in range(11)]
    meas = spark.createDataFrame(rows, "location string, year int, ring_width_mm double")
    assert [r["location"] for r in profile.box_stats(meas).collect()] == ["big"]


def _ts(*parts):
    return dt.datetime(*parts)


def test_annual_climate_of_one_cell(spark):
    grid = spark.createDataFrame(
        [(0, 0, _ts(2000, 1, 1), 273.15, 0.001), (0, 0, _ts(2000, 1, 2), 283.15, 0.002),
         (0, 0, _ts(2000, 1, 3), None, None)],
        "ix int, iy int, ts timestamp, temperature_2m double, total_precipitation_sum double")
    s = spark.createDataFrame([("s", 41.0, -141.0)], "site_id string, lat double, lon double")
    r = climate.annual_climate(grid, s).collect()[0]
    assert r["gdd_sum_c"] == pytest.approx(5.0)
    assert r["pr_sum_mm"] == pytest.approx(3.0)
    assert r["t2m_mean_c"] == pytest.approx(5.0)


def test_january_degree_days(spark):
    hours = [(0, 0, _ts(2001, 1, 1) + dt.timedelta(hours=h), 283.15, 0.0)
             for h in range(31 * 24)]
    grid = spark.createDataFrame(
        hours, "ix int, iy int, ts timestamp, temperature_2m double, total_precipitation double")
    mean = climate.monthly_degree_days(grid, bases=[5]).collect()[0]["degree_days"]
    total = climate.monthly_degree_days(grid, bases=[5], mode="daily_sum").collect()[0][
        "degree_days"]
    assert (mean, total) == (pytest.approx(5.0), pytest.approx(155.0))


def test_year_blocks(spark):
    df = spark.range(1995, 2005).select(F.col("id").cast("int").alias("y"))
    got = sorted({r[0] for r in df.select(climate.year_blocks(F.col("y"), 1995, 2005, 3)).collect()})
    assert got == ["1995-1997", "1998-2000", "2001-2003", "2004-2004"]
