"""Laws of standardised chronologies and of dating, on small made-up series."""

from __future__ import annotations

import math
import random

from compare import assert_same_rows, plan_of
from pyspark.sql import functions as F
from conftest import table_dir
from xylem.operators import chronology
from xylem.plans import chronologies

WIDTHS = "site_code string, filename string, tree_id string, year int, ring_width_mm double"


def made_up_widths(trees=6, years=80):
    draw = random.Random(4)
    weather = [draw.gauss(0, 0.2) for _ in range(years)]
    return [("S", "f", f"t{k}", 1900 + y, round(2 * math.exp(-y / 90 + weather[y] + draw.gauss(0, 0.1)), 4))
            for k in range(trees) for y in range(k, years)]


def test_scale_of_a_series_and_repeated_rows_do_not_matter(spark):
    rows = made_up_widths()
    scaled = [(*r[:4], r[4] * 1.5 if r[2] == "t2" else r[4]) for r in rows]
    for job in (chronology.site_index_chronology, chronology.chronology_signal):
        want = job(spark.createDataFrame(rows, WIDTHS)).collect()
        assert want
        assert_same_rows(job(spark.createDataFrame(scaled + scaled[:50], WIDTHS)).collect(), want, job.__name__)


def test_mean_stands_in_where_no_line_fits(spark):
    rows = [("S", "f", "once", 1950, 3.0), ("S", "f", "steep", 1950, 9.0), ("S", "f", "steep", 1951, 0.3), ("S", "f", "steep", 1952, 0.3),
            ("S", "f", "bad", 1950, 11.0)]
    found = {(r["tree_id"], r["year"]): r["ring_index"] for r in chronology.ring_indices(spark.createDataFrame(rows, WIDTHS)).collect()}
    assert {k: round(v, 9) for k, v in found.items()} == {
        ("once", 1950): 1.0, ("steep", 1950): 2.8125, ("steep", 1951): 0.09375, ("steep", 1952): 0.09375}


def test_misdated_core_is_found_at_its_shift(spark):
    # One core's rings carry years that are 3 too early.
    cores = [(f"c{k}", year - 3 * (k == 2), width, 100 * k + year) for k in range(6)
             for _, _, tree, year, width in made_up_widths() if tree == f"t{k}"]
    cores += [("c1", 1950, 9.9, 99_999), ("c1", 1951, 0.0, 0), ("alone", 1950, 1.0, 5), ("unknown", 1950, 1.0, 6)]
    meta = spark.createDataFrame([(f"c{k}", 8) for k in range(6)] + [("alone", 9)], "CN string, STATECD int")
    rings = spark.createDataFrame(cores, "CN string, Year int, RW double, ord long")
    found = {r["CN"]: r for r in chronology.crossdate_cores(rings, meta).collect()}
    assert {k: r["best_shift"] for k, r in found.items()} == {f"c{k}": 3 * (k == 2) for k in range(6)}
    assert found["c2"]["r_dated"] < 0.5 < found["c2"]["best_r"] and found["c0"]["r_dated"] == found["c0"]["best_r"]
    larger = rings.withColumn("RW", F.when(F.col("CN") == "c3", F.col("RW") * 2).otherwise(F.col("RW")))
    assert_same_rows(chronology.crossdate_cores(larger, meta).collect(), list(found.values()), "scaled core")


def test_months_without_readings_keep_their_row(spark):
    rows = [(*r, 41.0, -141.0) for r in made_up_widths()] + [("far", "f", "t", 1950, 1.0, 80.0, -60.0), ("no place", "f", "t", 1950, 1.0, None, -60.0)]
    grid = spark.createDataFrame([(0, 0, f"{year}-0{month}-01", 280.0 + year % 7, 0.001) for year in range(1940, 1960) for month in (1, 2)],
                                 "ix int, iy int, ts string, temperature_2m double, total_precipitation_sum double").withColumn(
        "ts", F.col("ts").cast("timestamp"))
    found = {(r["indicator"], r["lag"], r["month"]): (r["n"], r["r"]) for r in chronology.monthly_growth_response(
        spark.createDataFrame(rows, f"{WIDTHS}, lat double, lon double"), grid).collect()}
    assert len(found) == 48 and found["mean_temp", 0, 3] == (0, None) and found["total_precip", 1, 1] == (20, None)
    assert found["mean_temp", 1, 2][0] == 20 and abs(found["mean_temp", 1, 2][1]) < 1


def test_constant_climate_has_no_correlation(spark):
    from xylem.operators.growth import growth_climate_correlation
    meas = spark.createDataFrame([(*r, 50.0, -100.0) for r in made_up_widths()], f"{WIDTHS}, lat double, lon double")
    sites = spark.createDataFrame([("a", 50.0, -100.0)], "site_id string, lat double, lon double")
    climate = spark.createDataFrame([("a", y, 7.0, float(y), None) for y in range(1900, 1930)],
                                    "site_id string, year int, gdd_sum_c double, pr_sum_mm double, t2m_mean_c double")
    found = {r["indicator"]: r for r in growth_climate_correlation(meas, sites, climate).collect()}
    assert found["gdd_sum_c"]["r"] is None and found["gdd_sum_c"]["n"] == 30 and found["pr_sum_mm"]["r"] < 0


def deals_by_series(df) -> int:
    """How often the plan of ``df`` shuffles rows by series."""
    return sum(("Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line) and "tree_id#" in line
               for line in plan_of(df).splitlines())


def test_response_shuffles_series_once(spark):
    assert deals_by_series(chronologies.monthly_growth_response(spark, table_dir("sf0.001"))) == 1


def test_signal_shuffles_whole_series_once(spark):
    # Once to fit them, and once by window.
    assert deals_by_series(chronologies.chronology_signal(spark, table_dir("sf0.001"))) <= 2


def test_chronology_shuffles_series_once(spark):
    assert deals_by_series(chronologies.site_index_chronology(spark, table_dir("sf0.001"))) == 1


def test_trees_of_a_site_lie_together(spark):
    sites, trees = 6, 12
    rows = [(f"S{s}", f"f{s}", f"t{t}", year, 1.0 + year % 3) for year in range(1950, 1960) for t in range(trees) for s in range(sites)]
    indices = chronology.ring_indices(spark.createDataFrame(rows, WIDTHS))
    # Where ranges of series are dealt out, a task has at most one site that began in the task before.
    places = indices.select("site_code", F.spark_partition_id()).distinct().count()
    assert places < sites + indices.rdd.getNumPartitions()


def test_chronology_shuffles_few_rows_beyond_its_result(spark):
    rows = [(f"S{s}", f"f{s}", f"t{t}", year, 1.0 + year % 3) for year in range(1950, 1960) for t in range(12) for s in range(6)]
    indices = chronology.ring_indices(spark.createDataFrame(rows, WIDTHS))
    # A task sends one partial mean for each site and year that it holds.
    sent = indices.select("site_code", "year", F.spark_partition_id()).distinct().count()
    assert sent < 6 * 10 + 10 * indices.rdd.getNumPartitions()


def test_series_travel_in_few_rows(spark, monkeypatch):
    rows = [(f"S{s}", f"f{s}", None if t == 3 else f"t{t}", year, 1.0 + year % 3)
            for year in range(1950, 2000) for t in range(12) for s in range(6)]
    meas, sent = spark.createDataFrame(rows, WIDTHS), []
    deal = type(meas).repartitionByRange

    def counting(df, *to):
        sent.append(df.count())
        return deal(df, *to)

    monkeypatch.setattr(type(meas), "repartitionByRange", counting)
    found = chronology.site_index_chronology(meas).collect()
    assert len(found) == 6 * 50 and {r["n_series"] for r in found} == {12}
    # One row for each series that a task reads, not one for each measurement.
    assert len(sent) == 1 and sent[0] <= 6 * 12 * meas.rdd.getNumPartitions() < len(rows)


def test_measurements_are_read_once(spark):
    rows, reads = made_up_widths(), spark.sparkContext.accumulator(0)

    def width(value):
        reads.add(1)
        return value

    # The width is worked out where it is asked for, as a costly column would be.
    meas = spark.createDataFrame(rows, WIDTHS).withColumn("ring_width_mm", F.udf(width, "double").asNondeterministic()("ring_width_mm"))
    assert chronology.chronology_signal(meas).collect()
    assert reads.value == len(rows)


def test_signal_gathers_years_before_it_forms_windows(spark):
    rows = made_up_widths()
    first = [r for r in rows if r[2] == "t0"]
    rows += [(*r[:2], None, *r[3:]) for r in first] + [(*r[:2], "gap", *r[3:]) for r in first if r[3] != 1930]
    signal = chronology.chronology_signal(spark.createDataFrame(rows, WIDTHS))
    found = {r["window_start"]: r for r in signal.collect()}
    assert {k: r["n_series"] for k, r in found.items()} == {1900: 2, 1925: 7} and abs(found[1900]["rbar"] - 1) < 1e-9
    # Windows overlap: what is copied into them has to be gathered, not one row for each year.
    steps = [line for line in plan_of(signal).splitlines() if "Generate " in line or "Aggregate(" in line]
    copied = next(i for i, line in enumerate(steps) if "Generate explode(" in line)
    assert "Aggregate(" in steps[copied + 1]
