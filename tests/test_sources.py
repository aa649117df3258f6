"""Readers and small general operations on hand-built inputs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from xylem.operators import climate, relational


def _square(x0, y0, size):
    return [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]


def test_select_bands_and_zonal_stats(spark):
    grid = spark.createDataFrame(
        [(0, 0, "2001-01-01 01:00:00", 270.0, 0.1), (1, 0, "2001-01-01 01:00:00", 280.0, None),
         (0, 0, "2001-01-01 02:00:00", None, 0.3), (1, 0, "2001-01-01 02:00:00", None, 0.5)],
        "ix int, iy int, ts string, temperature_2m double, total_precipitation double"
    ).withColumn("ts", F.to_timestamp("ts"))
    b = climate.select_bands(grid, ["total_precipitation"], ["tp"])
    assert b.columns == ["ix", "iy", "ts", "tp"]
    zones = spark.createDataFrame([("z", 0, 0), ("z", 1, 0), ("w", 1, 0)],
                                  "zone string, ix int, iy int")
    out = climate.zonal_stats(grid, zones, ["temperature_2m", "total_precipitation"], "mean")
    rows = {(r["zone"], r["hour"]): r for r in out.collect()}
    assert rows[("z", 1)]["temperature_2m"] == pytest.approx(275.0)
    assert rows[("z", 2)]["temperature_2m"] is None
    assert rows[("z", 2)]["total_precipitation"] == pytest.approx(0.4)
    assert rows[("w", 1)]["total_precipitation"] is None
    total = climate.zonal_stats(grid, zones, ["total_precipitation"],
                                lambda c: F.sum(c) * 1000.0)
    assert {(r["zone"], r["hour"]): r["total_precipitation"] for r in total.collect()}[
        ("z", 2)] == pytest.approx(800.0)
    with pytest.raises(ValueError):
        climate.zonal_stats(grid, zones, ["total_precipitation"], "mode")


def test_general_operations(spark):
    # made-up rows with a repeated key, NULLs and ties
    df = spark.createDataFrame(
        [("a", 3, 1.0), ("a", 1, None), ("b", 2, 2.0), (None, 4, 3.0), ("c", 5, 4.0),
         ("b", 6, 5.0)], "k string, ord int, v double")
    assert {tuple(r) for r in relational.value_counts(df, "k").collect()} == {
        ("a", 2), ("b", 2), ("c", 1)}
    assert [tuple(r) for r in relational.top_k(df, "k", 2).collect()] == [(1, "a", 2), (2, "b", 2)]
    assert [r["ord"] for r in relational.first_n(df, 2, ["ord"]).collect()] == [1, 2]
    assert {r["k"] for r in relational.first_n(df, 2, ["ord"], key="k").collect()} == {"a", "b"}
    assert relational.first_n(df, 0, ["ord"]).count() == 6
    firsts = {r["k"]: r["v"] for r in relational.dedupe_first(df, ["k"], "ord", ["v"]).collect()}
    assert firsts == {"a": 1.0, "b": 2.0, None: 3.0, "c": 4.0}
    keys = spark.createDataFrame([("a",), ("c",)], "k string")
    assert relational.restrict_to_keys(df, keys, "k").count() == 3
    right = spark.createDataFrame([("a", "x"), (None, "n")], "k string, label string")
    j = relational.join_many_to_one(df, right, "k").collect()
    assert len(j) == 6 and {r["label"] for r in j if r["k"] is None} == {"n"}
    with pytest.raises(relational.DuplicateKeyError):
        relational.join_many_to_one(df, df, "k")
    assert relational.distinct_values(df, "k").count() == 4
    assert relational.combine(df, df.select("k")).count() == 12
