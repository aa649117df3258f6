"""Streaming jobs: the final result equals the batch job, across restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import table_dir
from xylem.sources.tables import read_table
from xylem.streaming import monthly


def _write_parts(table: pa.Table, folder: str, parts: list[list[int]], prefix: str) -> list[str]:
    os.makedirs(folder, exist_ok=True)
    names = []
    for i, idx in enumerate(parts):
        name = f"{folder}/{prefix}-{i:03d}.parquet"
        pq.write_table(table.take(idx), name)
        names.append(name)
    return names


def test_stream_monthly_climate_takes_late_rows(spark, scratch_dir):
    d = table_dir("sf0.01")
    grid = pq.read_table(f"{d}/hourly_grid.parquet")
    n = grid.num_rows
    # rows arrive interleaved, so every file holds readings of many months
    # and later files carry late readings for months already reported
    parts = [list(range(k, n, 5)) for k in range(5)]
    src = f"{scratch_dir}/hourly"
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _write_parts(grid, src, parts[:3], "a")
    q = monthly.start_stream_monthly_climate(spark, src, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    _write_parts(grid, src, parts[3:], "b")
    q = monthly.start_stream_monthly_climate(spark, src, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = monthly.read_stream_monthly_climate(spark, out)
    t = F.col("temperature_2m") - 273.15
    want = (read_table(spark, d, "hourly_grid")
            .groupBy("ix", "iy", F.year("ts").alias("year"), F.month("ts").alias("month"))
            .agg(F.max(t), F.min(t), F.avg(t), F.count(t)))
    assert_same_rows(got.collect(), want.collect(), "stream_monthly_climate")
