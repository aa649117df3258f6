"""Jobs composed of tested parts, checked against pandas over the parts' outputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from conftest import table_dir
from xylem.plans import  measurements

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def frame(folder, table):
    return pq.read_table(f"{table_dir(folder)}/{table}.parquet").to_pandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_dataset_summary(spark, folder):
    m = frame(folder, "ring_widths")
    row = measurements.dataset_summary(spark, table_dir(folder)).collect()[0]
    w = m["ring_width_mm"].dropna()
    assert row["total_measurements"] == len(m)
    assert row["unique_sites"] == m["site_code"].nunique()
    assert row["unique_trees"] == m["tree_id"].nunique()
    assert row["species_count"] == m["species_code"].nunique()
    assert row["year_range"] == f"{m['year'].min()} - {m['year'].max()}"
    assert row["ring_width_range_mm"] == f"{w.min():.4f} - {w.max():.4f}"
    assert row["ring_width_mean_mm"] == f"{w.mean():.4f}"
    assert row["ring_width_median_mm"] == f"{w.median():.4f}"
    counts = m["species_code"].dropna().value_counts()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert dict(row["top_species"]) == dict(top)
