"""Projection and polygon joins against direct computations."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from conftest import table_dir

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _regions(folder):
    out = []
    for r in pq.read_table(f"{table_dir(folder)}/province_shapes.parquet").to_pylist():
        out.append((r["name"], [[(p["x"], p["y"]) for p in ring] for ring in r["rings"]]))
    return out


def _edges(ring):
    n = len(ring)
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        if a != b:
            yield a, b


def _odd(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in _edges(ring):
        if (y1 > y) != (y2 > y):
            xc = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            if x < xc:
                inside = not inside
    return inside


def _on_edge(ring, x, y):
    for (x1, y1), (x2, y2) in _edges(ring):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def _in_part(rings, x, y):
    if any(_on_edge(r, x, y) for r in rings):
        return True
    return _odd(rings[0], x, y) and not any(_odd(h, x, y) for h in rings[1:])


def _seg_dist(x, y, a, b):
    (x1, y1), (x2, y2) = a, b
    dx, dy = x2 - x1, y2 - y1
    t = max(0.0, min(1.0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy)))
    return math.hypot(x - (x1 + t * dx), y - (y1 + t * dy))


def test_points_on_a_line_have_no_density(spark):
    from xylem.operators.series import sampling_density
    with pytest.raises(ValueError, match="one line"):
        sampling_density(spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x double, y double"))
