"""The archive parsing jobs agree with a direct Python reading of the same rules."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows, plan_of
from conftest import table_dir
from xylem.plans import archive
from xylem.sources import tables

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def rows_of(folder, table):
    return pq.read_table(f"{table_dir(folder)}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("broadcast_files", [200_000, 0])
def test_each_task_writes_one_chunk(spark, scratch_dir, monkeypatch, broadcast_files):
    from xylem.operators import runs
    monkeypatch.setattr(runs, "BROADCAST_FILES", broadcast_files)
    # Every fourth listing has no valid cell; listings 1 and 2 are the same file, and some names are missing.
    cells = [(k, f"f{max(k, 2)}", None if k % 3 else "S", "bad_year" if k % 4 == 0 else "valid", 1900 + y, None if y else "t", 1.0)
             for k in range(1, 81) for y in range(3)]
    read = spark.createDataFrame(cells, "listing long, listed_as string, site_code string, status string, year int, tree_id string, "
                                        "ring_width_mm double").selectExpr(
        "*", "'explicit' header_kind", "'0.01 mm' units", *[f"CAST(NULL AS string) {c}" for c in runs.SITE_ATTRIBUTES if c != "site_code"])
    runs.write_measurement_chunks(read, f"{scratch_dir}/chunks", 3)
    valid = [k for k in range(1, 81) if k % 4]
    want = [(valid.index(c[0]) // 3, c[1], c[2], c[4], c[5]) for c in cells if c[0] in valid]
    written = spark.read.parquet(f"{scratch_dir}/chunks")
    assert_same_rows(written.select("chunk", "filename", "site_code", "year", "tree_id").collect(), want, "chunks")
    tasks = [re.search(r"part-(\d+)", name)[1] for name in written.inputFiles()]
    assert len(set(tasks)) == len(tasks) == 20


def test_lookup_and_summary_exports(spark, scratch_dir):
    d = table_dir("sf0.001")
    lookup = archive.build_site_lookup(spark, d, out_path=f"{scratch_dir}/sites")
    back = spark.read.option("header", True).csv(f"{scratch_dir}/sites")
    assert back.count() == lookup.count() and back.columns == lookup.columns
    archive.run_summary(spark, d, out_path=f"{scratch_dir}/summary")
    doc = spark.read.json(f"{scratch_dir}/summary").collect()
    assert len(doc) == 1 and doc[0]["validation_settings"]["min_year"] == 800


def _one_file(spark, text):
    # a made-up archive file and its catalogue row
    docs = spark.createDataFrame(
        [("/m/made-up-rwl-noaa.txt", "measurements", "made-up-rwl-noaa.txt", "http://h/x",
          len(text), bytearray(text.encode()))],
        "path string, root string, filename string, url string, file_size_bytes bigint, "
        "content binary")
    manifest = spark.createDataFrame(
        [("/m/made-up-rwl-noaa.txt", "made-up-rwl-noaa.txt", "success", 50.0, -120.0, None,
          None, None, None, None, None)],
        "path string, filename string, download_status string, lat double, lon double, "
        "collection_id string, site_name string, location string, species_code string, "
        "species_name string, elevation_m double")
    return manifest, docs


def test_same_line_header_values(spark):
    from xylem.operators.catalog import header_fields
    from pyspark.sql import functions as F
    text = "# Site_Name:\n# Location: Made-up Valley\n"
    df = spark.createDataFrame([(text,)], "text string")
    spanning = header_fields(F.col("text"))
    same = header_fields(F.col("text"), same_line=True)
    row = df.select(spanning["site_name"].alias("a"), same["site_name"].alias("b"),
                    same["location"].alias("c")).collect()[0]
    assert row["a"] == "# Location: Made-up Valley"
    assert row["b"] is None and row["c"] == "Made-up Valley"


def test_site_attributes_join_files_not_cells(spark):
    plan = plan_of(archive.attach_site_metadata(spark, table_dir("sf0.001")))
    assert plan.index("Generate inline") < plan.index("Join")


def test_stored_files_are_dealt_by_their_bytes(spark, monkeypatch):
    monkeypatch.setattr(tables, "FILE_BYTES_PER_TASK", 1000)
    docs = tables.read_table(spark, table_dir("sf0.001"), "ring_docs")
    held = sum(r["file_size_bytes"] for r in docs.select("file_size_bytes").collect())
    assert docs.rdd.getNumPartitions() == -(-held // 1000) > 4
