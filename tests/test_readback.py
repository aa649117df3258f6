"""Outputs and odd files are read back as they were written."""

from __future__ import annotations

from pyspark.sql import functions as F
from xylem.sources import sinks
from xylem.functions.text import decode_utf8_dropping_invalid
from xylem.operators.profile import read_site_parquet
from xylem.sources.sinks import latest_version, read_table_version, write_table, write_table_version
from xylem.sources.tables import read_csv


def test_csv_keeps_quotes_and_commas(spark, scratch_dir):
    rows = [('Lake "Big", north',), ("plain",)]
    write_table(spark.createDataFrame(rows, "name string"), f"{scratch_dir}/t")
    assert sorted(tuple(r) for r in read_csv(spark, f"{scratch_dir}/t", "name string").collect()) == sorted(rows)


def test_stopped_write_neither_shows_nor_blocks(spark, scratch_dir):
    path = f"{scratch_dir}/sites"
    write_table_version(spark.range(3), path)
    # As a write leaves them that was stopped halfway: no _SUCCESS.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=1")
    assert latest_version(spark, path) == 0 and read_table_version(spark, path).count() == 3
    assert write_table_version(spark.range(4), path) == 2
    assert read_table_version(spark, path).count() == 4


def test_site_codes_stay_text(spark, scratch_dir):
    spark.createDataFrame([("0012", 1), ("7", 2)], "site_code string, n int").write.partitionBy("site_code").parquet(
        f"{scratch_dir}/by_site")
    assert {r["site_code"] for r in read_site_parquet(spark, f"{scratch_dir}/by_site").collect()} == {"0012", "7"}


def test_only_invalid_bytes_are_dropped(spark):
    raw = "caf� é".encode() + b"\xff\xe9 end"  # made-up damage after a real U+FFFD
    out = spark.createDataFrame([(bytearray(raw),)], "c binary").select(decode_utf8_dropping_invalid(F.col("c"))).first()[0]
    assert out == "caf� é end"


def test_csv_files_hold_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 10)
    sinks.write_table(spark.range(95).coalesce(1), f"{scratch_dir}/many")
    files = spark.read.option("header", True).csv(f"{scratch_dir}/many").groupBy("_metadata.file_path").count().collect()
    assert sorted(r["count"] for r in files) == [5] + [10] * 9
