"""Mirror folders, mirroring runs and changes between catalogues, read back and checked row by row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from xylem.operators import mirror
from xylem.sources import mirror as mirror_files
from xylem.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def test_names_and_text_survive_the_mirror(spark, scratch_dir):
    files = [("/a b/100%25 ü.txt", b"one\r\n\xff\0"), ("/a b/empty.txt", b""), ("c#d?e=1&f.txt", b"two")]
    assert mirror_files.write_files(spark.createDataFrame(files, "path string, content binary"), f"{scratch_dir}/files") == 3
    back = {r["path"]: (r["filename"], bytes(r["content"])) for r in mirror_files.read_files_below(spark, f"{scratch_dir}/files").collect()}
    assert back == {f"/{p.lstrip('/')}": (p.split("/")[-1], c) for p, c in files}
    texts = ['"', 'a "b", c', " padded\t", "two\nlines", "and\r\nmore", "one\rreturn", "é\\", "\\\"", "x,y", "'", "", None]
    empty = {c: F.lit(None) for c in ("root", "path", "url", "location", "collection_id", "species_code", "species_name", "common_name",
                                      "year_start", "year_end", "units", "checksum", "download_status")}
    rows = spark.createDataFrame([(str(i), t, 0.1 + i / 3, -1e-7 * i, None, 2**40 + i) for i, t in enumerate(texts)],
                                 "filename string, site_name string, lat double, lon double, elevation_m double, file_size_bytes long")
    mirror_files.write_catalogue(rows.withColumns(empty), f"{scratch_dir}/c.csv")
    names = rows.columns
    got = {r[0]: tuple(r) for r in mirror_files.read_catalogue(spark, f"{scratch_dir}/c.csv").select(*names).collect()}
    assert got == {r[0]: (r[0], r[1] or None, *r[2:]) for r in map(tuple, rows.collect())}
    with pytest.raises(Exception, match="not a path below"):
        mirror_files.write_files(spark.createDataFrame([("a/../../b", b"x")], "path string, content binary"), f"{scratch_dir}/files")


def test_each_kind_of_catalogue_change(spark):
    columns = "path string, site_name string, location string, lat double, elevation_m double, year_end int"
    rest = {c: F.lit(None).cast(t) for c, t in dict(collection_id="string", species_code="string", species_name="string", common_name="string",
                                                   units="string", lon="double", year_start="int").items()}
    old = [("same", " A ", "", 1.0, 5.0, 1900), ("gone", "A", None, 1.0, 5.0, 1900), ("text", "A", "x", 1.0, 5.0, 1900),
           ("near", "A", None, 1.0000004, 5.04, 1900), ("far", "A", None, 1.000001, 5.06, 1901), ("null", None, None, None, 5.0, 1900),
           ("twice", "A", None, 1.0, 5.0, 1900), ("twice", "A", None, 1.0, 9.0, 1900), ("twice", "B", None, 1.0, 5.0, 1900)]
    new = [("same", "A", None, 1.0, 5.0, 1900), ("text", "a", "x ", 1.0, 5.0, 1900), ("near", "A", None, 1.0, 5.0, 1900),
           ("far", "A", None, 1.0, 5.0, 1900), ("null", None, "y", 1.0, None, 1900), ("twice", "A", None, 1.0, 5.0, 1900), ("new", "A", None, 1.0, 5.0, 1)]
    found = mirror.catalogue_changes(*[spark.createDataFrame(x, columns).withColumns(rest) for x in (old, new)])
    assert {r["path"]: (r["change"], r["fields"]) for r in found.collect()} == {
        "same": ("same", []), "gone": ("removed", []), "text": ("changed", ["site_name"]), "near": ("same", []),
        "far": ("changed", ["lat", "elevation_m", "year_end"]), "null": ("changed", ["location", "lat", "elevation_m"]),
        "twice": ("changed", ["site_name", "elevation_m"]), "new": ("added", [])}


def columns_of(lines, kind, data_line):
    """Column names by position, from the year's on; each keeps its place whatever its name."""
    if kind == "explicit":
        return [c.strip() for c in lines[data_line - 1].strip().split("\t")]
    names = [line[2:].split("\t")[0].strip() for line in lines if line.startswith("##") and "\t" in line]
    return names[names.index("age_CE"):] if "age_CE" in names else names
