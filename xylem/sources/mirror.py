"""A mirror folder of raw archive files, and its catalogue as a CSV file."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.sources.tables import read_csv
from xylem.sources.text import scan_binary_files

CATALOGUE_SCHEMA = ("root string, filename string, path string, url string, file_size_bytes bigint, site_name string, "
                    "location string, collection_id string, species_code string, species_name string, common_name string, "
                    "lat double, lon double, elevation_m double, year_start int, year_end int, units string, checksum string, "
                    "download_status string")


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` byte for byte at its ``path`` below ``folder``; returns the number of files.

    ``folder`` is a shared folder by path or URI.  Every task writes its own
    files; each appears under its name once it is complete, so a task that runs
    twice does no harm.  A path that would leave the folder is an error.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        made, n = set(), 0
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                parts = [p for p in path.split("/") if p]
                if not parts or {".", ".."} & set(parts):
                    raise ValueError(f"not a path below the folder: {path!r}")
                parent = "/".join([base, *parts[:-1]])
                if parent not in made:
                    store.create_dir(parent, recursive=True)
                    made.add(parent)
                unfinished = f"{parent}/.{uuid.uuid4().hex}"  # hidden from readers
                with store.open_output_stream(unfinished) as out:
                    out.write(content.as_buffer())
                store.move(unfinished, f"{parent}/{parts[-1]}")
                n += 1
        yield pa.record_batch([pa.array([n])], names=["n"])

    return files.select("path", "content").mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


def read_files_below(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a mirror folder: path below it (with a leading slash), filename, content, file_size_bytes.

    Spark's reader leaves empty files out.  They are stored files all the same,
    so they are added from its listing, of which only the names move.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    below = F.substr(F.col("path"), F.lit(len(root.toString().rstrip("/")) + 1))
    files = scan_binary_files(spark, folder)
    start = len(root.toUri().getPath().rstrip("/"))
    listed = spark.createDataFrame([(unquote(urlsplit(f).path)[start:],) for f in files.inputFiles()], "path string")
    files = files.withColumn("path", below)
    empty = listed.join(files.select("path"), "path", "left_anti").select(
        "path", F.element_at(F.split("path", "/"), -1).alias("filename"), F.lit(b"").alias("content"),
        F.lit(0).cast("long").alias("file_size_bytes"))
    return files.unionByName(empty)


def write_catalogue(manifest: DataFrame, path: str) -> None:
    """Write the 19 catalogue columns as CSV with a header, numbers in full and text as it is."""
    columns = [c.split() for c in CATALOGUE_SCHEMA.split(", ")]
    (manifest.select(*[F.col(name).cast(kind) for name, kind in columns]).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("lineSep", "\n").csv(path))


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """A catalogue CSV, its columns found by name; empty text is NULL."""
    rows = read_csv(spark, path, CATALOGUE_SCHEMA)
    return rows.select(*[F.nullif(c, F.lit("")).alias(c) if kind == "string" else c for c, kind in rows.dtypes])
