"""The archive's stored files as a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.functions.text import decode_utf8_dropping_invalid, split_lines


def scan_binary_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Stored archive files under ``folder`` as (path, filename, content, size).

    Uses Spark's binary file source with recursive lookup, so a mirror folder
    of any depth reads as one table with one row per file.
    """
    df = (spark.read.format("binaryFile")
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob)
          .load(folder))
    return df.select(
        F.col("path"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("filename"),
        F.col("content"),
        F.col("length").alias("file_size_bytes"))


def with_text(docs: DataFrame) -> DataFrame:
    """Add ``text`` (UTF-8 with invalid bytes dropped) and ``n_bad_bytes``."""
    text = decode_utf8_dropping_invalid(F.col("content"))
    return (docs.withColumn("text", text)
            .withColumn("n_bad_bytes",
                        (F.octet_length("content") - F.octet_length("text")).cast("int")))


def scan_text_corpus(docs: DataFrame) -> DataFrame:
    """One row per stored file: decoded text, its line count and dropped bytes.

    Lines are counted as ``str.splitlines`` counts them.  The work is a single
    narrow projection: no file content is shuffled.
    """
    t = with_text(docs.select("path", "filename", "content"))
    return t.select(
        "path", "filename", "text",
        F.size(split_lines(F.col("text"))).cast("int").alias("n_lines"),
        "n_bad_bytes")
