"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space, as the body of a character class.
SPACES = r"\x20\x09-\x0D"
#: The same characters as text, for trimming.
SPACE_CHARS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Catalyst inlines a repeated expression into every place that uses it,
    also inside the lambdas of array functions, where it would run once per
    element.  A lambda variable is computed once and then only read.
    """
    return F.transform(F.array(value), body)[0]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    It does so once the driver has collected the garbage that refers to
    them, which by itself may take half an hour.  A job of many steps would
    meanwhile hold every step's files on the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
