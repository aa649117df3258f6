"""Writers for exported tables: manifest CSV, overwriting CSV tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.operators.catalog import MANIFEST_COLUMNS


def write_manifest(manifest: DataFrame, path: str) -> None:
    """The 19 manifest columns in fixed order; extra columns are dropped, absent
    ones written empty; lat and lon with 6 decimals, elevation with 1."""
    cols = []
    for c in MANIFEST_COLUMNS:
        if c not in manifest.columns:
            cols.append(F.lit(None).cast("string").alias(c))
        elif c in ("lat", "lon"):
            cols.append(F.when(F.col(c).isNotNull(), F.format_string("%.6f", F.col(c))).alias(c))
        elif c == "elevation_m":
            cols.append(F.when(F.col(c).isNotNull(), F.format_string("%.1f", F.col(c))).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    manifest.select(*cols).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


#: Rows of a CSV file.  Cells may hold line breaks, so a file is read back by one task.
ROWS_PER_FILE = 250_000


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headered CSV export of ``df``, in files of at most ``ROWS_PER_FILE`` rows."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def table_versions(spark, path: str) -> dict[int, bool]:
    """The ``version=N`` folders under ``path``, and whether each one's write was committed."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return {}
    found = [s.getPath() for s in store.listStatus(folder) if re.fullmatch(r"version=\d+", s.getPath().getName())]
    return {int(p.getName()[8:]): store.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def latest_version(spark, path: str) -> int | None:
    """The highest committed ``version=N`` folder under ``path``, or None."""
    return max((v for v, committed in table_versions(spark, path).items() if committed), default=None)


def new_version(spark, path: str) -> int:
    """The number of the next ``version=N`` folder under ``path``, past a stopped write's folder too."""
    return max(table_versions(spark, path), default=-1) + 1


def commit_version(spark, path: str, version: int) -> None:
    """Mark a version that took several writes as complete."""
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version={version}/_SUCCESS")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, False).close()


def write_table_version(df: DataFrame, path: str) -> int:
    """Replace a table by writing its next version; returns the version number.

    The new rows go to ``path/version=N+1`` in one Parquet write, which
    becomes visible only when the write job commits, so a reader sees
    either the previous version or the new one, never a mix or a half
    written table, and the previous version stays until a reader moves on.
    ``df`` may be derived from the current version: it is materialised to
    the checkpoint folder first, so the write never reads what it replaces.
    """
    from xylem.session import materialize
    spark = df.sparkSession
    nxt = new_version(spark, path)
    materialize(df).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={nxt}")
    return nxt


def read_table_version(spark, path: str, version: int | None = None) -> DataFrame:
    """A version of a versioned table (the latest committed one by default)."""
    v = latest_version(spark, path) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/version={v}")
