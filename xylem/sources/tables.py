"""Table access by name under a base folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Tables of whole stored files, one large row per file: each row costs a
# full parse, so they are spread when under-split.  Tables of small rows
# are read as they are; their aggregates are cheap enough per row that an
# extra exchange would cost more than it saves.
FACT_TABLES = {"ring_docs"}
#: Bytes of stored files for one task; their cells take many times that.
FILE_BYTES_PER_TASK = 8_000_000


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``.

    Fact tables that arrive in fewer splits than there are task slots, or in
    splits of too many files, are spread by path (see ``spread_small_input``), by which
    they are joined, so a join moves them no second time; pass
    ``spread=False`` for the scan itself, for example to read the file
    row index from ``_metadata``.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if spread and name in FACT_TABLES:
        held = df.agg(F.sum("file_size_bytes")).first()[0] or 0
        df = spread_small_input(df, "path", tasks=-(-held // FILE_BYTES_PER_TASK))
    return df


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a headered CSV export (manifest, measurements, sites, cores).

    With a schema, columns are matched by name and cast; text that does not
    parse becomes NULL instead of failing the job.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    from pyspark.sql.types import _parse_datatype_string
    struct = _parse_datatype_string(schema)
    raw = reader.csv(path)
    cols = []
    for field in struct.fields:
        if field.name in raw.columns:
            cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def spread_small_input(df: DataFrame, *cols: str, tasks: int = 0) -> DataFrame:
    """Hash-partition ``df`` over the cluster when its scan yields fewer
    partitions than there are task slots, or than ``tasks``.

    Stored files arrive one file per row, and a small table of large rows
    can come back as a single Parquet split, which would parse every file
    in one task.  Only such under-split inputs are redistributed (a small
    exchange by construction); a large table already has at least as many
    splits as slots and is left as it is, with no shuffle.
    """
    slots = max(tasks, df.sparkSession.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *cols) if cols else df.repartition(slots)
