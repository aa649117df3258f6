"""Monthly grid temperature indicators maintained from a stream of hourly readings.

The streaming aggregate keeps, per cell and calendar month, the maximum,
minimum, sum and count of temperatures in the checkpointed state store, so
a late reading simply updates its month.  Each micro-batch writes the
groups it changed to a table partitioned by batch id (a replay overwrites
its own partition); the current value of a group is its row of the latest
batch.  A restart resumes from the checkpoint without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.operators.climate import celsius
from xylem.session import scratch_path

HOURLY_SCHEMA = ("ix int, iy int, ts timestamp, temperature_2m double, "
                 "total_precipitation double")


def monthly_state(readings: DataFrame) -> DataFrame:
    """The aggregate kept per cell and month (works for batch and stream input)."""
    t = celsius(F.col("temperature_2m"))
    return readings.groupBy("ix", "iy", F.year("ts").alias("year"),
                            F.month("ts").alias("month")).agg(
        F.max(t).alias("max_temp"), F.min(t).alias("min_temp"),
        F.sum(t).alias("sum_temp"), F.count(t).alias("n"))


def start_stream_monthly_climate(spark: SparkSession, source_path: str, out_dir: str,
                                 checkpoint_dir: str, glob: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True):
    reader = spark.readStream.schema(HOURLY_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    agg = monthly_state(reader.parquet(source_path))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    w = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_stream_monthly_climate(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current monthly indicators: each group's row from its latest batch."""
    changes = spark.read.schema(
        "ix int, iy int, year int, month int, max_temp double, min_temp double, "
        "sum_temp double, n bigint, batch int").parquet(out_dir)
    latest = changes.groupBy("ix", "iy", "year", "month").agg(
        F.max_by(F.struct("max_temp", "min_temp", "sum_temp", "n"), "batch").alias("s"))
    return latest.select("ix", "iy", "year", "month", "s.max_temp", "s.min_temp",
                         F.when(F.col("s.n") > 0, F.col("s.sum_temp") / F.col("s.n")).alias("mean_temp"), "s.n")


def stream_monthly_climate(spark: SparkSession, source_path: str, out_dir: str,
                           checkpoint_dir: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    q = start_stream_monthly_climate(spark, source_path, out_dir, checkpoint_dir, glob,
                                     max_files_per_trigger)
    q.awaitTermination()
    return read_stream_monthly_climate(spark, out_dir)


def stream_monthly_climate_job(spark: SparkSession, d: str) -> DataFrame:
    """The hourly grid of a table folder, aggregated as a stream."""
    run = scratch_path(spark, "stream-monthly")
    # As a pattern, the table's path may be a single file or a folder of files.
    return stream_monthly_climate(spark, f"{d.rstrip('/')}/hourly_grid.parque[t]", f"{run}/out",
                                  f"{run}/checkpoint")
