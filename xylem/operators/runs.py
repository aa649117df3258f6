"""Extraction runs: their outputs, the accounts they give of files and cells, and what they skipped."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.operators.catalog import in_extraction_box
from xylem.operators.extract import (MAX_WIDTH_MM, MAX_YEAR, MEASUREMENT_COLUMNS, MIN_WIDTH_MM, MIN_YEAR,
                                     SITE_ATTRIBUTES, file_accounts, pair_with_docs, read_files, usable_manifest)
from xylem.operators.ordering import with_row_index
from xylem.operators.profile import sample_rows, top_k_counts
from xylem.operators.relational import distinct_counts
from xylem.operators.sites import build_site_lookup
from xylem.session import materialize
from xylem.sources.sinks import commit_version, new_version, write_table
from xylem.sources.tables import read_csv

CHUNK_FILES = 50
#: Up to so many parsed files, all tasks get the files' chunk numbers; beyond, measurements are shuffled to meet them.
BROADCAST_FILES = 200_000
SAMPLE_ROWS = 50_000
TOP_SPECIES = 10

VALIDATION_SETTINGS = {"min_year": MIN_YEAR, "max_year": MAX_YEAR,
                       "min_ring_width_mm": MIN_WIDTH_MM, "max_ring_width_mm": MAX_WIDTH_MM}

MEASUREMENT_SCHEMA = ("year int, tree_id string, ring_width_mm double, site_code string, collection_id string, "
                      "site_name string, location string, species_code string, species_name string, lat double, "
                      "lon double, elevation_m double, units string, filename string")


def read_run_files(manifest: DataFrame, docs: DataFrame, statuses=("success",)) -> tuple[DataFrame, DataFrame]:
    """The usable manifest rows of a run, numbered, and all that their files hold; both are stored.

    ``listing`` numbers the manifest rows in (root, filename, path) order, so a row
    listed twice has two numbers.  Everything else a run reports is worked
    out from these two tables, without another look at the files.
    """
    paired = pair_with_docs(usable_manifest(manifest, statuses), docs)
    first = [c for c in ("root", "filename", "path") if c in paired.columns]
    listings = with_row_index(paired, [*first, *[c for c in paired.columns if c not in first]], name="listing")
    listed = listings.withColumn("listed_as", F.col("filename"))
    return listings, materialize(read_files(listed, docs, ["listing", "listed_as", *SITE_ATTRIBUTES]))


def measurements_of(read: DataFrame, *more: str) -> DataFrame:
    """The measurement table held in the files that ``read_run_files`` has read."""
    valid = read.where("status = 'valid'").withColumn("filename", F.col("listed_as"))
    return valid.select(*MEASUREMENT_COLUMNS, *more)


def summarise_run(listings: DataFrame, read: DataFrame, chunk_files: int = CHUNK_FILES) -> DataFrame:
    """One-row account of a run from its stored files; see ``run_summary``."""
    accounts = materialize(file_accounts(read, "listing"))
    counts = listings.agg(F.count(F.lit(1)).alias("attempted"), F.count_if(F.col("doc_path").isNull()).alias("failed_path"),
                          F.count_distinct(F.bround("lat", 6), F.bround("lon", 6)).alias("sites")).first()
    units = {r["units"]: r["n"] for r in accounts.where("valid > 0").groupBy("units").agg(F.count(F.lit(1)).alias("n"))
             .orderBy("units").collect()}
    parsed = sum(units.values())
    failed = counts["attempted"] - parsed
    meas, width = measurements_of(read), F.col("ring_width_mm")
    distinct = distinct_counts(meas, ["site_code", "tree_id", "species_code"])
    n = lambda value, name: F.lit(value).cast("bigint").alias(name)
    return meas.agg(
        n(counts["attempted"], "attempted"), n(parsed, "parsed"), n(failed, "failed"),
        n(failed - counts["failed_path"], "failed_parse"), n(counts["failed_path"], "failed_path"), n(0, "failed_other"),
        F.create_map(*[F.lit(x) for pair in units.items() for x in pair]).cast("map<string,bigint>").alias("units_distribution"),
        n(counts["sites"], "unique_coordinates"), n(-(-parsed // chunk_files), "chunks"),
        F.count(F.lit(1)).alias("total_measurements"), n(distinct["site_code"], "unique_sites"),
        n(distinct["tree_id"], "unique_trees"), n(distinct["species_code"], "species_count"),
        F.min("year").alias("year_min"), F.max("year").alias("year_max"), F.min(width).alias("width_min"),
        F.max(width).alias("width_max"), F.avg(width).alias("width_mean"), F.median(width).alias("width_median"))


def run_summary(manifest: DataFrame, docs: DataFrame, chunk_files: int = CHUNK_FILES,
                statuses=("success",)) -> DataFrame:
    """One-row account of an extraction run.

    Attempted = usable manifest rows; ``failed_path`` rows have no stored
    file, ``failed_parse`` rows a stored file without one valid cell; the
    rest parsed.  Measurement statistics are over the extracted rows.
    """
    return summarise_run(*read_run_files(manifest, docs, statuses), chunk_files)


def write_summary(summary: DataFrame, path: str, **more) -> None:
    """Write the run summary as one JSON document with the validation thresholds and whatever else is given."""
    row = summary.collect()[0].asDict(recursive=True) | more
    row["validation_settings"] = VALIDATION_SETTINGS
    spark = summary.sparkSession
    spark.createDataFrame([(json.dumps(row, default=str, sort_keys=False),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a run summary written by ``write_summary`` back as one row."""
    return spark.read.json(path)


def skipped_files_report(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """One reason per catalogued row that contributes no measurements.

    First that applies: ``status``, ``coordinates``, ``missing``,
    ``no_header``, ``no_valid_cells``.  Only files of usable rows are read.
    """
    status_ok = F.coalesce(F.col("download_status") == "success", F.lit(False))
    coordinates_ok = F.coalesce(in_extraction_box(), F.lit(False))
    paired = pair_with_docs(manifest.withColumn("name_to_find", F.when(status_ok & coordinates_ok, F.col("filename"))), docs,
                            "name_to_find")
    accounts = file_accounts(read_files(paired.select("doc_path").distinct(), docs)).withColumnRenamed("path", "doc_path")
    reason = (F.when(~status_ok, "status").when(~coordinates_ok, "coordinates").when(F.col("doc_path").isNull(), "missing")
              .when(F.col("header_kind") == "none", "no_header").when(F.col("valid") == 0, "no_valid_cells"))
    return (paired.join(accounts, "doc_path", "left").select("path", "filename", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def write_measurement_chunks(read: DataFrame, path: str, chunk_files: int = CHUNK_FILES) -> None:
    """Write measurements in chunks of ``chunk_files`` parsed files, numbered from 0.

    Manifest rows that gave measurements are counted off in the order of
    their listings.  A chunk holds few files, so one task writes it as one file,
    and no task has a second chunk to sort it from.
    """
    parsed = file_accounts(read, "listing").where("valid > 0").select("listing")
    chunks = with_row_index(parsed, ["listing"], name="file_no").select(
        "listing", F.floor(F.col("file_no") / chunk_files).cast("int").alias("chunk"))
    n_files, rows = chunks.count(), measurements_of(read, "listing")
    n_chunks = max(1, -(-n_files // chunk_files))
    if n_files <= BROADCAST_FILES:
        chunks = F.broadcast(chunks)
    else:
        rows = rows.repartition(n_chunks, "listing")
    rows.join(chunks, "listing").drop("listing").repartitionById(n_chunks, "chunk").write.partitionBy("chunk").parquet(path)


def run_extraction(manifest: DataFrame, docs: DataFrame, out_dir: str,
                   chunk_files: int = CHUNK_FILES, sample_size: int = SAMPLE_ROWS, seed: int = 42,
                   statuses=("success",)) -> str:
    """Extract all measurements and write every output of a run; returns the run's folder.

    Each run gets a folder of its own, ``out_dir/version=N``, which readers
    take for the latest once it is complete; so a rerun replaces the outputs of the
    earlier one, and a stopped run none.  It holds

    - ``chunks``: measurements by chunk of ``chunk_files`` files, as Parquet,
    - ``combined``: all measurements as one CSV table,
    - ``sites``: the site lookup as CSV,
    - ``sample``: a seeded uniform sample of measurements as CSV,
    - ``summary``: one JSON document with the figures of ``run_summary``, the most
      frequent species, the chunks and the validation thresholds.

    The files are read once, and the rows read are stored for all outputs.
    """
    spark = manifest.sparkSession
    manifest = materialize(manifest)  # else a catalogue parsed from files is parsed again for each output
    listings, read = read_run_files(manifest, docs, statuses)
    version = new_version(spark, out_dir)
    folder = f"{out_dir.rstrip('/')}/version={version}"
    write_measurement_chunks(read, f"{folder}/chunks", chunk_files)
    write_table(measurements_of(read), f"{folder}/combined")
    write_table(build_site_lookup(manifest, statuses), f"{folder}/sites")
    place = ["listing", "line_no", "column_no"]  # tells repeated rows apart
    write_table(sample_rows(measurements_of(read, *place), sample_size, seed, row_key=[F.col(c) for c in place])
                .drop(*place), f"{folder}/sample")
    chunks = read_chunks(spark, folder).groupBy("chunk").agg(F.count(F.lit(1)).alias("rows")).orderBy("chunk").collect()
    species = top_k_counts(measurements_of(read), "species_code", TOP_SPECIES).orderBy("rank").collect()
    write_summary(summarise_run(listings, read, chunk_files), f"{folder}/summary",
                  top_species={r["species_code"]: r["n"] for r in species},
                  chunk_list=[{"chunk": r["chunk"], "rows": r["rows"]} for r in chunks])
    commit_version(spark, out_dir, version)
    return folder


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The measurements that a run wrote in chunks, with their chunk."""
    return spark.read.schema(f"{MEASUREMENT_SCHEMA}, chunk int").parquet(f"{folder}/chunks")


def account_for_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """What each output of a run holds, read back from its folder.

    One row per chunk and one for each other output: output, chunk, n_rows,
    and for measurements n_files (distinct filenames) and width_sum.  The
    summary's row has the number of measurements that it states.
    """
    figures = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct("filename").alias("n_files"), F.sum("ring_width_mm").alias("width_sum")]
    none = [F.lit(None).cast(t).alias(c) for c, t in (("n_files", "bigint"), ("width_sum", "double"))]
    row = lambda name, df, *columns: df.select(F.lit(name).alias("output"), F.lit(None).cast("int").alias("chunk"), *columns)
    chunks = read_chunks(spark, folder).groupBy("chunk").agg(*figures).select(F.lit("chunk").alias("output"), "chunk", "n_rows", "n_files", "width_sum")
    combined = read_csv(spark, f"{folder}/combined", MEASUREMENT_SCHEMA).agg(*figures)
    out = chunks.unionByName(row("combined", combined, "n_rows", "n_files", "width_sum"))
    for name in ("sites", "sample"):
        out = out.unionByName(row(name, read_csv(spark, f"{folder}/{name}", "filename string").agg(F.count(F.lit(1)).alias("n_rows")), "n_rows", *none))
    return out.unionByName(row("summary", read_summary(spark, f"{folder}/summary"), F.col("total_measurements").alias("n_rows"), *none))
