"""Runs that keep the archive mirror and its catalogue up to date."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xylem.functions.text import blank_to_null
from xylem.operators.catalog import build_manifest, latest_transfer, top_species_by_files, walk_listing
from xylem.session import materialize
from xylem.sources.sinks import commit_version, new_version, write_manifest

#: Catalogue fields compared between crawls, with the difference that numbers may have.
COMPARED_TEXT = ["site_name", "location", "collection_id", "species_code", "species_name", "common_name"]
COMPARED_NUMBERS = {"lat": 0.0000005, "lon": 0.0000005, "elevation_m": 0.05, "year_start": 0, "year_end": 0}


def listed_files(pages: DataFrame, roots: DataFrame, docs: DataFrame, max_depth: int = 5) -> DataFrame:
    """Stored files that the listing reaches, under their listed root, name and path.

    A listed file is the stored one with exactly its URL, the smallest path if there are several.
    Only URLs and paths take part in the choice; each content moves once.
    """
    listed = walk_listing(pages, roots, max_depth).select(
        F.col("root_key").alias("root"), F.col("name").alias("filename"), F.col("relpath").alias("listed_path"), "url")
    chosen = docs.groupBy("url").agg(F.min("path").alias("path"))
    wanted = listed.join(chosen, "url")
    return (docs.select("path", "content", "file_size_bytes").join(wanted, "path")
            .select("root", "filename", F.col("listed_path").alias("path"), "url", "file_size_bytes", "content"))


def mirror_archive(pages: DataFrame, roots: DataFrame, docs: DataFrame, transfers: DataFrame, out_dir: str) -> DataFrame:
    """The whole mirroring run: crawl, catalogue, transfer outcomes; returns the final catalogue.

    Writes a new version folder under ``out_dir`` with ``pending`` (the catalogue as it
    stands before the transfers), ``catalogue`` (with their outcomes, by root, filename
    and URL), both CSV, and ``summary``, one JSON document with the files
    by outcome and by units and the most frequent species.  The version counts once all
    of it is written.
    """
    spark = docs.sparkSession
    version = new_version(spark, out_dir)
    folder = f"{out_dir.rstrip('/')}/version={version}"
    pending = materialize(build_manifest(listed_files(pages, roots, docs)))
    write_manifest(pending, f"{folder}/pending")
    status = F.when(F.col("ok"), "success").when(~F.col("ok"), "failed").otherwise("pending")
    final = materialize(pending.join(latest_transfer(transfers), "filename", "left").select(
        *[status.alias(c) if c == "download_status" else c for c in pending.columns]))
    write_manifest(final.orderBy("root", "filename", "url"), f"{folder}/catalogue")

    counts = lambda by: {r[0]: r[1] for r in final.groupBy(by).count().collect()}
    outcome = counts("download_status")
    summary = {"success": outcome.get("success", 0), "failed": outcome.get("failed", 0), "skipped": outcome.get("pending", 0),
               "units": counts("units"), "top_species": {r["species_code"]: r["n_files"] for r in top_species_by_files(final).collect()}}
    spark.createDataFrame([(json.dumps(summary),)], "value string").coalesce(1).write.text(f"{folder}/summary")
    commit_version(spark, out_dir, version)
    return final


def _differs(field: str, tolerance: float | None) -> Column:
    old, new = F.col(f"old.{field}"), F.col(f"new.{field}")
    if tolerance is None:
        return ~blank_to_null(old).eqNullSafe(blank_to_null(new))
    return (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) > tolerance, F.lit(False))


def catalogue_changes(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """One row per path of either catalogue: ``added``, ``removed``, ``changed`` or ``same``, and the fields that differ.

    Text is compared without surrounding white space, blank as NULL; numbers within
    the differences of ``COMPARED_NUMBERS``.  Where the earlier catalogue lists a path
    more than once, a field differs if it does in any of its rows.
    """
    fields = {**dict.fromkeys(COMPARED_TEXT), **COMPARED_NUMBERS, "units": None}
    joined = earlier.alias("old").join(new.alias("new"), F.col("old.path") == F.col("new.path"), "full")
    known = joined.select(F.coalesce("old.path", "new.path").alias("path"), F.col("old.path").isNotNull().alias("before"),
                          F.col("new.path").isNotNull().alias("now"), *[_differs(f, t).alias(f) for f, t in fields.items()])
    per_path = known.groupBy("path").agg(F.max("before").alias("before"), F.max("now").alias("now"), F.array_compact(
        F.array(*[F.when(F.max(f), F.lit(f)) for f in fields])).alias("fields"))
    change = (F.when(~F.col("before"), "added").when(~F.col("now"), "removed").when(F.size("fields") > 0, "changed").otherwise("same"))
    return per_path.select("path", change.alias("change"), F.when(F.col("before") & F.col("now"), F.col("fields")).otherwise(
        F.array().cast("array<string>")).alias("fields"))
