"""Jobs over the archive mirror: listing pages, stored files and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.operators import catalog, extract, mirror, runs, sites
from xylem.operators.relational import combine
from xylem.session import scratch_path
from xylem.sources import mirror as mirror_files
from xylem.sources.tables import read_table
from xylem.sources.text import scan_text_corpus as _scan

# The archive roots and the path that ends each root's top listing URL.
ARCHIVE_ROOTS = {"measurements": "/measurements/northamerica/north/",
                 "chronologies": "/chronologies/northamerica/north/"}


def _t(spark, d, name):
    return read_table(spark, d, name)


def archive_roots(pages: DataFrame) -> DataFrame:
    """(root_key, root_url) of each archive root found among the stored pages."""
    key = None
    for name, suffix in ARCHIVE_ROOTS.items():
        cond = F.col("url").endswith(suffix)
        key = F.when(cond, name) if key is None else key.when(cond, name)
    return (pages.select(key.alias("root_key"), F.col("url").alias("root_url"))
            .where(F.col("root_key").isNotNull()))


def crawl_archive_listing(spark: SparkSession, d: str, max_depth: int = 5) -> DataFrame:
    pages = _t(spark, d, "index_pages")
    return catalog.walk_listing(pages, archive_roots(pages), max_depth)


def extract_links(spark: SparkSession, d: str) -> DataFrame:
    return catalog.extract_links(_t(spark, d, "index_pages"))


def filter_archive_files(spark: SparkSession, d: str) -> DataFrame:
    links = catalog.extract_links(_t(spark, d, "index_pages"))
    return catalog.filter_archive_files(links).select("page_url", "pos", "url", "name")


def scan_text_corpus(spark: SparkSession, d: str) -> DataFrame:
    return _scan(_t(spark, d, "ring_docs"))


def extract_header_fields(spark: SparkSession, d: str) -> DataFrame:
    return catalog.extract_header_fields(_t(spark, d, "ring_docs"))


def detect_units(spark: SparkSession, d: str) -> DataFrame:
    return catalog.detect_units(_t(spark, d, "ring_docs"))


def build_manifest(spark: SparkSession, d: str, out_path: str | None = None) -> DataFrame:
    m = catalog.build_manifest(_t(spark, d, "ring_docs"))
    if out_path:
        from xylem.sources.sinks import write_manifest
        write_manifest(m, out_path)
    return m


def reconcile_mirror(spark: SparkSession, d: str, resume: bool = False,
                     out_path: str | None = None) -> DataFrame:
    r = catalog.reconcile_mirror(_t(spark, d, "file_manifest"), _t(spark, d, "ring_docs"),
                                 _t(spark, d, "transfer_log"), resume)
    if out_path:
        from xylem.sources.sinks import write_manifest
        write_manifest(r.orderBy("root", "filename"), out_path)
    return r.select("path", "filename", "url", "stored", "download_status", "bytes")


def mirror_summary(spark: SparkSession, d: str) -> DataFrame:
    r = catalog.reconcile_mirror(_t(spark, d, "file_manifest"), _t(spark, d, "ring_docs"),
                                 _t(spark, d, "transfer_log"), False)
    return catalog.mirror_summary(r)


def find_missing_files(spark: SparkSession, d: str) -> DataFrame:
    return catalog.find_missing_files(_t(spark, d, "file_manifest"), _t(spark, d, "ring_docs"))


def sort_manifest(spark: SparkSession, d: str) -> DataFrame:
    return catalog.sort_manifest(_t(spark, d, "file_manifest")).select(
        "pos", "root", "filename", "url")


def filter_usable_manifest(spark: SparkSession, d: str) -> DataFrame:
    """Usable catalogue rows, shown by path, file, coordinates and status."""
    return catalog.filter_usable_manifest(_t(spark, d, "file_manifest")).select(
        "path", "filename", "lat", "lon", "download_status")


def derive_site_code(spark: SparkSession, d: str) -> DataFrame:
    return catalog.derive_site_code(_t(spark, d, "file_manifest"))


def first_files(spark: SparkSession, d: str, n: int | None = 10) -> DataFrame:
    return catalog.first_files(_t(spark, d, "file_manifest"), n).select(
        "path", "filename", "root")


def top_species_by_files(spark: SparkSession, d: str) -> DataFrame:
    return catalog.top_species_by_files(_t(spark, d, "file_manifest"))


def find_header(spark: SparkSession, d: str) -> DataFrame:
    return extract.find_header(_t(spark, d, "ring_docs"))


def unpivot_series(spark: SparkSession, d: str) -> DataFrame:
    return extract.unpivot_series(_t(spark, d, "ring_docs"))


def extract_measurements(spark: SparkSession, d: str) -> DataFrame:
    return extract.extract_measurements(_t(spark, d, "file_manifest"), _t(spark, d, "ring_docs"))


def extraction_with_cell_markers(spark: SparkSession, d: str) -> DataFrame:
    """Measurements with units from whole-cell end markers only, and each tree on its own column."""
    return extract.extract_measurements(_t(spark, d, "file_manifest"), _t(spark, d, "ring_docs"), markers="cells", positions="kept")


def extraction_from_mirror(spark: SparkSession, d: str, mirror_dir: str | None = None) -> DataFrame:
    """Lay out the stored files as a mirror folder with a catalogue CSV, and extract measurements from these alone.

    Without ``mirror_dir`` they go to a new folder under ``spark.checkpoint.dir``.
    """
    mirror_dir = mirror_dir or scratch_path(spark, "mirror")
    mirror_files.write_files(_t(spark, d, "ring_docs"), f"{mirror_dir}/files")
    mirror_files.write_catalogue(_t(spark, d, "file_manifest"), f"{mirror_dir}/catalogue.csv")
    return extract.extract_measurements(mirror_files.read_catalogue(spark, f"{mirror_dir}/catalogue.csv"),
                                        mirror_files.read_files_below(spark, f"{mirror_dir}/files"))


def mirror_archive(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The whole mirroring run, from listing pages to the final catalogue, which is also written as CSV.

    Without ``out_dir`` the outputs go to a new folder under ``spark.checkpoint.dir``.
    """
    pages = _t(spark, d, "index_pages")
    return mirror.mirror_archive(pages, archive_roots(pages), _t(spark, d, "ring_docs"), _t(spark, d, "transfer_log"),
                                 out_dir or scratch_path(spark, "mirror-run"))


def catalogue_changes(spark: SparkSession, d: str) -> DataFrame:
    """What a catalogue of the stored files changes against the earlier one."""
    return mirror.catalogue_changes(_t(spark, d, "file_manifest"), catalog.build_manifest(_t(spark, d, "ring_docs")))


def file_parse_stats(spark: SparkSession, d: str) -> DataFrame:
    return extract.file_parse_stats(_t(spark, d, "file_manifest"), _t(spark, d, "ring_docs"))


def run_summary(spark: SparkSession, d: str, out_path: str | None = None) -> DataFrame:
    """One-row account of extracting the folder's catalogue; with ``out_path``,
    also written as one JSON document with the validation thresholds."""
    out = runs.run_summary(_t(spark, d, "file_manifest"), _t(spark, d, "ring_docs"))
    if out_path:
        runs.write_summary(out, out_path)
    return out


def skipped_files_report(spark: SparkSession, d: str) -> DataFrame:
    return runs.skipped_files_report(_t(spark, d, "file_manifest"), _t(spark, d, "ring_docs"))


def run_extraction(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole extraction and account for each output, read back from its folder.

    Without ``out_dir`` the outputs go to a new folder under ``spark.checkpoint.dir``.
    """
    folder = runs.run_extraction(_t(spark, d, "file_manifest"), _t(spark, d, "ring_docs"),
                                 out_dir or scratch_path(spark, "extraction-run"))
    return runs.account_for_outputs(spark, folder)


def attach_site_metadata(spark: SparkSession, d: str) -> DataFrame:
    manifest, docs = _t(spark, d, "file_manifest"), _t(spark, d, "ring_docs")
    paired = extract.pair_with_docs(extract.usable_manifest(manifest), docs)
    files = extract.attach_site_metadata(docs.select("path", "filename", "content"), paired)
    keep = extract.SITE_ATTRIBUTES
    cells = extract.unpivot_cells(extract.data_lines(extract.parse_files(files, keep), keep), keep)
    return cells.select("path", "line_no", "tree_id", "cell", *keep)


def combine_measurement_chunks(spark: SparkSession, d: str) -> DataFrame:
    m = extract.extract_measurements(_t(spark, d, "file_manifest"), _t(spark, d, "ring_docs"))
    out = combine(_t(spark, d, "ring_widths"), m)
    return out.select("filename", "year", "tree_id", "ring_width_mm", "site_code")


def build_site_lookup(spark: SparkSession, d: str, out_path: str | None = None) -> DataFrame:
    """The site lookup of the usable catalogue; with ``out_path``, also written as CSV."""
    out = sites.build_site_lookup(_t(spark, d, "file_manifest"))
    if out_path:
        from xylem.sources.sinks import write_table
        write_table(out, out_path)
    return out


def merge_site_lookup(spark: SparkSession, d: str, table_path: str | None = None) -> DataFrame:
    """Upsert the catalogue's sites into the site table.

    With ``table_path`` (a versioned table, see ``write_table_version``) the
    existing sites are its latest version and the merged table is written
    as its next version; otherwise the folder's ``tree_sites`` table is the
    existing one and nothing is written.
    """
    from xylem.sources.sinks import latest_version, read_table_version, write_table_version
    new = sites.build_site_lookup(_t(spark, d, "file_manifest"))
    if table_path and latest_version(spark, table_path) is not None:
        existing = read_table_version(spark, table_path)
    else:
        existing = _t(spark, d, "tree_sites")
    merged = sites.merge_site_lookup(existing, new)
    if table_path:
        write_table_version(merged.drop("is_new"), table_path)
    return merged.select("site_id", "lat", "lon", "location", "year_start", "year_end", "is_new")


# Reference SQL (DuckDB) stating what the jobs above return, over the tables
# registered as views under their names.  The test suite compares each job
# with its statement.

_LATEST_TRANSFER_SQL = """
latest AS (
    SELECT filename, arg_max(ok, (finished_at, attempt)) AS ok,
           arg_max(bytes, (finished_at, attempt)) AS bytes
    FROM transfer_log GROUP BY filename
),
stored AS (SELECT DISTINCT filename FROM ring_docs)"""

MIRROR_STATUS_SQL = f"""
WITH {_LATEST_TRANSFER_SQL}
SELECT m.path, m.filename, m.url, s.filename IS NOT NULL AS stored,
       CASE WHEN s.filename IS NOT NULL THEN 'exists'
            WHEN l.ok THEN 'success'
            WHEN NOT l.ok THEN 'failed'
            ELSE 'pending' END AS download_status,
       l.bytes
FROM file_manifest m
LEFT JOIN stored s ON s.filename = m.filename
LEFT JOIN latest l ON l.filename = m.filename
"""

MIRROR_TOTALS_SQL = f"""
WITH r AS ({MIRROR_STATUS_SQL})
SELECT count(*) AS total,
       count(*) FILTER (WHERE download_status = 'success') AS success,
       count(*) FILTER (WHERE download_status = 'failed') AS failed,
       count(*) FILTER (WHERE download_status NOT IN ('success', 'failed')) AS skipped,
       coalesce(sum(bytes) FILTER (WHERE download_status = 'success'), 0) / 1048576.0 AS mib
FROM r
"""

MISSING_FILES_SQL = """
SELECT path, filename, download_status FROM file_manifest m
WHERE NOT EXISTS (SELECT 1 FROM ring_docs d WHERE d.filename = m.filename)
"""

MANIFEST_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY root, filename, url) AS pos, root, filename, url
FROM file_manifest
"""

_USABLE_MANIFEST_WHERE = """
download_status = 'success' AND lat IS NOT NULL AND lon IS NOT NULL
AND lat BETWEEN 40 AND 85 AND lon BETWEEN -145 AND -50"""

USABLE_MANIFEST_SQL = f"""
SELECT path, filename, lat, lon, download_status FROM file_manifest
WHERE {_USABLE_MANIFEST_WHERE}
"""

FIRST_USABLE_FILES_SQL = f"""
SELECT path, filename, root FROM file_manifest
WHERE {_USABLE_MANIFEST_WHERE}
ORDER BY root, filename, path
LIMIT 10
"""

_SITE_CODE_SQL = """
coalesce(
    nullif(regexp_replace(collection_id, '^\\s+|\\s+$', '', 'g'), ''),
    upper(nullif(regexp_extract(filename, '(?i)\\b(can[a-z0-9]+)\\b', 1), '')),
    upper(split_part(regexp_replace(filename, '\\.[^.]*$', ''), '-', 1)))"""

SITE_CODES_SQL = f"""
SELECT path, filename, {_SITE_CODE_SQL} AS site_code FROM file_manifest
"""

TOP_SPECIES_BY_FILES_SQL = """
WITH counts AS (SELECT species_code, count(*) AS n_files FROM file_manifest
                WHERE species_code IS NOT NULL AND species_code <> '' GROUP BY species_code)
SELECT CAST(row_number() OVER (ORDER BY n_files DESC, species_code) AS INTEGER) AS rank,
       species_code, n_files
FROM counts ORDER BY n_files DESC, species_code LIMIT 10
"""


def _joined_set_sql(col: str) -> str:
    return (f"nullif(array_to_string(list_sort(list_distinct(list({col}) FILTER ("
            f"WHERE regexp_replace({col}, '^\\s+|\\s+$', '', 'g') <> ''))), '; '), '')")


SITE_LOOKUP_SQL = f"""
WITH u AS (
    SELECT *, {_SITE_CODE_SQL} AS site_code FROM file_manifest WHERE {_USABLE_MANIFEST_WHERE}
),
g AS (
    SELECT round_even(lat, 6) AS lat, round_even(lon, 6) AS lon,
           avg(CASE WHEN elevation_m BETWEEN -10 AND 6000 THEN elevation_m END) AS elevation_m,
           arg_min(location, (root, filename, path)) FILTER (WHERE location IS NOT NULL)
               AS location,
           min(year_start) AS year_start, max(year_end) AS year_end,
           {_joined_set_sql('site_code')} AS site_code,
           {_joined_set_sql('site_name')} AS site_name,
           {_joined_set_sql('collection_id')} AS collection_id,
           {_joined_set_sql('species_code')} AS species_code
    FROM u
    GROUP BY round_even(lat, 6), round_even(lon, 6)
)
SELECT printf('site_%04d', row_number() OVER (ORDER BY lat, lon) - 1) AS site_id,
       lat, lon, elevation_m, location, year_start, year_end, site_code, site_name,
       collection_id, species_code
FROM g
"""
