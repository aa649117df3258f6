"""The archive catalogue: listing pages, file headers, the manifest and the mirror.

Listing pages and archive files are stored tables, so the crawl and the
metadata scan are ordinary Spark jobs: link extraction is a narrow
projection, the folder walk is a bounded frontier of joins, and header
fields are regular expressions over each file's text.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xylem.functions.numeric import coalesce_midpoint, header_float
from xylem.functions.text import blank_to_null, parse_int, strip
from xylem.operators.ordering import with_row_index
from xylem.session import materialize
from xylem.sources.text import with_text

# File names of measurement series: "-rwl-noaa.txt", optionally with a copy
# number ("-rwl-noaa 2.txt"), any case.
ARCHIVE_FILE_PATTERN = r"(?iU)^.*-rwl-noaa(\s+[0-9]+)?\.txt$"

# The 17 header labels read from "# Label: value" lines, in catalogue order.
HEADER_LABELS = [
    "Site_Name", "Study_Name", "Location", "Collection_Name", "Species_Name",
    "Common_Name", "Tree_Species_Code", "Earliest_Year", "Most_Recent_Year",
    "First_Year", "Last_Year", "Elevation", "Elevation_m",
    "Northernmost_Latitude", "Southernmost_Latitude", "Easternmost_Longitude",
    "Westernmost_Longitude",
]

# The 19 manifest columns in the order the mirroring tool writes them.
MANIFEST_COLUMNS = [
    "root", "filename", "path", "url", "file_size_bytes", "site_name", "location",
    "collection_id", "species_code", "species_name", "common_name", "lat", "lon",
    "elevation_m", "year_start", "year_end", "units", "checksum", "download_status",
]

# Link values that never lead anywhere useful: sort links, anchors, parents.
_SKIP_LINK = r"^(\?|#|\.\./|\./)"


def _origin(url):
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def resolve_url(base, link):
    """Resolve a link against a page URL: absolute, protocol-, root- or page-relative."""
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    base_dir = F.regexp_replace(F.regexp_replace(base, r"[?#].*$", ""), r"[^/]*$", "")
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(_origin(base), link))
            .otherwise(F.concat(base_dir, link)))


def last_segment(url):
    """The last non-empty path segment of a URL, text unchanged."""
    return F.regexp_extract(url, r"([^/]+)/*$", 1)


def extract_links(pages: DataFrame) -> DataFrame:
    """Every double-quoted ``href`` of each listing page, resolved and classified.

    Output: page_url, pos (0-based among kept links), url, name, is_dir,
    under_host.  Repeated links stay, told apart by ``pos``.
    """
    hrefs = F.regexp_extract_all("html", F.lit(r'(?i)href="([^"]+)"'), 1)
    kept = F.filter(hrefs, lambda link: ~link.rlike(_SKIP_LINK))
    raw = pages.select(F.col("url").alias("page_url"), F.posexplode(kept).alias("pos", "link"))
    resolved = raw.withColumn("url", resolve_url(F.col("page_url"), F.col("link")))
    return resolved.select(
        "page_url",
        F.col("pos").cast("int").alias("pos"),
        "url",
        last_segment(F.col("url")).alias("name"),
        F.col("url").endswith("/").alias("is_dir"),
        F.col("url").startswith(F.concat(_origin(F.col("page_url")), F.lit("/")))
        .alias("under_host"))


def filter_archive_files(links: DataFrame) -> DataFrame:
    """Links to measurement-series files: not folders, name matches the archive pattern."""
    return links.where(~F.col("is_dir") & F.col("name").rlike(ARCHIVE_FILE_PATTERN))


def walk_listing(pages: DataFrame, roots: DataFrame, max_depth: int = 5) -> DataFrame:
    """Files reachable from each root through stored listing pages.

    ``roots`` holds (root_key, root_url).  The walk is breadth first: each
    round joins the frontier of folder URLs to the stored pages, keeps links
    under the root, and sends folders not yet visited for that root to the
    next round.  It stops after ``max_depth`` or when no new folder appears,
    so every folder page is expanded once per root, at its shallowest depth.
    Output: root_key, url, relpath, name, depth (one row per root and url).
    """
    page_links = (extract_links(pages).select("page_url", "url", "name", "is_dir")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    frontier = roots.select("root_key", "root_url", F.col("root_url").alias("page_url"),
                            F.lit(0).alias("depth"))
    visited = frontier.select("root_key", "page_url")
    found, cached = [], [page_links]
    for depth in range(max_depth + 1):
        links = (frontier.join(page_links, "page_url")
                 .where(F.col("url").startswith(F.col("root_url"))))
        found.append(links.where(~F.col("is_dir"))
                     .select("root_key", "root_url", "url", "name", F.lit(depth).alias("depth")))
        if depth == max_depth:
            break
        nxt = (links.where(F.col("is_dir"))
               .select("root_key", "root_url", F.col("url").alias("page_url")).distinct()
               .join(visited, ["root_key", "page_url"], "left_anti")
               .withColumn("depth", F.lit(depth + 1)))
        nxt = nxt.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(nxt)
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt.select("root_key", "page_url"))
        frontier = nxt
    files = found[0]
    for f in found[1:]:
        files = files.unionByName(f)
    files = files.where(F.col("name").rlike(ARCHIVE_FILE_PATTERN))
    out = (files.groupBy("root_key", "url")
           .agg(F.min("depth").alias("depth"), F.first("root_url").alias("root_url"),
                F.first("name").alias("name"))
           .select("root_key", "url",
                   F.regexp_replace(F.expr("substring(url, length(root_url) + 1)"), "^/+", "")
                   .alias("relpath"),
                   "name", F.col("depth").cast("int")))
    # the listing is stored once, then the cached frontiers are released
    out = materialize(out)
    for df in cached:
        df.unpersist()
    return out


def header_fields(text, labels=HEADER_LABELS, same_line: bool = False):
    """Column expressions reading the first ``# Label: value`` line of each label.

    Case-insensitive, one match per label, value trimmed, NULL when absent.
    As in the archive tool, the white space after the colon may run over a
    line break, so an empty field takes the next line as its value; with
    ``same_line`` the value must be on the label's own line, and an empty
    field stays empty (NULL).
    """
    gap = r"[^\S\n]*" if same_line else r"\s*"
    out = {}
    for label in labels:
        pattern = rf"(?imdU)^\s*#\s*{label}{gap}:{gap}(.+?)\s*$"
        out[label.lower()] = blank_to_null(F.regexp_extract(text, pattern, 1))
    return out


def extract_header_fields(docs: DataFrame) -> DataFrame:
    """The 17 header labels of each stored file, one row per path."""
    t = with_text(docs.select("path", "content"))
    fields = header_fields(F.col("text"))
    return t.select("path", *[c.alias(k) for k, c in fields.items()])


def units_columns(text, markers: str = "text", factor: float | None = None):
    """(units, manifest_units, factor) from end-of-series markers in the text.

    ``markers="text"`` reads them as the archive tool does: ``-9999`` only
    counts right after a word character (so a tab-separated marker does
    not); ``999`` counts as a whole word, which ``-999`` and ``0.999`` also
    are.  ``markers="cells"`` counts only markers that fill a whole
    tab-separated cell.  Declared unit lines are not read.  A given
    ``factor`` (mm per stored unit) overrides the detection.
    """
    if factor is not None:
        label = F.lit(f"{factor:g} mm")
        return label, label, F.lit(float(factor))
    if markers == "cells":
        thou = text.rlike(r"(?m)(?:^|\t)[ ]*-9999[ \r]*(?:\t|$)")
        hund = text.rlike(r"(?m)(?:^|\t)[ ]*999[ \r]*(?:\t|$)")
    elif markers == "text":
        thou = text.rlike(r"(?U)\w-9999\b")
        hund = text.rlike(r"(?U)\b999\b")
    else:
        raise ValueError(f"markers must be 'text' or 'cells', not {markers!r}")
    units = (F.when(thou, "0.001 mm").when(hund, "0.01 mm").otherwise("0.01 mm (assumed)"))
    manifest_units = (F.when(thou, "0.001 mm").when(hund, "0.01 mm").otherwise("unknown"))
    factor_col = F.when(thou, 0.001).otherwise(0.01)
    return units, manifest_units, factor_col


def detect_units(docs: DataFrame) -> DataFrame:
    """Units label and scale factor per stored file."""
    t = with_text(docs.select("path", "content"))
    units, manifest_units, factor = units_columns(F.col("text"))
    return t.select("path", units.alias("units"), manifest_units.alias("manifest_units"),
                    factor.alias("factor"))


def collection_from_filename(filename):
    """The filename's whole-word ``can`` + letters/digits token, upper-cased, or NULL."""
    tok = F.regexp_extract(filename, r"(?iU)\b(can[a-z0-9]+)\b", 1)
    return F.when(tok != "", F.upper(tok))


def build_manifest(docs: DataFrame) -> DataFrame:
    """Catalogue each stored measurement file with site metadata from its header.

    One narrow projection over the files (no shuffle); rows come back in
    (root, filename, url) order.  ``checksum`` is the first 8 hex digits of
    the MD5 of the URL and every row starts as ``pending``.
    """
    files = docs.where(F.col("filename").rlike(ARCHIVE_FILE_PATTERN))
    t = with_text(files.select("root", "filename", "path", "url", "file_size_bytes", "content"))
    _, manifest_units, _ = units_columns(F.col("text"))
    # The 17 label values and the units are read once, as the fields of a
    # one-element generator; the numeric parsing below refers to them.  A
    # filter on the results (say on lat) cannot be pushed below a generator
    # onto the file text, where it would repeat the regular expressions for
    # every reference and swell the generated code.
    fields = F.struct(manifest_units.alias("units"),
                      *[c.alias(f"h_{k}") for k, c in header_fields(F.col("text")).items()])
    raw = t.select("root", "filename", "path", "url",
                   F.col("file_size_bytes").cast("bigint").alias("file_size_bytes"),
                   F.inline(F.array(fields)))
    f = {k[2:]: F.col(k) for k in raw.columns if k.startswith("h_")}
    lat = coalesce_midpoint(header_float(f["northernmost_latitude"]),
                            header_float(f["southernmost_latitude"]))
    lon = coalesce_midpoint(header_float(f["easternmost_longitude"]),
                            header_float(f["westernmost_longitude"]))
    out = raw.select(
        "root", "filename", "path", "url", "file_size_bytes",
        F.coalesce(f["site_name"], f["study_name"]).alias("site_name"),
        f["location"].alias("location"),
        F.coalesce(f["collection_name"], collection_from_filename(F.col("filename")))
        .alias("collection_id"),
        f["tree_species_code"].alias("species_code"),
        f["species_name"].alias("species_name"),
        f["common_name"].alias("common_name"),
        lat.alias("lat"), lon.alias("lon"),
        header_float(F.coalesce(f["elevation"], f["elevation_m"])).alias("elevation_m"),
        parse_int(F.coalesce(f["earliest_year"], f["first_year"])).try_cast("int").alias("year_start"),
        parse_int(F.coalesce(f["most_recent_year"], f["last_year"])).try_cast("int").alias("year_end"),
        "units",
        F.substring(F.md5(F.col("url")), 1, 8).alias("checksum"),
        F.lit("pending").alias("download_status"))
    return out.orderBy("root", "filename", "url")


def latest_transfer(transfers: DataFrame) -> DataFrame:
    """The last download attempt per filename (latest finish, then highest attempt, then a success)."""
    last = F.max_by(F.struct("ok", "bytes"), F.struct("finished_at", "attempt", "ok"))
    return (transfers.groupBy("filename").agg(last.alias("t"))
            .select("filename", F.col("t.ok").alias("ok"), F.col("t.bytes").alias("bytes")))


def reconcile_mirror(manifest: DataFrame, docs: DataFrame, transfers: DataFrame,
                     resume: bool = False) -> DataFrame:
    """Each catalogued row with its transfer status from the mirror and the log.

    Stored and not resuming: ``exists``.  Otherwise the latest attempt gives
    ``success`` or ``failed``; no attempt leaves ``pending``.  ``bytes`` is
    the latest attempt's byte count.  Manifest rows keep all their columns,
    repeats included; only ``download_status`` changes.  The stored-file and
    latest-attempt tables hold one row per filename, so both joins are
    many-to-one and never multiply manifest rows.
    """
    stored = docs.select("filename").distinct().withColumn("stored", F.lit(True))
    last = latest_transfer(transfers)
    m = (manifest.drop("download_status")
         .join(stored, "filename", "left")
         .join(last, "filename", "left")
         .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False))))
    status = (F.when(F.col("stored") & F.lit(not resume), "exists")
              .when(F.col("ok"), "success")
              .when(~F.col("ok"), "failed")
              .otherwise("pending"))
    cols = [c for c in manifest.columns if c != "download_status"]
    return m.select(*cols, status.alias("download_status"), "stored", "bytes")


def mirror_summary(status: DataFrame) -> DataFrame:
    """Totals of a reconciled mirror: rows, successes, failures, others, MiB moved."""
    return status.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("download_status") == "success").alias("success"),
        F.count_if(F.col("download_status") == "failed").alias("failed"),
        F.count_if(~F.col("download_status").isin("success", "failed")
                   | F.col("download_status").isNull()).alias("skipped"),
        (F.coalesce(F.sum(F.when(F.col("download_status") == "success", F.col("bytes"))),
                    F.lit(0)) / F.lit(1048576.0)).alias("mib"))


def find_missing_files(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Catalogued rows whose filename the mirror does not hold (exact match)."""
    return (manifest.join(docs.select("filename"), "filename", "left_anti")
            .select("path", "filename", "download_status"))


def sort_manifest(manifest: DataFrame) -> DataFrame:
    """The catalogue in canonical (root, filename, url) order with positions from 1.

    Positions come from a range-partitioned sort with per-partition offsets,
    so no single task sees the whole catalogue; repeated rows get
    consecutive positions.  The numbered rows stay in their range
    partitions, sorted within each, so they are read back in position
    order without a second sort.
    """
    ranked = with_row_index(manifest, ["root", "filename", "url"], name="pos", start=1)
    return ranked.select("pos", *manifest.columns)


def in_extraction_box(lat_range=(40.0, 85.0), lon_range=(-145.0, -50.0)) -> Column:
    """Whether a manifest row has coordinates, and within the box."""
    return (F.col("lat").isNotNull() & F.col("lon").isNotNull()
            & F.col("lat").between(*lat_range) & F.col("lon").between(*lon_range))


def filter_usable_manifest(manifest: DataFrame, statuses=("success",),
                           lat_range=(40.0, 85.0), lon_range=(-145.0, -50.0)) -> DataFrame:
    """Rows eligible for extraction: accepted status and coordinates in the box."""
    cond = in_extraction_box(lat_range, lon_range)
    if "download_status" in manifest.columns and statuses is not None:
        cond = cond & F.col("download_status").isin(*statuses)
    return manifest.where(cond)


def site_code(collection_id, filename):
    """Trimmed collection id, else the filename's ``can`` token, else its stem."""
    cid = blank_to_null(collection_id)
    stem = F.regexp_replace(filename, r"\.[^.]*$", "")
    stem_code = F.upper(F.substring_index(stem, "-", 1))
    return F.coalesce(cid, collection_from_filename(filename), stem_code)


def derive_site_code(manifest: DataFrame) -> DataFrame:
    """Site code of every manifest row."""
    return manifest.select("path", "filename",
                           site_code(F.col("collection_id"), F.col("filename")).alias("site_code"))


def first_files(manifest: DataFrame, n: int | None = 10) -> DataFrame:
    """The first ``n`` usable files in (root, filename, path) order; 0 or None means all."""
    usable = filter_usable_manifest(manifest).orderBy("root", "filename", "path")
    if n:
        usable = usable.limit(n)
    return usable


def top_species_by_files(manifest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` species codes catalogued in most manifest rows, ties by code."""
    counts = (manifest.where(F.col("species_code").isNotNull() & (F.col("species_code") != ""))
              .groupBy("species_code").agg(F.count(F.lit(1)).alias("n_files")))
    w = Window.orderBy(F.desc("n_files"), "species_code")
    return (counts.orderBy(F.desc("n_files"), "species_code").limit(k)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "species_code", "n_files"))
