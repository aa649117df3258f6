"""Listing pages: links, archive-file filter and the crawl, against a direct walk."""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from conftest import table_dir
from xylem.plans import archive

FOLDERS = ["sf0.001", "odd", "sf0.01"]
ROOTS = {"measurements": "/measurements/northamerica/north/",
         "chronologies": "/chronologies/northamerica/north/"}
FILE_NAME = re.compile(r"^.*-rwl-noaa(\s+[0-9]+)?\.txt$", re.I)


def page_links(page_url, html):
    links = re.findall(r'href="([^"]+)"', html, re.I)
    kept = [link for link in links if not re.match(r"^(\?|#|\.\./|\./)", link)]
    return [urljoin(page_url, link) for link in kept]


def last_segment(url):
    return [s for s in url.split("/") if s][-1]


def host_of(url):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", url)
    return m.group(1) if m else ""


def pages_of(folder):
    return {p["url"]: p["html"]
            for p in pq.read_table(f"{table_dir(folder)}/index_pages.parquet").to_pylist()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_links_and_file_filter(spark, folder):
    links, files = [], []
    for url, html in pages_of(folder).items():
        for i, u in enumerate(page_links(url, html)):
            row = (url, i, u, last_segment(u), u.endswith("/"), u.startswith(host_of(url) + "/"))
            links.append(row)
            if not row[4] and FILE_NAME.match(row[3]):
                files.append(row[:4])
    d = table_dir(folder)
    assert_same_rows(archive.extract_links(spark, d).collect(), links, "extract_links")
    assert_same_rows(archive.filter_archive_files(spark, d).collect(), files,
                     "filter_archive_files")


@pytest.mark.parametrize("folder", FOLDERS)
def test_crawl_matches_breadth_first_walk(spark, folder):
    pages = pages_of(folder)
    found = {}
    for key, suffix in ROOTS.items():
        for root in [u for u in pages if u.endswith(suffix)]:
            frontier, seen = [root], {root}
            for depth in range(6):
                nxt = []
                for page in frontier:
                    if page not in pages:
                        continue
                    for u in page_links(page, pages[page]):
                        if not u.startswith(root):
                            continue
                        if u.endswith("/"):
                            if u not in seen and depth < 5:
                                seen.add(u)
                                nxt.append(u)
                        elif FILE_NAME.match(last_segment(u)):
                            k = (key, u)
                            if k not in found or depth < found[k][3]:
                                found[k] = (u[len(root):].lstrip("/"), last_segment(u), None,
                                            depth)
                frontier = nxt
    want = [(k[0], k[1], v[0], v[1], v[3]) for k, v in found.items()]
    got = archive.crawl_archive_listing(spark, table_dir(folder)).collect()
    assert_same_rows(got, want, "crawl_archive_listing")
